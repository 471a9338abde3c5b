WITH encoded AS {{encoded_subscribers}}
FROM {{labelled_features}}
