WITH raw AS (FROM subscribers)
FROM {{with_numbers}}
