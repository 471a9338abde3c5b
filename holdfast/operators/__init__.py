"""DataFrame transformations, parameterised by column names and safe for skewed keys."""
