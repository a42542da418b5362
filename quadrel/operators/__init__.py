"""Domain-agnostic DataFrame transformations and model fitting, parameterised by column names."""
