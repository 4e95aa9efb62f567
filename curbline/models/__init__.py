"""DataFrame transformations that define the tables in each layer."""
