"""DataFrame transformations that turn sheet rows into validated records, and the generic operators they use."""
