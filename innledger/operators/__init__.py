"""DataFrame transformations for the lodging domain."""
