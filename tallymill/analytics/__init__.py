"""Reports implemented as DataFrame transformations, one module per domain."""
