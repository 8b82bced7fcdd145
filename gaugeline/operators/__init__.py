"""DataFrame transformations that take column names as parameters and work on any keyed table."""
