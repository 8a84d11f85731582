"""Column-level functions: text parsers for listing card fields."""
