"""Domain-independent DataFrame transformations that work on any flat table."""
