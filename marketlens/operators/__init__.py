"""General-purpose DataFrame operations that handle skewed keys."""
