"""General-purpose DataFrame operators that handle skewed keys."""
