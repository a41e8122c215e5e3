"""Domain-independent DataFrame operators, all of which handle skewed keys."""
