"""Column catalog, search indexes and context retrieval for questions."""
