"""Reusable DataFrame operators: relational, ranking, proximity, loading,
vault and quality."""
