"""Domain-agnostic warehouse operators. Callers specify the keys and columns."""
