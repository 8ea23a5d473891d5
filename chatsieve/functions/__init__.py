"""Column expressions used by the operators (text cleaning, tokens, time)."""
