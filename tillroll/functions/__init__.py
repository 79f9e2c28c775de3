"""Column helpers and fixed business values."""
