"""Column expressions: name cleaning, typing, keys and scores."""
