"""Column expressions: text parsing, formatting, padding and geohash."""
