"""Reading, parsing and writing the shop's tables."""
