"""Search planning, response fetching and parsing, and search yield analysis."""
