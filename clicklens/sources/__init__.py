"""Input tables, strict log parsing and topic decoding."""
