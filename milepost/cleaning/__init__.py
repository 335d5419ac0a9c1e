"""Clean raw string data: normalize flags, cast counts, deduplicate rows and parse dates."""
