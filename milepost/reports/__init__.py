"""Road-safety reports built on the star schema or on the current version of each accident."""
