"""Star schema definitions, table builders and the road-accident model."""
