"""Data quality checks for the gold load, and audits for diagnosing failures."""
