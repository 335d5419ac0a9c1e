"""Batch jobs for profiling, silver ingestion and gold loads."""
