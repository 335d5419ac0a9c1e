"""Profiling for string-typed tables: missing values, cardinality, inferred types, distributions."""
