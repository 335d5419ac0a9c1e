"""Column expressions for parsing raw strings: numbers, dates, flags, paths and CSV fields.

Each takes a column name and runs entirely in the JVM. Invalid input becomes null instead of
raising an error, regardless of ANSI mode.
"""
