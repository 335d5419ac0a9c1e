"""Structured Streaming versions of the jobs, for deliveries that arrive continuously.

Deliveries can be years late, so the streams use no watermarks and never drop late data. Each
recovers from a restart without losing or duplicating rows. Without an ``interval``, a stream
processes the available data and stops, which suits scheduled runs; with one, it keeps running.
"""
