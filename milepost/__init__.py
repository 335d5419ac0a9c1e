"""Milepost: a Spark pipeline that loads road-accident CSV files into a validated star schema."""

__version__ = "0.1.0"
