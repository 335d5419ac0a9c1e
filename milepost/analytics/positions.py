"""Convert accident coordinates to fixed-point integers for exact distance comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.numbers import as_fixed_point, as_number
from milepost.history.current import current_accidents

# One unit is 0.00001 degree, about 1.1 metres of latitude.
UNIT_DECIMALS = 5


def get_geolocated_accidents(
    accidents: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return current accidents with valid coordinates, as fixed-point ``lat`` and ``lon``.

    Out-of-range coordinates and the (0, 0) placeholder are excluded.
    """
    latitude = F.col("_latitude")
    longitude = F.col("_longitude")
    parsed_df = accidents.withColumns(
        {
            "_latitude": as_number("latitude_acidente"),
            "_longitude": as_number("longitude_acidente"),
        }
    )
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    current_df = current_accidents(
        parsed_df,
        (in_range & ((latitude != 0) | (longitude != 0))).alias("_located"),
        as_fixed_point("latitude_acidente", UNIT_DECIMALS).alias("lat"),
        as_fixed_point("longitude_acidente", UNIT_DECIMALS).alias("lon"),
        *extra_cols,
    )
    return current_df.filter("_located").drop("_located")
