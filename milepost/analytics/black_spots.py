"""Detect black spots: areas with a high concentration of accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.analytics.positions import get_geolocated_accidents
from milepost.domains import cast_columns
from milepost.functions.numbers import total
from milepost.operators.components import connected_components
from milepost.runtime.scratch import stage

# Cell ids are row-major. The row width exceeds the longitude range in units, so rows never wrap.
_ROW_WIDTH = 1 << 26
_FORWARD_NEIGHBOURS = (1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1)


def find_black_spots(
    accidents: DataFrame, cell_units: int = 200, min_accidents: int = 3
) -> DataFrame:
    """Cluster grid cells that have at least ``min_accidents`` and share an edge or corner.

    Returns one row per black spot: its lowest-numbered cell, cell count, accidents and deaths.
    """
    dense_cells = stage(
        get_geolocated_accidents(accidents, *cast_columns("qtde_obitos"))
        .groupBy(
            F.floor(F.col("lat") / cell_units).alias("cell_lat"),
            F.floor(F.col("lon") / cell_units).alias("cell_lon"),
        )
        .agg(F.count("*").alias("accidents"), total("qtde_obitos").alias("deaths"))
        .filter(F.col("accidents") >= min_accidents)
        .withColumn("node", F.col("cell_lat") * _ROW_WIDTH + F.col("cell_lon"))
    )
    neighbour_ids = F.array(*(F.col("node") + offset for offset in _FORWARD_NEIGHBOURS))
    edges = dense_cells.select(
        "node", F.explode(neighbour_ids).alias("neighbour")
    ).join(
        dense_cells.select(F.col("node").alias("neighbour")), "neighbour", "left_semi"
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("spot"))
        .agg(
            F.min_by("cell_lat", "node").cast("int").alias("cell_lat"),
            F.min_by("cell_lon", "node").cast("int").alias("cell_lon"),
            F.count("*").alias("cells"),
            F.sum("accidents").alias("accidents"),
            F.sum("deaths").alias("deaths"),
        )
        .drop("spot")
    )
