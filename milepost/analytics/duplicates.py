"""Detect duplicate reports of the same accident under different accident numbers.

Two reports are linked when they are on the same day and close in time, latitude and longitude.
To avoid pairwise comparisons, reports are bucketed into grid cells just small enough that all
reports in a cell are linked. A sweep over each pair of adjacent non-empty cells then checks for a
link between them. Even a million reports at one location reduce to a single ordinary cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.analytics.positions import get_geolocated_accidents
from milepost.domains import cast_column
from milepost.operators.components import connected_components
from milepost.operators.joins import skew_safe_join
from milepost.runtime.scratch import stage

_CELL_KEYS = ["day", "cell_minute", "cell_lat", "cell_lon"]

_MINUTE_OF_DAY = r"""
    CASE WHEN hora_acidente RLIKE r'^([01]\d|2[0-3]):[0-5]\d\z'
    THEN try_cast(left(hora_acidente, 2) AS INT) * 60 + try_cast(right(hora_acidente, 2) AS INT) END
"""


def find_duplicate_clusters(
    accidents: DataFrame, max_minutes: int = 30, max_units: int = 100
) -> DataFrame:
    """Return transitively linked accidents with their cluster id and cluster size.

    The cluster id is the lowest ``row_id`` in the cluster.
    """
    day = cast_column("data_acidente").alias("day")
    minute = F.expr(_MINUTE_OF_DAY).alias("minute")
    reports = stage(
        get_geolocated_accidents(accidents, day, minute).filter(
            "day IS NOT NULL AND minute IS NOT NULL"
        )
    ).selectExpr(
        "*",
        f"floor(minute / {max_minutes + 1}) AS cell_minute",
        f"floor(lat / {max_units + 1}) AS cell_lat",
        f"floor(lon / {max_units + 1}) AS cell_lon",
    )
    cells = stage(_compute_cell_boundaries(reports))
    components = connected_components(
        _find_linked_cells(_find_adjacent_cells(cells), max_minutes, max_units)
    )
    clustered_cells = stage(
        cells.join(components, "node", "left")
        .filter("component IS NOT NULL OR reports > 1")
        .select(
            *_CELL_KEYS,
            "node",
            "reports",
            F.coalesce("component", "node").alias("component"),
        )
    )
    clusters = clustered_cells.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("reports").alias("cluster_size")
    )
    members = skew_safe_join(
        reports.select("num_acidente", *_CELL_KEYS),
        clustered_cells,
        _CELL_KEYS,
        "inner",
    )
    labelled_df = skew_safe_join(
        members.select("num_acidente", "component"), clusters, ["component"], "inner"
    )
    return labelled_df.drop("component")


def _compute_cell_boundaries(reports: DataFrame) -> DataFrame:
    """Compute each cell's ``outline``: the min and max longitude per minute and latitude.

    The cell size caps the outline (31 x 101 entries by default) regardless of the report count.
    """
    lon_ranges = reports.groupBy(*_CELL_KEYS, "minute", "lat").agg(
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
        F.min("row_id").alias("node"),
        F.count("*").alias("reports"),
    )
    return lon_ranges.groupBy(*_CELL_KEYS).agg(
        F.collect_list(F.struct("minute", "lat", "west", "east")).alias("outline"),
        F.min("node").alias("node"),
        F.sum("reports").alias("reports"),
    )


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return each pair of adjacent non-empty cells once, with the offset from near to far cell."""
    offsets_sql = (
        "inline(array((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))) AS (step_lat, step_lon)"
    )
    near_cells = cells.selectExpr("*", offsets_sql).withColumns(
        {
            "cell_lat": F.expr("cell_lat + step_lat"),
            "cell_lon": F.expr("cell_lon + step_lon"),
        }
    )
    far_cells = cells.drop("reports").withColumnsRenamed(
        {"cell_minute": "far_minute", "node": "far_node", "outline": "far_outline"}
    )
    return (
        near_cells.join(far_cells, ["day", "cell_lat", "cell_lon"])
        .withColumn("step_minute", F.expr("far_minute - cell_minute"))
        .filter("step_minute BETWEEN if(step_lat = 0 AND step_lon = 0, 1, -1) AND 1")
    )


def _find_linked_cells(
    cell_pairs: DataFrame, max_minutes: int, max_units: int
) -> DataFrame:
    """Return the edges between adjacent cells that contain linked reports, as node pairs.

    In the direction of the offset, a near report links to a far one if its coordinates plus the
    tolerances are at least the far report's on all three axes. For each far minute, a window scans
    latitudes in descending order and tracks the maximum longitude reachable from a near report.
    """
    reach_limits_sql = f"""transform(outline, near -> named_struct(
        'is_far', false,
        'minutes', filter(far_minutes, far -> far <= step_minute * near.minute + {max_minutes}),
        'lat', step_lat * near.lat + {max_units},
        'lon', greatest(step_lon * near.west, step_lon * near.east) + {max_units}))"""
    targets_sql = """transform(far_outline, far -> named_struct(
        'is_far', true,
        'minutes', array(step_minute * far.minute),
        'lat', step_lat * far.lat,
        'lon', least(step_lon * far.west, step_lon * far.east)))"""
    far_minutes = F.expr(
        "array_distinct(transform(far_outline, far -> step_minute * far.minute))"
    )
    sweep_window = Window.partitionBy("node", "far_node", "minute").orderBy(
        F.desc("lat"), "is_far"
    )
    return (
        cell_pairs.withColumn("far_minutes", far_minutes)
        .selectExpr(
            "node", "far_node", f"inline(concat({reach_limits_sql}, {targets_sql}))"
        )
        .withColumn("minute", F.explode("minutes"))
        .withColumn(
            "reached", F.max(F.when(~F.col("is_far"), F.col("lon"))).over(sweep_window)
        )
        .filter("is_far AND reached >= lon")
        .select("node", "far_node")
    )
