"""Cluster localities with similar accident profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.domains import cast_column
from milepost.functions.numbers import as_number
from milepost.history.current import current_accidents
from milepost.operators.frames import alias_columns
from milepost.operators.ordering import nulls_last, number_rows

SHARE_COLUMNS = ("night_share", "fast_share", "fatal_share")
NIGHT_PHASES = ("NOITE", "MADRUGADA")
FAST_ROAD_SPEED_LIMIT = 80

_MAX_ITERATIONS = 50

# Stop when an iteration reduces the cost by less than this fraction.
_MIN_GAIN = 0.005


def build_risk_profiles(accidents: DataFrame, min_accidents: int = 10) -> DataFrame:
    """Compute night, fast-road and fatal shares for localities with at least ``min_accidents``."""
    indicators = {
        "night_share": F.col("fase_dia").isin(*NIGHT_PHASES),
        "fast_share": as_number("lim_velocidade") >= FAST_ROAD_SPEED_LIMIT,
        "fatal_share": cast_column("qtde_obitos") > 0,
    }
    counts_df = (
        current_accidents(accidents, "chv_localidade", *alias_columns(indicators))
        .filter(F.col("chv_localidade").isNotNull())
        .groupBy("chv_localidade")
        .agg(
            F.count("*").alias("accidents"),
            *(F.count_if(name).alias(name) for name in SHARE_COLUMNS),
        )
    )
    return counts_df.filter(F.col("accidents") >= min_accidents).selectExpr(
        "chv_localidade", *(f"{name} / accidents AS {name}" for name in SHARE_COLUMNS)
    )


def segment_localities(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a ``segment`` using k-means on the three shares, numbered from 1 by ascending fatal share.

    Clusters are initialized from equal-sized ``fast_share`` buckets, a typical manual baseline.
    The cost never increases, so the result is no worse than that baseline and, unlike random
    initialization, is deterministic. Only one centroid per segment is collected to the driver.
    """
    ranked_df = number_rows(
        profiles, nulls_last(["fast_share", "chv_localidade"]), "rank", start=0
    )
    num_localities = ranked_df.count()
    if not num_localities:
        return ranked_df.drop("rank").withColumn("segment", F.lit(1))
    segment = F.expr(f"rank * {num_segments} div {num_localities}")
    cost = float("inf")
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            ranked_df.groupBy(segment.alias("segment"))
            .agg(
                F.array(*map(F.avg, SHARE_COLUMNS)).alias("centre"),
                F.expr(
                    f"count(*) * ({' + '.join(f'var_pop({name})' for name in SHARE_COLUMNS)}) AS cost"
                ),
            )
            .collect()
        )
        segment = _nearest_centroid(
            sorted(
                (cluster.centre for cluster in clusters),
                key=lambda centroid: centroid[::-1],
            )
        )
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        if cost >= previous_cost * (1 - _MIN_GAIN):
            break
    return ranked_df.drop("rank").withColumn("segment", segment)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SHARE_COLUMNS, centroid, strict=True)
        )

    candidates = (
        f"({squared_distance_sql(centroid)} AS cost, {i} AS no)"
        for i, centroid in enumerate(centroids, 1)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).no")
