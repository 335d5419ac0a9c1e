"""Matching of streamed vehicles to streamed accidents, regardless of arrival order.

A stream-stream join would pair a vehicle with every row of its accident, concentrate a hot key's
state in one task, and be unable to retract a match when an earlier accident row arrives late.
Instead, state is kept in three append-only tables: all vehicles, every accident row that was the
earliest for its accident number on arrival, and the matches. Stored data is never rewritten. The
first two tables are sorted by accident number, so a batch can skip files outside its key range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.domains import cast_columns
from milepost.operators.dedup import first_per_key
from milepost.operators.frames import stack
from milepost.operators.joins import join_null_safe, skew_safe_join, with_size_stats
from milepost.runtime.scratch import stage, stage_with_metrics
from milepost.runtime.threads import run_concurrently
from milepost.sinks.store import Snapshot, TableStore, Transaction
from milepost.streaming.batches import stream_into_store

VEHICLES_SEEN = "vehicles_seen"
FIRST_ACCIDENTS = "first_accidents"
MATCHES = "vehicle_matches"

_JOIN_KEYS = ["num_acidente"]
_VEHICLE_COLUMNS = ["row_id", "num_acidente", "tipo_veiculo"]
_ACCIDENT_COLUMNS = ["accident_row_id", "data_acidente", "chv_localidade"]


def stream_vehicle_matches(
    vehicles: DataFrame,
    accidents: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Match vehicles to accidents by accident number, using the lowest ``row_id`` seen so far."""
    accident_attributes = accidents.select(
        "num_acidente",
        F.col("row_id").alias("accident_row_id"),
        *cast_columns("data_acidente"),
        "chv_localidade",
    )
    return stream_into_store(
        stack([vehicles.select(*_VEHICLE_COLUMNS), accident_attributes]),
        store,
        MATCHES,
        _match_batch,
        interval,
    )


def read_matched_vehicles(snapshot: Snapshot) -> DataFrame:
    """Return every vehicle with its current accident match, or nulls if it is still unmatched."""
    current_matches = first_per_key(
        snapshot.read(MATCHES), ["row_id"], "accident_row_id"
    )
    return snapshot.read(VEHICLES_SEEN).join(current_matches, "row_id", "left")


def _match_batch(changes: Transaction, batch: DataFrame) -> None:
    join_key = F.col("num_acidente")
    staged_batch, metrics = stage_with_metrics(
        batch,
        lowest=F.min(join_key),
        highest=F.max(join_key),
        nulls=F.count_if(join_key.isNull()),
    )
    in_range = join_key.between(metrics["lowest"], metrics["highest"])
    key_filter = in_range | join_key.isNull() if metrics["nulls"] else in_range
    vehicles = staged_batch.filter(F.col("row_id").isNotNull()).select(
        *_VEHICLE_COLUMNS
    )
    accidents = staged_batch.filter(F.col("accident_row_id").isNotNull()).select(
        *_JOIN_KEYS, *_ACCIDENT_COLUMNS
    )
    changes.create_if_absent(VEHICLES_SEEN, vehicles.schema.toDDL())
    changes.create_if_absent(FIRST_ACCIDENTS, accidents.schema.toDDL())

    # Only keys in this batch can change, so filter the stored tables instead of re-aggregating.
    batch_keys = with_size_stats(staged_batch.select(*_JOIN_KEYS).distinct())
    stored_in_range = changes.read(FIRST_ACCIDENTS).filter(key_filter)
    existing_accidents = join_null_safe(
        stored_in_range, batch_keys, _JOIN_KEYS, "left_semi"
    )
    candidates = stack(
        [existing_accidents, accidents.withColumn("is_new", F.lit(True))]
    )
    first_accidents = stage(first_per_key(candidates, _JOIN_KEYS, "accident_row_id"))
    new_first_accidents = first_accidents.filter("is_new")
    matches = stack(
        [
            skew_safe_join(vehicles, first_accidents, _JOIN_KEYS, "inner"),
            skew_safe_join(
                changes.read(VEHICLES_SEEN).filter(key_filter),
                new_first_accidents,
                _JOIN_KEYS,
                "inner",
            ),
        ]
    )
    run_concurrently(
        changes.spark,
        lambda: changes.append(MATCHES, matches.select("row_id", *_ACCIDENT_COLUMNS)),
        lambda: changes.append(VEHICLES_SEEN, vehicles.orderBy(join_key, "row_id")),
        lambda: changes.append(FIRST_ACCIDENTS, new_first_accidents.orderBy(join_key)),
    )
