"""Null-safe joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.sqltext import identifier
from milepost.runtime.scratch import stage, stage_with_metrics

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_HOT_ROWS = 2_000

# Broadcast size limit for a key-only table, including the hash table overhead per entry.
_MAX_KEY_LIST_BYTES = 48 << 20
_BYTES_PER_ENTRY = 64

# The Bloom filter uses one 64-bit word for every few keys, capped so that it can be broadcast.
_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 19


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would lose the keys of the right side")
    right_aliases = {key: f"_match_{index}" for index, key in enumerate(on)}
    condition = " AND ".join(
        f"{identifier(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    known_small: bool = False,
) -> DataFrame:
    """Like ``join_null_safe``, but handle skewed join keys in ``rows``.

    ``table`` is broadcast if it is under the session's broadcast threshold or ``known_small`` is
    set (e.g. based on a count). Otherwise both sides are shuffled, and the hot keys of ``rows`` are
    salted across all partitions. Pass ``keys_from`` to detect hot keys in a cheaper DataFrame.
    """
    if known_small:
        return join_null_safe(rows, F.broadcast(table), on, how)
    if is_broadcastable(table):
        return join_null_safe(rows, table, on, how)
    if how in ("left_semi", "left_anti"):
        # Only key existence matters, so deduplicate to avoid replicating duplicates for each salt.
        table = table.select(*map(identifier, on)).distinct()
    if not (hot_key_hashes := _find_hot_key_hashes(keys_from or rows, on)):
        return join_null_safe(rows, table, on, how)
    return join_null_safe(
        *_salt(rows, table, on, hot_key_hashes), [*on, "_salt"], how
    ).drop("_salt")


def split_by_match(
    rows: DataFrame, table: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by whether their key exists in ``table``.

    Few rows are expected to be unmatched. A large table is compared with only the keys of ``rows``.
    The full rows are then joined to the missing keys, so they are shuffled only if there are too
    many missing keys to broadcast.
    """
    if is_broadcastable(table):
        return skew_safe_join(rows, table, [on], "left_semi"), skew_safe_join(
            rows, table, [on], "left_anti"
        )
    key = identifier(on)
    keys = rows.selectExpr(key, "false AS _held").union(table.selectExpr(key, "true"))
    missing_keys, metrics = stage_with_metrics(
        keys.groupBy(key)
        .agg(F.max("_held").alias("_held"))
        .filter("NOT _held")
        .drop("_held"),
        size=F.expr(
            f"sum(coalesce(octet_length(string({key})), 0) + {_BYTES_PER_ENTRY})"
        ),
    )
    can_broadcast = (metrics["size"] or 0) <= _MAX_KEY_LIST_BYTES
    matched = skew_safe_join(
        rows, missing_keys, [on], "left_anti", known_small=can_broadcast
    )
    return matched, skew_safe_join(
        rows, missing_keys, [on], "left_semi", known_small=can_broadcast
    )


def bloom_prefilter(table: DataFrame, rows: DataFrame, on: str) -> DataFrame:
    """Filter ``table`` to the keys in ``rows``, plus some false positives, without shuffling it.

    This prunes most of a large table before a join with a small batch. Keys must have the same type
    on both sides. They are hashed into a bounded bitmap, so false positives increase as it fills.
    """
    n_words = min(rows.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = f"pmod(shiftright({_key_hash_sql([on])}, 6), {n_words})"
    bit_mask = f"shiftleft(1L, int({_key_hash_sql([on])} & 63))"
    bitmap = rows.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_bit_set = F.expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0")
    return table.join(F.broadcast(stage(bitmap)), is_bit_set, "left_semi")


def join_as_of(
    rows: DataFrame, versions: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to the latest version of its key at or before the row's ``time_col``.

    ``versions`` must have one row per key and time. The timeline is built from the distinct lookup
    times, so its size per key depends on the time range rather than the row count.
    """
    join_keys = [*on, time_col]
    value_columns = [name for name in versions.columns if name not in join_keys]
    version_structs = versions.select(
        *join_keys, F.struct(*value_columns).alias("_version")
    )
    lookups = rows.select(*join_keys).distinct()
    timeline = version_structs.unionByName(lookups, allowMissingColumns=True)
    is_lookup = F.col("_version").isNull()
    # Lookups with a null time sort before all versions; versions with a null time after all lookups.
    window = Window.partitionBy(*on).orderBy(
        F.col(time_col).isNull() & ~is_lookup, time_col, is_lookup
    )
    resolved_lookups = (
        timeline.withColumn("_found", F.last("_version", ignorenulls=True).over(window))
        .filter(is_lookup)
        .select(*join_keys, "_found.*")
    )
    return skew_safe_join(rows, resolved_lookups, join_keys)


def with_size_stats(table: DataFrame) -> DataFrame:
    """Give the planner accurate size statistics for a join input that is probably small.

    Spark estimates an aggregate to be about as large as its input, so it would shuffle the other
    side before discovering the actual size. Staging the table exposes its size in bytes.
    """
    return table if is_broadcastable(table) else stage(table)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the auto-broadcast threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def _get_salt_count(rows: DataFrame) -> int:
    """Return the number of salts: several per shuffle partition, for an even distribution."""
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash_sql(names: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, names))})"


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, estimated from a sample.

    A hot key has more rows than there are salts, so replicating its matches costs less than the
    join output. Only the most frequent keys are returned, up to the salt count. Any other key has
    under a quarter of an average partition's rows and needs no salting.
    """
    sample = rows.select(F.expr(_key_hash_sql(keys)).alias("key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    min_sample_count = max(_MIN_HOT_ROWS, _get_salt_count(rows)) * _SAMPLE_FRACTION
    hot_keys = sample.groupBy("key").count().filter(F.col("count") >= min_sample_count)
    return [
        row.key for row in hot_keys.orderBy(F.desc("count")).take(_get_salt_count(rows))
    ]


def _salt(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``rows`` and replicate their matches in ``table`` for each salt.

    The salt is a hash of the row, so a retried task sends each row to the same partition.
    Spark can't hash maps, so rows that contain one are hashed as JSON.
    """
    n_salts = _get_salt_count(rows)
    is_hot = f"{_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
    json_hash_sql = (
        "xxhash64(to_json(struct(*)))" if "map<" in rows.schema.simpleString() else None
    )
    row_salt = F.expr(
        f"if({is_hot}, int(pmod({json_hash_sql or _key_hash_sql(rows.columns)}, {n_salts})), 0)"
    )
    exploded_salts = F.expr(f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0)))")
    return rows.withColumn("_salt", row_salt), table.withColumn("_salt", exploded_salts)
