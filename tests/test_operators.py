from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from milepost.operators import joins, ordering
from milepost.operators.components import connected_components
from milepost.operators.dedup import first_per_key, last_per_key, with_previous_value
from milepost.operators.frames import create_local_dataframe, stack
from milepost.operators.joins import join_null_safe, skew_safe_join, join_as_of
from milepost.operators.quantiles import describe_weighted
from tests.builders import make_string_df, collect_sorted_tuples
from tests.comparison import assert_same_rows


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are null and another third are 1."""
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id % 5000 END AS key"
    return spark.range(60_000).selectExpr("id", key_expr)


def test_stack_unions_by_column_name(spark):
    union_df = stack(
        [
            make_string_df(spark, a=["1"], b=["2"]),
            make_string_df(spark, c=["3"], a=["4"]),
        ]
    )
    assert collect_sorted_tuples(union_df) == [("1", "2", None), ("4", None, "3")]


def test_sorts_strings_by_code_point_with_nulls_last_in_both_directions(spark):
    df = make_string_df(spark, v=["60", None, "a", "100", "Z", "é"])
    for descending, expected in [([], "100 60 Z a é"), (["v"], "é a Z 60 100")]:
        sorted_rows = df.orderBy(*ordering.nulls_last(["v"], descending)).collect()
        assert [row.v for row in sorted_rows] == [*expected.split(), None]


def test_rows_are_numbered_across_partitions(skewed, as_if_large):
    sort_order = ordering.nulls_last(["key", "id"])
    expected_df = skewed.select(
        (F.row_number().over(Window.orderBy(*sort_order)) + 2**32).alias("n"), "*"
    )
    assert_same_rows(
        ordering.number_rows(skewed, sort_order, "n", start=2**32 + 1), expected_df
    )


@pytest.mark.parametrize(
    "position", ["id div 3", "id div 3 * 1000", "xxhash64(id div 2)"]
)
def test_number_by_position_handles_dense_and_sparse_positions(spark, position):
    df = spark.range(110_000).selectExpr(f"{position} AS position", "-id AS tie")
    row_number = (
        F.row_number().over(Window.orderBy("position", "tie")).cast("bigint") + 9
    )
    numbered_df = ordering.number_by_position(df, "position", ["tie"], "n", start=10)
    assert_same_rows(numbered_df, df.select(row_number.alias("n"), "*"))


def test_row_numbering_handles_empty_dataframe(spark):
    assert ordering.number_rows(spark.range(0), [F.col("id")], "n").collect() == []
    assert ordering.number_by_position(spark.range(0), "id", [], "n").collect() == []


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = ordering.top_n_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert collect_sorted_tuples(top_df.filter("key IS NULL"), "rank_no", "id") == [
        (1, 59_997),
        (2, 59_994),
    ]
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = create_local_dataframe(
        spark, [(None, "a"), (None, "b"), (2, "c"), (-1, "d")], "key long, v string"
    )
    salted_df = skew_safe_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(salted_df, join_null_safe(skewed, lookup_df, ["key"], how))
    assert largest_partition_share(salted_df) < 0.25


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_split_by_match_is_independent_of_key_list_size_limit(
    spark, skewed, as_if_large, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "_MAX_KEY_LIST_BYTES", max_bytes)
    lookup_df = create_local_dataframe(spark, [(1,), (1,), (2,), (-1,)], "key long")
    matched_df, unmatched_df = joins.split_by_match(skewed, lookup_df, "key")
    assert_same_rows(matched_df, skewed.filter("key IN (1, 2)"))
    assert_same_rows(unmatched_df, skewed.filter("key IS NULL OR key NOT IN (1, 2)"))


@pytest.mark.parametrize("max_words", [1, 1 << 19])
def test_bloom_prefilter_has_no_false_negatives(spark, skewed, monkeypatch, max_words):
    monkeypatch.setattr(joins, "_MAX_WORDS", max_words)
    keys_df = spark.range(200).selectExpr("nullif(id, 0) AS key")
    match_condition = "key IS NULL OR key BETWEEN 1 AND 199"
    candidates_df = joins.bloom_prefilter(skewed, keys_df, "key")
    assert_same_rows(
        candidates_df.filter(match_condition), skewed.filter(match_condition)
    )


def test_null_join_key_matches_null_but_not_empty_string(spark):
    df = make_string_df(spark, k=[None, "", "x"])
    lookup_df = make_string_df(spark, k=[None], v=["found"])
    assert collect_sorted_tuples(skew_safe_join(df, lookup_df, ["k"])) == [
        ("", None),
        ("x", None),
        (None, "found"),
    ]


def test_as_of_join_selects_latest_version_at_or_before_row_time(spark):
    left_rows = [
        ("a", 1),
        ("a", 2),
        ("a", 4),
        ("a", 4),
        ("a", 9),
        ("a", None),
        ("b", 9),
    ]
    version_rows = [("a", 2, "old"), ("a", 5, None), ("a", None, "undated")]
    joined_df = join_as_of(
        create_local_dataframe(spark, left_rows, "k string, t int"),
        create_local_dataframe(spark, version_rows, "k string, t int, v string"),
        ["k"],
        "t",
    )
    assert [row[2] for row in collect_sorted_tuples(joined_df)] == [
        None,
        "old",
        "old",
        "old",
        None,
        None,
        None,
    ]


def test_deduplication_preserves_nulls_in_selected_row(spark):
    records = [
        ("a", 2, "x", None),
        ("a", 1, None, "y"),
        (None, 3, "p", "q"),
        (None, 4, "r", "s"),
    ]
    df = create_local_dataframe(spark, records, "k string, n int, u string, v string")
    assert collect_sorted_tuples(first_per_key(df, ["k"], "n")) == [
        records[1],
        records[2],
    ]
    assert collect_sorted_tuples(last_per_key(df, ["k"], "n")) == [
        records[0],
        records[3],
    ]


def test_previous_value_matches_lag_across_bucket_boundaries(skewed):
    df = skewed.selectExpr(
        "key", "id * 997 - 5000000 AS position", "nullif(id % 7, 0) AS v"
    )
    expected_df = df.withColumn(
        "p", F.lag("v").over(Window.partitionBy("key").orderBy("position"))
    )
    assert_same_rows(with_previous_value(df, "key", "position", "v", "p"), expected_df)


def test_weighted_statistics_match_statistics_of_exploded_values(spark, as_if_large):
    df = spark.range(50_000).selectExpr(
        "CASE WHEN id = 0 THEN 'one' WHEN id < 4 THEN 'few' ELSE string(id % 2) END AS g",
        "1e6 + xxhash64(id) % 9000 / 7 AS x",
        "if(id = 9, 20000, 1 + id % 3) AS w",
    )
    quantiles = {"q0": 0, "q25": 0.25, "q50": 0.5, "q99": 0.99, "q100": 1}
    expected_df = (
        df.selectExpr("g", "explode(array_repeat(x, int(w))) AS x")
        .groupBy("g")
        .agg(
            *(
                F.expr(f"{name}(x) AS {name}")
                for name in ("mean", "count", "std", "min", "max")
            ),
            *(
                F.percentile("x", float(quantile)).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )
    assert_same_rows(describe_weighted(df, ["g"], "x", "w", quantiles), expected_df)


def test_stddev_is_numerically_stable_for_large_values_with_low_variance(spark):
    values = [11e9 + offset for offset in random.Random(6).sample(range(6000), 1200)]
    records = [("ids", x, 1) for x in values] + [
        ("constant", 0.1, 7),
        ("constant", 0.1, 3),
    ]
    df = create_local_dataframe(spark, records, "g string, x double, w bigint")
    assert collect_sorted_tuples(
        describe_weighted(df, ["g"], "x", "w", {"median": 0.5}), "g", "std"
    ) == [
        ("constant", 0),
        ("ids", pytest.approx(statistics.stdev(values), rel=1e-13)),
    ]


def test_connected_components_handles_chains_and_hubs_across_tasks(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-(2**60), 2**60), 1200)
    chain = nodes[:600]
    hub = nodes[600:1000]
    pairs = list(zip(nodes[1000::2], nodes[1001::2]))
    edges = [*zip(chain, chain[1:]), *((hub[0], leaf) for leaf in hub), *pairs, *pairs]
    labels_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), edges_per_task=150
    )
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(members) for _, members in components) == sorted(
        map(sorted, [chain, hub, *pairs])
    )
    assert all(label in members for label, members in components)
