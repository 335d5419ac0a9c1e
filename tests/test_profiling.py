from __future__ import annotations

import csv
import math

import numpy as np
import pytest

from milepost.domains import ACCIDENTS
from milepost.history import accidents as history
from milepost.operators.packed import pack_datasets
from milepost.plans.profile import (
    compute_column_distributions,
    profile_files,
    profile_landing,
)
from milepost.profiling import distributions, sketches, summaries
from milepost.profiling.inference import describe_types, infer_types, cast_columns
from milepost.profiling.values import ValueCounts
from milepost.sources.landing import LandingFolder
from tests.builders import (
    make_domain_df,
    make_string_df,
    collect_sorted_tuples,
    write_files,
)


def values(spark, **columns):
    return ValueCounts.of(pack_datasets({"t": make_string_df(spark, **columns)}))


def read_exported_csv(folder, name):
    (path,) = (folder / name).glob("*.csv")
    return list(csv.reader(path.read_text().splitlines()))


def test_likely_type_requires_ninety_percent_of_rows_including_nulls(spark):
    columns = {
        "a": ["1"] * 9 + [None],
        "b": ["1"] * 8 + [None] * 2,
        "c": ["2023-01-01"] * 10,
    }
    types_df = summaries.infer_likely_types(values(spark, **columns))
    assert collect_sorted_tuples(types_df, "column_name", "inferred_type") == [
        ("a", "probably_numeric"),
        ("b", "string_or_categorical"),
        ("c", "probably_datetime"),
    ]


def test_statistics_include_text_columns_only_if_dataset_has_numeric_columns(spark):
    datasets = {
        "mixed": make_string_df(spark, n=list("1234x"), t=list("abcde")),
        "words": make_string_df(spark, t=["a"]),
    }
    stats_df = summaries.compute_numeric_statistics(
        ValueCounts.of(pack_datasets(datasets))
    )
    assert collect_sorted_tuples(summaries.filter_numeric_datasets(stats_df)) == [
        ("mixed", "n", 4, 2.5, pytest.approx(1.290994), 1, 1.75, 2.5, 3.25, 4),
        ("mixed", "t", 0, *[None] * 7),
    ]


def test_duplicate_detection_treats_all_missing_values_as_equal(spark):
    df = make_string_df(spark, a=["1", "1", "1", "2"], b=[None, "NA", " ", "x"])
    overview_df = summaries.overview({"t": df, "empty": df.limit(0)})
    assert collect_sorted_tuples(overview_df) == [
        ("empty", 0, 2, 0, 0, 0.0),
        ("t", 4, 2, 2, 1, 75.0),
    ]


def test_most_frequent_values_group_null_markers_together(spark):
    column = ["b", "b", "a", "a", "c", "c", None, "NA", "<<NULL>>"]
    top_values_df = distributions.get_most_frequent_values(
        values(spark, v=column), count=2
    )
    assert collect_sorted_tuples(top_values_df, "rank_no", "value", "row_count") == [
        (1, "<<NULL>>", 3),
        (2, "a", 2),
    ]


def test_histogram_edges_and_counts_match_numpy(spark):
    columns = {
        "tenths": [i / 10 for i in range(31)],
        "same": [3.0] * 31,
        "gap": [0.0] * 30 + [1e9],
    }
    string_columns = {
        name: list(map(str, numbers)) for name, numbers in columns.items()
    }
    bins = collect_sorted_tuples(
        distributions.compute_histogram(
            values(spark, words=["x"] * 31, **string_columns)
        )
    )
    assert len(bins) == 90
    for name, numbers in columns.items():
        counts, edges = np.histogram(numbers, bins=30)
        assert [row[3:] for row in bins if row[1] == name] == list(
            zip(edges, edges[1:], counts)
        )


def test_types_are_inferred_from_every_value(spark):
    columns = {
        "whole": ["01", "1", "9007199254740993"],
        "fraction": ["1", "1.0", None],
        "huge": ["9" * 19, "1", "1"],
        "spoilt": ["1", "2", " "],
        "day": ["2023-01-01"] * 3,
        "nothing": [None] * 3,
    }
    df = make_string_df(spark, **columns)
    typed_datasets = {"t": cast_columns(df, infer_types(pack_datasets({"t": df}))["t"])}
    assert collect_sorted_tuples(typed_datasets["t"], "whole") == [
        (1,),
        (1,),
        (9007199254740993,),
    ]
    types_df = describe_types(spark, typed_datasets)
    assert collect_sorted_tuples(
        types_df, "column_name", "data_type", "distinct_count", "min_value"
    ) == [
        ("day", "string", 1, None),
        ("fraction", "double", 1, 1.0),
        ("huge", "double", 2, 1.0),
        ("nothing", "double", 0, None),
        ("spoilt", "string", 3, None),
        ("whole", "bigint", 2, 1.0),
    ]


def test_landing_folder_is_profiled_and_exported(spark, tmp_path):
    files = {
        "My Data_1.csv": ["n;t", "1;a", "1;a", "4; "],
        "My Data_2.csv": ["N", "2"],
        "my data_1.csv": ["only_header"],
    }
    landing = LandingFolder(spark, write_files(tmp_path / "raw", files))
    output_dir = tmp_path / "out"
    profile_landing(landing, output_dir=str(output_dir))

    assert read_exported_csv(output_dir, "overview_summary")[1:] == [
        ["My Data", "4", "3", "1", "3", "75.0"],
        ["my data", "0", "1", "0", "0", "0.0"],
    ]
    assert read_exported_csv(output_dir, "my_data_nulls") == [
        ["column_name", "null_count", "null_pct", "non_null_count", "distinct_count"],
        ["N", "3", "75.0", "1", "1"],
        ["t", "2", "50.0", "2", "1"],
        ["n", "1", "25.0", "3", "2"],
    ]
    assert read_exported_csv(output_dir, "my_data_descriptive_stats")[1][:3] == [
        "n",
        "3",
        "2.0",
    ]
    type_rows = read_exported_csv(output_dir, "my_data_2_column_types")[1:]
    assert type_rows == [["only_header", "string", "string_or_categorical"]]
    assert read_exported_csv(output_dir, "my_data_2_descriptive_stats")[1:] == []
    with pytest.raises(FileNotFoundError):
        profile_landing(landing, dataset="absent")


def test_profile_files_respects_max_rows(spark, tmp_path):
    folder = write_files(tmp_path, {"f.csv": ["n", "1", "2", "x"]})
    profile = profile_files(spark, {"sample": f"{folder}/f.csv"}, max_rows=2)
    assert collect_sorted_tuples(profile.column_types("sample")) == [
        ("n", "string", "probably_numeric")
    ]


def test_empty_landing_folder_returns_empty_profile(spark, tmp_path):
    assert (
        profile_landing(LandingFolder(spark, str(tmp_path))).figures().collect() == []
    )


@pytest.fixture(scope="module")
def large(spark):
    return spark.range(200_000).selectExpr(
        "string(id) AS unique",
        "CASE WHEN id % 3 = 0 THEN 'NA' WHEN id % 100 IN (1, 2) THEN '7' "
        "WHEN id % 200 = 3 THEN '8' ELSE string(id * id) END AS skewed",
        "string(NULL) AS nothing",
    )


def test_distinct_estimates_are_within_five_percent(large):
    exact_counts = collect_sorted_tuples(
        summaries.count_nulls_and_distinct(ValueCounts.of(pack_datasets({"t": large}))),
        "column_name",
        "non_null_count",
        "distinct_count",
    )
    expected = [
        ("t", name, non_null, pytest.approx(distinct, rel=0.05))
        for name, non_null, distinct in exact_counts
    ]
    assert collect_sorted_tuples(sketches.estimate_distinct({"t": large})) == expected


def test_quartile_estimates_are_within_rank_error_tolerance(large):
    estimates = collect_sorted_tuples(sketches.estimate_quartiles({"t": large}))
    assert [row[1] for row in estimates] == ["skewed", "unique"]
    for _, name, count, min_value, *quartiles, max_value in estimates:
        numbers = sorted(
            float(text) for text in large.toArrow()[name].to_pylist() if text != "NA"
        )
        assert (count, min_value, max_value) == (len(numbers), numbers[0], numbers[-1])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            lower_rank = math.floor((quantile - 0.001) * count)
            upper_rank = math.ceil((quantile + 0.001) * count)
            assert numbers[lower_rank - 1] <= estimate <= numbers[upper_rank]


def test_frequency_sketch_returns_only_frequent_values(large):
    estimates = collect_sorted_tuples(
        sketches.estimate_frequent_values({"t": large}),
        "column_name",
        "value",
        "count_estimate",
    )
    assert estimates == [
        ("nothing", "<<NULL>>", 200_000),
        ("skewed", "7", pytest.approx(2_667, abs=1_000)),
        ("skewed", "<<NULL>>", pytest.approx(66_667, abs=1_000)),
    ]


def test_distinct_accidents_are_estimated_without_rereading_old_deliveries(
    spark, store
):
    def make_delivery_df(reference_date, accident_numbers):
        common_fields = {
            "reference_date": reference_date,
            "data_acidente": "2023-01-01",
        }
        return make_domain_df(
            spark,
            ACCIDENTS,
            [{"num_acidente": n, **common_fields} for n in accident_numbers],
        )

    history.summarize_deliveries(
        store, make_delivery_df("1", ["", "7", "007", "7", None])
    )
    for _ in range(2):
        history.summarize_deliveries(
            store, make_delivery_df("2", map(str, range(30_000)))
        )
    assert collect_sorted_tuples(
        history.estimate_distinct_accidents(store.read(history.SUMMARY_TABLE))
    ) == [
        ("1", 2023, 4, 3),
        ("2", 2023, 30_004, pytest.approx(30_002, rel=0.05)),
    ]


def test_numeric_statistics_avoid_overflow_and_underflow(spark):
    columns = {
        "a": ["1e200", "1", "2"],
        "b": ["1.5e308"] * 3,
        "c": ["1e-200", "3e-200", "2e-200"],
    }
    stats_df = summaries.compute_numeric_statistics(values(spark, **columns))
    assert [
        row[1:] for row in collect_sorted_tuples(stats_df, "column_name", "mean", "std")
    ] == [
        pytest.approx(mean_and_std, rel=1e-12, abs=0)
        for mean_and_std in [
            (1e200 / 3, 1e200 / 3**0.5),
            (1.5e308, 0),
            (2e-200, 1e-200),
        ]
    ]


def test_day_first_dates_are_detected_only_when_enabled(spark):
    date_counts = values(spark, day=["25/03/2024", "2024-03-26", "03/27/2024"])
    types = [
        collect_sorted_tuples(
            summaries.infer_likely_types(date_counts, day_first), "inferred_type"
        )
        for day_first in (False, True)
    ]
    assert types == [[("string_or_categorical",)], [("probably_datetime",)]]


def test_computes_distributions_for_selected_raw_column(spark, tmp_path, caplog):
    files = {"d_1.csv": ["n;word", "1;a", "1;b", "5;"], "other_1.csv": ["n", "9"]}
    landing = LandingFolder(spark, write_files(tmp_path, files))
    distributions_df = compute_column_distributions(landing, "d", "n", top=1, bins=2)
    assert collect_sorted_tuples(
        distributions_df, "kind", "item_no", "value", "upper_edge", "row_count"
    ) == [("bin", 1, None, 3.0, 2), ("bin", 2, None, 5.0, 1), ("top", 1, "1", None, 2)]
    assert compute_column_distributions(landing, "d", "word").count() == 3
    assert compute_column_distributions(landing, "d", "absent").isEmpty()
    assert (
        "no numbers in word of d" in caplog.text
        and "no values in absent of d" in caplog.text
    )
