from __future__ import annotations

from datetime import date, timedelta

from milepost.cleaning.date_formats import DateParsingOptions, guess_dates
from milepost.cleaning.queries import date_format_guessing, multi_format_dates
from milepost.operators.frames import create_local_dataframe
from tests.builders import make_example_sources, collect_sorted_tuples
from tests.comparison import assert_same_rows


def guess(spark, files):
    rows = [
        (name, i, value)
        for name, values in files.items()
        for i, value in enumerate(values)
    ]
    df = create_local_dataframe(spark, rows, "file string, no int, text string")
    return collect_sorted_tuples(guess_dates(df, "text", ["file"]))


def test_infers_and_parses_unlisted_date_formats(spark):
    dates = [date(2023, 1, 1) + timedelta(days=7 * week) for week in range(60)]
    formats = {
        "%d/%m/%Y": "dd/MM/yyyy",
        "%m/%d/%Y": "MM/dd/yyyy",
        "%Y.%m.%d 08:15": "yyyy.MM.dd",
        "%Y-%d-%m": "yyyy-dd-MM",
        "%d %m %Y": "dd MM yyyy",
        "%d%m%Y": "ddMMyyyy",
        "%Y%m%d": "yyyyMMdd",
    }
    actual = guess(
        spark,
        {pattern: [day.strftime(pattern) for day in dates] for pattern in formats},
    )
    assert len(actual) == len(dates) * len(formats)
    for pattern, i, _, *parse_result in actual:
        assert parse_result == [dates[i], formats[pattern], formats[pattern], False]


def test_parses_non_dominant_formats_and_flags_ambiguity(spark):
    files = {
        "mixed": [
            "3/25/2023",
            "04/03/2023",
            "2023-01-02T10:00:00",
            "02/30/2023",
            "4/3/23",
            None,
        ],
        "none": ["SEM DATA", "12345678"],
        "unclear": ["04/03/2023"],
    }
    assert [row[3:] for row in guess(spark, files)] == [
        (date(2023, 3, 25), "MM/dd/yyyy", "MM/dd/yyyy", False),
        (date(2023, 4, 3), "MM/dd/yyyy", "MM/dd/yyyy", False),
        (date(2023, 1, 2), "yyyy-MM-dd", "MM/dd/yyyy", False),
        *[(None, None, "MM/dd/yyyy", False)] * 3,
        *[(None, None, None, False)] * 2,
        (date(2023, 3, 4), "dd/MM/yyyy", "dd/MM/yyyy", True),
    ]


def test_inferred_dates_match_dates_parsed_with_known_formats(spark, medium_tables):
    inferred_df = date_format_guessing(spark, medium_tables).filter(
        "table_name = 'acidentes'"
    )
    expected_df = multi_format_dates(spark, medium_tables)
    assert_same_rows(
        inferred_df.select("row_id", "data"), expected_df.select("row_id", "data")
    )


def test_inferred_dates_are_not_recomputed_downstream(spark, capsys):
    day_first = {"data_acidente": "25/03/2023", "source_relative_path": "day_first.csv"}
    sources = make_example_sources(spark, acidentes=[day_first])
    df = DateParsingOptions(guess=True).standardize(
        {"acidentes": sources["acidentes"]}
    )["acidentes"]
    assert collect_sorted_tuples(df, "data_acidente", "file_format")[-1] == (
        "2023-03-25",
        "dd/MM/yyyy",
    )
    df.explain()
    plan = capsys.readouterr().out
    assert "regexp" not in plan and "Join" not in plan


def test_results_are_unchanged_with_broadcast_disabled(spark, configure):
    files = {
        "a": ["25/03/2023 08:15", "04/03/2023", "20230102", "x", None],
        None: ["04/03/2023"],
    }
    expected = guess(spark, files)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert guess(spark, files) == expected
