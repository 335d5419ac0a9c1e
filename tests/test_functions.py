from __future__ import annotations

import math
import random
import re
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from milepost.functions import dates, numbers, paths, text
from milepost.functions.sqltext import literal
from milepost.operators.frames import create_local_dataframe
from tests.builders import make_string_df


def read(spark, values, *columns):
    rows = make_string_df(spark, v=list(values)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def assert_parses_as(spark, column, expected):
    assert dict(zip(expected, read(spark, expected, column))) == expected


def parse_exact_number(value):
    if value is None or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.A
    ):
        return None
    return Fraction(value.strip()) if math.isfinite(float(value)) else None


def number_like_texts():
    rng = random.Random(1)
    yield from [
        None,
        "",
        " ",
        ".",
        "-",
        "x",
        "1d",
        "2f",
        "0x1p3",
        "NaN",
        "inf",
        "1,5",
        "1_0",
        "١٢",
    ]
    yield from [
        "1\x00",
        "\x011",
        "1\N{NO-BREAK SPACE}",
        "1e",
        "e1",
        "1e400",
        "1e-400",
        "0e999",
        "-0",
        "-0.0",
    ]
    yield from [
        "1." + "0" * 40 + "1",
        "0." + "0" * 40 + "1e41",
        "1" + "0" * 50 + "e-50",
        "9" * 45,
    ]
    yield from [
        "0." + "9" * 19,
        "0." + "9" * 25,
        "0" * 60 + "7",
        "9007199254740993",
        "1\n",
        "\t2\v",
    ]
    for boundary in (2**31, 2**63):
        for value in (boundary - 1, boundary, -boundary, -boundary - 1):
            yield from [f"{value}", f"{value}.0", f"{value}.5", f"{value}0e-1"]
    for _ in range(3000):
        integer_part, fractional_part = (
            "".join(rng.choices("0001259", k=rng.randrange(n))) for n in (22, 5)
        )
        exponent = rng.choice(
            ["", "", f"e{rng.randint(-22, 22)}", f"E+{rng.randrange(9)}"]
        )
        sign = rng.choice(["", "", "-", "+", " "])
        point = rng.choice(["", "."])
        yield f"{sign}{integer_part}{point}{fractional_part}{exponent}"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_matches_exact_arithmetic(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    values = list(number_like_texts())
    columns = [numbers.as_number("v")]
    for data_type in ("int", "bigint"):
        columns += [
            numbers.as_integer("v", data_type),
            numbers.overflows("v", data_type),
        ]
    for value, actual in zip(values, read(spark, values, *columns)):
        exact = parse_exact_number(value)
        is_integer = exact is not None and exact.denominator == 1
        expected = [None if exact is None else float(value)]
        for bits in (31, 63):
            in_range = is_integer and -(2**bits) <= exact < 2**bits
            expected += [int(exact) if in_range else None, is_integer and not in_range]
        assert actual == tuple(expected), value


def test_fixed_point_rounds_half_away_from_zero(spark):
    expected = {
        "0.000005": 1,
        "-5.451905": -545191,
        "1.0000049999": 100000,
        "1e-30": 0,
        "1,5": None,
    }
    assert_parses_as(spark, numbers.as_fixed_point("v", 5), expected)


def test_percentage_rounds_half_to_even(spark):
    counts_df = create_local_dataframe(
        spark, [(1, 32), (3, 32), (1, 4000), (0, 0)], "part bigint, whole bigint"
    )
    actual = counts_df.select(
        numbers.percentage(F.col("part"), F.col("whole"))
    ).collect()
    assert [row[0] for row in actual] == [3.12, 9.38, 0.02, 0.0]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Apia"])
def test_date_parsing_is_strict_and_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2018-11-04 00:30:00": date(2018, 11, 4),
        "2011-12-30T23:59:59": date(2011, 12, 30),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    unparseable = [
        "2023",
        "2023-02-30",
        "0000-01-01",
        "2023-1-2",
        " 2023-01-02",
        "2023-01-02\n",
    ]
    unparseable += [
        "2023-01-02 24:00:00",
        "2023-01-02 10:00",
        "02/01/2023",
        "20230102",
        "",
        None,
    ]
    assert_parses_as(
        spark, dates.parse_iso_date("v"), expected | dict.fromkeys(unparseable)
    )
    weekday_names = {value: day.strftime("%A") for value, day in expected.items()}
    assert_parses_as(
        spark, dates.weekday_name(dates.parse_iso_date("v")), weekday_names
    )


def test_uses_first_matching_date_format(spark):
    formats = ["dd.MM.yyyy", "MM.dd.yyyy"]
    columns = dates.parse_date_with_formats("v", formats), dates.first_matching_format(
        "v", formats
    )
    assert read(spark, ["02.01.2023", "01.13.2023", "02x01x2023"], *columns) == [
        (date(2023, 1, 2), "dd.MM.yyyy"),
        (date(2023, 1, 13), "MM.dd.yyyy"),
        (None, None),
    ]
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        dates.parse_date("v", "dd/MM/yy")


def test_weeks_start_on_monday(spark):
    expected = {
        "2023-01-01": date(2022, 12, 26),
        "2023-01-02": date(2023, 1, 2),
        "x": None,
    }
    assert_parses_as(spark, dates.week_start(dates.parse_iso_date("v")), expected)


def test_flags_ignore_case_and_padding_but_not_accents(spark):
    expected = {
        " sim ": "True",
        "não": "False",
        "NAO\N{NO-BREAK SPACE}": "False",
        "Sim\t": "True",
    }
    expected |= {"DESCONHECIDO": "", "nao aplicavel": "NA"}
    unrecognized = [
        "NAO INFORMADO",
        "NÃO APLICÁVEL",
        "NA\N{COMBINING TILDE}O",
        "S",
        "",
        None,
    ]
    assert_parses_as(
        spark, text.normalize_flag("v"), expected | dict.fromkeys(unrecognized)
    )


def test_single_space_is_missing_but_not_a_null_token(spark):
    actual = read(
        spark,
        ["NA", "na", " ", "  "],
        text.null_if_token("v"),
        text.null_if_missing("v"),
    )
    assert actual == [(None, None), ("na", "na"), (" ", None), ("  ", "  ")]


def test_max_length_counts_code_points_and_ignores_trailing_spaces(spark):
    expected = {
        "SP   ": False,
        "ÃÕ": False,
        "🚗🚗": False,
        " SP": True,
        "SP\t": True,
        None: False,
    }
    assert_parses_as(spark, text.exceeds_max_length("v", 2), expected)


def test_derives_lineage_columns_from_path(spark):
    lineage_columns = paths.lineage(F.col("v"), "raw").values()
    assert read(spark, ["x_y/z/A_B_20230613.csv", "plain.csv"], *lineage_columns) == [
        ("A_B_20230613.csv", "x_y/z/A_B_20230613.csv", "z", "A_B", "20230613"),
        ("plain.csv", "plain.csv", "raw", "", "plain"),
    ]


def test_converts_uris_to_relative_paths_for_any_scheme(spark):
    uris = [
        "file:/lake/raw/a%20b+c/%C3%A3.csv",
        "hdfs://host:8020/lake/raw/a%20b+c/ã.csv",
    ]
    uris += ["file:///lake/raw/a%20b+c/ã.csv"]
    assert (
        read(spark, uris, paths.relative_path(F.col("v"), "/lake/raw"))
        == ["a b+c/ã.csv"] * 3
    )


def test_sql_literal_preserves_special_characters(spark):
    value = 'it\'s \\n \\ ${env:HOME} "x" \n %_ \\u0041'
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
