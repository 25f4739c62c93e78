"""Tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from residuum.functions import parsing, statistics
from residuum.functions.binning import Bands, grid_bin, round_to_significant_bits
from residuum.functions.columns import map_codes, sql_double
from residuum.sources.scratch import literal_table
from tests.support import settings


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="double"):
        df = literal_table(spark, [[value] for value in values], f"x {data_type}")
        return [result for (result,) in df.select(expression(F.col("x"))).collect()]

    return evaluate


def test_bands_are_right_closed(apply):
    bands = Bands((0, 1000, 2000, 10000))
    values = [0, 1000, 1000.5, 10000, 10001, None]
    assert apply(bands.number, values) == [None, 0, 1, 2, None, None]
    assert apply(bands.label, values)[1:4] == [
        "(0, 1000]",
        "(1000, 2000]",
        "(2000, 10000]",
    ]


@pytest.mark.parametrize("edges", [(1,), (1, 1), (2, 1)])
def test_bands_require_ascending_edges(edges):
    with pytest.raises(ValueError, match="ascending"):
        Bands(edges)


def test_grid_bin_includes_maximum_in_last_bin(apply):
    assert apply(lambda x: grid_bin(x, 0.0, 10.0, 5), [0, 1.9, 2, 10, None]) == [
        0,
        0,
        1,
        4,
        None,
    ]
    assert apply(lambda x: grid_bin(x, 3.0, 3.0, 5), [3, None]) == [0, None]


def test_round_to_significant_bits_preserves_order_of_extreme_values(apply):
    values = [
        -1.7e308,
        -1e290,
        -257,
        -1e-320,
        0,
        5e-324,
        0.1,
        255,
        256,
        257,
        259,
        1e300,
        1.7e308,
    ]
    rounded = apply(lambda x: round_to_significant_bits(x, 8), values)
    assert rounded == sorted(rounded) and all(map(math.isfinite, rounded))
    assert rounded[7:9] == [255, 256]


def test_unknown_and_null_codes_map_to_default(apply):
    labels = apply(
        lambda x: map_codes(x, {1: "one", 2: "two"}, "other"), [1, 2, 3, None]
    )
    assert labels == ["one", "two", "other", "other"]


@pytest.mark.parametrize("value", [0.1 + 0.2, -1e-300, 6.02e23, None])
def test_sql_double_preserves_precision(apply, value):
    assert apply(lambda _: F.expr(sql_double(value)), [0]) == [value]


def test_clean_field_strips_spaces_then_one_pair_of_quotes(apply):
    fields = [' "a" ', '" a"', '""a""', '"', '""', "  ", "\ta"]
    expected = ["a", " a", '"a"', '"', None, None, "\ta"]
    assert apply(parsing.clean_field, fields, "string") == expected


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (parsing.parse_identifier, {"007": 7}, ["+7", "7.0", "7\n", str(2**63)]),
        (parsing.parse_integer, {"+7": 7, str(-(2**63)): -(2**63)}, ["-", "7L", " 7"]),
        (
            parsing.parse_decimal,
            {"5.": 5, "-.5e1": -5},
            [".", "1e", "1d", "inf", "NaN", "1e999"],
        ),
        (
            parsing.parse_day,
            {"0001-01-01": date.min},
            ["2017-02-29", "2017-2-1", "0000-01-01"],
        ),
    ],
)
def test_parsers_accept_only_valid_input(apply, parse, good, bad):
    assert apply(parse, [*good, *bad], "string") == [*good.values(), *[None] * len(bad)]


def test_invalid_timestamp_raises_with_ansi_mode_disabled(spark, apply):
    def cast_to_timestamp(text):
        return parsing.cast_or_fail(text, TimestampNTZType())

    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert apply(cast_to_timestamp, ["2017-03-01", None], "string") == [
            datetime(2017, 3, 1),
            None,
        ]
        with pytest.raises(Exception, match="Not a timestamp_ntz: soon"):
            apply(cast_to_timestamp, ["soon"], "string")


@pytest.mark.parametrize(
    ("t", "df", "p"),
    [(2.228139, 10, 0.05), (1, 1, 0.5), (0, 5, 1), (1.959964, 1e9, 0.05)],
)
def test_two_sided_p_values_match_t_table(apply, t, df, p):
    actual = apply(
        lambda x: statistics.t_test_p_value(x, F.lit(float(df))), [t, -t, None]
    )
    assert actual == [pytest.approx(p, rel=1e-5), pytest.approx(p, rel=1e-5), None]


def test_f_test_p_value_matches_closed_form_in_extreme_tail(apply):
    f_statistics = [0.1, 3.0, 500.0]
    actual = apply(
        lambda x: statistics.f_test_p_value(x, F.lit(2.0), F.lit(4000.0)), f_statistics
    )
    assert actual == pytest.approx(
        [(1 + f / 2000) ** -2000 for f in f_statistics], rel=1e-9, abs=0
    )


@pytest.mark.parametrize("rows", [9e6, 2e7, 1e12, 1e18])
def test_p_values_retain_precision_for_large_samples(apply, rows):
    f_statistics = [0.1, 3.0, 500.0]
    actual = apply(
        lambda x: statistics.f_test_p_value(x, F.lit(2.0), F.lit(rows)), f_statistics
    )
    expected = [math.exp(-rows / 2 * math.log1p(2 * f / rows)) for f in f_statistics]
    assert actual == pytest.approx(expected, rel=1e-7, abs=0)
    [two_sided_p] = apply(lambda x: statistics.t_test_p_value(x, F.lit(rows)), [1.96])
    assert two_sided_p == pytest.approx(math.erfc(1.96 / math.sqrt(2)), rel=1e-6)
