"""Tests for column expressions against their reference definitions."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopperlens.functions import delimited
from shopperlens.functions.binning import (
    bin_of_position,
    edge_position_exprs,
    edge_positions,
)
from shopperlens.functions.calendar import day_number, month_of, period_of
from shopperlens.functions.money import line_sum
from shopperlens.functions.numeric import correlation, ratio, round_half_even
from shopperlens.operators.frames import create_local_dataframe
from tests.support import configured, collect_sorted_rows


def bin_by_interpolated_edges(position: int, population: int, bins: int) -> int:
    edges = [1 + Fraction(edge, bins) * (population - 1) for edge in range(1, bins)]
    return 1 + sum(position > edge for edge in edges)


@pytest.mark.parametrize("bins", [2, 5, 10])
def test_bin_of_position_follows_interpolated_edges(spark, bins):
    cases_df = spark.range(1, 60).selectExpr(
        "id AS n", "explode(sequence(1L, id)) AS k"
    )
    edges = F.expr(f"array({', '.join(edge_position_exprs('n', bins))})")
    for n, k, bin_number, positions in cases_df.select(
        "n", "k", bin_of_position("k", "n", bins), edges
    ).collect():
        assert bin_number == bin_by_interpolated_edges(k, n, bins)
        assert positions == edge_positions(n, bins)


@given(st.integers(1, 10**13), st.integers(2, 20))
def test_edge_is_the_last_position_of_its_bin(population, bins):
    for bin_number, position in enumerate(edge_positions(population, bins), 1):
        assert bin_by_interpolated_edges(position, population, bins) <= bin_number
        assert bin_by_interpolated_edges(position + 1, population, bins) > bin_number


@pytest.mark.parametrize("places", [2, 3])
def test_rounding_matches_numpy(spark, places):
    values_df = spark.range(4000).selectExpr("id / 2000 AS x")
    unrounded, rounded = zip(
        *values_df.select("x", round_half_even("x", places)).collect()
    )
    assert list(rounded) == np.round(unrounded, places).tolist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_sums_are_exact_at_every_magnitude(spark, ansi):
    magnitudes = [
        "0",
        "0.01",
        "999.99",
        "1000",
        "1000.01",
        "123456789.87",
        "9999999999999999.99",
    ]
    amounts = [
        sign * Decimal(magnitude) for magnitude in magnitudes for sign in (1, -1)
    ]
    groups = [[amount] * 1001 for amount in amounts] + [
        amounts[::3],
        [None, amounts[2]],
    ]
    rows = [(key, amount) for key, group in enumerate(groups) for amount in group] + [
        (99, None)
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        sums_df = (
            create_local_dataframe(spark, rows, "key int, amount decimal(18,2)")
            .groupBy("key")
            .agg(line_sum("amount"))
        )
        assert collect_sorted_rows(sums_df) == [
            (key, sum(filter(None, group))) for key, group in enumerate(groups)
        ] + [(99, None)]


def test_division_by_zero_returns_null(spark):
    df = create_local_dataframe(spark, [(1, 0), (2, 0)], "a int, b int")
    assert collect_sorted_rows(df.select(ratio("a", "b"))) == [(None,), (None,)]
    assert collect_sorted_rows(df.agg(correlation("a", "b"))) == [(None,)]


def test_periods_and_months_extend_before_day_one(spark):
    days_df = create_local_dataframe(
        spark, [(-28,), (0,), (1,), (28,), (29,), (32,)], "day int"
    )
    assert collect_sorted_rows(
        days_df.select("day", period_of("day"), month_of("day", date(2021, 1, 1)))
    ) == [
        (-28, -1, date(2020, 12, 1)),
        (0, 0, date(2020, 12, 1)),
        (1, 1, date(2021, 1, 1)),
        (28, 1, date(2021, 1, 1)),
        (29, 2, date(2021, 1, 1)),
        (32, 2, date(2021, 2, 1)),
    ]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_day_numbers_ignore_the_session_time_zone(spark, zone, kind):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(1970, 1, 2, 0, 1, tzinfo=UTC),
    ]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        df = create_local_dataframe(
            spark, [(timestamp,) for timestamp in timestamps], f"moment {kind}"
        )
        assert collect_sorted_rows(
            df.select(day_number("moment", df.schema["moment"].dataType))
        ) == [(-1,), (1,)]


@pytest.mark.parametrize(
    ("text", "fields"),
    [
        ("a,b", ["a", "b"]),
        (",", ["", ""]),
        (' a ," b ",""', ["a", "b", ""]),
        ('"a,b","say ""hi"", then",', ["a,b", 'say "hi", then', ""]),
        ('""""', ['"']),
        ('a,"open', None),
        ('"closed ""but not really""', None),
        pytest.param(
            '"' + 'x""' * 50_000 + '",y', ['x"' * 50_000, "y"], id="very long"
        ),
    ],
)
def test_splits_delimited_line_into_fields(spark, text, fields):
    parsed_fields = F.transform(
        delimited.split_fields(F.lit(text)), delimited.field_text
    )
    assert spark.range(1).select(parsed_fields).first()[0] == fields
