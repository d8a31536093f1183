"""Aggregations of transaction lines to basket, visit and household level.

Other analyses build on these. The data can be heavily skewed, with one loyalty card holding a third of all lines,
so lines are always pre-aggregated map-side and shuffled by basket or day before being aggregated per household.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.functions.money import TOTAL, net_value, revenue, spend
from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import union_by_name

METRICS = ("recency_days", "frequency", "monetary")


def aggregate_basket_totals(lines: DataFrame) -> DataFrame:
    """Return the net value, line count and zero-value line count of each basket."""
    return lines.groupBy("basket_id").agg(
        net_value().alias("basket_total"),
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(sales_value = 0) AS zero_lines"),
    )


def find_inconsistent_baskets(lines: DataFrame, column: str) -> DataFrame:
    """Return the IDs of baskets with more than one distinct non-null value in `column`."""
    basket_flags = lines.groupBy("basket_id").agg(
        F.expr(f"min({column}) < max({column}) AS mixed")
    )
    return basket_flags.filter("mixed").select("basket_id")


def visits(lines: DataFrame) -> DataFrame:
    """Aggregate lines of any value to one row per household and day, which bounds the rows per household."""
    return lines.groupBy("household_key", "day").agg(
        F.expr("count(*) AS n_lines"), revenue()
    )


def household_metrics(
    lines: DataFrame,
    reference_day: int | None = None,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute RFM metrics per household, optionally within `group_cols` such as the store.

    Every line counts towards recency and frequency, including zero-value lines. `monetary` sums only positive
    sales and is null if there are none. `reference_day` defaults to the day after the last line and does not
    filter the input. `extra_aggs` are computed over the lines in the same pass.
    """
    households = lines.groupBy(*group_cols, "household_key").agg(
        F.expr("max(day) AS last_day"),
        F.expr("count(DISTINCT basket_id) AS frequency"),
        spend().alias("monetary"),
        *extra_aggs,
    )
    if reference_day is None:
        households = materialize(households)
        reference_day = households.selectExpr("coalesce(max(last_day), 0) + 1").first()[
            0
        ]
    return with_recency(households, reference_day)


def with_recency(households: DataFrame, reference_day: int | str) -> DataFrame:
    """Replace `last_day` with `recency_days`, relative to `reference_day` (a day number or SQL expression)."""
    recency_expr = f"CAST(({reference_day}) - last_day AS INT) AS recency_days"
    return households.selectExpr(
        *(recency_expr if name == "last_day" else name for name in households.columns)
    )


def activity_as_of(lines: DataFrame, snapshot_days: Sequence[int]) -> DataFrame:
    """Compute each household's `last_day`, `frequency` and `monetary` as of each `snapshot_day`, inclusive.

    Lines are aggregated once, into the earliest snapshot that includes them. Only those partial aggregates
    are replicated to later snapshots.
    """
    days = sorted(set(snapshot_days))
    first_seen = F.expr(
        f"CASE {' '.join(f'WHEN day <= {day} THEN {day}' for day in days)} END AS first_seen"
    )
    history = lines.filter(f"day <= {days[-1]}")
    totals = history.groupBy("household_key", first_seen).agg(
        F.expr("max(day) AS last_day"), spend().alias("monetary")
    )
    trips = history.groupBy("household_key", "basket_id").agg(F.expr("min(day) AS day"))
    new_trips = trips.groupBy("household_key", first_seen).agg(
        F.expr("count(*) AS frequency")
    )
    return (
        union_by_name([totals, new_trips])
        .selectExpr("*", f"explode(array({', '.join(map(str, days))})) AS snapshot_day")
        .filter("snapshot_day >= first_seen")
        .groupBy("snapshot_day", "household_key")
        .agg(
            F.expr("max(last_day) AS last_day"),
            F.expr("sum(frequency) AS frequency"),
            F.sum("monetary").cast(TOTAL).alias("monetary"),
        )
    )
