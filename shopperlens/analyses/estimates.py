"""Sketch-based approximations with documented error, for datasets too large to sort or count exactly.

Every row is scanned, but tasks emit only bounded-size summaries.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.activity import aggregate_basket_totals, household_metrics
from shopperlens.analyses.scoring import RANKED_METRICS, Edge, Edges, score_with_edges
from shopperlens.functions.binning import QUINTILES, edge_positions
from shopperlens.functions.calendar import period_of
from shopperlens.operators.execution import (
    materialize,
    run_concurrently,
    get_shuffle_partitions,
)
from shopperlens.operators.frames import create_local_dataframe

PERCENTS = (1, 20, 25, 40, 50, 60, 75, 80, 99)

# Below this threshold, a double has enough precision to distinguish amounts one cent apart.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def value_quantiles(
    lines: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of line, basket and household value.

    Each estimate is an observed value with a rank error of at most n / `accuracy`.
    """
    measures = {
        # Coalesce because one task merges every partition's sketch, and a scan has far more partitions than a shuffle.
        "sales_value": lines.coalesce(get_shuffle_partitions(lines.sparkSession)),
        "basket_total": aggregate_basket_totals(lines),
        "monetary": household_metrics(lines, reference_day=0),
    }
    quantiles = [percent / 100 for percent in percents]

    def compute_percentile_rows(measure: str) -> list[tuple]:
        df = measures[measure]
        n, estimates = df.agg(
            F.count(measure), _approx_percentiles(measure, quantiles, accuracy)
        ).first()
        amounts = (
            _resolve_exact_amounts(df, measure, estimates, quantiles, accuracy)
            if n
            else [None] * len(percents)
        )
        return [
            (measure, percent, n, amount) for percent, amount in zip(percents, amounts)
        ]

    rows = chain.from_iterable(
        run_concurrently(
            *(partial(compute_percentile_rows, measure) for measure in measures)
        )
    )
    return create_local_dataframe(
        lines.sparkSession,
        rows,
        "measure string, percent int, n long, estimate decimal(28,2)",
    )


def estimated_scores(
    metrics: DataFrame, bins: int = QUINTILES, accuracy: int = 10_000
) -> DataFrame:
    """Score households without sorting. Only those within 2n / `accuracy` + 2 ranks of a bin edge can be misbinned."""
    metrics = materialize(metrics)
    return score_with_edges(metrics, estimate_edges(metrics, bins, accuracy), bins)


def estimate_edges(metrics: DataFrame, bins: int, accuracy: int) -> Edges:
    """Estimate bin edges in three passes without shuffling input rows.

    The first pass estimates the value at each edge. Many households may tie on that value, so the second counts
    the rows below and equal to it, and the third estimates the household key that splits the ties.
    """
    quantiles = [edge / bins for edge in range(1, bins)]
    spend_expr = "coalesce(monetary, 0)"
    stats = metrics.agg(
        F.expr("count(*) AS population"),
        F.expr("percentile_approx(household_key, 0.5, 100) AS middle_key"),
        *(
            F.percentile_approx(name, quantiles, accuracy).alias(name)
            for name in RANKED_METRICS
        ),
        _approx_percentiles(spend_expr, quantiles, accuracy).alias("monetary"),
    ).first()
    if not stats.population:
        return {}

    positions = edge_positions(stats.population, bins)
    cut_points = [
        (metric, *edge)
        for metric in RANKED_METRICS
        for edge in zip(stats[metric], positions)
    ]
    counts = metrics.selectExpr(
        *(
            f"array(count_if({metric} < {value}), count_if({metric} = {value}))"
            for metric, value, _ in cut_points
        )
    ).first()

    # The sketch stores doubles, which lose precision on 64-bit keys. Offsets from the median key stay exact.
    offset_expr = f"double(household_key - {stats.middle_key}BD)"
    key_offsets = metrics.selectExpr(
        *(
            f"percentile_approx({offset_expr}, {min(max((position - n_below) / n_tied, 0), 1)}D, {accuracy})"
            f" FILTER (WHERE {metric} = {value})"
            for (metric, value, position), (n_below, n_tied) in zip(cut_points, counts)
        )
    ).first()

    amounts = _resolve_exact_amounts(
        metrics, spend_expr, stats.monetary, quantiles, accuracy
    )
    edges = {metric: [] for metric in RANKED_METRICS} | {
        "monetary": [Edge(amount) for amount in amounts]
    }
    for (metric, value, _), key_offset in zip(cut_points, key_offsets):
        edges[metric].append(Edge(value, stats.middle_key + int(key_offset)))
    return edges


def distinct_rollup(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct households and baskets per store and four-week period, with subtotals and a grand total.

    Lines are scanned once into HyperLogLog sketches of 2 ** `precision` registers (14 gives a standard error
    of 0.8%). Totals are computed by merging those sketches.
    """
    key_cols = {"households": "household_key", "baskets": "basket_id"}
    sketches = lines.groupBy("store_id", period_of("day").alias("period")).agg(
        F.expr("count(*) AS n_lines"),
        *(
            F.hll_sketch_agg(key, precision).alias(name)
            for name, key in key_cols.items()
        ),
    )
    totals = sketches.cube("store_id", "period").agg(
        F.expr(
            "array('store_period', 'store', 'period', 'all')[int(grouping_id())] AS grain"
        ),
        F.expr("sum(n_lines) AS n_lines"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in key_cols
        ),
    )
    return totals.select("grain", "store_id", "period", "n_lines", *key_cols)


def _approx_percentiles(
    amount: str, quantiles: Sequence[float], accuracy: int
) -> Column:
    return F.percentile_approx(F.expr(f"double({amount})"), list(quantiles), accuracy)


def _resolve_exact_amounts(
    df: DataFrame,
    amount: str,
    estimates: Sequence[float],
    quantiles: Sequence[float],
    accuracy: int,
) -> list[Decimal]:
    """Convert double-precision percentile estimates back to exact decimal amounts.

    Several very large amounts can map to the same double, in which case two extra passes choose among them.
    """
    amounts = [Decimal(f"{value:.2f}") for value in estimates]
    ambiguous = {
        i: f"{value}D"
        for i, value in enumerate(estimates)
        if abs(value) >= _MAX_EXACT_DOUBLE_AMOUNT
    }
    if not ambiguous:
        return amounts

    tie_filters = {
        i: f"FILTER (WHERE double({amount}) = {value})"
        for i, value in ambiguous.items()
    }
    tie_stats = df.selectExpr(
        *(
            f"struct(min({amount}) {tie_filters[i]}, "
            f"({quantiles[i]}D * count({amount}) - count_if(double({amount}) < {value})) / count(*) {tie_filters[i]})"
            for i, value in ambiguous.items()
        )
    ).first()
    resolved = df.selectExpr(
        *(
            f"{minimum}BD + percentile_approx({amount} - {minimum}BD, {min(max(quantile, 0), 1)}D, {accuracy}) {tie_filters[i]}"
            for i, (minimum, quantile) in zip(ambiguous, tie_stats)
        )
    ).first()
    return list((dict(enumerate(amounts)) | dict(zip(ambiguous, resolved))).values())
