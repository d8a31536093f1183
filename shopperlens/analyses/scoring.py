"""Quantile scores for recency, frequency and spend.

Scoring has two steps: find the household at the upper edge of each bin, then compare every household with
those edges. The second step is a simple projection, so a scored DataFrame is cheap to reuse.

Recency and frequency are binned by rank, with ties broken by `household_key`, which gives equal-sized bins.
Spend is binned by value: households with equal spend share a score, and those with no spend rank lowest.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from shopperlens.analyses.activity import METRICS
from shopperlens.errors import DataCheckError
from shopperlens.functions.binning import (
    QUINTILES,
    bin_from_edge_conditions,
    edge_position_exprs,
    edge_positions,
)
from shopperlens.operators.execution import materialize, run_concurrently
from shopperlens.operators.frames import combine_summaries
from shopperlens.operators.joins import lookup_join
from shopperlens.operators.quantiles import exact_quantiles
from shopperlens.operators.ranking import collect_rows_at, with_position

SCORES = ("r_score", "f_score", "m_score")
RANKED_METRICS = ("recency_days", "frequency")


class Edge(NamedTuple):
    """A bin's inclusive upper bound, as literals or column names. Without a key, all ties fall in the lower bin."""

    value: int | Decimal | str
    household_key: int | str | None = None

    def passed_by(self, metric: str) -> str:
        """Return a SQL predicate that is true for households above this edge."""
        is_above = f"{_sort_value_expr(metric)} > {self.value}"
        if self.household_key is None:
            return is_above
        return f"{is_above} OR ({metric} = {self.value} AND household_key > {self.household_key})"


Edges = Mapping[str, Sequence[Edge]]

# Sentinel for metrics with no edges. Constant scores would turn downstream joins on them into nested loop joins.
_INFINITE_EDGE = Edge("double('inf')")


def score_households(
    metrics: DataFrame,
    bins: int = QUINTILES,
    within: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Add exact `r_score`, `f_score`, `m_score` (1 is worst) and their sum `rfm_score`.

    Groups defined by the `within` columns are scored independently. If `strict`, run `require_scorable` first.
    """
    metrics = materialize(metrics)
    if strict:
        require_scorable(metrics, bins)
    if within:
        return _score_groups(metrics, bins, within)
    return score_with_edges(metrics, compute_exact_edges(metrics, bins), bins)


def compute_exact_edges(metrics: DataFrame, bins: int = QUINTILES) -> Edges:
    """Compute exact bin edges for each metric in a materialized DataFrame. Empty input yields no edges."""

    def compute_metric_edges(metric: str) -> list[Edge]:
        values = metrics.selectExpr(
            f"{_sort_value_expr(metric)} AS value", "household_key"
        )
        rows = collect_rows_at(
            values, values.columns, partial(edge_positions, bins=bins)
        )
        return [
            Edge(row.value, row.household_key if metric in RANKED_METRICS else None)
            for row in rows
        ]

    return dict(
        zip(
            METRICS,
            run_concurrently(
                *(partial(compute_metric_edges, metric) for metric in METRICS)
            ),
        )
    )


def score_with_edges(
    metrics: DataFrame, edges: Edges, bins: int = QUINTILES
) -> DataFrame:
    """Score households against the given bin edges, which may be exact, approximate or previously saved."""
    recency, frequency, monetary = (
        bin_from_edge_conditions(
            edge.passed_by(metric) for edge in edges.get(metric) or [_INFINITE_EDGE]
        )
        for metric in METRICS
    )
    scored = metrics.withColumns(
        dict(zip(SCORES, (bins + 1 - recency, frequency, monetary)))
    )
    return scored.selectExpr("*", "r_score + f_score + m_score AS rfm_score")


def require_scorable(metrics: DataFrame, bins: int = QUINTILES) -> None:
    """Raise `DataCheckError` unless every household has positive spend and all spend quantile edges are distinct."""
    if not metrics.filter("monetary IS NULL").isEmpty():
        raise DataCheckError("Some households have no positive sale.")
    probabilities = {f"edge_{edge}": Fraction(edge, bins) for edge in range(bins + 1)}
    edges = (
        exact_quantiles(metrics, "monetary", probabilities)
        .select(*probabilities)
        .first()
    )
    if len(set(edges)) <= bins:
        raise DataCheckError(f"The spend quantiles are not distinct: {list(edges)}")


def _sort_value_expr(metric: str) -> str:
    # Non-null spend is always positive, so coalescing to 0 ranks nulls lowest.
    return f"coalesce({metric}, 0)"


def _score_groups(metrics: DataFrame, bins: int, within: Sequence[str]) -> DataFrame:
    """Score each group separately. The group count is unbounded, so edges stay in a DataFrame, one row per group."""
    edges = {
        metric: [
            Edge(
                f"{metric}_{bin_number}",
                f"{metric}_key_{bin_number}" if metric in RANKED_METRICS else None,
            )
            for bin_number in range(1, bins)
        ]
        for metric in METRICS
    }
    positions = edge_position_exprs("population", bins)

    def select_edge_rows(metric: str) -> DataFrame:
        values = metrics.selectExpr(
            *within, f"{_sort_value_expr(metric)} AS value", "household_key"
        )
        edge_exprs = (
            f"IF(position = {position}, {source_col}, NULL) AS {alias}"
            for edge, position in zip(edges[metric], positions)
            for source_col, alias in edge._asdict().items()
            if alias
        )
        ranked = with_position(values, ["value", "household_key"], within)
        return ranked.filter(f"position IN ({', '.join(positions)})").selectExpr(
            *within, *edge_exprs
        )

    group_edges = combine_summaries(
        *run_concurrently(*(partial(select_edge_rows, metric) for metric in METRICS)),
        per=within,
    )
    scored = score_with_edges(
        lookup_join(metrics, materialize(group_edges), within), edges, bins
    )
    return scored.select(*metrics.columns, *SCORES, "rfm_score")
