"""Quantile and equal-width binning using exact arithmetic.

Quantile edges are interpolated linearly and bins are right-closed. This differs from `ntile`: seven
rows fall in bins 1 1 2 3 4 5 5, whereas `ntile(5)` gives 1 1 2 2 3 4 5.

Arguments are SQL expressions, so an edge may be a literal or a column.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

QUINTILES = 5


def bin_of_position(position: str, population: str, bins: int) -> Column:
    """Return the bin for position k of n rows: max(1, ceil(bins * (k - 1) / (n - 1))), or 1 if n is 1."""
    divisor = f"greatest({population} - 1, 1)"
    return F.expr(
        f"CAST(greatest(1, ({bins} * ({position} - 1) + {divisor} - 1) DIV {divisor}) AS INT)"
    )


def edge_positions(population: int, bins: int) -> list[int]:
    """Return the last position in each bin except the highest, consistent with `bin_of_position`."""
    return [edge * (population - 1) // bins + 1 for edge in range(1, bins)]


def edge_position_exprs(population: str, bins: int) -> list[str]:
    """Return `edge_positions` as SQL expressions, for a population size stored in a column."""
    return [f"({edge} * ({population} - 1) DIV {bins} + 1)" for edge in range(1, bins)]


def bin_from_edge_conditions(edge_conditions: Iterable[str]) -> Column:
    """Return 1 plus the number of true conditions, where each condition tests whether the row exceeds an edge."""
    return F.expr(
        " + ".join(
            ["1", *(f"CAST({condition} AS INT)" for condition in edge_conditions)]
        )
    )


def equal_width_bin(value: str, low: str, high: str, bins: int) -> Column:
    """Assign a value to an equal-width bin between `low` and `high`. Values on an edge go to the lower bin."""
    return bin_from_edge_conditions(
        f"{bins} * ({value} - {low}) > {edge} * ({high} - {low})"
        for edge in range(1, bins)
    )
