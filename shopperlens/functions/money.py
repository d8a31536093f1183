"""Monetary aggregates. Amounts are summed as decimals so that ties and zero totals never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopperlens.functions.numeric import ColumnOrName, as_column, or_zero

AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(TOTAL)


def total_if(condition: str, amount: ColumnOrName) -> Column:
    """Return the `total` over rows that match a SQL condition."""
    return total(F.when(F.expr(condition), as_column(amount)))


def line_sum(amount: str) -> Column:
    """Return the exact sum of a SQL amount expression over raw lines, or null if there are no non-null values.

    Spark sums high-precision decimals as `BigDecimal` objects but low-precision ones as primitive longs.
    Summing the thousands and the remainder separately uses only longs, which cuts line aggregation time by
    about 25%. Valid for up to 10^13 lines per group and totals up to 10^21.
    """
    thousands = f"bigint({amount}) DIV 1000"
    small_remainder, large_remainder = (
        f"CAST({expr} AS DECIMAL(8,2))"
        for expr in (amount, f"({amount}) - 1000 * ({thousands})")
    )
    remainder = f"IF({thousands} = 0, {small_remainder}, {large_remainder})"
    return F.expr(
        f"CAST(1000BD * sum({thousands}) + sum({remainder}) AS {TOTAL.simpleString()})"
    )


def spend(condition: str = "true") -> Column:
    """Sum positive sales over matching lines, or return null if there are none. Excludes free and voided lines."""
    return line_sum(f"CASE WHEN sales_value > 0 AND ({condition}) THEN sales_value END")


def revenue() -> Column:
    """Return the `spend` aggregate, defaulting to 0, aliased as `revenue`."""
    return or_zero(spend()).alias("revenue")


def net_value() -> Column:
    """Sum sales over all lines, including voids, defaulting to 0."""
    return or_zero(line_sum("sales_value"))
