"""Ratio, share, rounding and correlation expressions. Division by zero returns null instead of raising."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, since decimal division would limit its scale."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even as NumPy does: scale, round to the nearest integer, and scale back.

    Spark's `round` and `bround` use a double's decimal representation, so they differ on 0.125 or 0.545.
    """
    scale = 10**decimals
    return F.rint(as_column(value) * scale) / scale


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    denominator = F.sqrt(F.regr_sxx(left, right) * F.regr_syy(left, right))
    return F.try_divide(F.regr_sxy(left, right), denominator)


def report_total(measure: ColumnOrName) -> Column:
    """Return a measure's grand total. Uses a single-partition window, so only suitable for small reports."""
    return F.sum(measure).over(Window.partitionBy())


def report_share(measure: ColumnOrName) -> Column:
    """Return each row's share of `report_total`."""
    return ratio(measure, report_total(measure))


def report_row_number(measure: str, label: str) -> Column:
    """Number rows by `measure` descending, breaking ties by `label`. Only suitable for small reports."""
    return F.row_number().over(Window.orderBy(F.desc(measure), label))
