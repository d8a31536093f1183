"""Expressions that group integer day numbers into periods and convert them to and from dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

WEEK_DAYS = 7
PERIOD_DAYS = 28
QUARTER_DAYS = 91


def period_of(day: str, period_days: int = PERIOD_DAYS) -> Column:
    """Return the number of the fixed-length period containing a day. Period 1 starts on day 1."""
    return F.expr(f"CAST(floor(({day} - 1L) / {period_days}) + 1 AS INT)")


def month_of(day: str, first_date: date) -> Column:
    """Return the start date of the calendar month containing a day, given the date of day 1."""
    return F.trunc(
        F.date_add(F.expr(f"DATE '{first_date.isoformat()}'"), F.col(day) - 1), "month"
    )


def day_number(column: str, data_type: DataType) -> Column:
    """Convert a stored date or timestamp to days since the Unix epoch, regardless of the session time zone."""
    if isinstance(data_type, TimestampType):
        micros = f"unix_micros({column})"
        micros_per_day = 86_400_000_000
        return F.expr(
            f"CAST(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day} AS INT)"
        )
    return F.unix_date(F.col(column).cast("date"))
