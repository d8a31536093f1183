"""Reporting calendar and shared helpers for the built-in queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from shopperlens.analyses.activity import household_metrics
from shopperlens.analyses.segments import segment_households
from shopperlens.functions.calendar import QUARTER_DAYS
from shopperlens.sources.folders import new_temp_path
from shopperlens.sources.tables import Tables

LAST_DAY_SETTING = "spark.shopperlens.lastDay"
FIRST_DATE_SETTING = "spark.shopperlens.firstDate"


@dataclass(frozen=True)
class Calendar:
    """Reporting calendar defined by the last reporting day and the date of day 1."""

    last_day: int
    first_date: date

    @classmethod
    def of(cls, spark: SparkSession) -> "Calendar":
        """Build the calendar from the Spark session configuration."""
        last_day = int(spark.conf.get(LAST_DAY_SETTING, "711"))
        return cls(
            last_day,
            date.fromisoformat(spark.conf.get(FIRST_DATE_SETTING, "2021-01-01")),
        )

    @property
    def reference_day(self) -> int:
        """The day from which recency is measured."""
        return self.last_day + 1

    def quarters_ago(self, num_quarters: int) -> int:
        """Return the last day of the quarter that ended `num_quarters` quarters before `last_day`."""
        return self.last_day - num_quarters * QUARTER_DAYS

    def quarter_ends(self, num_quarters: int) -> list[int]:
        """Return the last days of the most recent quarters in ascending order."""
        return [self.quarters_ago(offset) for offset in reversed(range(num_quarters))]


def current_metrics(tables: Tables) -> DataFrame:
    """Compute household RFM metrics over all line items."""
    return household_metrics(
        tables.purchases(), Calendar.of(tables.spark).reference_day
    )


def current_segments(tables: Tables, *extra_aggs: Column) -> DataFrame:
    """Compute the standard segments over all line items, with optional extra aggregates per household."""
    return segment_households(
        tables.purchases(), Calendar.of(tables.spark).reference_day, extra=extra_aggs
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new temporary path accessible to all executors."""
    return output_dir or new_temp_path(spark, "output")
