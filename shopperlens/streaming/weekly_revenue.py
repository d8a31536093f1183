"""Weekly revenue per store, with late-arriving line items reported separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.functions.calendar import WEEK_DAYS, period_of
from shopperlens.functions.money import spend, total
from shopperlens.operators.execution import run_concurrently
from shopperlens.sources.schemas import BASKET_LINES_SCHEMA
from shopperlens.sources.stored import AppendOnlyTable, UpsertTable
from shopperlens.streaming.job import StreamingJob


class WeeklyRevenue(StreamingJob):
    """Aggregates on-time and late revenue by week and store.

    A line is late if its `load_day` is more than `grace_days` past the end of its week, so lateness depends only on
    the row itself. A watermark would make it depend on batch boundaries and would drop late lines.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = WEEK_DAYS):
        super().__init__(spark, folder)
        self._grace_days = grace_days
        self._late_lines = AppendOnlyTable(
            spark, f"{folder}/late_lines", BASKET_LINES_SCHEMA.toDDL()
        )
        self._totals = UpsertTable(
            spark,
            f"{folder}/totals",
            keys="week int, store_id bigint",
            values="n_lines bigint, revenue decimal(28,2), late_lines bigint, late_revenue decimal(28,2)",
            combine={
                "n_lines": F.sum,
                "revenue": total,
                "late_lines": F.sum,
                "late_revenue": total,
            },
        )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        with_week_df = lines_df.withColumn("week", period_of("day", WEEK_DAYS))
        return with_week_df.selectExpr(
            "*", f"load_day > {WEEK_DAYS}L * week + {self._grace_days} AS late"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = batch_df.groupBy("week", "store_id").agg(
            F.expr("count_if(NOT late) AS n_lines"),
            spend("NOT late").alias("revenue"),
            F.expr("count_if(late) AS late_lines"),
            spend("late").alias("late_revenue"),
        )
        run_concurrently(
            lambda: self._late_lines.append(batch_id, batch_df.filter("late")),
            lambda: self._totals.merge(batch_id, batch_totals_df),
        )

    def result(self) -> DataFrame:
        return self._totals.read()

    def late_lines(self) -> DataFrame:
        """Return the side output of late line items, with all source columns."""
        return self._late_lines.read().drop("batch")
