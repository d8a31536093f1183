"""Aggregate the line item stream into basket totals."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopperlens.analyses.integrity import summarize_line_deliveries
from shopperlens.functions.money import net_value, total
from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import union_by_name
from shopperlens.operators.joins import Span, lookup_join, prune_by_key_ranges
from shopperlens.sources.schemas import BASKET_LINES_SCHEMA
from shopperlens.sources.stored import AppendOnlyTable, UpsertTable
from shopperlens.streaming.job import StreamingJob


class BasketAggregator(StreamingJob):
    """Computes basket totals, ignoring duplicates of lines with an earlier `load_day`.

    Duplicates can arrive arbitrarily late, so all lines are retained in a Parquet history table rather than the
    state store. A basket from a single load needs no deduplication; all others are recomputed from the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = AppendOnlyTable(
            spark, f"{folder}/ledger", BASKET_LINES_SCHEMA.toDDL()
        )
        values_ddl = "n_lines bigint, resent_lines bigint, basket_total decimal(28,2)"
        self._baskets = UpsertTable(
            spark, f"{folder}/baskets", "basket_id bigint", values_ddl
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._baskets.needs(batch_id):
            return
        id_range = self._record(batch_df, batch_id)
        # Every scan of a micro-batch decodes all columns. Reading it back from the history allows column pruning.
        totals_df = self._arrived_baskets(self._ledger.read([batch_id]), id_range)
        reopened_df = totals_df.filter("reopened").select("basket_id")
        history_df = lookup_join(
            prune_by_key_ranges(self._ledger.read(), reopened_df, "basket_id"),
            reopened_df,
            ["basket_id"],
        )
        self._baskets.merge(
            batch_id,
            union_by_name(
                [
                    totals_df.filter("NOT reopened"),
                    compute_deduplicated_totals(history_df),
                ]
            ),
        )

    def result(self) -> DataFrame:
        return self._baskets.read().selectExpr("*", "basket_total = 0 AS fully_zero")

    def _record(self, lines_df: DataFrame, batch_id: int) -> Span | None:
        """Append a batch to the history and return its basket ID range, or None if it is already committed."""
        if self._ledger.has(batch_id):
            return None
        observation = Observation()
        observed_df = lines_df.observe(
            observation,
            F.expr("min(basket_id) AS low"),
            F.expr("max(basket_id) AS high"),
        )
        self._ledger.append(batch_id, observed_df)
        return observation.get["low"], observation.get["high"]

    def _arrived_baskets(self, lines_df: DataFrame, id_range: Span | None) -> DataFrame:
        """Compute a batch's basket totals without deduplication.

        Totals are final unless the basket spans multiple loads or batches, in which case it is flagged `reopened`.
        """
        stored_df = self._baskets.read()
        pruned_df = (
            prune_by_key_ranges(stored_df, lines_df, "basket_id", id_range)
            if self._baskets.changes.batches()
            else stored_df
        )
        existing_df = pruned_df.selectExpr("basket_id", "true AS known")
        totals_df = lines_df.groupBy("basket_id").agg(
            F.expr("count(*) AS n_lines"),
            net_value().alias("basket_total"),
            F.expr("min(load_day) < max(load_day) AS loaded_twice"),
        )
        reopened_sql = "loaded_twice OR known IS NOT NULL AS reopened"
        return materialize(
            totals_df.join(existing_df, "basket_id", "left").selectExpr(
                "*", "0L AS resent_lines", reopened_sql
            )
        )


def compute_deduplicated_totals(lines_df: DataFrame) -> DataFrame:
    """Return each basket's line count and total after deduplication, and its number of re-sent lines."""
    return (
        summarize_line_deliveries(lines_df.select(*BASKET_LINES_SCHEMA.names))
        .groupBy("basket_id")
        .agg(
            F.expr("sum(copies) AS n_lines"),
            F.expr("sum(resent) AS resent_lines"),
            total(F.expr("sales_value * copies")).alias("basket_total"),
        )
    )
