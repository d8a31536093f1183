"""Match coupon redemptions to the shopping trips in which a coupon was used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import union_by_name
from shopperlens.operators.joins import lookup_join, prune_by_key_ranges
from shopperlens.sources.stored import AppendOnlyTable, UpsertTable
from shopperlens.streaming.job import StreamingJob

_REDEMPTION_KEYS = ["household_key", "day"]


class RedemptionMatcher(StreamingJob):
    """Matches each redemption to the latest trip with a coupon discount at most `max_delay_days` earlier.

    Either side can arrive arbitrarily late, which rules out a watermarked stream-stream join. Instead, each trip
    is exploded into one candidate per possible redemption day, so both streams share the join key (household, day).
    Both are appended to one history table, and matches are recomputed for the keys in each batch.
    """

    inputs = ("basket_lines", "coupon_redemptions")

    def __init__(self, spark: SparkSession, folder: str, max_delay_days: int = 3):
        super().__init__(spark, folder)
        self._max_delay_days = max_delay_days
        keys_ddl = "household_key bigint, coupon_upc bigint, day int"
        self._ledger = AppendOnlyTable(
            spark, f"{folder}/ledger", f"{keys_ddl}, delay int, basket_id bigint"
        )
        self._matches = UpsertTable(
            spark, f"{folder}/matches", keys_ddl, "trip_day int, basket_id bigint"
        )

    def prepare(self, lines_df: DataFrame, redemptions_df: DataFrame) -> DataFrame:
        candidates_df = (
            lines_df.filter("coupon_disc < 0")
            .selectExpr("*", f"explode(sequence(0, {self._max_delay_days})) AS delay")
            .selectExpr(
                "household_key", "try_add(day, delay) AS day", "delay", "basket_id"
            )
        )
        return union_by_name(
            [
                redemptions_df.select("household_key", "coupon_upc", "day").dropna(),
                candidates_df,
            ]
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._matches.needs(batch_id):
            return
        deduped_df = batch_df.groupBy(*_REDEMPTION_KEYS, "coupon_upc", "delay").agg(
            F.expr("min(basket_id) AS basket_id")
        )
        self._ledger.append(batch_id, deduped_df)
        history_df = prune_by_key_ranges(
            self._ledger.read(), self._ledger.read([batch_id]), "day"
        )
        latest_trips_df = (
            history_df.groupBy(*_REDEMPTION_KEYS)
            .agg(
                F.expr(
                    "min(struct(delay, basket_id)) FILTER (WHERE delay IS NOT NULL) AS offer"
                ),
                F.expr("max(batch) AS last_batch"),
            )
            .filter(f"last_batch = {batch_id}")
            .selectExpr(
                *_REDEMPTION_KEYS, "day - offer.delay AS trip_day", "offer.basket_id"
            )
        )
        redemptions_df = history_df.filter("coupon_upc IS NOT NULL").select(
            *_REDEMPTION_KEYS, "coupon_upc"
        )
        self._matches.merge(
            batch_id,
            lookup_join(
                redemptions_df, materialize(latest_trips_df), _REDEMPTION_KEYS
            ).distinct(),
        )

    def result(self) -> DataFrame:
        return self._matches.read()
