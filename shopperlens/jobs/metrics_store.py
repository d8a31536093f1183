"""Incrementally update household metrics from deliveries of receipt lines, without rereading earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.analyses.activity import with_recency
from shopperlens.errors import DataCheckError
from shopperlens.functions.money import TOTAL, spend
from shopperlens.operators.joins import prune_by_key_ranges
from shopperlens.sources import folders
from shopperlens.sources.stored import AppendOnlyTable, UpsertTable

_TRIP_KEYS = ["household_key", "basket_id"]
_MEASURES_DDL = "last_day int, frequency bigint, monetary decimal(28,2), n_lines bigint, last_load_day int"
_MERGE_AGGREGATES = {
    "last_day": F.max,
    "frequency": F.sum,
    "monetary": lambda amount: F.sum(amount).cast(TOTAL),
    "n_lines": F.sum,
    "last_load_day": F.max,
}


class MetricsStore:
    """An incrementally maintained table of household metrics.

    Most metrics merge by sum or maximum. The trip count is not additive, since a basket may span multiple
    deliveries. The store therefore also persists each delivery's trips, and a trip increments `frequency`
    only in the first delivery that contains it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._trips = AppendOnlyTable(
            spark,
            f"{base_dir}/trips",
            f"household_key bigint, basket_id bigint, {_MEASURES_DDL}",
        )
        self._households = UpsertTable(
            spark,
            f"{base_dir}/households",
            "household_key bigint",
            _MEASURES_DDL,
            _MERGE_AGGREGATES,
        )

    def merge(self, delivery_id: int, lines: DataFrame, scope: str = "") -> None:
        """Merge the next delivery atomically. Replaying an already merged delivery is a no-op.

        `scope` briefly describes which lines the delivery covers. Reusing a delivery ID with a different
        non-empty scope raises `DataCheckError`.
        """
        scope_marker = (
            f"{self._trips.folder_of(delivery_id)}/_scope-{scope.encode().hex()}"
        )
        if not self._households.needs(delivery_id):
            if scope and not folders.exists(lines.sparkSession, scope_marker):
                raise DataCheckError(
                    f"Delivery {delivery_id} is already merged, but not for the lines with {scope}."
                )
            return
        merged_ids = self._households.changes.batches()
        previous_trips = (
            prune_by_key_ranges(self._trips.read(merged_ids), lines, "basket_id")
            if merged_ids
            else self._trips.read([])
        )
        known_trips = previous_trips.filter("frequency = 1").selectExpr(
            *_TRIP_KEYS, "true AS known"
        )
        trips = lines.groupBy(*_TRIP_KEYS).agg(
            F.expr("max(day) AS last_day"),
            spend().alias("monetary"),
            F.expr("count(*) AS n_lines"),
            F.expr("max(load_day) AS last_load_day"),
        )
        trip_metrics = trips.join(known_trips, _TRIP_KEYS, "left").selectExpr(
            "*", "int(known IS NULL) AS frequency"
        )
        self._trips.rewrite(delivery_id, trip_metrics)
        folders.touch(lines.sparkSession, scope_marker)
        trips_by_household = self._trips.read([delivery_id]).groupBy("household_key")
        self._households.merge(
            delivery_id,
            trips_by_household.agg(
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in _MERGE_AGGREGATES.items()
                )
            ),
        )

    def metrics(self, reference_day: int) -> DataFrame:
        """Return recency, frequency and spend over all merged deliveries, with `n_lines` and `last_load_day`."""
        return with_recency(self._households.read(), reference_day)
