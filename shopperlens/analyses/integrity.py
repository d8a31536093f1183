"""Integrity checks for keys, loyalty cards and coupon redemptions, plus optional transaction line cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.campaigns import campaign_windows
from shopperlens.functions.money import AMOUNT, revenue, total
from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import create_local_dataframe, union_by_name
from shopperlens.operators.joins import lookup_join

KEY_CHECKS = (
    "demographics_household",
    "targets_household",
    "redemptions_household",
    "targets_campaign",
    "redemptions_campaign",
    "lines_product",
    "targets_repeated",
    "basket_households",
    "basket_days",
)


def key_integrity_audit(
    lines: DataFrame,
    demographics: DataFrame,
    campaigns: DataFrame,
    targets: DataFrame,
    redemptions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count the distinct orphaned, duplicate or ambiguous keys and the affected rows for each check.

    Tables are aggregated to one row per key before joining to avoid skew. Null keys are not violations.
    """
    duplicate_targets = (
        targets.groupBy("household_key", "campaign")
        .agg(F.expr("count(*) AS n_rows"))
        .filter("n_rows > 1")
        .selectExpr("'targets_repeated' AS check_name", "n_rows")
    )
    ambiguous_baskets = (
        lines.groupBy("basket_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(household_key) < max(household_key) AS basket_households"),
            F.expr("min(day) < max(day) AS basket_days"),
        )
        .unpivot(
            "n_rows", ["basket_households", "basket_days"], "check_name", "offends"
        )
        .filter("offends")
    )
    violations = [
        _find_orphan_keys(
            "household_key",
            lines,
            demographics=demographics,
            targets=targets,
            redemptions=redemptions,
        ),
        _find_orphan_keys(
            "campaign", campaigns, targets=targets, redemptions=redemptions
        ),
        _find_orphan_keys("product_id", products, lines=lines),
        duplicate_targets,
        ambiguous_baskets,
    ]
    all_checks = create_local_dataframe(
        lines.sparkSession, [[name] for name in KEY_CHECKS], "check_name string"
    )
    return (
        union_by_name([all_checks, *violations])
        .groupBy("check_name")
        .agg(
            F.expr("count(n_rows) AS bad_keys"),
            F.expr("coalesce(sum(n_rows), 0) AS bad_rows"),
        )
    )


def validate_redemptions(
    redemptions: DataFrame, campaigns: DataFrame, targets: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add a `status` to each redemption: the first check it fails, or "valid" if it passes all of them."""
    flagged = _flag_matches(
        redemptions, targets, ["household_key", "campaign"], "was_mailed"
    )
    flagged = _flag_matches(flagged, lines, ["household_key", "day"], "made_trip")
    status_expr = """
        CASE WHEN coupon_upc IS NULL OR campaign IS NULL OR day IS NULL THEN 'incomplete'
             WHEN start_day IS NULL THEN 'unknown_campaign'
             WHEN was_mailed IS NULL THEN 'not_targeted'
             WHEN day < start_day OR day > end_day THEN 'outside_window'
             WHEN made_trip IS NULL THEN 'no_trip'
             ELSE 'valid' END AS status
    """
    return campaign_windows(flagged, campaigns).selectExpr(
        *redemptions.columns, status_expr
    )


def find_shared_cards(lines: DataFrame, max_daily_trips: int = 3) -> DataFrame:
    """Find loyalty cards with more than `max_daily_trips` trips on any day, and report how often that happens.

    A card that cashiers lend out ranks at the top of the Champions segment and inflates all of its metrics.
    A `crowded_share` near 1 indicates a shared card, since a real household rarely exceeds the limit.
    """
    return (
        lines.groupBy("household_key", "day")
        .agg(F.expr("count(DISTINCT basket_id) AS trips"), revenue())
        .groupBy("household_key")
        .agg(
            F.expr("count(*) AS visit_days"),
            F.expr(f"count_if(trips > {max_daily_trips}) AS crowded_days"),
            F.expr("max(trips) AS peak_daily_trips"),
            total("revenue").alias("revenue"),
        )
        .filter("crowded_days > 0")
        .selectExpr("*", "crowded_days / visit_days AS crowded_share")
    )


def clean_discounts(lines: DataFrame) -> DataFrame:
    """Set positive retail discounts, which are correction artefacts, to zero and mark them `corrected`."""
    corrected = F.expr("coalesce(retail_disc > 0, false)")
    cleaned = F.when(corrected, 0).otherwise(F.col("retail_disc")).cast(AMOUNT)
    return lines.withColumns({"retail_disc": cleaned, "corrected": corrected})


def summarize_line_deliveries(
    lines: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return each distinct line with its first `load_day` and its row counts on that day (`copies`) and later (`resent`).

    Duplicates within the first load are real double scans. Lines are shuffled once, into `num_partitions` partitions
    or as many as Spark chooses. All copies of a line go to one task, which only keeps a count per load day.
    """
    content_cols = [column for column in lines.columns if column != "load_day"]
    partitioned = (
        lines.repartition(num_partitions, *content_cols)
        if num_partitions
        else lines.repartition(*content_cols)
    )
    return (
        partitioned.groupBy(*lines.columns)
        .count()
        .groupBy(*content_cols)
        .agg(
            F.expr("min(load_day) AS load_day"),
            F.expr("min_by(count, load_day) AS copies"),
            F.expr("sum(count) - min_by(count, load_day) AS resent"),
        )
        .select(*lines.columns, "copies", "resent")
    )


def _find_orphan_keys(key: str, parent: DataFrame, **children: DataFrame) -> DataFrame:
    entity = key.split("_")[0]
    child_key_counts = union_by_name(
        child.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.expr("count(*) AS n_rows"))
        .withColumn("check_name", F.lit(f"{name}_{entity}"))
        for name, child in children.items()
    )
    # Avoid an anti join: Spark would push it below the aggregation, where the keys are still skewed.
    parent_keys = parent.select(key).distinct().withColumn("known", F.lit(True))
    return (
        child_key_counts.join(parent_keys, key, "left")
        .filter("known IS NULL")
        .select("check_name", "n_rows")
    )


def _flag_matches(
    df: DataFrame, other: DataFrame, join_keys: list[str], flag_col: str
) -> DataFrame:
    matched_keys = (
        other.select(*join_keys)
        .distinct()
        .join(df.select(*join_keys).distinct(), join_keys)
    )
    return lookup_join(
        df,
        materialize(matched_keys.withColumn(flag_col, F.lit(True))),
        join_keys,
        "left",
    )
