"""Market basket analysis of items bought together. Very large baskets are not truncated or dropped."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.products import with_product_attribute
from shopperlens.analyses.segments import labels
from shopperlens.operators.cooccurrence import count_co_occurrences
from shopperlens.operators.execution import materialize, run_concurrently
from shopperlens.operators.itemsets import find_frequent_itemsets
from shopperlens.operators.joins import lookup_join

# Baskets above this line count are handled separately, up to _MAX_LARGE_BASKETS. The rest take the regular path.
_LARGE_BASKET_LINES = 300
_MAX_LARGE_BASKETS = 100


def category_affinity(
    lines: DataFrame, products: DataFrame, segments: DataFrame, min_trips: int = 5
) -> DataFrame:
    """Compute support, confidence and lift per segment for category pairs found in at least `min_trips` trips.

    `segments` must be derived from the same lines, because its `frequency` supplies the total trip count,
    including trips with no categories.
    """
    purchases = with_product_attribute(
        lines.select("household_key", "basket_id", "product_id"), products, "category"
    )
    trips = purchases.groupBy("household_key", "basket_id").agg(
        F.collect_set("category").alias("categories")
    )
    trip_counts = segments.selectExpr("household_key", "frequency AS count")
    labelled = lookup_join(
        trips, labels(segments), ["household_key"], key_counts=trip_counts
    )
    counts = materialize(
        count_co_occurrences(labelled, "categories", within="segment").filter(
            f"sets >= {min_trips}"
        )
    )

    item_counts = counts.filter("item_a = item_b")
    segment_totals = segments.groupBy("segment").agg(
        F.expr("sum(frequency) AS all_trips")
    )
    return (
        counts.filter("item_a != item_b")
        .join(
            item_counts.selectExpr("segment", "item_a", "sets AS trips_a"),
            ["segment", "item_a"],
        )
        .join(
            item_counts.selectExpr("segment", "item_b", "sets AS trips_b"),
            ["segment", "item_b"],
        )
        .join(F.broadcast(segment_totals), "segment")
        .selectExpr(
            "segment",
            "item_a AS category_a",
            "item_b AS category_b",
            "sets AS trips",
            "sets / all_trips AS support",
            "sets / trips_a AS confidence",
            "double(sets) * all_trips / (double(trips_a) * trips_b) AS lift",
        )
    )


def frequent_product_pairs(
    lines: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 2000),
    tolerance: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Find product pairs in at least T baskets, where T = max(`min_baskets`, `min_support` * total baskets).

    Counts may be underestimated by up to `tolerance` * T but are never overestimated. Every pair that reaches T
    is returned, and none below (1 - tolerance) * T. A tolerance of 0 gives exact results with a larger shuffle.

    The few largest baskets cannot make a pair frequent on their own, so they are excluded from pair generation
    and only checked against the candidate pairs from the other baskets.
    """
    purchases = lines.filter("product_id IS NOT NULL").select("basket_id", "product_id")
    (n_baskets, largest_ids), product_line_counts = run_concurrently(
        lambda: _count_baskets(lines),
        lambda: materialize(purchases.groupBy("product_id").count()),
    )
    threshold = max(min_baskets, min_support * n_baskets)
    allowed_error = math.floor(tolerance * threshold)
    min_count = math.ceil(threshold) - allowed_error
    deferred_ids = largest_ids[: min_count - 1]

    # Prune products with fewer than T lines, which cannot be in T baskets. This also bounds each basket's set size.
    candidates = product_line_counts.filter(
        F.col("count") >= math.ceil(threshold)
    ).select("product_id")
    baskets = lookup_join(
        purchases.filter(~F.col("basket_id").isin(deferred_ids)),
        candidates,
        ["product_id"],
    ).groupBy("basket_id")
    product_sets = baskets.agg(F.collect_set("product_id").alias("products"))
    pairs = (
        count_co_occurrences(
            product_sets, "products", slack=Fraction(allowed_error, max(n_baskets, 1))
        )
        .filter(f"item_a < item_b AND sets >= {min_count - len(deferred_ids)}")
        .selectExpr("item_a AS product_a", "item_b AS product_b", "sets AS baskets")
    )
    if deferred_ids:
        pairs = _add_pair_counts(
            pairs, purchases.filter(F.col("basket_id").isin(deferred_ids))
        )
    return pairs.filter(f"baskets >= {min_count}")


def frequent_category_sets(
    lines: DataFrame,
    products: DataFrame,
    min_baskets: int = 20,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find all category itemsets, of any size, that meet both `min_baskets` and `min_support`."""
    purchases = with_product_attribute(
        lines.select("basket_id", "product_id"), products, "category"
    )
    basket_categories = purchases.groupBy("basket_id").agg(
        F.collect_set("category").alias("categories")
    )
    baskets = materialize(basket_categories.select("categories"))
    n_baskets = baskets.count()
    itemsets = find_frequent_itemsets(
        baskets, "categories", max(min_baskets, math.ceil(min_support * n_baskets))
    )
    return itemsets.selectExpr(
        "categories",
        "size(categories) AS set_size",
        "sets AS baskets",
        f"sets / {n_baskets} AS support",
    )


def _count_baskets(lines: DataFrame) -> tuple[int, list[int]]:
    """Return the total basket count and the IDs of up to `_MAX_LARGE_BASKETS` large baskets, largest first."""
    sizes = materialize(
        lines.groupBy("basket_id")
        .agg(F.expr("count(*) AS n_lines"))
        .groupBy(
            F.expr(f"IF(n_lines > {_LARGE_BASKET_LINES}, basket_id, NULL) AS giant")
        )
        .agg(F.expr("count(*) AS baskets"), F.expr("max(n_lines) AS n_lines"))
    )
    largest = (
        sizes.filter("giant IS NOT NULL")
        .orderBy(F.desc("n_lines"), "giant")
        .take(_MAX_LARGE_BASKETS)
    )
    return sizes.selectExpr("coalesce(sum(baskets), 0)").first()[0], [
        row.giant for row in largest
    ]


def _add_pair_counts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Increment each pair's `baskets` for every basket in `lines` with both products. Assumes few baskets."""
    baskets_by_product = materialize(
        lines.groupBy("product_id").agg(F.collect_set("basket_id"))
    )
    return (
        pairs.join(baskets_by_product.toDF("product_a", "hold_a"), "product_a", "left")
        .join(baskets_by_product.toDF("product_b", "hold_b"), "product_b", "left")
        .withColumn(
            "baskets",
            F.expr(
                "baskets + coalesce(array_size(array_intersect(hold_a, hold_b)), 0)"
            ),
        )
        .select(*pairs.columns)
    )
