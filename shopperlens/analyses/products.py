"""Product and category sales by segment. Catalogue text comparisons are sensitive to case and whitespace."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopperlens.analyses.segments import labels
from shopperlens.functions.money import revenue, total
from shopperlens.functions.numeric import ratio
from shopperlens.operators.joins import lookup_join


def with_product_attribute(
    lines: DataFrame, products: DataFrame, attribute: str
) -> DataFrame:
    """Replace `product_id` with a catalogue attribute, which is null for missing or unknown products."""
    return lookup_join(
        lines, products.select("product_id", attribute), ["product_id"], "left"
    ).drop("product_id")


def category_spend(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum positive sales as `revenue` per household and category. Rows per household are bounded by catalogue size."""
    paid_lines = lines.filter("sales_value > 0").select(
        "household_key", "product_id", "sales_value"
    )
    return (
        with_product_attribute(paid_lines, products, "category")
        .groupBy("household_key", "category")
        .agg(revenue())
    )


def segment_product_mix(
    lines: DataFrame, products: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute revenue per segment and category, and each category's share of the segment's revenue."""
    return (
        category_spend(lines, products)
        .join(labels(segments), "household_key")
        .groupBy("segment", "category")
        .agg(total("revenue").alias("revenue"))
        .withColumn(
            "share",
            ratio("revenue", F.sum("revenue").over(Window.partitionBy("segment"))),
        )
    )


def segment_top_products(
    lines: DataFrame, products: DataFrame, segments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each segment's `top_n` products by revenue, with buying household counts. `product_id` breaks ties."""
    # Spark applies the rank limit within each partition before shuffling by segment.
    rank_expr = "row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, product_id) AS place"
    return (
        lines.filter("sales_value > 0 AND product_id IS NOT NULL")
        .groupBy("household_key", "product_id")
        .agg(revenue())
        .join(labels(segments), "household_key")
        .groupBy("segment", "product_id")
        .agg(total("revenue").alias("revenue"), F.expr("count(*) AS households"))
        .selectExpr("*", rank_expr)
        .filter(f"place <= {top_n}")
        .join(products, "product_id", "left")
        .select(
            "segment",
            "place",
            "product_id",
            "category",
            "product_desc",
            "revenue",
            "households",
        )
    )
