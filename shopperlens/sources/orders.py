"""Adapter for order systems that have calendar dates and separate order and line item tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.functions.calendar import day_number
from shopperlens.functions.money import AMOUNT, spend


def build_purchases_from_orders(
    orders_df: DataFrame, order_lines_df: DataFrame
) -> DataFrame:
    """Return one purchase per order that has a customer, a date and a line item, in the scoring input schema.

    Each line's price is rounded to cents; non-finite or overflowing prices become null. `sales_value` is the
    sum of an order's positive lines, aggregated before the join so that very large orders do not cause skew.
    """
    order_totals_df = (
        order_lines_df.select(
            "l_orderkey", F.col("l_extendedprice").try_cast(AMOUNT).alias("sales_value")
        )
        .groupBy(F.col("l_orderkey").alias("basket_id"))
        .agg(spend().alias("sales_value"))
    )
    valid_orders_df = orders_df.dropna(subset=["o_custkey", "o_orderdate"]).select(
        F.col("o_custkey").cast("long").alias("household_key"),
        F.col("o_orderkey").alias("basket_id"),
        day_number("o_orderdate", orders_df.schema["o_orderdate"].dataType).alias(
            "day"
        ),
    )
    return valid_orders_df.join(order_totals_df, "basket_id")
