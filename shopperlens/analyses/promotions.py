"""Promotion effectiveness: repeat purchases after coupon use, and return on mailing costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.products import with_product_attribute
from shopperlens.analyses.segments import labels
from shopperlens.functions.calendar import QUARTER_DAYS
from shopperlens.functions.money import total
from shopperlens.functions.numeric import ratio
from shopperlens.operators.execution import materialize, estimate_partitions
from shopperlens.operators.joins import lookup_join


def coupon_loyalty(
    lines: DataFrame,
    products: DataFrame,
    segments: DataFrame,
    last_day: int,
    follow_up_days: int = QUARTER_DAYS,
) -> DataFrame:
    """Compute repeat rates of products first bought with a coupon, per segment and department with coupon purchases.

    A purchase is a distinct household, product and day. A first purchase counts as `followed` if `follow_up_days` have
    elapsed by `last_day`, and as repeated if the product was bought without a coupon within that window. First
    purchases without a coupon are the baseline.
    """
    product_lines = lines.filter("product_id IS NOT NULL").select(
        "household_key", "product_id", "day", "coupon_disc"
    )
    # Repartition first: purchase keys are nearly unique, so map-side aggregation would hold a task's input in memory.
    purchase_keys = ["household_key", "product_id", "day"]
    num_partitions = estimate_partitions(lines)
    purchases = product_lines.repartition(num_partitions, *purchase_keys).groupBy(
        *purchase_keys
    )
    # Each window partition has at most one row per day, so its size is bounded by the date range.
    histories = (
        purchases.agg(F.expr("count_if(coupon_disc < 0) > 0 AS couponed"))
        .repartition(num_partitions, "household_key", "product_id")
        .selectExpr(
            "*", "min(day) OVER (PARTITION BY household_key, product_id) AS first_day"
        )
        .groupBy("household_key", "product_id")
        .agg(
            F.expr("count_if(couponed) AS coupon_purchases"),
            F.expr("bool_or(couponed AND day = first_day) AS coupon_first"),
            F.expr(f"min(day) <= {last_day - follow_up_days} AS watched"),
            F.expr(
                f"bool_or(NOT couponed AND day > first_day AND day <= first_day + {follow_up_days}L) AS repeated"
            ),
        )
    )
    households = with_product_attribute(histories, products, "department").groupBy(
        "household_key", "department"
    )
    count_exprs = {
        "coupon_purchases": "sum(coupon_purchases)",
        "coupon_firsts": "count_if(coupon_first)",
        "followed": "count_if(coupon_first AND watched)",
        "repeats": "count_if(coupon_first AND watched AND repeated)",
        "plain_followed": "count_if(NOT coupon_first AND watched)",
        "plain_repeats": "count_if(NOT coupon_first AND watched AND repeated)",
    }
    return (
        households.agg(
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
        )
        .join(labels(segments), "household_key")
        .groupBy("segment", "department")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .filter("coupon_purchases > 0")
        .select(
            *("segment", "department", "coupon_purchases", "coupon_firsts", "followed"),
            ratio("repeats", "followed").alias("repeat_rate"),
            "plain_followed",
            ratio("plain_repeats", "plain_followed").alias("plain_repeat_rate"),
        )
    )


def promotion_waste(
    segments: DataFrame, targets: DataFrame, costs: DataFrame, trials: DataFrame
) -> DataFrame:
    """Compare each segment's mailing and coupon costs with the spend `lift` measured in randomised trials.

    Lift is mean mailed spend minus mean holdout spend, averaged over the households observed in both trial arms.
    `anyway_share` is the share of mailed spend that is not incremental, and `projected_return` is the total lift
    of the segment's mailings minus their cost. `segments` must include `coupon_value` as an extra aggregate.
    """
    mailings = materialize(targets.select("household_key", "campaign").distinct())
    mailing_costs = (
        lookup_join(mailings, costs, ["campaign"], "left")
        .groupBy("household_key")
        .agg(
            F.expr("count(*) AS mailings"),
            F.expr("count(unit_cost) AS priced"),
            total("unit_cost").alias("cost"),
        )
    )
    arms = {
        "mailed_mean": "FILTER (WHERE mailed)",
        "held_out_mean": "FILTER (WHERE NOT mailed)",
    }
    means = (
        F.expr(f"try_divide(double(sum(spend) {arm}), count(spend) {arm}) AS {name}")
        for name, arm in arms.items()
    )
    trial_means = trials.groupBy("household_key").agg(*means).dropna()
    return (
        segments.join(mailing_costs, "household_key", "left")
        .join(trial_means, "household_key", "left")
        .withColumn("difference", F.expr("mailed_mean - held_out_mean"))
        .groupBy("segment")
        .agg(
            F.expr("coalesce(sum(mailings), 0) AS mailings"),
            F.expr("coalesce(sum(mailings - priced), 0) AS unpriced"),
            total("cost").alias("mailing_cost"),
            total("coupon_value").alias("coupon_value"),
            F.expr("count(difference) AS tested"),
            F.expr("avg(difference) AS lift"),
            F.expr(
                "try_divide(stddev_samp(difference), sqrt(count(difference))) AS lift_se"
            ),
            F.expr("try_divide(sum(held_out_mean), sum(mailed_mean)) AS anyway_share"),
        )
        .withColumn("projected_return", F.expr("mailings * lift - mailing_cost"))
    )
