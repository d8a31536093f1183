"""Income bands estimated from purchases.

Income is predicted by the price tier a household chooses within a category rather than by how much it buys. A
product's premium is its log unit price minus the category mean. A household's features are the mean premium of its
products and the mean premium of the other households that buy them, which captures cheap but upmarket products.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.demographics import INCOME_BANDS, income_bands
from shopperlens.models.linear import fit
from shopperlens.operators.execution import materialize, run_concurrently
from shopperlens.operators.joins import lookup_join

_FEATURES = ("own_premium", "peer_premium", "evidence")

# Pseudo-counts that shrink a mean towards the average when it is based on few observations.
_PRIOR_PRODUCTS = 8
_PRIOR_PEERS = 4


def impute_income_bands(
    lines: DataFrame,
    demographics: DataFrame,
    products: DataFrame,
    num_folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each purchasing household's `known_band`, if any, and its `predicted_band`, both from 1 to 12.

    Features use no demographics, and each household is scored by a model trained on the other folds. Its own
    label therefore never leaks into its prediction, and the known bands can be used for evaluation.
    """
    households = materialize(
        _build_price_tier_features(lines, products)
        .join(income_bands(demographics), "household_key", "left")
        .selectExpr("*", f"pmod(xxhash64({seed}L, household_key), {num_folds}) AS fold")
    )
    labelled = households.filter("income_band IS NOT NULL")
    models = run_concurrently(
        *(
            partial(
                fit,
                labelled.filter(f"fold != {fold}"),
                _FEATURES,
                "income_band",
                "gaussian",
            )
            for fold in range(num_folds)
        )
    )
    prediction_sql = (
        f"array({', '.join(model.margin() for model in models)})[int(fold)]"
    )
    return households.selectExpr(
        "household_key",
        "income_band AS known_band",
        f"int(greatest(1, least({len(INCOME_BANDS)}, rint({prediction_sql})))) AS predicted_band",
    )


def _build_price_tier_features(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build the household features. Logarithms are summed in fixed point (millionths), so row order has no effect."""
    log_price = "IF(sales_value > 0 AND quantity > 0, bigint(1e6 * ln(double(sales_value) / quantity)), NULL)"
    household_products, prices = run_concurrently(
        lambda: materialize(lines.select("household_key", "product_id").distinct()),
        lambda: materialize(
            lines.groupBy("product_id")
            .agg(
                F.expr(
                    f"bigint(try_divide(sum({log_price}), count({log_price}))) AS price"
                )
            )
            .join(products.select("product_id", "category"), "product_id")
        ),
    )
    product_premiums = prices.selectExpr(
        "product_id",
        "bigint(price - avg(price) OVER (PARTITION BY category)) AS premium",
    )
    household_premiums = materialize(
        lookup_join(
            household_products, materialize(product_premiums), ["product_id"], "left"
        )
        .groupBy("household_key")
        .agg(
            F.expr(
                f"coalesce(sum(premium), 0) DIV (count(premium) + {_PRIOR_PRODUCTS}) AS own"
            )
        )
    )
    buyers = lookup_join(household_products, household_premiums, ["household_key"])
    buyer_totals = materialize(
        buyers.groupBy("product_id").agg(
            F.expr("sum(own) AS everyone"), F.expr("count(*) AS buyers")
        )
    )
    peer_premium = f"(everyone - own) DIV (buyers - 1 + {_PRIOR_PEERS})"
    smoothed_count = f"(count(buyers) + {_PRIOR_PRODUCTS})"
    return (
        lookup_join(buyers, buyer_totals, ["product_id"], "left")
        .groupBy("household_key")
        .agg(
            F.expr("max(own) / 1e6 AS own_premium"),
            F.expr(
                f"coalesce(sum({peer_premium}), 0) / {smoothed_count} / 1e6 AS peer_premium"
            ),
            F.expr(f"count(buyers) / {smoothed_count} AS evidence"),
        )
    )
