"""Generalized linear models over SQL features. A fitted model is scored as a plain column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.operators.execution import materialize

_INVERSE_LINK = {
    "gaussian": "{}",
    "binomial": "1 / (1 + exp(-({})))",
    "poisson": "exp({})",
}

# Summation order across partitions varies. Rounding removes that floating-point noise, so fits are reproducible.
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature, on the scale of the family's canonical link."""

    family: str
    intercept: float
    weights: Mapping[str, float]

    def margin(self) -> str:
        """Return SQL for the linear predictor: the intercept plus the weighted sum of the features."""
        return " + ".join(
            [
                f"{self.intercept}D",
                *(f"{w}D * double({x})" for x, w in self.weights.items()),
            ]
        )

    def predict(self) -> Column:
        """Return the expected value of the label."""
        return F.expr(_INVERSE_LINK[self.family].format(self.margin()))


def fit(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    weight: str = "1",
    offset: str | None = None,
    ridge: float = 1e-3,
) -> LinearModel:
    """Fit a GLM by iteratively reweighted least squares, which takes only a few passes over the data.

    Features, label, weight and offset are SQL expressions that must not be null. For empty input, all
    coefficients are 0.
    """
    column_params = {"weightCol": "weight"} | (
        {"offsetCol": "offset"} if offset else {}
    )
    examples = materialize(
        rows.select(
            array_to_vector(
                F.expr(f"array({', '.join(f'double({x})' for x in features)})")
            ).alias("features"),
            F.expr(f"double({label}) AS label"),
            F.expr(f"double({weight}) AS weight"),
            F.expr(f"double({offset or 0}) AS offset"),
        )
    )
    if examples.isEmpty():
        return LinearModel(family, 0.0, {})
    model = GeneralizedLinearRegression(
        family=family, regParam=ridge, **column_params
    ).fit(examples)
    weights = model.coefficients.toArray().round(_DECIMAL_PLACES).tolist()
    return LinearModel(
        family, round(model.intercept, _DECIMAL_PLACES), dict(zip(features, weights))
    )


def logistic_margin_error(
    rows: DataFrame, model: LinearModel, label: str, weight: str, offset: str, unit: str
) -> str:
    """Return SQL for the standard error of a fitted logistic model's margin, or for null if there are too few units.

    Uses the cluster-robust sandwich estimator, which assumes only that rows are independent across values of `unit`.
    """
    terms = ["1D", *(f"double({feature})" for feature in model.weights)]
    indices = range(len(terms))
    pairs = [(i, j) for i in indices for j in indices]
    unit_stats = (
        rows.withColumn(
            "_chance",
            F.expr(_INVERSE_LINK["binomial"].format(f"{offset} + {model.margin()}")),
        )
        .groupBy(unit)
        .agg(
            F.array(
                *(
                    F.expr(f"sum(({weight}) * ({label} - _chance) * {term})")
                    for term in terms
                )
            ).alias("score"),
            F.array(
                *(
                    F.expr(
                        f"sum(({weight}) * _chance * (1 - _chance) * {terms[i]} * {terms[j]})"
                    )
                    for i, j in pairs
                )
            ).alias("curvature"),
        )
    )
    num_units, *sums = unit_stats.selectExpr(
        "count(*)",
        *(f"sum(curvature[{cell}])" for cell in range(len(pairs))),
        *(f"sum(score[{i}] * score[{j}])" for i, j in pairs),
    ).first()
    if num_units <= len(terms):
        return "double(NULL)"
    hessian, score_outer_product = np.reshape(sums, (2, len(terms), len(terms)))
    inverse_hessian = np.linalg.pinv(hessian, rtol=1e-10, hermitian=True)
    covariance = (
        inverse_hessian
        @ score_outer_product
        @ inverse_hessian
        * num_units
        / (num_units - len(terms))
    )
    return f"sqrt(greatest({' + '.join(f'{covariance[i, j]}D * {terms[i]} * {terms[j]}' for i, j in pairs)}, 0))"
