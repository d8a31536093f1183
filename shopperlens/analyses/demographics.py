"""Demographic breakdowns of segments.

Demographics are available for a minority of households, among which frequent shoppers are over-represented.
These figures are indicative only; `raking_weights` corrects for the selection bias observable in the RFM scores.
"""

import re
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.scoring import SCORES
from shopperlens.analyses.segments import SEGMENTS, labels
from shopperlens.errors import DataCheckError
from shopperlens.functions.numeric import ratio
from shopperlens.operators.execution import materialize, run_concurrently
from shopperlens.operators.frames import create_local_dataframe
from shopperlens.sources.schemas import DEMOGRAPHIC_ATTRIBUTES

# Bands from the demographics source in ascending order of value, which differs from alphabetical order.
INCOME_BANDS = (
    "Under 15K",
    "15-24K",
    "25-34K",
    "35-49K",
    "50-74K",
    "75-99K",
    "100-124K",
    "125-149K",
    "150-174K",
    "175-199K",
    "200-249K",
    "250K+",
)
SIZE_BANDS = ("1", "2", "3", "4", "5+")
BANDS = {"income_desc": INCOME_BANDS, "household_size_desc": SIZE_BANDS}

HAS_INCOME = "coalesce(income_desc != '', false)"


def with_demographics(segments: DataFrame, demographics: DataFrame) -> DataFrame:
    """Left join the six demographic attributes, leaving nulls for unmatched households."""
    return segments.join(
        demographics.select("household_key", *DEMOGRAPHIC_ATTRIBUTES),
        "household_key",
        "left",
    )


def build_validated_overlay(segments: DataFrame, demographics: DataFrame) -> DataFrame:
    """Materialize `with_demographics`, raising `DataCheckError` if duplicate demographics rows fan out the join."""
    overlay = materialize(with_demographics(segments, demographics))
    n_households, n_rows = run_concurrently(segments.count, overlay.count)
    if n_rows != n_households:
        raise DataCheckError(
            f"Adding demographics turns {n_households} households into {n_rows} rows."
        )
    return overlay


def income_bands(demographics: DataFrame) -> DataFrame:
    """Return the ordinal `income_band` (1 to 12) of each household whose income exactly matches a listed band."""
    band = F.array_position(F.lit(list(INCOME_BANDS)), F.col("income_desc")).cast("int")
    return demographics.select("household_key", band.alias("income_band")).filter(
        "income_band > 0"
    )


def segment_mix(
    overlay: DataFrame,
    bands: Mapping[str, Sequence[str]] = BANDS,
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Compute each segment's share of households per attribute and band, preserving the band order in `bands`.

    Only households with a known income are included, even for other attributes. Bands must match exactly.
    Listed bands with no households have null shares, and unlisted bands are omitted.
    """
    shares = (
        F.avg((F.col("segment") == segment).cast("int")).alias(
            re.sub(r"\W+", "_", segment.lower())
        )
        for segment in segments
    )
    band_lookup = create_local_dataframe(
        overlay.sparkSession,
        [
            (attribute, band, order)
            for attribute, names in bands.items()
            for order, band in enumerate(names, 1)
        ],
        "attribute string, band string, band_order int",
    )
    band_shares = (
        overlay.filter(HAS_INCOME)
        .unpivot("segment", list(bands), "attribute", "band")
        .join(F.broadcast(band_lookup), ["attribute", "band"], "left_semi")
        .groupBy("attribute", "band")
        .agg(F.expr("count(*) AS households"), *shares)
    )
    mix = band_lookup.join(F.broadcast(band_shares), ["attribute", "band"], "left")
    return mix.fillna({"households": 0}).orderBy("attribute", "band_order")


def segment_profile(segments: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute each segment's household distribution over the non-empty values of each demographic attribute."""
    counts = materialize(
        labels(segments)
        .join(demographics, "household_key")
        .unpivot("segment", list(DEMOGRAPHIC_ATTRIBUTES), "attribute", "value")
        .filter("value != ''")
        .groupBy("segment", "attribute", "value")
        .agg(F.expr("count(*) AS households"))
    )
    # Free-text values have unbounded cardinality, so broadcast join the totals (one row per segment and attribute).
    totals = counts.groupBy("segment", "attribute").agg(
        F.expr("sum(households) AS known")
    )
    return counts.join(F.broadcast(totals), ["segment", "attribute"]).select(
        *counts.columns, ratio("households", "known").alias("share")
    )


def raking_weights(
    scores: DataFrame, demographics: DataFrame, iterations: int = 20
) -> DataFrame:
    """Weight households with a known income to match the marginal score distributions of all households.

    Uses iterative proportional fitting over the three scores. Households with identical scores share a weight,
    so Spark counts the score combinations (at most 125) and the fitting runs on those counts on the driver.
    """
    flagged = with_demographics(scores, demographics).selectExpr(
        "household_key", *SCORES, f"{HAS_INCOME} AS covered"
    )
    cells = (
        flagged.groupBy(*SCORES)
        .agg(F.expr("count(*)"), F.expr("count_if(covered)"))
        .collect()
    )
    weights = create_local_dataframe(
        scores.sparkSession,
        _rake(
            np.array(sorted(cells), dtype=np.int64).reshape(-1, len(SCORES) + 2),
            iterations,
        ),
        "r_score int, f_score int, m_score int, weight double",
    )
    return (
        flagged.filter("covered")
        .join(F.broadcast(weights), list(SCORES))
        .select("household_key", *SCORES, "weight")
    )


def _rake(cells: np.ndarray, iterations: int) -> list[tuple]:
    """Fit weights for cells with covered households. Each cell is (*scores, household count, covered count)."""
    target_marginals = [np.bincount(levels, cells[:, -2]) for levels in cells[:, :-2].T]
    covered_cells = cells[cells[:, -1] > 0]
    weights = np.ones(len(covered_cells))
    for _ in range(iterations):
        for levels, target in zip(covered_cells[:, :-2].T, target_marginals):
            weights *= (
                target[levels]
                / np.bincount(levels, weights * covered_cells[:, -1])[levels]
            )
    return [
        (*scores, weight)
        for scores, weight in zip(covered_cells[:, :-2].tolist(), weights.tolist())
    ]
