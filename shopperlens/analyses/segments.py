"""Rule-based RFM segmentation. Rules overlap, so each household is assigned by the first matching rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.activity import (
    METRICS,
    activity_as_of,
    household_metrics,
    with_recency,
)
from shopperlens.analyses.scoring import SCORES, score_households
from shopperlens.functions.binning import QUINTILES
from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import union_by_name
from shopperlens.operators.joins import lookup_join

ANY_SCORE = (1, QUINTILES)


@dataclass(frozen=True)
class SegmentRule:
    """A segment name with inclusive (min, max) bounds on the recency, frequency and monetary scores."""

    segment: str
    r: tuple[int, int] = ANY_SCORE
    f: tuple[int, int] = ANY_SCORE
    m: tuple[int, int] = ANY_SCORE

    def matches(self) -> Column:
        """Return a predicate that is true when a row's scores are within the rule's bounds."""
        bounds = zip(SCORES, (self.r, self.f, self.m))
        return F.expr(
            " AND ".join(
                f"{score} >= {low} AND {score} <= {high}"
                for score, (low, high) in bounds
            )
        )


# The standard segments in order of priority. Together they cover all 125 combinations of scores.
STANDARD_RULES = (
    SegmentRule("Champions", r=(4, 5), f=(4, 5), m=(4, 5)),
    SegmentRule("Loyal", r=(3, 5), f=(4, 5)),
    SegmentRule("Potential Loyalists", r=(4, 5), f=(2, 3)),
    SegmentRule("At Risk", r=(2, 3), f=(2, 5), m=(2, 5)),
    SegmentRule("New Customers", r=(5, 5), f=(1, 1)),
    SegmentRule("Lost", r=(1, 1)),
    SegmentRule("One-time Buyers", r=(2, 4), f=(1, 1)),
    SegmentRule("Low Value", r=(2, 3), f=(2, 5), m=(1, 1)),
)
UNCLASSIFIED = "Others"
SEGMENTS = tuple(rule.segment for rule in STANDARD_RULES)
CHURN_SEGMENTS = ("At Risk", "Lost")

SEGMENT_COLUMNS = ("household_key", *METRICS, *SCORES, "rfm_score", "segment")
SEGMENT_DDL = (
    "household_key bigint, recency_days int, frequency bigint, monetary decimal(28,2), "
    "r_score int, f_score int, m_score int, rfm_score int, segment string"
)


def with_segment(
    scores: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Add a `segment` column from the first matching rule, defaulting to "Others"."""
    matches = (F.when(rule.matches(), rule.segment) for rule in rules)
    return scores.withColumn("segment", F.coalesce(*matches, F.lit(UNCLASSIFIED)))


def segment_households(
    lines: DataFrame,
    reference_day: int | None = None,
    rules: Sequence[SegmentRule] = STANDARD_RULES,
    within: Sequence[str] = (),
    extra: Sequence[Column] = (),
    strict: bool = False,
) -> DataFrame:
    """Aggregate receipt lines into one row per household with its metrics, scores and segment.

    The lines are scanned once, eagerly; the result is backed by a checkpoint and is cheap to reuse.
    With `within`, each group is segmented independently and lines with a null grouping key are dropped.
    """
    valid_lines = lines.dropna(subset=list(within)) if within else lines
    metrics = household_metrics(valid_lines, reference_day, within, extra)
    return with_segment(score_households(metrics, within=within, strict=strict), rules)


def segment_snapshots(lines: DataFrame, snapshot_days: Sequence[int]) -> DataFrame:
    """Return segments as of the end of each `snapshot_day`, scoring each snapshot against its own population."""
    metrics = with_recency(activity_as_of(lines, snapshot_days), "snapshot_day + 1")
    return with_segment(score_households(metrics, within=["snapshot_day"]))


def labels(segments: DataFrame) -> DataFrame:
    """Return the household-to-segment mapping, for joining to other tables."""
    return segments.select("household_key", "segment")


def apply_rule_sets(segments: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each household's segment for every `rule_set` in a rule table, along with its standard segment.

    The matching rule with the lowest `priority` value applies, with ties broken by lowest `rule_id`. A null
    bound means unbounded. Rules are first resolved per score combination, so the join yields one row per
    household and rule set instead of fanning out over individual rules.
    """
    fallbacks = (
        rules.select("rule_set").distinct().withColumn("segment", F.lit(UNCLASSIFIED))
    )
    candidates = union_by_name([rules, fallbacks])
    for score in SCORES:
        low = f"coalesce({score[0]}_min, 1)"
        high = f"coalesce({score[0]}_max, {QUINTILES})"
        candidates = candidates.selectExpr(
            "*", f"explode(sequence(1, {QUINTILES})) AS {score}"
        )
        candidates = candidates.filter(f"{score} BETWEEN {low} AND {high}")
    segment_lookup = (
        candidates.groupBy("rule_set", *SCORES)
        .agg(
            F.expr(
                "min(struct(rule_id IS NULL AS is_fallback, priority, rule_id, segment)) AS winner"
            )
        )
        .select("rule_set", *SCORES, "winner.rule_id", "winner.segment")
    )
    households = segments.selectExpr(
        "household_key", *SCORES, "segment AS standard_segment"
    )
    matched = lookup_join(households, materialize(segment_lookup), SCORES)
    return matched.select(
        "household_key", "rule_set", "rule_id", "segment", "standard_segment"
    )
