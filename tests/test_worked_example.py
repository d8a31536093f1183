"""Tests against hand-computed results for seven households: ties, window boundaries, duplicates and orphan records."""

from collections import Counter
from itertools import product

import pytest

from shopperlens.analyses import campaigns, coupons
from shopperlens.analyses.activity import household_metrics
from shopperlens.analyses.demographics import (
    INCOME_BANDS,
    SIZE_BANDS,
    build_validated_overlay,
    segment_mix,
)
from shopperlens.analyses.integrity import find_shared_cards
from shopperlens.analyses.lifecycle import absence_survival_curve
from shopperlens.analyses.mailing_plan import reallocate_mailings
from shopperlens.analyses.profiling import data_quality_report
from shopperlens.analyses.revenue import revenue_bridge
from shopperlens.analyses.score_reports import (
    score_distribution,
    segment_overview,
    segmentation_audit,
)
from shopperlens.analyses.scoring import SCORES, score_households
from shopperlens.analyses.segments import SegmentRule, segment_households, with_segment
from shopperlens.errors import DataCheckError
from shopperlens.operators.frames import create_local_dataframe
from tests.datasets import line
from tests.support import collect_sorted_rows, table

# Maps each household key to its line items as (basket, day, sales) tuples.
RECEIPTS = {
    1: [
        (101, 100, 50),
        (101, 100, 10),
        (102, 95, 12),
        (102, 95, 8),
        (103, 90, 20),
        (104, 60, 0),
    ],
    2: [(201, 100, 5), (202, 80, 5), (203, 50, 10)],
    3: [(301, 99, 40), (302, 49, 0)],
    4: [(401, 61, 45), (401, 61, -5)],
    5: [(501, 70, 30), (502, 10, 10)],
    6: [(601, 5, 80)],
    7: [(701, 85, 3), (702, 55, 4)],
}
LINES = [
    line(household, *receipt)
    for household, receipts in RECEIPTS.items()
    for receipt in receipts
]


@pytest.fixture(scope="module")
def lines(spark):
    return table(spark, "basket_lines", LINES)


@pytest.fixture(scope="module")
def segments(lines):
    return segment_households(lines, strict=True)


@pytest.fixture(scope="module")
def demographics(spark):
    matched_rows = [
        (1, "50-74K", "2"),
        (2, "50-74K", "5+"),
        (3, "Under 15K", "1"),
        (4, None, "2"),
        (5, "Unlisted", "1"),
    ]
    return table(
        spark,
        "demographics",
        [(*row, None, None, None, None) for row in [*matched_rows, (98, "250K+", "3")]],
    )


@pytest.fixture(scope="module")
def mailings(spark, lines):
    targets = [
        (1, 1, "A"),
        (1, 1, "A"),
        (1, 2, "B"),
        (2, 1, "A"),
        (3, 1, "A"),
        (4, 1, "A"),
        (6, 9, "C"),
    ]
    targets += [(7, 1, "A"), (7, 2, "B"), (99, 1, "A")]
    campaign_windows = [(1, "A", 50, 60), (2, "B", 55, 95)]
    return (
        lines,
        table(spark, "campaign_targets", targets),
        table(spark, "campaigns", campaign_windows),
    )


def test_metrics_scores_and_segments(segments):
    assert collect_sorted_rows(segments) == [
        (1, 1, 4, 100, 5, 5, 5, 15, "Champions"),
        (2, 1, 3, 20, 5, 5, 1, 11, "Loyal"),
        (3, 2, 2, 40, 4, 2, 2, 8, "Potential Loyalists"),
        (4, 40, 1, 45, 1, 1, 4, 6, "Lost"),
        (5, 31, 2, 40, 2, 3, 2, 7, "At Risk"),
        (6, 96, 1, 80, 1, 1, 5, 7, "Lost"),
        (7, 16, 2, 7, 3, 4, 1, 8, "Loyal"),
    ]


def test_segmentation_is_independent_of_row_order_and_partitioning(cluster, segments):
    repartitioned_df = table(cluster, "basket_lines", LINES[::-1]).repartition(5)
    assert collect_sorted_rows(
        segment_households(repartitioned_df)
    ) == collect_sorted_rows(segments)


def test_reference_day_shifts_recency_without_filtering_rows(lines):
    assert collect_sorted_rows(
        household_metrics(lines, 90).filter("household_key = 1")
    ) == [(1, -10, 4, 100)]


def test_scoring_supports_custom_bin_count(lines):
    scores_df = score_households(household_metrics(lines, 101), bins=2)
    assert [
        row[1:] for row in collect_sorted_rows(scores_df, "household_key", *SCORES)
    ] == [
        *((2, 2, 2), (2, 2, 1), (2, 1, 1), (1, 1, 2)),
        *((1, 1, 1), (1, 1, 2), (2, 2, 1)),
    ]


def test_default_rules_cover_all_score_combinations(spark):
    scores_df = create_local_dataframe(
        spark, product(range(1, 6), repeat=3), "r_score int, f_score int, m_score int"
    )
    assert Counter(row.segment for row in with_segment(scores_df).collect()) == {
        "Champions": 8,
        "Loyal": 22,
        "Potential Loyalists": 20,
        "At Risk": 24,
        "New Customers": 5,
        "Lost": 25,
        "One-time Buyers": 15,
        "Low Value": 6,
    }


def test_custom_rules_apply_in_order_and_fall_back_to_others(segments):
    relabelled_df = with_segment(
        segments,
        [SegmentRule("Big spender's club", m=(5, 5)), SegmentRule("Recent", r=(5, 5))],
    )
    assert [
        segment
        for _, segment in collect_sorted_rows(relabelled_df, "household_key", "segment")
    ] == [
        *("Big spender's club", "Recent", "Others", "Others"),
        *("Others", "Big spender's club", "Others"),
    ]


@pytest.mark.parametrize(
    ("rows", "household", "scores"),
    [
        pytest.param([*LINES, line(8, 801, 100, 0)], 8, (4, 2, 1), id="never paid"),
        pytest.param(
            [line(key, key, key, 5) for key in range(1, 7)],
            6,
            (5, 5, 1),
            id="all spend the same",
        ),
        pytest.param([line(1, 1, 1, 5)], 1, (5, 1, 1), id="a single household"),
    ],
)
def test_degenerate_populations_are_scored_unless_strict(
    spark, rows, household, scores
):
    lines = table(spark, "basket_lines", rows)
    assert collect_sorted_rows(
        segment_households(lines).filter(f"household_key = {household}"), *SCORES
    ) == [scores]
    with pytest.raises(DataCheckError):
        segment_households(lines, strict=True)


def test_segment_overview_is_sorted_by_household_count_descending(segments):
    assert [
        (row.segment, row.households, row.avg_m)
        for row in segment_overview(segments).collect()
    ] == [
        ("Lost", 2, 4.5),
        ("Loyal", 2, 1),
        ("At Risk", 1, 2),
        ("Champions", 1, 5),
        ("Potential Loyalists", 1, 2),
    ]


def test_score_distribution_is_sorted_by_score(segments):
    assert score_distribution(segments).collect() == [
        (6, 1),
        (7, 2),
        (8, 2),
        (11, 1),
        (15, 1),
    ]


def test_window_bounds_are_inclusive_and_duplicate_mailings_multiply_line_counts(
    mailings,
):
    counts = collect_sorted_rows(
        campaigns.count_in_window_lines(*mailings),
        "household_key",
        "campaign",
        "txn_count",
    )
    assert counts == [(1, 1, 2), (1, 2, 4), (2, 1, 1), (7, 1, 1), (7, 2, 2)]


def test_response_rates_sort_descending_and_overall_rate_includes_unsegmented_households(
    mailings, segments
):
    report_df = campaigns.response_by_segment(
        campaigns.response_flags(*mailings), segments
    )
    assert [
        (row.segment, row.response_rate, row.overall_rate)
        for row in report_df.collect()
    ] == [
        ("Champions", 1, 5 / 9),
        ("Loyal", 1, 5 / 9),
        ("Lost", 0, 5 / 9),
        ("Potential Loyalists", 0, 5 / 9),
    ]


def test_coverage_includes_non_buyers_and_null_income_counts_as_missing(
    lines, segments, demographics
):
    assert data_quality_report(lines, demographics).first().coverage == 6 / 7
    assert segmentation_audit(segments, demographics).first().without_demographics == 3


def test_segment_mix_keeps_empty_bands_and_drops_unlisted_bands(segments, demographics):
    mix_rows = segment_mix(build_validated_overlay(segments, demographics)).collect()
    shares_by_band = {
        row.band: {
            name: share for name, share in list(row.asDict().items())[4:] if share
        }
        for row in mix_rows
    }
    assert [row.band for row in mix_rows] == [*SIZE_BANDS, *INCOME_BANDS]
    assert all((row.champions is None) == (row.households == 0) for row in mix_rows)
    assert {band: shares for band, shares in shares_by_band.items() if shares} == {
        "Under 15K": {"potential_loyalists": 1},
        "50-74K": {"champions": 0.5, "loyal": 0.5},
        "1": {"potential_loyalists": 0.5, "at_risk": 0.5},
        "2": {"champions": 1},
        "5+": {"loyal": 1},
    }


def test_duplicate_demographics_are_rejected(segments, demographics):
    with pytest.raises(DataCheckError, match="7 households into 12 rows"):
        build_validated_overlay(segments, demographics.union(demographics))


def test_redemption_counts_include_duplicates_and_exclude_null_coupons_and_unmatched_households(
    spark, segments
):
    events = [(1, 9001), (1, 9001), (1, 9002), (2, 9001), (3, None), (97, 9003)]
    redemptions_df = table(
        spark, "coupon_redemptions", [(*event, None, None) for event in events]
    )
    first, second, third, *_ = coupons.redemption_by_segment(
        segments, redemptions_df
    ).collect()
    assert first == ("Champions", 1, 1, 3, 2 / 7, 1, 1)
    assert second == ("Loyal", 2, 0.5, 0.5, 2 / 7, 2, 2)
    assert third == ("At Risk", 1, 0, 0, 2 / 7, 3, 3)
    assert collect_sorted_rows(
        coupons.redemption_concentration(segments, redemptions_df)
    ) == [(3, 1, 3 / 4, 1 / 7)]
    assert collect_sorted_rows(
        coupons.redemption_concentration(segments, redemptions_df, "Loyal")
    ) == [(1, 3, 1 / 4, 2 / 7)]


def test_reallocation_prefers_least_mailed_households_when_mailings_exceed_recipients(
    spark,
):
    # Maps each household key to (segment, spend, mailing count). 35% of the Champions' 23 mailings is 8.
    households = {
        1: ("Champions", 90, 12),
        2: ("Champions", 80, 9),
        3: ("Champions", 70, 2),
        4: ("At Risk", 10, 0),
    }
    households |= {
        5: ("Potential Loyalists", 20, 3),
        6: ("At Risk", 30, 11),
        7: ("Lost", 5, 0),
    }
    rows = [(key, segment, spend) for key, (segment, spend, _) in households.items()]
    segments_df = create_local_dataframe(
        spark, rows, "household_key long, segment string, monetary long"
    )
    target_rows = [
        (key, campaign, None)
        for key, (*_, count) in households.items()
        for campaign in range(count)
    ]
    targets_df = table(spark, "campaign_targets", target_rows)
    plan_df = reallocate_mailings(segments_df, targets_df)
    assert collect_sorted_rows(plan_df.drop("segment")) == [
        (1, 12, 7),
        (2, 9, 6),
        (4, 0, 5),
        (5, 3, 6),
    ]
    assert reallocate_mailings(segments_df, targets_df, receivers=["Loyal"]).isEmpty()


def test_card_is_flagged_as_shared_at_four_trips_in_one_day(spark):
    trips = [
        (1, 1, 5),
        (1, 2, 5),
        (1, 3, 5),
        (1, 4, 5),
        (1, 5, 6),
        (2, 6, 5),
        (2, 7, 5),
        (2, 8, 5),
        (2, 8, 5),
    ]
    lines = table(spark, "basket_lines", [line(*trip, 2) for trip in trips])
    assert collect_sorted_rows(find_shared_cards(lines)) == [(1, 2, 1, 4, 10, 0.5)]


def test_survival_curve_treats_ongoing_absences_as_right_censored(spark):
    # Absences of 2, 2 and 5 days end in a return visit; those of 3 and 8 days are right-censored on day 20.
    visits = [(1, 10), (1, 12), (1, 17), (2, 10), (2, 12), (3, 20)]
    curve_df = absence_survival_curve(
        table(spark, "basket_lines", [line(key, 0, day, 1) for key, day in visits]), 20
    )
    expected = [(2, 5, 2, 0.6), (3, 3, 0, 0.6), (5, 2, 1, 0.3), (8, 1, 0, 0.3)]
    assert collect_sorted_rows(curve_df) == [pytest.approx(row) for row in expected]


def test_revenue_bridge_reconciles_consecutive_periods(spark):
    receipts = [
        (1, 1, 1, 10),
        (1, 2, 29, 8),
        (1, 3, 30, 6),
        (2, 4, 28, 7),
        (2, 5, 85, 5),
        (3, 6, 56, 3),
    ]
    assert collect_sorted_rows(
        revenue_bridge(
            table(spark, "basket_lines", [line(*receipt) for receipt in receipts])
        )
    ) == [
        (1, 17, 17, 0, 0, 0, 0),
        (2, 17, 3, 0, 7, 10, -6),
        (3, 0, 0, 0, 17, 0, 0),
        (4, 5, 0, 5, 0, 0, 0),
    ]
