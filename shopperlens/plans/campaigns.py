"""Campaign targeting, response and effect queries."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses import campaign_effects, campaigns
from shopperlens.analyses.holdout import holdout_readout
from shopperlens.analyses.mailing_plan import reallocate_mailings
from shopperlens.plans.common import current_segments
from shopperlens.sources.tables import Tables


def campaign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mailing with the start and end day of its campaign."""
    tables = Tables(spark, data_dir)
    return campaigns.campaign_windows(tables.targets, tables.campaigns)


def in_window_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items that mailed households purchased within the campaign window."""
    return campaigns.in_window_lines(*_load_campaign_inputs(Tables(spark, data_dir)))


def campaign_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-window line items per responding household and campaign."""
    return campaigns.count_in_window_lines(
        *_load_campaign_inputs(Tables(spark, data_dir))
    )


def campaign_response_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each distinct mailing by whether the household made a purchase during the campaign."""
    return campaigns.response_flags(
        *_load_campaign_inputs(Tables(spark, data_dir))
    ).drop("in_window_rows")


def campaign_response_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response metrics across all campaigns."""
    return campaigns.response_overall(
        campaigns.response_flags(*_load_campaign_inputs(Tables(spark, data_dir)))
    )


def campaign_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response rate and targeting volume per segment, along with the overall rate."""
    tables = Tables(spark, data_dir)
    return campaigns.response_by_segment(
        campaigns.response_flags(*_load_campaign_inputs(tables)),
        current_segments(tables),
    )


def segment_targeting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count targeted and untargeted households per segment."""
    tables = Tables(spark, data_dir)
    return campaigns.targeting_gap(current_segments(tables), tables.targets)


def campaign_type_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct campaigns and targeted households per campaign type."""
    return campaigns.type_reach(Tables(spark, data_dir).targets)


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count targeted, responding and redeeming households per campaign."""
    tables = Tables(spark, data_dir)
    return campaigns.funnel(*_load_campaign_inputs(tables), tables.redemptions)


def campaign_exposure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each household's campaign windows into contiguous exposure intervals."""
    tables = Tables(spark, data_dir)
    return campaigns.exposure_intervals(tables.targets, tables.campaigns)


def campaign_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute in-window revenue by campaign and segment, splitting it between overlapping campaigns."""
    tables = Tables(spark, data_dir)
    return campaigns.revenue_attribution(
        *_load_campaign_inputs(tables), current_segments(tables)
    )


def baseline_response_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's response rate with its pre-campaign baseline purchase rate."""
    tables = Tables(spark, data_dir)
    return campaign_effects.baseline_response(
        *_load_campaign_inputs(tables), current_segments(tables)
    )


def campaign_spend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's spend lift as a difference-in-differences of mailed and unmailed households."""
    return campaign_effects.spend_lift(*_load_campaign_inputs(Tables(spark, data_dir)))


def matched_control_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each mailed household to the unmailed household with the nearest baseline spend."""
    return campaign_effects.match_controls(
        *_load_campaign_inputs(Tables(spark, data_dir))
    )


def control_group_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 10% of each mailing list to the control group, stratified by segment."""
    tables = Tables(spark, data_dir)
    return campaign_effects.assign_control_group(
        tables.targets, current_segments(tables)
    )


def control_group_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mailed and holdout household spend per campaign, and report the minimum detectable effect."""
    tables = Tables(spark, data_dir)
    return holdout_readout(
        tables.purchases(), control_group_draw(spark, data_dir), tables.campaigns
    )


def mailing_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who loses and who gains when 35% of the Champions' mailings go to At Risk and Potential Loyalists."""
    tables = Tables(spark, data_dir)
    return reallocate_mailings(current_segments(tables), tables.targets)


def _load_campaign_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.purchases(), tables.targets, tables.campaigns
