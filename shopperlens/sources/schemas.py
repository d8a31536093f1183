"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shopperlens.functions.money import AMOUNT

LONG = LongType()
INT = IntegerType()
TEXT = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, columns: Iterable[str]) -> StructType:
    """Return a schema containing only the given columns."""
    return StructType([schema[name] for name in columns])


BASKET_LINES_SCHEMA = build_schema(
    household_key=LONG,
    basket_id=LONG,
    day=INT,
    product_id=LONG,
    quantity=INT,
    store_id=LONG,
    sales_value=AMOUNT,
    retail_disc=AMOUNT,
    coupon_disc=AMOUNT,
    coupon_match_disc=AMOUNT,
    load_day=INT,
)
DEMOGRAPHICS_SCHEMA = build_schema(
    household_key=LONG,
    income_desc=TEXT,
    household_size_desc=TEXT,
    age_desc=TEXT,
    marital_status_code=TEXT,
    hh_comp_desc=TEXT,
    kid_category_desc=TEXT,
)
CAMPAIGNS_SCHEMA = build_schema(
    campaign=LONG, description=TEXT, start_day=INT, end_day=INT
)
CAMPAIGN_TARGETS_SCHEMA = build_schema(
    household_key=LONG, campaign=LONG, description=TEXT
)
CAMPAIGN_COSTS_SCHEMA = build_schema(campaign=LONG, unit_cost=AMOUNT)
MAILING_TRIALS_SCHEMA = build_schema(
    household_key=LONG, trial=LONG, mailed=BooleanType(), spend=AMOUNT
)
COUPON_REDEMPTIONS_SCHEMA = build_schema(
    household_key=LONG, coupon_upc=LONG, campaign=LONG, day=INT
)
PRODUCTS_SCHEMA = build_schema(
    product_id=LONG, department=TEXT, category=TEXT, product_desc=TEXT
)
TILL_FILES_SCHEMA = build_schema(file_id=LONG, file_name=TEXT, load_day=INT, body=TEXT)
SEGMENT_RULES_SCHEMA = build_schema(
    rule_id=LONG,
    rule_set=TEXT,
    priority=INT,
    segment=TEXT,
    r_min=INT,
    r_max=INT,
    f_min=INT,
    f_max=INT,
    m_min=INT,
    m_max=INT,
)

TABLE_SCHEMAS = {
    "basket_lines": BASKET_LINES_SCHEMA,
    "demographics": DEMOGRAPHICS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "campaign_targets": CAMPAIGN_TARGETS_SCHEMA,
    "campaign_costs": CAMPAIGN_COSTS_SCHEMA,
    "mailing_trials": MAILING_TRIALS_SCHEMA,
    "coupon_redemptions": COUPON_REDEMPTIONS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "till_files": TILL_FILES_SCHEMA,
    "segment_rules": SEGMENT_RULES_SCHEMA,
}

MONEY_COLUMNS = tuple(
    field.name for field in BASKET_LINES_SCHEMA if field.dataType == AMOUNT
)
DEMOGRAPHIC_ATTRIBUTES = tuple(DEMOGRAPHICS_SCHEMA.names[1:])
