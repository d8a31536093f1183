"""DuckDB SQL equivalents of the `quality` plans."""

from shopperlens.plans.common_sql import REVENUE, quintile_sql, summary_stats_sql

BASKET_TOTALS = """
SELECT basket_id, coalesce(sum(sales_value), 0)::DECIMAL(28,2) AS basket_total, count(*) AS n_lines,
       count(*) FILTER (sales_value = 0) AS zero_lines
FROM basket_lines GROUP BY basket_id"""

DATA_QUALITY_REPORT = f"""
SELECT n_lines, households, baskets, min_day, max_day, min_sales, zero_rows, baskets_with_zero,
       fully_zero_baskets, 100 * fully_zero_baskets / nullif(baskets, 0) AS fully_zero_pct,
       demo_households, demo_households / nullif(households, 0) AS coverage
FROM (
    SELECT count(*) AS n_lines, count(DISTINCT household_key) AS households, count(DISTINCT basket_id) AS baskets,
           min(day) AS min_day, max(day) AS max_day, min(sales_value) AS min_sales,
           count(*) FILTER (sales_value = 0) AS zero_rows,
           count(DISTINCT basket_id) FILTER (sales_value = 0) AS baskets_with_zero,
           (SELECT count(*) FROM ({BASKET_TOTALS}) WHERE basket_total = 0) AS fully_zero_baskets,
           (SELECT count(*) FROM demographics) AS demo_households
    FROM basket_lines)"""

LINE_VALUE_SUMMARY = summary_stats_sql(
    "basket_lines", "sales_value", "retail_disc", "coupon_disc", "coupon_match_disc"
)

ORDINAL_RANK = f"""
SELECT basket_id, basket_total, row_number() OVER (ORDER BY basket_total, basket_id) AS ordinal
FROM ({BASKET_TOTALS})"""

QUANTILE_BY_RANK = f"""
SELECT *, 6 - bin AS reversed_bin
FROM (SELECT basket_id, n_lines, {quintile_sql("row_number() OVER (ORDER BY n_lines, basket_id)")} AS bin
      FROM ({BASKET_TOTALS}) WINDOW everyone AS ())"""

QUANTILE_BY_VALUE = f"""
SELECT household_key, basket_id, sales_value,
       CASE WHEN sales_value IS NOT NULL
            THEN {quintile_sql("rank() OVER (ORDER BY sales_value NULLS LAST)", "count(sales_value) OVER ()")} END AS bin
FROM basket_lines"""


def _key_violations_sql(check_name: str, table: str, key: str, condition: str) -> str:
    return f"""
    SELECT '{check_name}' AS check_name, count(*) AS bad_keys, coalesce(sum(n), 0)::BIGINT AS bad_rows
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key} HAVING {condition})"""


def _orphan_keys_sql(check_name: str, table: str, key: str, parent: str) -> str:
    return _key_violations_sql(
        check_name,
        table,
        key,
        f"{key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent})",
    )


KEY_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _orphan_keys_sql(
            "demographics_household", "demographics", "household_key", "basket_lines"
        ),
        _orphan_keys_sql(
            "targets_household", "campaign_targets", "household_key", "basket_lines"
        ),
        _orphan_keys_sql(
            "redemptions_household",
            "coupon_redemptions",
            "household_key",
            "basket_lines",
        ),
        _orphan_keys_sql(
            "targets_campaign", "campaign_targets", "campaign", "campaigns"
        ),
        _orphan_keys_sql(
            "redemptions_campaign", "coupon_redemptions", "campaign", "campaigns"
        ),
        _orphan_keys_sql("lines_product", "basket_lines", "product_id", "products"),
        _key_violations_sql(
            "targets_repeated",
            "campaign_targets",
            "household_key, campaign",
            "count(*) > 1",
        ),
        _key_violations_sql(
            "basket_households",
            "basket_lines",
            "basket_id",
            "count(DISTINCT household_key) > 1",
        ),
        _key_violations_sql(
            "basket_days", "basket_lines", "basket_id", "count(DISTINCT day) > 1"
        ),
    ]
)

REDEMPTION_VALIDITY_AUDIT = """
SELECT r.household_key, r.coupon_upc, r.campaign, r.day,
       CASE WHEN r.coupon_upc IS NULL OR r.campaign IS NULL OR r.day IS NULL THEN 'incomplete'
            WHEN c.campaign IS NULL THEN 'unknown_campaign'
            WHEN NOT EXISTS (FROM campaign_targets t
                             WHERE t.household_key = r.household_key AND t.campaign = r.campaign) THEN 'not_targeted'
            WHEN r.day NOT BETWEEN c.start_day AND c.end_day THEN 'outside_window'
            WHEN NOT EXISTS (FROM basket_lines l
                             WHERE l.household_key = r.household_key AND l.day = r.day) THEN 'no_trip'
            ELSE 'valid' END AS status
FROM coupon_redemptions r LEFT JOIN campaigns c ON c.campaign = r.campaign"""

SHARED_CARD_AUDIT = f"""
SELECT household_key, count(DISTINCT day) AS visit_days, count(DISTINCT day) FILTER (trips > 3) AS crowded_days,
       max(trips) AS peak_daily_trips, {REVENUE} AS revenue, crowded_days / visit_days AS crowded_share
FROM (SELECT *, count(DISTINCT basket_id) OVER (PARTITION BY household_key, day) AS trips FROM basket_lines)
GROUP BY household_key HAVING max(trips) > 3"""

CLEAN_DISCOUNTS = """
SELECT * REPLACE (CASE WHEN l.retail_disc > 0 THEN 0 ELSE l.retail_disc END AS retail_disc),
       (l.retail_disc > 0) IS TRUE AS corrected
FROM basket_lines l"""
