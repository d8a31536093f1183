"""DuckDB SQL equivalents of the `streams` plans, computing their final results in batch over the full tables."""

from shopperlens.plans.campaigns_sql import MAILING_OUTCOMES
from shopperlens.plans.common_sql import LINES_WITH_RESENT, PAID_AMOUNT, segments_sql

STREAM_SEGMENT_REFRESH = segments_sql()

STREAM_WEEKLY_REVENUE = f"""
SELECT week, store_id,
       count(*) FILTER (NOT late) AS n_lines, coalesce(sum({PAID_AMOUNT}) FILTER (NOT late), 0)::DECIMAL(28,2) AS revenue,
       count(*) FILTER (late) AS late_lines, coalesce(sum({PAID_AMOUNT}) FILTER (late), 0)::DECIMAL(28,2) AS late_revenue
FROM (SELECT *, (floor((day - 1) / 7) + 1)::INTEGER AS week, load_day > 7 * week + 7 AS late FROM basket_lines)
GROUP BY week, store_id"""

STREAM_BASKET_TOTALS = f"""
SELECT basket_id, count(*) FILTER (NOT resent) AS n_lines, count(*) FILTER (resent) AS resent_lines,
       coalesce(sum(sales_value) FILTER (NOT resent), 0)::DECIMAL(28,2) AS basket_total,
       basket_total = 0 AS fully_zero
FROM ({LINES_WITH_RESENT}) GROUP BY basket_id"""

STREAM_CAMPAIGN_RESPONSE = MAILING_OUTCOMES

STREAM_REDEMPTION_TRIPS = """
SELECT r.household_key, coupon_upc, r.day, l.day AS trip_day, basket_id
FROM coupon_redemptions r
LEFT JOIN basket_lines l ON l.household_key = r.household_key AND coupon_disc < 0 AND l.day BETWEEN r.day - 3 AND r.day
WHERE coupon_upc IS NOT NULL AND r.day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.household_key, coupon_upc, r.day ORDER BY l.day DESC, basket_id) = 1"""

STREAM_LAPSE_ALERTS = """
SELECT household_key, day AS last_visit_day, day + 60 AS alert_day,
       lead(day) OVER (PARTITION BY household_key ORDER BY day) AS return_day
FROM (SELECT DISTINCT household_key, day FROM basket_lines)
QUALIFY coalesce(return_day > alert_day, true) AND alert_day <= (SELECT max(day) FROM basket_lines)"""
