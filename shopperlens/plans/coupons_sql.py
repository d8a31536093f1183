"""DuckDB reference queries for `coupons`."""

from shopperlens.plans.common_sql import (
    INCOME_BANDS,
    WITH_SEGMENTS,
    round_half_even_sql,
)

_WITH_COUNTS = f"""{WITH_SEGMENTS},
counts AS (
    SELECT *, (SELECT count(coupon_upc) FROM coupon_redemptions r WHERE r.household_key = s.household_key) AS n
    FROM segments s)"""

HOUSEHOLD_REDEMPTIONS = f"""{_WITH_COUNTS}
SELECT household_key, segment, n AS redemption_count, (n > 0)::INTEGER AS redeemed FROM counts"""

COUPON_REDEMPTION_REPORT = f"""{_WITH_COUNTS}
SELECT *, (SELECT avg((n > 0)::INTEGER) FROM counts) AS overall_rate,
       row_number() OVER (ORDER BY redemption_rate DESC, segment)::INTEGER AS rate_order,
       row_number() OVER (ORDER BY avg_redemptions DESC, segment)::INTEGER AS avg_order
FROM (SELECT segment, count(*) AS households, {round_half_even_sql("avg((n > 0)::INTEGER)", 3)} AS redemption_rate,
             {round_half_even_sql("avg(n)", 2)} AS avg_redemptions
      FROM counts GROUP BY segment)"""

REDEMPTION_CONCENTRATION = f"""{_WITH_COUNTS}
SELECT coalesce(sum(n) FILTER (segment = 'Champions'), 0)::BIGINT AS focus_redemptions,
       coalesce(sum(n) FILTER (segment != 'Champions'), 0)::BIGINT AS other_redemptions,
       focus_redemptions / nullif(sum(n), 0) AS redemption_share,
       avg((segment = 'Champions')::INTEGER) AS household_share
FROM counts"""

REDEMPTION_CORRELATIONS = f"""{_WITH_COUNTS},
banded AS (
    SELECT n, frequency, list_position({INCOME_BANDS}, income_desc) AS band
    FROM counts LEFT JOIN demographics USING (household_key))
SELECT count(*) AS households, nullif(corr(n, frequency), 'NaN'::DOUBLE) AS corr_frequency,
       count(band) AS income_households, nullif(corr(n, band), 'NaN'::DOUBLE) AS corr_income
FROM banded"""

COUPON_VALUE_SHARE = f"""{WITH_SEGMENTS}
SELECT *, coupon_value::DOUBLE / nullif(sum(coupon_value) OVER (), 0) AS share
FROM (SELECT segment,
             (-coalesce(sum(coupon_disc), 0) - coalesce(sum(coupon_match_disc), 0))::DECIMAL(28,2) AS coupon_value
      FROM basket_lines JOIN segments USING (household_key) GROUP BY segment)"""

COUPON_LOYALTY_REPORT = f"""{WITH_SEGMENTS},
purchases AS (
    SELECT household_key, product_id, day::BIGINT AS day, coalesce(min(coupon_disc) < 0, false) AS couponed
    FROM basket_lines WHERE product_id IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT p.*, min(o.day) = p.day AS is_first,
           bool_or(NOT o.couponed AND o.day - p.day BETWEEN 1 AND 91)::INTEGER AS repeated
    FROM purchases p JOIN purchases o USING (household_key, product_id)
    GROUP BY p.household_key, p.product_id, p.day, p.couponed)
SELECT segment, department, count(*) FILTER (couponed) AS coupon_purchases,
       count(*) FILTER (couponed AND is_first) AS coupon_firsts,
       count(*) FILTER (couponed AND is_first AND day <= 620) AS followed,
       avg(repeated) FILTER (couponed AND is_first AND day <= 620) AS repeat_rate,
       count(*) FILTER (NOT couponed AND is_first AND day <= 620) AS plain_followed,
       avg(repeated) FILTER (NOT couponed AND is_first AND day <= 620) AS plain_repeat_rate
FROM judged JOIN segments USING (household_key) LEFT JOIN products USING (product_id)
GROUP BY segment, department HAVING bool_or(couponed)"""

PROMOTION_WASTE_REPORT = f"""{WITH_SEGMENTS},
sent AS (
    SELECT segment, count(*) AS n, count(*) - count(unit_cost) AS free, sum(unit_cost) AS cost
    FROM (SELECT DISTINCT household_key, campaign FROM campaign_targets)
    JOIN segments USING (household_key) LEFT JOIN campaign_costs USING (campaign) GROUP BY segment),
means AS (SELECT household_key, mailed, avg(spend) AS mean FROM mailing_trials WHERE spend IS NOT NULL GROUP BY ALL),
tried AS (
    SELECT segment, count(*) AS n, avg(m.mean - u.mean) AS lift, stddev_samp(m.mean - u.mean) AS spread,
           sum(u.mean) / nullif(sum(m.mean), 0) AS anyway_share
    FROM means m JOIN means u USING (household_key) JOIN segments USING (household_key)
    WHERE m.mailed AND NOT u.mailed GROUP BY segment)
SELECT segment, coalesce(sent.n, 0) AS mailings, coalesce(free, 0) AS unpriced,
       coalesce(cost, 0)::DECIMAL(28,2) AS mailing_cost, coupon_value, coalesce(tried.n, 0) AS tested, lift,
       spread / sqrt(tried.n) AS lift_se, anyway_share, mailings * lift - mailing_cost AS projected_return
FROM ({COUPON_VALUE_SHARE}) LEFT JOIN sent USING (segment) LEFT JOIN tried USING (segment)"""
