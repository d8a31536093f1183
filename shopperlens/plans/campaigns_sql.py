"""DuckDB reference queries for `campaigns`. Control group assignment is random, so tests check its properties."""

from shopperlens.plans.common_sql import (
    PAID_AMOUNT,
    REVENUE,
    WITH_SEGMENTS,
    round_half_even_sql,
)

DISTINCT_MAILINGS = "(SELECT DISTINCT household_key, campaign FROM campaign_targets)"

_BASELINES = """(
    SELECT campaign, start_day, end_day, start_day - (end_day::BIGINT - start_day + 1) AS baseline_day
    FROM campaigns WHERE start_day <= end_day)"""

CAMPAIGN_WINDOWS = """
SELECT household_key, campaign, t.description, start_day, end_day
FROM campaign_targets t LEFT JOIN campaigns USING (campaign)"""

IN_WINDOW_TRANSACTIONS = f"""
SELECT w.*, basket_id, day FROM ({CAMPAIGN_WINDOWS}) w JOIN basket_lines USING (household_key)
WHERE day BETWEEN start_day AND end_day"""

CAMPAIGN_RESPONDERS = f"""
SELECT household_key, campaign, count(*) AS txn_count, 1 AS responded
FROM ({IN_WINDOW_TRANSACTIONS}) GROUP BY household_key, campaign"""

CAMPAIGN_RESPONSE_FLAGS = f"""
SELECT DISTINCT household_key, campaign, description, coalesce(responded, 0) AS responded
FROM campaign_targets LEFT JOIN ({CAMPAIGN_RESPONDERS}) USING (household_key, campaign)"""

CAMPAIGN_RESPONSE_OVERALL = f"""
WITH matched AS ({IN_WINDOW_TRANSACTIONS})
SELECT count(*) AS pairs, count(*) FILTER (f.responded = 1) AS responded,
       count(*) FILTER (f.responded = 0) AS not_responded, avg(f.responded) AS response_rate,
       (SELECT count(*) FROM matched) AS in_window_rows,
       (SELECT count(DISTINCT household_key) FROM matched) AS responding_households
FROM ({CAMPAIGN_RESPONSE_FLAGS}) f"""

CAMPAIGN_RESPONSE_REPORT = f"""{WITH_SEGMENTS}, flags AS ({CAMPAIGN_RESPONSE_FLAGS})
SELECT *, (SELECT avg(responded) FROM flags) AS overall_rate,
       row_number() OVER (ORDER BY response_rate DESC, segment)::INTEGER AS sort_order
FROM (SELECT segment, count(*) AS pairs, count(DISTINCT household_key) AS targeted_households,
             {round_half_even_sql("avg(responded)", 3)} AS response_rate
      FROM flags JOIN segments USING (household_key) GROUP BY segment)"""

SEGMENT_TARGETING_GAP = f"""{WITH_SEGMENTS}
SELECT segment, count(*) AS households, count(*) FILTER (mailed) AS reached,
       count(*) FILTER (NOT mailed) AS unreached, avg(mailed::INTEGER) AS reach_rate
FROM (SELECT segment, household_key IN (SELECT household_key FROM campaign_targets) AS mailed FROM segments)
GROUP BY segment"""

CAMPAIGN_TYPE_REACH = """
SELECT description, count(DISTINCT campaign) AS campaigns, count(DISTINCT household_key) AS households
FROM campaign_targets GROUP BY description"""

MAILING_OUTCOMES = f"""
SELECT m.household_key, m.campaign, (count(day) > 0)::INTEGER AS responded, min(day) AS first_response_day,
       {REVENUE} AS revenue
FROM {DISTINCT_MAILINGS} m
LEFT JOIN campaigns USING (campaign)
LEFT JOIN basket_lines l ON l.household_key = m.household_key AND day BETWEEN start_day AND end_day
GROUP BY m.household_key, m.campaign"""

CAMPAIGN_FUNNEL = f"""
WITH redeemers AS (
    SELECT DISTINCT household_key, campaign, 1 AS handed_in FROM coupon_redemptions WHERE coupon_upc IS NOT NULL),
outcomes AS (FROM ({MAILING_OUTCOMES}) LEFT JOIN redeemers USING (household_key, campaign))
SELECT campaign, description, count(household_key) AS targeted, count(*) FILTER (o.responded = 1) AS responded,
       count(handed_in) FILTER (o.responded = 1) AS redeemed, coalesce(sum(o.revenue), 0)::DECIMAL(28,2) AS revenue
FROM campaigns LEFT JOIN outcomes o USING (campaign) GROUP BY campaign, description"""

CAMPAIGN_EXPOSURE_SPELLS = f"""
WITH windows AS (FROM {DISTINCT_MAILINGS} JOIN {_BASELINES} USING (campaign)),
openings AS (
    SELECT *,
           (SELECT count(*) FROM windows o
            WHERE o.household_key = w.household_key AND w.start_day BETWEEN o.start_day AND o.end_day) AS depth,
           NOT EXISTS (FROM windows o WHERE o.household_key = w.household_key
                       AND w.start_day::BIGINT - 1 BETWEEN o.start_day AND o.end_day) AS opens
    FROM windows w),
spells AS (
    SELECT *, max(start_day) FILTER (opens) OVER (PARTITION BY household_key ORDER BY start_day) AS spell_start
    FROM openings)
SELECT household_key, spell_start, max(end_day) AS spell_end, count(*) AS campaigns, max(depth) AS peak_campaigns
FROM spells GROUP BY household_key, spell_start"""

CAMPAIGN_REVENUE_ATTRIBUTION = f"""{WITH_SEGMENTS},
numbered AS (SELECT *, row_number() OVER () AS line FROM basket_lines WHERE sales_value > 0),
touched AS (
    SELECT household_key, campaign, sales_value, count(*) OVER (PARTITION BY line) AS touches
    FROM numbered JOIN {DISTINCT_MAILINGS} USING (household_key) JOIN campaigns USING (campaign)
    WHERE day BETWEEN start_day AND end_day)
SELECT campaign, segment, {REVENUE} AS touched_revenue,
       sum(if(touches = 1, sales_value, 0))::DECIMAL(28,2) AS sole_revenue,
       sum(sales_value::DOUBLE / touches) AS attributed_revenue
FROM touched JOIN segments USING (household_key) GROUP BY campaign, segment"""

BASELINE_RESPONSE_BY_SEGMENT = f"""{WITH_SEGMENTS},
flags AS (
    SELECT segment,
           EXISTS (FROM basket_lines l
                   WHERE l.household_key = m.household_key AND day BETWEEN start_day AND end_day) AS during,
           EXISTS (FROM basket_lines l
                   WHERE l.household_key = m.household_key AND day >= baseline_day AND day < start_day) AS earlier
    FROM {DISTINCT_MAILINGS} m JOIN {_BASELINES} USING (campaign) JOIN segments USING (household_key))
SELECT segment, count(*) AS pairs, avg(during::INTEGER) AS response_rate, avg(earlier::INTEGER) AS baseline_rate,
       count(*) FILTER (during AND NOT earlier) AS gained, count(*) FILTER (earlier AND NOT during) AS dropped
FROM flags GROUP BY segment"""

_SPEND = f"""
    SELECT campaign, household_key, bool_or(m.campaign IS NOT NULL) AS mailed,
           coalesce(sum({PAID_AMOUNT}) FILTER (day >= baseline_day AND day < start_day), 0)::DECIMAL(28,2) AS baseline_spend,
           coalesce(sum({PAID_AMOUNT}) FILTER (day >= start_day), 0)::DECIMAL(28,2) AS window_spend
    FROM {_BASELINES} JOIN basket_lines ON day <= end_day LEFT JOIN {DISTINCT_MAILINGS} m USING (household_key, campaign)
    GROUP BY campaign, household_key HAVING bool_or(day < start_day)"""

CAMPAIGN_SPEND_LIFT = f"""
SELECT *, targeted_change - untargeted_change AS lift
FROM (SELECT campaign, count(*) FILTER (mailed) AS targeted, count(*) FILTER (NOT mailed) AS untargeted,
             avg(window_spend - baseline_spend) FILTER (mailed) AS targeted_change,
             avg(window_spend - baseline_spend) FILTER (NOT mailed) AS untargeted_change
      FROM {_BASELINES} LEFT JOIN ({_SPEND}) USING (campaign) GROUP BY campaign)"""

MATCHED_CONTROL_PAIRS = f"""
WITH eligible AS (FROM ({_SPEND}) WHERE baseline_spend > 0)
SELECT m.campaign, m.household_key, m.baseline_spend, m.window_spend, c.household_key AS control_key,
       c.baseline_spend AS control_baseline_spend, c.window_spend AS control_window_spend
FROM eligible m LEFT JOIN eligible c ON c.campaign = m.campaign AND NOT c.mailed
WHERE m.mailed
QUALIFY row_number() OVER (PARTITION BY m.campaign, m.household_key
                           ORDER BY abs(c.baseline_spend - m.baseline_spend), c.household_key) = 1"""

MAILING_REALLOCATION = f"""{WITH_SEGMENTS},
mailed AS (
    SELECT household_key, segment, coalesce(monetary, 0) AS spend, count(campaign) AS mailings
    FROM segments LEFT JOIN {DISTINCT_MAILINGS} USING (household_key) GROUP BY household_key, segment, monetary),
cuts AS (
    SELECT household_key, -1 AS change, row_number() OVER (ORDER BY remaining DESC, spend, household_key) AS turn
    FROM (SELECT *, unnest(range(mailings)) AS remaining FROM mailed WHERE segment = 'Champions')),
takers AS (FROM mailed WHERE segment IN ('At Risk', 'Potential Loyalists')),
enough AS (SELECT max(mailings) + (SELECT count(*) FROM cuts) // greatest(count(*), 1) + 1 AS level FROM takers),
gains AS (
    SELECT household_key, 1 AS change, row_number() OVER (ORDER BY reached, spend DESC, household_key) AS turn
    FROM (SELECT *, unnest(range(mailings, level)) AS reached FROM takers, enough))
SELECT household_key, segment, mailings, (mailings + sum(change))::BIGINT AS planned_mailings
FROM (FROM cuts UNION ALL FROM gains) JOIN mailed USING (household_key)
WHERE turn <= 0.35 * (SELECT count(*) FROM cuts) AND EXISTS (FROM takers)
GROUP BY household_key, segment, mailings"""
