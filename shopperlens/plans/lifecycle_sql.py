"""DuckDB SQL equivalents of the `lifecycle` plans."""

from shopperlens.plans.common_sql import REVENUE, WITH_SEGMENTS, segments_as_of_sql

VISIT_CADENCE = """
SELECT count(*) AS households, median(gap) AS median_gap_days, (SELECT count(*) FROM campaigns) AS campaigns,
       (SELECT avg(end_day::BIGINT - start_day + 1) FROM campaigns) AS avg_days
FROM (SELECT (max(day) - min(day)) / (count(DISTINCT day) - 1) AS gap
      FROM basket_lines GROUP BY household_key HAVING count(DISTINCT day) >= 2)"""

COHORT_RETENTION = f"""
WITH periods AS (SELECT *, (floor((day - 1) / 28) + 1)::INTEGER AS period FROM basket_lines),
cohorts AS (
    SELECT household_key, min(period) AS cohort, count(*) OVER (PARTITION BY min(period)) AS cohort_size
    FROM periods GROUP BY household_key)
SELECT cohort, period - cohort AS age, cohort_size, count(DISTINCT household_key) AS active_households,
       count(DISTINCT household_key) / cohort_size AS retention, {REVENUE} AS revenue
FROM periods JOIN cohorts USING (household_key) GROUP BY cohort, age, cohort_size"""

ROLLING_ACTIVE_HOUSEHOLDS = f"""{WITH_SEGMENTS},
calendar AS (SELECT segment, unnest(range(1, 712))::INTEGER AS day FROM (SELECT DISTINCT segment FROM segments)),
covered AS (
    SELECT segment, household_key, sales_value, unnest(range(l.day, l.day + 28)) AS day
    FROM basket_lines l JOIN segments USING (household_key))
SELECT segment, calendar.day, count(DISTINCT household_key) AS active_households, {REVENUE} AS revenue
FROM calendar LEFT JOIN covered USING (segment, day) GROUP BY segment, calendar.day"""

OVERDUE_HOUSEHOLDS = f"""{WITH_SEGMENTS},
gaps AS (
    SELECT household_key, day - lag(day) OVER (PARTITION BY household_key ORDER BY day) AS gap
    FROM (SELECT DISTINCT household_key, day FROM basket_lines))
SELECT household_key, segment, recency_days, median(gap) AS median_gap_days, max(gap) AS longest_gap_days,
       recency_days > 3 * median(gap) AS overdue
FROM gaps JOIN segments USING (household_key) GROUP BY household_key, segment, recency_days HAVING count(*) >= 3"""

RETURN_CURVE = """
WITH visits AS (SELECT DISTINCT household_key, day FROM basket_lines WHERE day <= 711),
absences AS (
    SELECT coalesce(later.day, 711) - v.day AS length, later.day IS NOT NULL AS ended
    FROM visits v ASOF LEFT JOIN visits later ON later.household_key = v.household_key AND later.day > v.day
    WHERE v.day < 711),
steps AS (
    SELECT days_away, count(*) AS watched, count(*) FILTER (ended AND length = days_away) AS returned
    FROM (SELECT DISTINCT length AS days_away FROM absences) JOIN absences ON length >= days_away
    GROUP BY days_away)
SELECT *, product(1 - returned / watched) OVER (ORDER BY days_away) AS still_away FROM steps"""

WINBACK_AUDIENCE = f"""{WITH_SEGMENTS},
favourites AS (
    SELECT household_key, category FROM basket_lines JOIN products USING (product_id)
    WHERE sales_value > 0 AND category IS NOT NULL GROUP BY household_key, category
    QUALIFY row_number() OVER (PARTITION BY household_key ORDER BY sum(sales_value) DESC, category) = 1)
SELECT household_key, segment, recency_days, monetary,
       row_number() OVER (PARTITION BY segment ORDER BY monetary DESC NULLS LAST, household_key) AS call_order,
       category AS top_category
FROM segments LEFT JOIN favourites USING (household_key)
WHERE segment IN ('At Risk', 'Lost') AND household_key NOT IN (SELECT household_key FROM campaign_targets)"""

SEGMENT_MIGRATION = f"""{WITH_SEGMENTS},
earlier AS ({segments_as_of_sql(620)}),
since AS (SELECT household_key, {REVENUE} AS spend FROM basket_lines WHERE day > 620 GROUP BY household_key)
SELECT coalesce(earlier.segment, 'Not yet seen') AS from_segment, segments.segment AS to_segment,
       count(*) AS households, count(*) / sum(count(*)) OVER (PARTITION BY earlier.segment) AS share,
       coalesce(sum(spend), 0)::DECIMAL(28,2) AS revenue
FROM segments LEFT JOIN earlier USING (household_key) LEFT JOIN since USING (household_key)
GROUP BY earlier.segment, segments.segment"""

SEGMENT_MIX_FORECAST = f"""
WITH RECURSIVE
moves AS ({SEGMENT_MIGRATION}),
named AS (
    SELECT unnest(['Champions', 'Loyal', 'Potential Loyalists', 'At Risk', 'New Customers', 'Lost',
                   'One-time Buyers', 'Low Value']) AS segment),
chances AS (
    SELECT from_segment, to_segment, share FROM moves
    UNION ALL
    SELECT segment, segment, (segment NOT IN (SELECT from_segment FROM moves))::INTEGER FROM named),
forecast AS (
    SELECT 0 AS quarters_ahead, segment, coalesce(sum(households), 0)::DOUBLE AS expected_households
    FROM named LEFT JOIN moves ON to_segment = segment GROUP BY segment
    UNION ALL
    SELECT quarters_ahead + 1, to_segment, sum(expected_households * share)
    FROM forecast JOIN chances ON from_segment = segment WHERE quarters_ahead < 8
    GROUP BY quarters_ahead, to_segment)
SELECT * FROM forecast"""
