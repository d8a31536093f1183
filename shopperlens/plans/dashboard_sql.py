"""DuckDB reference queries for `dashboard`."""

from shopperlens.plans.common_sql import REVENUE, WITH_SEGMENTS

HEADLINE_KPIS = f"""{WITH_SEGMENTS}
SELECT count(*) AS households, coalesce(sum(frequency), 0)::BIGINT AS baskets,
       coalesce(sum(monetary), 0)::DECIMAL(28,2) AS revenue,
       revenue::DOUBLE / nullif(baskets, 0) AS spend_per_trip,
       revenue::DOUBLE / nullif(households, 0) AS revenue_per_household,
       count(*) FILTER (segment IN ('At Risk', 'Lost')) AS churn_flagged,
       churn_flagged / nullif(households, 0) AS churn_share
FROM segments"""

SEGMENT_REVENUE_SHARE = f"""{WITH_SEGMENTS}
SELECT *, households / sum(households) OVER () AS household_share,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (SELECT segment, count(*) AS households, coalesce(sum(monetary), 0)::DECIMAL(28,2) AS revenue
      FROM segments GROUP BY segment)"""

SEGMENT_BASKET_METRICS = f"""{WITH_SEGMENTS}
SELECT segment, trips / households AS avg_visits, revenue::DOUBLE / trips AS spend_per_trip,
       n_lines / trips AS lines_per_trip
FROM (SELECT segment, count(DISTINCT household_key) AS households,
             count(DISTINCT (household_key, basket_id)) AS trips, {REVENUE} AS revenue, count(*) AS n_lines
      FROM basket_lines JOIN segments USING (household_key) GROUP BY segment)"""

MONTHLY_REVENUE = f"""
SELECT date_trunc('month', DATE '2021-01-01' + (day - 1))::DATE AS month, {REVENUE} AS revenue,
       count(DISTINCT basket_id) AS baskets, count(DISTINCT household_key) AS households
FROM basket_lines GROUP BY 1"""

REVENUE_CONCENTRATION = f"""{WITH_SEGMENTS}
SELECT *, row_number() OVER richer AS spend_rank, (sum(revenue) OVER richer)::DECIMAL(28,2) AS running_revenue,
       (sum(revenue) OVER richer)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS running_share
FROM (SELECT household_key, segment, coalesce(monetary, 0) AS revenue FROM segments)
WINDOW richer AS (ORDER BY revenue DESC, household_key)"""

_PAID_LINES = """basket_lines JOIN segments USING (household_key) LEFT JOIN products USING (product_id)
    WHERE sales_value > 0"""

SEGMENT_PRODUCT_MIX = f"""{WITH_SEGMENTS}
SELECT *, revenue::DOUBLE / sum(revenue) OVER (PARTITION BY segment) AS share
FROM (SELECT segment, category, {REVENUE} AS revenue FROM {_PAID_LINES} GROUP BY segment, category)"""

SEGMENT_TOP_PRODUCTS = f"""{WITH_SEGMENTS}
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY sum(sales_value) DESC, product_id)::INTEGER AS place,
       product_id, category, product_desc, {REVENUE} AS revenue, count(DISTINCT household_key) AS households
FROM {_PAID_LINES} AND product_id IS NOT NULL
GROUP BY segment, product_id, category, product_desc QUALIFY place <= 10"""

SEGMENT_SLICER_CUBE = f"""{WITH_SEGMENTS}
SELECT segment, income_desc, department, grouping(segment) = 1 AS all_segments,
       grouping(income_desc) = 1 AS all_incomes, grouping(department) = 1 AS all_departments,
       count(*) AS n_lines, count(DISTINCT household_key) AS households, count(DISTINCT basket_id) AS baskets,
       {REVENUE} AS revenue
FROM basket_lines JOIN segments USING (household_key) LEFT JOIN demographics USING (household_key)
LEFT JOIN products USING (product_id)
GROUP BY CUBE (segment, income_desc, department) HAVING count(*) > 0"""

SEGMENT_CATEGORY_AFFINITY = f"""{WITH_SEGMENTS},
held AS (
    SELECT DISTINCT segment, household_key, basket_id, category
    FROM basket_lines JOIN segments USING (household_key) LEFT JOIN products USING (product_id)),
counted AS (SELECT *, count(*) OVER (PARTITION BY segment, category) AS holders FROM held),
totals AS (SELECT segment, count(DISTINCT (household_key, basket_id)) AS n FROM held GROUP BY segment)
SELECT segment, a.category AS category_a, b.category AS category_b, count(*) AS trips, count(*) / n AS support,
       count(*) / a.holders AS confidence, count(*) * n / (a.holders * b.holders) AS lift
FROM counted a JOIN counted b USING (segment, household_key, basket_id) JOIN totals USING (segment)
WHERE a.category < b.category
GROUP BY segment, a.category, b.category, a.holders, b.holders, n HAVING count(*) >= 5"""

FREQUENT_CATEGORY_SETS = """
WITH RECURSIVE
held AS (
    SELECT DISTINCT basket_id, category FROM basket_lines JOIN products USING (product_id)
    WHERE category IS NOT NULL),
totals AS (SELECT count(DISTINCT basket_id) AS n, greatest(20, n / 100) AS enough FROM basket_lines),
grown AS (
    SELECT basket_id, [category] AS categories FROM held
    QUALIFY count(*) OVER (PARTITION BY category) >= (SELECT enough FROM totals)
    UNION ALL
    SELECT basket_id, list_append(categories, category) FROM grown JOIN held USING (basket_id)
    WHERE category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= (SELECT enough FROM totals))
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM totals) AS support
FROM grown GROUP BY categories"""

REVENUE_BRIDGE = """
WITH active AS (
    SELECT household_key, (floor((day - 1) / 28) + 1)::INTEGER AS period, count(DISTINCT basket_id) AS trips,
           coalesce(sum(sales_value) FILTER (sales_value > 0), 0) AS spend
    FROM basket_lines GROUP BY ALL),
moves AS (
    SELECT period, sum(a.spend) AS revenue, sum(a.spend) FILTER (period = joined) AS gained,
           sum(a.spend) FILTER (period > joined AND b.trips IS NULL) AS regained,
           sum(b.spend) FILTER (a.trips IS NULL) AS lost,
           sum(b.spend) FILTER (a.trips > 0) AS s0, sum(b.trips) FILTER (a.trips > 0) AS t0,
           sum(a.spend) FILTER (b.trips > 0) AS s1, sum(a.trips) FILTER (b.trips > 0) AS t1
    FROM active a FULL JOIN (SELECT * REPLACE (period + 1 AS period) FROM active) b USING (household_key, period)
    JOIN (SELECT household_key, min(period) AS joined FROM active GROUP BY ALL) USING (household_key)
    GROUP BY period)
SELECT period::INTEGER AS period, coalesce(revenue, 0)::DECIMAL(28,2) AS revenue,
       coalesce(gained, 0)::DECIMAL(28,2) AS new_revenue, coalesce(regained, 0)::DECIMAL(28,2) AS returned_revenue,
       coalesce(lost, 0)::DECIMAL(28,2) AS lapsed_revenue, coalesce((t1 - t0) * s0::DOUBLE / t0, 0) AS frequency_effect,
       coalesce((s1 * t0::BIGINT - s0 * t1::BIGINT)::DOUBLE / t0, 0) AS basket_effect
FROM (SELECT unnest(generate_series(min(period), max(period))) AS period FROM active) LEFT JOIN moves USING (period)"""
