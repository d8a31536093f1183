"""DuckDB SQL equivalents of the `scoring` plans."""

from shopperlens.plans.common_sql import (
    WITH_SEGMENTS,
    metrics_sql,
    round_half_even_sql,
    segments_sql,
    summary_stats_sql,
)

RFM_METRICS = metrics_sql()

RFM_METRIC_SUMMARY = summary_stats_sql(
    f"({RFM_METRICS})", "recency_days", "frequency", "monetary"
)

RFM_SEGMENTS = segments_sql()

RFM_SCORES = f"SELECT * EXCLUDE (segment) FROM ({RFM_SEGMENTS})"

SEGMENT_OVERVIEW_REPORT = f"""{WITH_SEGMENTS}
SELECT segment, count(*) AS households, count(*) / (SELECT count(*) FROM segments) AS share,
       {round_half_even_sql("avg(r_score)", 2)} AS avg_r, {round_half_even_sql("avg(f_score)", 2)} AS avg_f,
       {round_half_even_sql("avg(m_score)", 2)} AS avg_m,
       row_number() OVER (ORDER BY count(*) DESC, segment)::INTEGER AS sort_order
FROM segments GROUP BY segment"""

SEGMENTATION_AUDIT = f"""{WITH_SEGMENTS}
SELECT count(DISTINCT household_key) AS households, count(*) FILTER (monetary IS NULL) AS null_cells,
       min(rfm_score) AS min_score, max(rfm_score) AS max_score, avg(rfm_score) AS mean_score,
       count(*) FILTER (segment = 'Others') AS unclassified, count(*) AS overlay_rows,
       count(*) FILTER (coalesce(income_desc, '') = '') AS without_demographics
FROM segments LEFT JOIN demographics USING (household_key)"""

SCORE_BUCKET_SIZES = f"""{WITH_SEGMENTS}
SELECT score, count(*) FILTER (r_score = score) AS r_count, count(*) FILTER (f_score = score) AS f_count,
       count(*) FILTER (m_score = score) AS m_count
FROM (SELECT *, unnest(list_distinct([r_score, f_score, m_score])) AS score FROM segments) GROUP BY score"""

SCORE_DISTRIBUTION = f"{WITH_SEGMENTS} SELECT rfm_score, count(*) AS households FROM segments GROUP BY rfm_score"

BINNING_DIAGNOSTIC = f"""
WITH metrics AS (
    SELECT unnest(['recency_days', 'frequency', 'monetary']) AS metric,
           (100 * unnest([recency_days, frequency, monetary]))::HUGEINT AS v
    FROM ({RFM_METRICS})),
ranged AS (
    SELECT metric, v - min(v) OVER alike AS above, greatest(max(v) OVER alike - min(v) OVER alike, 1) AS width
    FROM metrics WHERE v IS NOT NULL WINDOW alike AS (PARTITION BY metric)),
binned AS (SELECT metric, greatest(1, (5 * above + width - 1) // width)::INTEGER AS bin, above FROM ranged),
bins AS (
    SELECT metric, unnest([1, 2, 3, 4, 5]) AS bin
    FROM (SELECT unnest(['recency_days', 'frequency', 'monetary']) AS metric))
SELECT metric, bin, count(above) AS households,
       count(above) / nullif(sum(count(above)) OVER (PARTITION BY metric), 0) AS share
FROM bins LEFT JOIN binned USING (metric, bin) GROUP BY metric, bin"""

RULE_SET_SEGMENTS = f"""{WITH_SEGMENTS},
asked AS (SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM segment_rules)) AS rule_set FROM segments)
SELECT household_key, a.rule_set, rule_id, coalesce(r.segment, 'Others') AS segment, a.segment AS standard_segment
FROM asked a LEFT JOIN segment_rules r
  ON r.rule_set = a.rule_set
 AND r_score BETWEEN coalesce(r_min, r_score) AND coalesce(r_max, r_score)
 AND f_score BETWEEN coalesce(f_min, f_score) AND coalesce(f_max, f_score)
 AND m_score BETWEEN coalesce(m_min, m_score) AND coalesce(m_max, m_score)
QUALIFY row_number() OVER (PARTITION BY household_key, a.rule_set ORDER BY priority, rule_id) = 1"""

STORE_SEGMENTS = segments_sql(
    "(FROM basket_lines WHERE store_id IS NOT NULL)", within="store_id"
)

DATED_ORDER_SEGMENTS = f"""
WITH purchases AS (
    SELECT o_custkey AS household_key, o_orderkey AS basket_id, o_orderdate::DATE - DATE '1970-01-01' AS day,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(18,2)) AS sales_value
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL)
{segments_sql("purchases", "(SELECT max(day) + 1 FROM purchases)")}"""
