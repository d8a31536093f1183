"""DuckDB SQL equivalents of the `maintenance` plans, computed as a full refresh over all lines."""

from shopperlens.plans.common_sql import (
    WITH_SEGMENTS,
    label_segments_sql,
    metrics_sql,
    segments_sql,
    segments_as_of_sql,
)

INCREMENTAL_METRICS_MERGE = f"""
SELECT * FROM ({metrics_sql()})
JOIN (SELECT household_key, count(*) AS n_lines, max(load_day) AS last_load_day
      FROM basket_lines GROUP BY household_key) USING (household_key)"""

SEGMENT_TABLE_UPSERT = f"""{WITH_SEGMENTS},
published AS ({segments_sql("(FROM basket_lines WHERE load_day <= 681)")})
SELECT household_key, s.r_score, s.f_score, s.m_score, s.segment, p.segment AS previous_segment,
       CASE WHEN p.segment IS NULL THEN 'inserted'
            WHEN [s.r_score, s.f_score, s.m_score] != [p.r_score, p.f_score, p.m_score] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM segments s LEFT JOIN published p USING (household_key)"""

SEGMENT_SNAPSHOT_BACKFILL = " UNION ALL ".join(
    f"SELECT {day} AS snapshot_day, * FROM ({segments_as_of_sql(day)})"
    for day in (74, 165, 256, 347, 438, 529, 620, 711)
)

SEGMENT_HISTORY_MERGE = f"""
SELECT household_key, snapshot_day AS valid_from_day, lead(snapshot_day) OVER runs AS valid_to_day, segment,
       lead(snapshot_day) OVER runs IS NULL AS is_current
FROM (FROM ({SEGMENT_SNAPSHOT_BACKFILL})
      QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY household_key ORDER BY snapshot_day))
WINDOW runs AS (PARTITION BY household_key ORDER BY snapshot_day)"""

FROZEN_EDGE_SCORES = label_segments_sql(f"""
WITH edges AS (
    SELECT max(recency_days) FILTER (6 - r_score <= b) AS r, max(frequency) FILTER (f_score <= b) AS f,
           max(coalesce(monetary, 0)) FILTER (m_score <= b) AS m
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS b FROM ({segments_as_of_sql(620)})) GROUP BY b)
SELECT *, (SELECT 5 - count(*) FROM edges WHERE r < recency_days)::INTEGER AS r_score,
       (SELECT 1 + count(*) FROM edges WHERE f < frequency)::INTEGER AS f_score,
       (SELECT 1 + count(*) FROM edges WHERE m < coalesce(monetary, 0))::INTEGER AS m_score
FROM ({metrics_sql()})""")
