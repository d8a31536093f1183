"""DuckDB SQL shared by the `*_sql` modules.

These reference queries are deliberately naive, using global windows and row-level joins. They share no code
with the Spark jobs, so they serve as an independent test oracle.
"""

PAID_AMOUNT = "CASE WHEN sales_value > 0 THEN sales_value END"
REVENUE = f"coalesce(sum({PAID_AMOUNT}), 0)::DECIMAL(28,2)"

INCOME_BANDS = """['Under 15K', '15-24K', '25-34K', '35-49K', '50-74K', '75-99K', '100-124K', '125-149K',
    '150-174K', '175-199K', '200-249K', '250K+']"""

SEGMENT_CASE_EXPR = """
    CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
         WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal'
         WHEN r_score >= 4 AND f_score IN (2, 3) THEN 'Potential Loyalists'
         WHEN r_score IN (2, 3) AND f_score >= 2 AND m_score >= 2 THEN 'At Risk'
         WHEN r_score = 5 AND f_score = 1 THEN 'New Customers'
         WHEN r_score = 1 THEN 'Lost'
         WHEN r_score IN (2, 3, 4) AND f_score = 1 THEN 'One-time Buyers'
         WHEN r_score IN (2, 3) AND f_score >= 2 AND m_score = 1 THEN 'Low Value'
         ELSE 'Others' END"""


def quintile_sql(position: str, population: str = "count(*) OVER everyone") -> str:
    """Build a SQL expression for the quintile of a 1-based position."""
    return f"greatest(1, ceil(5 * ({position} - 1) / greatest({population} - 1, 1)))::INTEGER"


def round_half_even_sql(value: str, scale: int) -> str:
    """Build a SQL expression that rounds a double to `scale` decimal places using half-even rounding."""
    return f"round_even(({value}) * {10**scale}, 0) / {10**scale}"


def metrics_sql(
    lines: str = "basket_lines", reference_day: int | str = 712, within: str = ""
) -> str:
    """Build a query for household RFM metrics from line items, optionally also grouped by the `within` column."""
    return f"""
    SELECT {within and f"{within},"} household_key, ({reference_day} - max(day))::INTEGER AS recency_days,
           count(DISTINCT basket_id) AS frequency, sum({PAID_AMOUNT})::DECIMAL(28,2) AS monetary
    FROM {lines} GROUP BY {within and f"{within},"} household_key"""


def label_segments_sql(scores_query: str) -> str:
    """Build a query that adds the total RFM score and segment label to `scores_query`."""
    return f"SELECT *, r_score + f_score + m_score AS rfm_score, {SEGMENT_CASE_EXPR} AS segment FROM ({scores_query})"


def segments_sql(
    lines: str = "basket_lines", reference_day: int | str = 712, within: str = ""
) -> str:
    """Build a query for RFM metrics, scores and segments from line items."""
    return label_segments_sql(f"""
    SELECT *,
           6 - {quintile_sql("row_number() OVER (everyone ORDER BY recency_days, household_key)")} AS r_score,
           {quintile_sql("row_number() OVER (everyone ORDER BY frequency, household_key)")} AS f_score,
           {quintile_sql("rank() OVER (everyone ORDER BY monetary NULLS FIRST)")} AS m_score
    FROM ({metrics_sql(lines, reference_day, within)})
    WINDOW everyone AS ({within and f"PARTITION BY {within}"})""")


def segments_as_of_sql(day: int) -> str:
    """Build a query for the segments as of the end of `day`."""
    return segments_sql(f"(FROM basket_lines WHERE day <= {day})", day + 1)


def summary_stats_sql(relation: str, *columns: str) -> str:
    """Build a query for the count, mean, standard deviation, min, max and quartiles of each column."""
    return " UNION ALL ".join(f"""
        SELECT '{column}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
               quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
               max(x) AS max
        FROM (SELECT {column}::DOUBLE AS x FROM {relation})""" for column in columns)


WITH_SEGMENTS = f"WITH segments AS ({segments_sql()})"

LINES_WITH_RESENT = """
    SELECT *, load_day > min(load_day) OVER (
        PARTITION BY household_key, basket_id, day, product_id, quantity, store_id,
                     sales_value, retail_disc, coupon_disc, coupon_match_disc) AS resent
    FROM basket_lines"""
