"""DuckDB SQL equivalents of the `loading` plans, reading the tables directly without a CSV round trip."""

from shopperlens.plans.campaigns_sql import CAMPAIGN_RESPONSE_REPORT
from shopperlens.plans.common_sql import LINES_WITH_RESENT, WITH_SEGMENTS
from shopperlens.plans.coupons_sql import COUPON_REDEMPTION_REPORT
from shopperlens.plans.scoring_sql import SEGMENT_OVERVIEW_REPORT

_MONEY_COLUMNS = "sales_value retail_disc coupon_disc coupon_match_disc"
_DEMOGRAPHIC_COLUMNS = "income_desc household_size_desc age_desc marital_status_code hh_comp_desc kid_category_desc"


def _format_columns(template: str, columns: str, separator: str = ", ") -> str:
    return separator.join(template.replace("@", column) for column in columns.split())


def _table_profile_sql(
    table: str, numeric: str, text: str = "", money: str = ""
) -> str:
    columns = f"{numeric} {text} {money}"
    nullif_exprs = _format_columns("nullif(@, '') AS @", text)
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {len(columns.split())} AS n_cols,
           count(DISTINCT ({_format_columns("@", columns)})) AS distinct_rows,
           {_format_columns("count(*) - count(@)", columns, " + ")} AS null_cells,
           ({_format_columns("coalesce(sum(length(@)), 0)", text, " + ") or 0})::BIGINT AS text_chars,
           ({_format_columns("coalesce(sum(@), 0)", money, " + ") or 0})::DECIMAL(28,2) AS money_total
    FROM (SELECT * {nullif_exprs and f"REPLACE ({nullif_exprs})"} FROM {table})"""


SOURCE_CSV_LOAD = " UNION ALL ".join(
    [
        _table_profile_sql(
            "basket_lines",
            "household_key basket_id day product_id quantity store_id load_day",
            money=_MONEY_COLUMNS,
        ),
        _table_profile_sql("demographics", "household_key", _DEMOGRAPHIC_COLUMNS),
        _table_profile_sql("campaigns", "campaign start_day end_day", "description"),
        _table_profile_sql("campaign_targets", "household_key campaign", "description"),
        _table_profile_sql(
            "coupon_redemptions", "household_key coupon_upc campaign day"
        ),
    ]
)

SEGMENTS_EXPORT = f"""{WITH_SEGMENTS}
SELECT segments.*, {_format_columns("nullif(@, '') AS @", _DEMOGRAPHIC_COLUMNS)}
FROM segments LEFT JOIN demographics USING (household_key)"""

FULL_ANALYSIS_RUN = f"""
WITH campaign_targets AS (SELECT * REPLACE (nullif(description, '') AS description) FROM campaign_targets)
SELECT segment, e.households, with_income, avg_r, avg_f, avg_m,
       coalesce(targeted_households, 0) AS targeted_households, response_rate, redemption_rate, avg_redemptions
FROM (SELECT segment, count(*) AS households, count(income_desc) AS with_income
      FROM ({SEGMENTS_EXPORT}) GROUP BY segment) e
JOIN ({SEGMENT_OVERVIEW_REPORT}) USING (segment)
LEFT JOIN ({CAMPAIGN_RESPONSE_REPORT}) USING (segment)
JOIN ({COUPON_REDEMPTION_REPORT}) USING (segment)"""

RESENT_LINE_REMOVAL = (
    f"SELECT * EXCLUDE (resent) FROM ({LINES_WITH_RESENT}) WHERE NOT resent"
)

_WITH_PARSED = rf"""
WITH split AS (SELECT file_id, string_split(replace(body, e'\r\n', e'\n'), e'\n') AS lines FROM till_files),
numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS raw_line FROM split),
fielded AS (
    SELECT *, CASE WHEN len(string_split(raw_line, '"')) % 2 = 1 THEN
        [trim(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ' ')
         FOR field IN regexp_extract_all(raw_line || ',', '((?:[^,"]|"[^"]*")*),', 1)] END AS fields
    FROM numbered),
headers AS (SELECT file_id, [lower(name) FOR name IN fields] AS names FROM fielded WHERE line_no = 1),
nulled AS (
    SELECT *, [if(field IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, field) FOR field IN fields] AS known
    FROM fielded JOIN headers USING (file_id) WHERE line_no > 1 AND raw_line != ''),
texts AS (
    SELECT *, {_format_columns("known[list_position(names, '@')] AS @_text", f"household_key basket_id day {_MONEY_COLUMNS}")}
    FROM nulled),
typed AS (
    SELECT *, {_format_columns("try_cast(regexp_extract(@_text, '^-?[0-9]+$') AS BIGINT) AS @", "household_key basket_id")},
           try_cast(regexp_extract(day_text, '^-?[0-9]+$') AS INTEGER) AS day,
           {_format_columns("try_cast(regexp_extract(@_text, '^-?[0-9]+([.][0-9][0-9]?)?$') AS DECIMAL(18,2)) AS @", _MONEY_COLUMNS)}
    FROM texts),
parsed AS (
    SELECT *, CASE WHEN (len(fields) = len(names)) IS NOT TRUE THEN 'shape'
                   WHEN household_key IS NULL OR basket_id IS NULL OR day IS NULL THEN 'key'
                   WHEN {_format_columns("@ IS NULL AND @_text IS NOT NULL", _MONEY_COLUMNS, " OR ")} THEN 'money' END AS reason
    FROM typed)"""

TILL_FILE_INGEST = f"""{_WITH_PARSED}
SELECT file_id, line_no, household_key, basket_id, day, {_format_columns("@", _MONEY_COLUMNS)} FROM parsed WHERE reason IS NULL"""

TILL_FILE_QUARANTINE = f"{_WITH_PARSED} SELECT file_id, line_no, reason, raw_line FROM parsed WHERE reason IS NOT NULL"
