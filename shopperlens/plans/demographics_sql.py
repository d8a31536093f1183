"""DuckDB reference queries for `demographics`."""

from shopperlens.plans.common_sql import INCOME_BANDS, WITH_SEGMENTS

DEMOGRAPHIC_OVERLAY = f"{WITH_SEGMENTS} SELECT * FROM segments LEFT JOIN demographics USING (household_key)"

DEMOGRAPHIC_MIX_REPORT = f"""{WITH_SEGMENTS},
lists(attribute, names) AS (
    VALUES ('income_desc', {INCOME_BANDS}), ('household_size_desc', ['1', '2', '3', '4', '5+'])),
bands AS (
    SELECT attribute, unnest(names) AS band, generate_subscripts(names, 1)::INTEGER AS band_order FROM lists),
known AS (FROM segments JOIN demographics USING (household_key) WHERE income_desc != '')
SELECT attribute, band, band_order, count(segment) AS households,
       avg((segment = 'Champions')::INTEGER) AS champions,
       avg((segment = 'Loyal')::INTEGER) AS loyal,
       avg((segment = 'Potential Loyalists')::INTEGER) AS potential_loyalists,
       avg((segment = 'At Risk')::INTEGER) AS at_risk,
       avg((segment = 'New Customers')::INTEGER) AS new_customers,
       avg((segment = 'Lost')::INTEGER) AS lost,
       avg((segment = 'One-time Buyers')::INTEGER) AS one_time_buyers,
       avg((segment = 'Low Value')::INTEGER) AS low_value
FROM bands LEFT JOIN known ON band = if(attribute = 'income_desc', income_desc, household_size_desc)
GROUP BY attribute, band, band_order"""

SEGMENT_DEMOGRAPHIC_PROFILE = f"""{WITH_SEGMENTS},
attributes AS (UNPIVOT demographics ON COLUMNS(* EXCLUDE (household_key)) INTO NAME attribute VALUE value)
SELECT segment, attribute, value, count(*) AS households,
       count(*) / sum(count(*)) OVER (PARTITION BY segment, attribute) AS share
FROM segments JOIN attributes USING (household_key) WHERE value != '' GROUP BY segment, attribute, value"""

_RAKING_STEPS = ", ".join(f"""step_{step} AS MATERIALIZED (
        SELECT * REPLACE (weight * {score}_size / sum(weight) OVER (PARTITION BY {score}_score) AS weight)
        FROM step_{step - 1})""" for step, score in enumerate("rfm" * 20, 1))

DEMOGRAPHIC_RAKING_WEIGHTS = f"""{WITH_SEGMENTS},
sized AS (
    SELECT household_key, r_score, f_score, m_score, count(*) OVER (PARTITION BY r_score) AS r_size,
           count(*) OVER (PARTITION BY f_score) AS f_size, count(*) OVER (PARTITION BY m_score) AS m_size
    FROM segments),
step_0 AS (
    SELECT sized.*, 1::DOUBLE AS weight FROM sized JOIN demographics USING (household_key) WHERE income_desc != ''),
{_RAKING_STEPS}
SELECT household_key, r_score, f_score, m_score, weight FROM step_60"""
