"""Dashboard measures for every combination of segment, income band and department.

A plain cube with two exact distinct counts would expand each line 24 times before its first shuffle. Segment
and income are household attributes, so households and their trips can be counted once and then summed. This
overcounts only the rare baskets shared by multiple households, which are corrected separately.
Both steps reuse one pre-aggregation of the lines by household, basket and department.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shopperlens.analyses.activity import find_inconsistent_baskets
from shopperlens.analyses.demographics import with_demographics
from shopperlens.analyses.products import with_product_attribute
from shopperlens.functions.money import revenue, total
from shopperlens.operators.execution import materialize, run_concurrently
from shopperlens.operators.frames import union_by_name
from shopperlens.operators.joins import lookup_join

CELL_KEYS = (
    "segment",
    "income_desc",
    "department",
    "all_segments",
    "all_incomes",
    "all_departments",
)


def slicer_cube(
    lines: DataFrame, segments: DataFrame, demographics: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute line counts, exact distinct household and basket counts, and revenue for all eight grouping sets.

    A rolled-up dimension is null with its `all_` flag set, to distinguish it from a null in the data.
    `segments` must be derived from the same lines and include `line_count` as an extra aggregate.
    """
    profiles = with_demographics(segments, demographics).select(
        "household_key", "segment", "income_desc"
    )
    basket_departments = (
        with_product_attribute(
            lines.select("household_key", "basket_id", "product_id", "sales_value"),
            products,
            "department",
        )
        .groupBy("household_key", "basket_id", "department")
        .agg(F.expr("count(*) AS n_lines"), revenue())
    )
    profiles, basket_departments = run_concurrently(
        lambda: materialize(profiles), lambda: materialize(basket_departments)
    )
    partial_cubes = run_concurrently(
        lambda: materialize(
            _build_additive_cube(basket_departments, segments, profiles)
        ),
        lambda: materialize(_shared_basket_corrections(basket_departments, profiles)),
    )
    return _sum_measures(union_by_name(partial_cubes).groupBy(*CELL_KEYS))


def _build_additive_cube(
    basket_departments: DataFrame, segments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the uncorrected cube, in which a shared basket is counted once per household."""
    department_totals = (
        basket_departments.groupBy("household_key", "department")
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("count(*) AS baskets"),
            total("revenue").alias("revenue"),
        )
        .withColumn("all_departments", F.lit(False))
    )
    household_totals = segments.selectExpr(
        "household_key",
        "true AS all_departments",
        "n_lines",
        "frequency AS baskets",
        "monetary AS revenue",
    )
    grouped = (
        union_by_name([department_totals, household_totals])
        .withColumn("households", F.lit(1))
        .join(profiles, "household_key")
        .groupBy("segment", "income_desc", "department", "all_departments")
    )
    return _sum_measures(_group_by_cell(_sum_measures(grouped)))


def _shared_basket_corrections(
    basket_departments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return a negative `baskets` adjustment per cube cell that offsets the overcount of shared baskets."""
    shared_baskets = materialize(
        find_inconsistent_baskets(basket_departments, "household_key")
    )
    shared_rows = lookup_join(
        basket_departments.select("household_key", "basket_id", "department"),
        shared_baskets,
        ["basket_id"],
    )
    trips = materialize(
        _add_rollup_rows(shared_rows, "department", "all_departments").distinct()
    )
    cells = _group_by_cell(lookup_join(trips, profiles, ["household_key"]))
    return cells.agg(F.expr("count(DISTINCT basket_id) - count(*) AS baskets"))


def _sum_measures(grouped: GroupedData) -> DataFrame:
    counts = (
        F.expr(f"sum({name}) AS {name}")
        for name in ("n_lines", "households", "baskets")
    )
    return grouped.agg(*counts, total("revenue").alias("revenue"))


def _group_by_cell(df: DataFrame) -> GroupedData:
    return _add_rollup_rows(
        _add_rollup_rows(df, "segment", "all_segments"), "income_desc", "all_incomes"
    ).groupBy(*CELL_KEYS)


def _add_rollup_rows(df: DataFrame, dimension: str, flag_column: str) -> DataFrame:
    """Emit each row twice: once as is, and once with the dimension null and the rollup flag set."""
    expanded = df.selectExpr("*", f"explode(array(false, true)) AS {flag_column}")
    return expanded.withColumn(
        dimension, F.expr(f"IF({flag_column}, NULL, {dimension})")
    )
