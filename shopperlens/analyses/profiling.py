"""Source data profiling and quality checks, run before scoring."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from shopperlens.analyses.activity import aggregate_basket_totals
from shopperlens.functions.numeric import ratio
from shopperlens.operators.frames import combine_summaries, union_by_name


def source_shapes(
    tables: Mapping[str, DataFrame], known_counts: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return row and column counts for each table. Tables with an `n_rows` in `known_counts` are not scanned."""
    counts = {
        name: df.selectExpr("count(*) AS n_rows") for name, df in tables.items()
    } | dict(known_counts or {})
    return union_by_name(
        counts[name].select(
            _table_name_column(name), "n_rows", F.lit(len(df.columns)).alias("n_cols")
        )
        for name, df in tables.items()
    )


def profile_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's shape and control totals, used to detect data lost or altered during a load."""
    return union_by_name(
        _control_totals(df).select(_table_name_column(name), "*")
        for name, df in tables.items()
    )


def transaction_profile(lines: DataFrame) -> DataFrame:
    """Return one row with line and household counts, the day range and the minimum sales value."""
    return lines.selectExpr(
        "count(*) AS n_lines",
        "count(DISTINCT household_key) AS households",
        "min(day) AS min_day",
        "max(day) AS max_day",
        "min(sales_value) AS min_sales",
    )


def zero_value_audit(lines: DataFrame) -> DataFrame:
    """Return one row counting zero-value lines, baskets that contain one, and baskets with a net total of zero."""
    counts = aggregate_basket_totals(lines).selectExpr(
        "count(*) AS baskets",
        "coalesce(sum(zero_lines), 0) AS zero_rows",
        "count_if(zero_lines > 0) AS baskets_with_zero",
        "count_if(basket_total = 0) AS fully_zero_baskets",
    )
    return counts.withColumn(
        "fully_zero_pct", ratio(F.expr("100 * fully_zero_baskets"), "baskets")
    )


def data_quality_report(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    """Combine the transaction profile, zero-value audit and demographic coverage into one row.

    Coverage is a ratio of two independent counts, so it can exceed 1 if the demographics include non-buyers.
    """
    demographic_count = demographics.selectExpr(
        "count(DISTINCT household_key) AS demo_households"
    )
    return combine_summaries(
        transaction_profile(lines), zero_value_audit(lines), demographic_count
    ).select(
        *("n_lines", "households", "baskets", "min_day", "max_day", "min_sales"),
        *(
            "zero_rows",
            "baskets_with_zero",
            "fully_zero_baskets",
            "fully_zero_pct",
            "demo_households",
        ),
        ratio("demo_households", "households").alias("coverage"),
    )


def _table_name_column(name: str) -> Column:
    return F.lit(name).alias("table_name")


def _control_totals(df: DataFrame) -> DataFrame:
    def build_sum_expr(template: str, data_type: type = object) -> str:
        terms = [
            template.format(field.name)
            for field in df.schema
            if isinstance(field.dataType, data_type)
        ]
        return f"coalesce(sum(_copies * ({' + '.join(terms) or 0})), 0)"

    distinct_rows = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    return distinct_rows.selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        f"{len(df.columns)} AS n_cols",
        "count(*) AS distinct_rows",
        f"{build_sum_expr('int({} IS NULL)')} AS null_cells",
        f"{build_sum_expr('coalesce(length({}), 0L)', StringType)} AS text_chars",
        f"CAST({build_sum_expr('coalesce({}, 0)', DecimalType)} AS DECIMAL(28,2)) AS money_total",
    )
