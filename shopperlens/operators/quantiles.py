"""Exact quantiles, summary statistics and quantile binning.

Spark's `percentile` collects all distinct values in one buffer and `summary` does not interpolate. This module
first counts each distinct value, then computes a distributed cumulative sum of the counts.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.functions.binning import (
    QUINTILES,
    bin_from_edge_conditions,
    bin_of_position,
    edge_position_exprs,
)
from shopperlens.functions.numeric import ColumnOrName, round_half_even
from shopperlens.operators.frames import create_local_dataframe
from shopperlens.operators.ranking import with_position, with_running_totals

QUARTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row with the non-null count `n` and the named, linearly interpolated quantiles."""
    return _cumulative_counts(df, [column]).agg(
        F.expr("coalesce(sum(copies), 0) AS n"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def describe(
    df: DataFrame, columns: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles.

    Results are not rounded unless `decimals` is given.
    """
    deviation_sql = "double(value) - double(total_mass) / total_copies"
    summaries = (
        _cumulative_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr("double(sum(mass)) / sum(copies) AS mean"),
            F.expr(
                f"sqrt(try_divide(sum(copies * pow({deviation_sql}, 2)), sum(copies) - 1)) AS std"
            ),
            F.expr("double(min(value)) AS min"),
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.expr("double(max(value)) AS max"),
        )
    )
    if decimals is not None:
        summaries = summaries.withColumns(
            {name: round_half_even(name, decimals) for name in summaries.columns[2:]}
        )
    column_names_df = create_local_dataframe(
        df.sparkSession, [[column] for column in columns], "column_name string"
    )
    return column_names_df.join(F.broadcast(summaries), "column_name", "left").fillna(
        {"n": 0}
    )


def bin_by_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], bins: int = QUINTILES
) -> DataFrame:
    """Add equal-frequency `bin` and `reversed_bin` labels. The last `order_by` column must break all ties."""
    label = bin_of_position("position", "population", bins)
    ranked = with_position(df, order_by)
    return ranked.select(
        *df.columns, label.alias("bin"), (bins + 1 - label).alias("reversed_bin")
    )


def bin_by_value(df: DataFrame, column: str, bins: int = QUINTILES) -> DataFrame:
    """Add the quantile `bin` of each value. Equal values share a bin and nulls get a null bin.

    Only the value counts are shuffled; the rows are compared with the bin edges within their existing partitions.
    """
    edge_exprs = (
        _value_at_rank_sql(position)
        for position in edge_position_exprs("total_copies", bins)
    )
    edges = (
        _cumulative_counts(df, [column])
        .selectExpr(f"array({', '.join(edge_exprs)})")
        .first()[0]
    )
    column_type = df.schema[column].dataType.simpleString()
    label = bin_from_edge_conditions(
        f"{column} > CAST('{edge}' AS {column_type})"
        for edge in edges
        if edge is not None
    )
    return df.withColumn("bin", F.when(F.col(column).isNotNull(), label))


def _cumulative_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Count all columns in one scan. Grouping by column index is cheaper, so the names are attached afterwards.
    value_counts = (
        df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
        .filter("value IS NOT NULL")
        .groupBy("place", "value")
        .agg(F.expr("count(*) AS copies"))
        .select(
            F.lit(list(columns))[F.col("place")].alias("column_name"), "value", "copies"
        )
    )
    weighted = value_counts.selectExpr("*", "value * copies AS mass")
    return with_running_totals(
        weighted, ["copies", "mass"], ["value"], within=["column_name"]
    )


def _value_at_rank_sql(position: str) -> str:
    return f"min(value) FILTER (WHERE running_copies >= {position})"


def _interpolate_quantile(probability: Fraction) -> Column:
    numerator_sql = f"(total_copies - 1) * {probability.numerator}"
    denominator = probability.denominator
    lower_sql = _value_at_rank_sql(f"{numerator_sql} DIV {denominator} + 1")
    upper_sql = _value_at_rank_sql(
        f"({numerator_sql} + {denominator - 1}) DIV {denominator} + 1"
    )
    return F.expr(
        f"double({lower_sql}) + double({upper_sql} - {lower_sql}) * max({numerator_sql} % {denominator}) / {denominator}"
    )
