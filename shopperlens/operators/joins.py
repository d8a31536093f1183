"""Skew-resistant joins, and range joins that avoid a nested loop join."""

import re
from collections.abc import Sequence
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructType,
)

from shopperlens.operators.execution import get_shuffle_partitions

# Limits replication of a hot key's lookup rows. Adaptive execution splits any partition that is still too large.
_MAX_SALTS = 10_000
# Enough for a range twice as long as the full 32-bit integer range.
_RANGE_BITS = 34
# Incoming values are summarised in about 2 ** _BLOCK_BITS blocks, then merged into at most _MAX_RANGES ranges.
_BLOCK_BITS, _MAX_RANGES = 10, 16

# The (min, max) of a column; both are None if it has no non-null values.
Span = tuple[int | None, int | None]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a large fact table with potentially skewed keys to a smaller lookup table.

    The lookup is broadcast only if its measured size fits `spark.sql.autoBroadcastJoinThreshold`. Otherwise
    this falls back to `salted_join`. Either side may be evaluated twice, so materialize expensive inputs and
    pass only the required columns.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}.")
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, key_counts)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting the fact table's hot keys to spread them across tasks.

    Detecting hot keys takes a pass over `facts`, unless `key_counts` already provides each key's row `count`.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    # Cast the join keys so that both sides hash them as the same type.
    typed_keys = ", ".join(
        f"CAST({key} AS {facts.schema[key].dataType.simpleString()})" for key in keys
    )
    key_hash_sql = f"xxhash64({typed_keys})"

    # A key is hot if it would fill over half a partition, so there are fewer than 2 * num_partitions hot keys.
    key_hash = F.expr(f"{key_hash_sql} AS key_hash")
    counts = (
        facts.groupBy(key_hash).count()
        if key_counts is None
        else key_counts.select(key_hash, "count")
    )
    hot_keys = counts.filter(
        2 * num_partitions * F.col("count") > counts.agg(F.sum("count")).scalar()
    ).collect()
    is_hot = (
        f"{key_hash_sql} IN ({', '.join(f'{row.key_hash}L' for row in hot_keys)})"
        if hot_keys
        else "false"
    )

    # Hashing the input partition id spreads even identical rows and, unlike rand(), is stable across task retries.
    num_salts = min(4 * num_partitions, _MAX_SALTS)
    salted_facts = facts.selectExpr(
        "*",
        f"IF({is_hot}, pmod(hash(*, spark_partition_id()), {num_salts}), 0) AS _salt",
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame fits the broadcast threshold, using row sizes since files may be compressed."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    row_bytes_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (
        df.selectExpr(f"coalesce(sum(8L + {row_bytes_sql}), 0)").collect()[0][0]
        <= threshold
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    conf_value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", conf_value).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def prune_by_key_ranges(
    existing: DataFrame, incoming: DataFrame, column: str, span: Span | None = None
) -> DataFrame:
    """Filter the existing rows to a few ranges of the integer `column` that cover all incoming rows.

    No other row can match in a join on that column. The ranges are pushed down to the Parquet scan, whose statistics
    skip most of the history if values increase over time. An isolated old value adds its own narrow range.

    Computing the ranges takes two passes over the incoming rows, or one if their (min, max) is given as `span`.
    """
    min_key, max_key = (
        span or incoming.selectExpr(f"min({column})", f"max({column})").first()
    )
    if min_key is None:
        return existing.filter("false")
    block_sql = (
        f"bigint({column}) >> {max((max_key - min_key).bit_length() - _BLOCK_BITS, 0)}"
    )
    block_bounds = (
        incoming.dropna(subset=column)
        .groupBy(F.expr(block_sql))
        .agg(F.min(column), F.max(column))
    )
    gaps = [
        (end, start)
        for (_, _, end), (_, start, _) in pairwise(sorted(block_bounds.collect()))
        if start > end + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    boundaries = [min_key, *chain.from_iterable(sorted(widest_gaps)), max_key]
    return existing.filter(
        " OR ".join(
            f"{column} >= {start} AND {column} <= {end}"
            for start, end in batched(boundaries, 2)
        )
    )


def range_join(
    points: DataFrame, ranges: DataFrame, point_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Join integer points to the closed ranges that contain them, using an equi-join. Pass distinct points.

    Each range is binned with a power-of-two block size that exceeds its length, so it overlaps at most two blocks.
    Each point probes its own block at every size. No range is exploded into individual values, however long it is.
    """
    binned_ranges = (
        ranges.filter(f"{start_col} <= {end_col}")
        .selectExpr("*", f"length(bin(bigint({end_col}) - {start_col})) AS _bits")
        .selectExpr(
            "*",
            f"explode(sequence(bigint({start_col}) >> _bits, bigint({end_col}) >> _bits)) AS _block",
        )
    )
    binned_points = points.selectExpr(
        "*", f"explode(sequence(1, {_RANGE_BITS})) AS _bits"
    )
    binned_points = binned_points.selectExpr(
        "*", f"bigint({point_col}) >> _bits AS _block"
    )
    matches = binned_points.join(binned_ranges, ["_bits", "_block"]).filter(
        f"{point_col} BETWEEN {start_col} AND {end_col}"
    )
    return matches.drop("_bits", "_block")


def _byte_size_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType):
        element_bytes_sql = _byte_size_sql("item", data_type.elementType)
        return f"16 + coalesce(aggregate({column}, 0L, (total, item) -> total + {element_bytes_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_sql(f"{column}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    return (
        "24" if isinstance(data_type, DecimalType) and data_type.precision > 18 else "8"
    )
