"""Shard documents with Hilbert clustering on metadata columns, using only DataFrame operations.

Each dimension is quantized into equal-frequency buckets. Rows are sorted by the Hilbert index of their buckets and
split into sorted runs, one file each; consecutive runs form a shard. Each file therefore covers a narrow range of every
dimension, so a filter on any of them can skip most files.
"""

import json
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shopperlens.llm.frames import let, checkpoint_and_release, unique_column_name
from shopperlens.llm.hilbert import hilbert_index
from shopperlens.operators.execution import run_concurrently
from shopperlens.operators.ranking import with_running_totals

# SQL expression for a row's weight under each balancing strategy.
SHARD_WEIGHT_EXPRS = {"bytes": "size", "rows": "1L"}
# Every run's start key is embedded in the query plan, so beyond this limit runs grow in size rather than in number.
_MAX_RUNS = 2**17


def write_shards(
    documents: DataFrame,
    output_dir: str,
    n_shards: int,
    dimensions: Sequence[str] = ("lang", "source", "size"),
    law: str = "bytes",
    run_bytes: int = 32 * 2**20,
    bits: int = 8,
) -> DataFrame:
    """Write documents to a new directory as Parquet partitioned by `shard` and `run`, and return the written table.

    Adds or replaces `size` (UTF-8 bytes of the text plus 1), `curve_index`, `shard`, `run` and `slot` (the row's
    zero-based position in its shard). `law` selects the balancing strategy: with "bytes", each shard's size is within
    one document of the mean; with "rows", row counts differ by at most one.

    Null text has size 1, and nulls in a dimension sort first. Ties on the Hilbert index are broken by `doc_id`. Every
    row is written; rows with the same index and `doc_id` stay in one run. Empty input produces an empty table.
    """
    if law not in SHARD_WEIGHT_EXPRS or n_shards < 1:
        raise ValueError(
            f"Expected at least one shard and a law among {list(SHARD_WEIGHT_EXPRS)}."
        )
    with_size = documents.withColumn(
        "size", F.expr("coalesce(octet_length(text), 0) + 1L")
    )
    metadata = checkpoint_and_release(
        with_size.select(*dict.fromkeys(["doc_id", "size", *dimensions]))
    )
    buckets = run_concurrently(
        *(partial(_rank_bucket, metadata, name, bits) for name in dimensions)
    )
    curve_index = hilbert_index(F.array(*buckets), len(dimensions), bits)

    total_bytes = metadata.selectExpr("coalesce(sum(size), 0)").first()[0]
    runs_per_shard = max(
        1, min(-(-total_bytes // (n_shards * run_bytes)), _MAX_RUNS // n_shards)
    )
    run_assignment = _assign_run(
        metadata.withColumn("curve_index", curve_index),
        SHARD_WEIGHT_EXPRS[law],
        n_shards,
        runs_per_shard,
    )

    run_col = unique_column_name(with_size, "found_run")
    assigned = with_size.withColumn("curve_index", curve_index).withColumn(
        run_col, run_assignment
    )
    assigned = assigned.withColumns(
        {"shard": F.col(run_col).shard, "run": F.col(run_col).run}
    )
    run_window = Window.partitionBy("shard", "run").orderBy("curve_index", "doc_id")
    sharded = assigned.withColumn(
        "slot", F.col(run_col).first_slot + F.row_number().over(run_window) - 1
    ).drop(run_col)
    sharded.write.partitionBy("shard", "run").parquet(output_dir, compression="zstd")
    return documents.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def build_run_manifest(
    sharded: DataFrame, dimensions: Sequence[str] = ("lang", "source", "size")
) -> DataFrame:
    """Build a manifest with each run's row count and `min_` and `max_` statistics for every dimension."""
    min_max_exprs = (
        F.expr(f"{stat}(`{name}`) AS `{stat}_{name}`")
        for name in dimensions
        for stat in ("min", "max")
    )
    return sharded.groupBy("shard", "run").agg(
        F.expr("count(*) AS rows"), *min_max_exprs
    )


def _rank_bucket(metadata: DataFrame, name: str, bits: int) -> Column:
    """Bucket a column by its exact mid-rank, scaled to `2 ** bits`. Collects one bound per bucket to the driver."""
    counts = metadata.groupBy(F.col(name).alias("value")).count()
    ranked = with_running_totals(counts, ["count"], ["value"])
    bucket = F.expr(
        f"int((2 * running_count - count) * {2**bits} div (2 * total_count)) AS cell"
    )
    bounds = (
        ranked.groupBy(bucket)
        .agg(F.expr("min(struct(value)) AS start"))
        .select("start", "cell")
    )
    bounds_json = bounds.selectExpr(
        "to_json(sort_array(collect_list(struct(*))))"
    ).first()[0]
    sorted_bounds = F.from_json(F.lit(bounds_json), ArrayType(bounds.schema))
    return _binary_search_floor(
        sorted_bounds, 2**bits, F.struct(F.col(name).alias("value"))
    ).cell


def _assign_run(
    indexed: DataFrame, weight_expr: str, n_shards: int, runs_per_shard: int
) -> Column:
    """Return each row's (shard, run, first_slot), assigned by the midpoint of its cumulative weight range."""
    key_weights = indexed.groupBy("curve_index", "doc_id").agg(
        F.expr(f"sum({weight_expr}) AS weight"), F.expr("count(*) AS n")
    )
    ranked = with_running_totals(key_weights, ["weight"], ["curve_index", "doc_id"])
    doubled_midpoint = "CAST(2 * running_weight - weight AS decimal(20))"
    run_expr = F.expr(
        f"{doubled_midpoint} * {n_shards * runs_per_shard} div (2 * total_weight) AS run"
    )
    run_starts = ranked.groupBy(run_expr).agg(
        F.expr("to_json(min(struct(curve_index, doc_id)))"), F.sum("n")
    )

    runs, shard_row_counts = [], Counter()
    for run_id, start_json, n_rows in sorted(run_starts.collect()):
        shard = run_id // runs_per_shard
        runs.append(
            {
                "start": json.loads(start_json),
                "shard": shard,
                "run": run_id,
                "first_slot": shard_row_counts[shard],
            }
        )
        shard_row_counts[shard] += n_rows
    start_type = key_weights.select("curve_index", "doc_id").schema.simpleString()
    schema = (
        f"array<struct<start: {start_type}, shard: int, run: int, first_slot: bigint>>"
    )
    return _binary_search_floor(
        F.from_json(F.lit(json.dumps(runs)), schema),
        len(runs),
        F.struct("curve_index", "doc_id"),
    )


def _binary_search_floor(
    sorted_bounds: Column, max_length: int, value: Column
) -> Column:
    """Binary search a sorted array of up to `max_length` structs for the last one with `start <= value`."""
    strides = F.lit(
        [2**power for power in reversed(range(max(max_length, 1).bit_length()))]
    )

    def search(bounds: Column, target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(bounds, index + stride).start <= target, index + stride
            ).otherwise(index)

        return F.get(bounds, F.aggregate(strides, F.lit(0), advance))

    return let(sorted_bounds, lambda bounds: let(value, partial(search, bounds)))
