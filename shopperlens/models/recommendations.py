"""Recommend products that each household has not yet purchased, using matrix factorisation.

Latent factors are learned with implicit-feedback ALS (Hu, Koren and Volinsky 2008). Spark's built-in top-k for all
users shuffles every pair of household and product blocks and cannot exclude past purchases. This module instead
broadcasts the item factors one bounded block at a time, and each task emits only the top-k items per user.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.operators.execution import (
    materialize,
    run_concurrently,
    get_shuffle_partitions,
)
from shopperlens.operators.frames import create_local_dataframe, union_by_name
from shopperlens.operators.joins import lookup_join
from shopperlens.operators.ranking import with_position

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ALS initialisation depends on the block count, so derive it from the data size rather than the cluster size.
_MIN_TRAINING_BLOCKS = 8
_PAIRS_PER_TRAINING_BLOCK = 10_000_000
# At most 8 MB of factors at rank 16.
PRODUCTS_PER_BLOCK = 2**16
_SCORES_PER_STEP = 2**21
# Factors are quantised to integers so that scores are exact and tie-breaking is deterministic.
_FACTOR_SCALE = 2**13


def recommend_products(
    lines: DataFrame,
    cutoff_day: int,
    top_k: int = 10,
    rank: int = 16,
    seed: int = 0,
    products_per_block: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return the `top_k` new products, ranked by `place`, per household that bought a known product by the cutoff."""
    history = lines.filter(f"day <= {cutoff_day} AND product_id IS NOT NULL")
    interactions = materialize(history.select("household_key", "product_id").distinct())
    users, items = run_concurrently(
        lambda: _index_keys(interactions, "household_key", "user"),
        lambda: _index_keys(interactions, "product_id", "item"),
    )
    blocks = [
        range(start, start + products_per_block)
        for start in range(0, items.count(), products_per_block)
    ]
    if not blocks:
        return create_local_dataframe(
            lines.sparkSession, [], "household_key bigint, place int, product_id bigint"
        )

    indexed = lookup_join(
        lookup_join(interactions, users, ["household_key"]), items, ["product_id"]
    )
    ratings = materialize(indexed.selectExpr("user", "item", "1F AS rating"))
    estimator = ALS(
        rank=rank, maxIter=8, regParam=0.15, implicitPrefs=True, alpha=2.0, seed=seed
    )
    model = estimator.setNumBlocks(
        max(_MIN_TRAINING_BLOCKS, ratings.count() // _PAIRS_PER_TRAINING_BLOCK)
    ).fit(ratings)

    ranking_sql = (
        "row_number() OVER (PARTITION BY user ORDER BY score DESC, item) AS place"
    )
    candidates = union_by_name(
        _recommend_for_block(
            model.userFactors, model.itemFactors, ratings, block, top_k
        )
        for block in blocks
    )
    top_items = materialize(
        candidates.selectExpr("user", "item", ranking_sql).filter(f"place <= {top_k}")
    )
    return (
        lookup_join(top_items, items, ["item"])
        .join(users, "user")
        .select("household_key", "place", "product_id")
    )


def _index_keys(interactions: DataFrame, key: str, index_col: str) -> DataFrame:
    """Index the distinct keys from 0 in sorted order, since ALS requires 32-bit ids."""
    ranked = with_position(interactions.select(key).distinct(), [key])
    return materialize(ranked.selectExpr(key, f"int(position - 1) AS {index_col}"))


def _recommend_for_block(
    user_factors: DataFrame,
    item_factors: DataFrame,
    ratings: DataFrame,
    block: range,
    top_k: int,
) -> DataFrame:
    """Return each user's `top_k` items in one block with their `score`, destroying the broadcast before returning."""
    range_sql = f"BETWEEN {block.start} AND {block.stop - 1}"
    block_factors = _to_matrix(
        item_factors.filter(f"id {range_sql}")
        .toArrow()
        .sort_by("id")["features"]
        .combine_chunks()
    )
    broadcast_factors = user_factors.sparkSession.sparkContext.broadcast(
        np.rint(block_factors * _FACTOR_SCALE)
    )
    purchased = (
        ratings.filter(f"item {range_sql}")
        .groupBy("user")
        .agg(F.collect_list("item").alias("owned"))
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users_per_step = max(1, _SCORES_PER_STEP // len(broadcast_factors.value))
        for batch in batches:
            for offset in range(0, batch.num_rows, users_per_step):
                yield _select_top_items(
                    batch.slice(offset, users_per_step),
                    broadcast_factors.value,
                    block.start,
                    top_k,
                )

    users = user_factors.withColumnRenamed("id", "user").repartition(
        get_shuffle_partitions(user_factors.sparkSession), "user"
    )
    top_items = materialize(
        users.join(purchased, "user", "left").mapInArrow(
            score_batches, "user int, item int, score double"
        )
    )
    broadcast_factors.destroy()
    return top_items


def _select_top_items(
    users: pa.RecordBatch, item_factors: np.ndarray, item_offset: int, top_k: int
) -> pa.RecordBatch:
    user_factors = _to_matrix(users["features"])
    user_factors = np.rint(
        user_factors
        * _FACTOR_SCALE
        / np.abs(user_factors).max(axis=1, keepdims=True).clip(min=1e-30)
    )
    # The fractional term breaks ties between integer scores in favour of the smaller item id.
    costs = (
        np.arange(len(item_factors)) / len(item_factors) - user_factors @ item_factors.T
    )
    purchaser_indices = np.repeat(
        np.arange(len(users)), users["owned"].value_lengths().fill_null(0)
    )
    costs[purchaser_indices, users["owned"].flatten().to_numpy() - item_offset] = np.inf

    top_indices = np.argpartition(costs, min(top_k, len(item_factors)) - 1, axis=1)[
        :, :top_k
    ]
    scores = -np.floor(np.take_along_axis(costs, top_indices, axis=1))
    rows, columns = np.nonzero(np.isfinite(scores))
    return pa.record_batch(
        {
            "user": users["user"].take(rows),
            "item": (top_indices[rows, columns] + item_offset).astype(np.int32),
            "score": scores[rows, columns],
        }
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
