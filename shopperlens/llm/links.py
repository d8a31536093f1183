"""Build connected components from similarity links without materialising the edge list.

A task that compares two batches of items emits one row per linked item, with its link count and the smallest id in its
local component. The output for a dense cluster is therefore linear in its size rather than quadratic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.llm.components import connected_components
from shopperlens.llm.frames import checkpoint_and_release

TALLY_DDL = "id long, root long, links long"


class LinkTally:
    """Track link counts and union-find components for one comparison. Each item is weighted by its `copies`."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids), np.int64)
        self._roots = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the items at the `left` and `right` indices. Pass each link only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def rows(self) -> np.ndarray:
        """Return the linked items as a matrix with the columns of `TALLY_DDL`."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        return np.column_stack([self._ids, min_ids[self._roots], self._links])[
            self._links > 0
        ]


def tally_batch(rows: np.ndarray) -> pa.RecordBatch:
    """Convert tally rows to an Arrow record batch."""
    return pa.record_batch(list(rows.T), names=["id", "root", "links"])


def assign_components(
    items: DataFrame, representatives: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to the (id, content, ...) items and drop `content`.

    `representatives` has one (content, id, copies) row per distinct content eligible for linking. `id` is the smallest
    item id, which was used in the comparisons, and `copies` is the number of items with that content. These exact
    duplicates are linked to each other. Items without a representative form singleton components.
    """
    tallies = checkpoint_and_release(tallies)
    link_counts = tallies.groupBy("id").agg(F.expr("sum(links) AS links"))
    components = connected_components(tallies.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    assignments = representatives.join(link_counts, "id", "left").join(
        components.hint("merge"), "id", "left"
    )
    assignments = assignments.selectExpr(
        "content",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
    )
    joined = items.join(
        checkpoint_and_release(assignments.filter("n_links > 0")), "content", "left"
    ).drop("content")
    return joined.withColumns(
        {
            "n_links": F.expr("coalesce(n_links, 0)"),
            "component_id": F.expr("coalesce(component_id, id)"),
        }
    )
