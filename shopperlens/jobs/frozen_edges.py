"""Score households against saved bin edges.

Quantile scores are relative, so a population-wide drop in activity leaves them unchanged. Scoring against
edges saved from an earlier baseline exposes this drift.
"""

from collections import defaultdict

from pyspark.sql import DataFrame

from shopperlens.analyses.scoring import Edge, compute_exact_edges, score_with_edges
from shopperlens.jobs.publish import publish
from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import create_local_dataframe

EDGES_TABLE = "score_edges"
_EDGES_DDL = "metric string, edge int, value decimal(28,2)"


def save_edges(baseline_metrics: DataFrame, output_dir: str) -> DataFrame:
    """Publish each metric's bin edges: the maximum value in each of the baseline's four lower quintiles."""
    rows = [
        (metric, edge_number, edge.value)
        for metric, edges in compute_exact_edges(materialize(baseline_metrics)).items()
        for edge_number, edge in enumerate(edges, 1)
    ]
    return publish(
        create_local_dataframe(
            baseline_metrics.sparkSession, rows, _EDGES_DDL
        ).coalesce(1),
        output_dir,
        EDGES_TABLE,
    )


def score_with_saved_edges(metrics: DataFrame, output_dir: str) -> DataFrame:
    """Score households by how many saved edges (four per metric) they exceed. Ties get the same score."""
    edges = defaultdict(list)
    for row in (
        metrics.sparkSession.read.schema(_EDGES_DDL)
        .parquet(f"{output_dir}/{EDGES_TABLE}")
        .collect()
    ):
        edges[row.metric].append(Edge(row.value))
    return score_with_edges(metrics, edges)
