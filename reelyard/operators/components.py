"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-hash neighbor, removing a constant fraction of the nodes regardless
of graph topology. Even long chains therefore converge in O(log n) iterations over a shrinking edge set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.joins import skew_aware_join
from reelyard.sources.scratch import materialize

# 16 MB of edges. Once the graph is this small, a single task finishes it to avoid many tiny iterations.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return a ``component`` label for each non-isolated ``node``, given bigint edges ``(a, b)``."""
    contractions = []
    edges = _distinct_edges(edges)
    while edges.count() > max_edges_per_task:
        contractions.append(_pick_representatives(edges, seed=len(contractions)))
        for endpoint in ("a", "b"):
            joined_df = skew_aware_join(
                edges, contractions[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined_df.withColumn(endpoint, F.col("representative")).drop(
                "representative"
            )
        edges = _distinct_edges(edges)

    labels = materialize(_label_in_one_task(edges))
    for contraction in reversed(contractions):
        labeled_df = skew_aware_join(
            contraction,
            labels.withColumnRenamed("node", "representative"),
            ["representative"],
            "left",
        )
        labels = materialize(
            labeled_df.select(
                "node", F.coalesce("component", "representative").alias("component")
            )
        )
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbors."""
    endpoints = F.array("a", "b")
    candidates = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "option", F.explode(endpoints)
    )
    min_hash_node = F.min_by("option", F.xxhash64(F.lit(seed), "option"))
    return materialize(
        candidates.groupBy("node").agg(min_hash_node.alias("representative"))
    )


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
