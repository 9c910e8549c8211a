"""Connected components using distributed union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from tiedmix.llm.frames import checkpoint_lookup, checkpoint_narrow
from tiedmix.plans.arrow import coalesce_batches
from tiedmix.plans.frames import broadcast_if_small

# Bytes of edges that a task processes in each local union-find pass.
_CHUNK_BYTES = 16 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the graph of ``(a, b)`` edges.

    The root is the smallest node of the component. Each task first runs union-find on its local
    edges, so a high-degree node produces one row per task. Each round then hooks every node to its
    smallest parent and applies path halving, until all trees are flat.
    """
    while True:
        forest, n_rows = checkpoint_narrow(
            edges.select("a", "b").mapInArrow(
                _union_local_edges, "node long, root long"
            )
        )
        parents = checkpoint_lookup(
            forest.groupBy("node").agg(F.min("root").alias("parent"))
        )
        is_parent = col("root") == col("parent")
        ancestor = coalesce("grandparent", "root")
        edges, _ = checkpoint_narrow(
            forest.join(parents, "node")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .select(
                when(is_parent, col("node")).otherwise(col("parent")).alias("a"),
                ancestor.alias("b"),
                (is_parent & isnull("grandparent")).alias("settled"),
            )
        )
        if edges.where(~col("settled")).count() == 0:
            return broadcast_if_small(forest, n_rows)


def with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``. A node not in ``components`` is its own root."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _union_local_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _CHUNK_BYTES):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        a, b = node_idx.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (is_unmerged := a != b).any():
            a, b = a[is_unmerged], b[is_unmerged]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            a, b = roots[a], roots[b]
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
        )
