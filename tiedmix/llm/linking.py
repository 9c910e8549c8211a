"""Cluster similar texts from LSH buckets without materializing all candidate pairs.

Any two similar texts that share a bucket end up in the same cluster. There are three steps:

1. Identical texts collapse into one *node*. Each bucket's most frequent node becomes its *pivot*.
2. Each node is verified against the pivots of its buckets. This is linear in the bucket size and
   resolves nearly all nodes.
3. If a pivot's candidates still span several clusters, those outside the largest cluster are
   compared with all the others. This runs in bounded-size tiles that return only the edges that
   merge clusters.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, count, explode, struct

from tiedmix.llm.buckets import generate_pivot_pairs
from tiedmix.llm.components import connected_components, with_root
from tiedmix.llm.frames import (
    checkpoint_frame,
    checkpoint_lookup,
    checkpoint_narrow,
    text_udf,
)
from tiedmix.llm.similarity import Similarity
from tiedmix.llm.tiles import find_links_within_blocks


def cluster_similar_nodes(
    signatures: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
) -> DataFrame:
    """Return the `connected_components` of similar nodes in a materialized signature table.

    A ``node`` is a text fingerprint. ``signatures`` has one row per occurrence, with ``buckets``
    from `Similarity.sign`. ``fetch_texts`` receives the small subset of nodes that share a bucket
    and must return their ``node`` and ``text`` rows; duplicates are allowed.
    """
    pairs, _ = checkpoint_narrow(generate_pivot_pairs(signatures))
    candidate_nodes = checkpoint_lookup(
        pairs.select(explode(array("pivot", "node")).alias("node")).distinct()
    )
    texts = checkpoint_frame(
        fetch_texts(candidate_nodes).select("node", "text").dropDuplicates(["node"])
    )

    verify_udf = text_udf(partial(_verify_pairs, similarity), "boolean", "is_similar")
    pairs, _ = checkpoint_narrow(
        pairs.join(texts.toDF("pivot", "pivot_text"), "pivot")
        .join(texts, "node")
        .select("pivot", "node", verify_udf("text", "pivot_text").alias("similar"))
    )
    clusters = connected_components(
        pairs.where("similar").select("pivot", "node").toDF("a", "b")
    )
    unresolved = checkpoint_lookup(_find_unresolved_nodes(pairs, clusters))
    if unresolved.isEmpty():
        return clusters
    extra_edges = find_links_within_blocks(unresolved, texts, similarity)
    return connected_components(clusters.toDF("a", "b").union(extra_edges))


def _find_unresolved_nodes(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the ``node`` and ``root`` of each pivot and candidate that may have undetected edges.

    ``home`` is the blocking key: the largest cluster among a pivot's candidates. Pivots with the
    same ``home`` share a block because buckets of related near-duplicates hold mostly the same nodes.
    """
    unresolved_pivots = checkpoint_lookup(
        pairs.groupBy("pivot")
        .agg((~bool_and("similar") & (count("*") > 1)).alias("open"))
        .where("open")
    )
    candidates = pairs.join(unresolved_pivots, "pivot", "semi").select("pivot", "node")
    members = with_root(
        candidates.union(unresolved_pivots.select("pivot", "pivot")), clusters
    )
    blocking_keys = checkpoint_lookup(
        members.groupBy("pivot", "root")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "root"))["root"].alias("home"),
            count("*").alias("n_groups"),
        )
        .where("n_groups > 1")
    )
    return (
        members.join(blocking_keys, "pivot").select("home", "node", "root").distinct()
    )


def _verify_pairs(
    similarity: Similarity, texts: pa.Array, others: pa.Array
) -> pa.Array:
    pairs = zip(similarity.shingle(texts).rows(), similarity.shingle(others).rows())
    return pa.array([similarity.is_similar(a, b) for a, b in pairs], pa.bool_())
