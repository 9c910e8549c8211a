"""Similarity self-join within blocks of any size, split into tasks of bounded size.

A block is identified by ``home``. Its *inner* members (``root == home``) already form one connected
component, and the rest are *outer* members. Both are partitioned into slices, and a *tile* compares
an outer slice with one other slice. It returns only the links that merge components, never all
similar pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tiedmix.llm.arrays import sizes_to_offsets, list_array, run_offsets
from tiedmix.llm.frames import (
    checkpoint_frame,
    checkpoint_lookup,
    checkpoint_narrow,
    text_udf,
    rebatch_by_group,
)
from tiedmix.llm.similarity import Similarity

# Target slice size: about this many bytes of text, or this many short texts.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 256
# Above this many outer slices, pruning by feature counts costs less than the tiles it eliminates.
_FEW_SLICES = 4
# Tiles replicate their texts, so they are shuffled in passes of this many per shuffle partition.
_TILES_PER_TASK = 8
_FEATURES_AT_ONCE = 2048


def find_links_within_blocks(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(a, b)`` links between the roots of similar ``(home, node, root)`` members."""
    slice_fraction = greatest(octet_length("text") / SLICE_BYTES, lit(1 / SLICE_TEXTS))
    members = checkpoint_frame(
        members.join(texts, "node").withColumn("share", slice_fraction)
    )
    slice_counts = _count_slices(members)
    if (large_blocks := slice_counts.where(col("n_outer") > _FEW_SLICES)).count():
        members = _prune_unmatchable_members(members, large_blocks, similarity)
        slice_counts = _count_slices(members)

    n_tiles = slice_counts.agg(F.sum(col("share") * col("n_outer"))).first()[0] or 0
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_passes = int(n_tiles // (_TILES_PER_TASK * n_partitions)) + 1
    tiles = _replicate_to_tiles(members.join(slice_counts, "home"))
    links = None
    for pass_idx in range(n_passes):
        new_links = (
            tiles.where(pmod("tile", n_passes) == pass_idx)
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(partial(_link_tiles, similarity), "a long, b long")
        )
        links, _ = checkpoint_narrow(
            new_links if links is None else links.union(new_links).distinct()
        )
    return links


def _count_slices(members: DataFrame) -> DataFrame:
    is_outer = (col("root") != col("home")).cast("int")
    n_outer = ceil(F.sum(col("share") * is_outer)).alias("n_outer")
    n_inner = ceil(F.sum(col("share") * (1 - is_outer))).alias("n_inner")
    counts = members.groupBy("home").agg(
        n_outer, n_inner, F.sum("share").alias("share")
    )
    return checkpoint_lookup(counts.where("n_outer > 0"))


def _prune_unmatchable_members(
    members: DataFrame, large_blocks: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter out members of large blocks that cannot match a member of another component.

    A member is dropped if too few of its features occur in any other component. This removes, in
    linear time, all texts that landed in the same block only because they share a passage.
    """

    def can_link(n_common: pa.Array, size: pa.Array, min_size: pa.Array) -> pa.Array:
        min_overlap = similarity.least_overlap(
            size.to_numpy(), np.maximum(n_common, min_size)
        )
        return pa.array(n_common.to_numpy() >= min_overlap)

    features_udf = text_udf(
        partial(_extract_features, similarity), "array<long>", "features"
    )
    features = (
        members.join(large_blocks, "home", "semi")
        .select("home", "node", "root", features_udf("text").alias("features"))
        .withColumn("size", F.size("features"))
        .withColumn("feature", explode_outer("features"))
    )
    shared_features = checkpoint_lookup(
        features.groupBy("home", "feature")
        .agg(
            (F.min("root") < F.max("root")).alias("common"),
            F.min("size").alias("smallest"),
        )
        .where("common")
    )
    candidates = checkpoint_lookup(
        features.join(shared_features, ["home", "feature"])
        .groupBy("home", "node", "size")
        .agg(count("*").alias("n_common"), F.min("smallest").alias("smallest"))
        .where(arrow_udf(can_link, "boolean")("n_common", "size", "smallest"))
    )
    small_block_members = members.join(large_blocks, "home", "anti")
    return checkpoint_frame(
        small_block_members.unionByName(
            members.join(candidates, ["home", "node"], "semi")
        )
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` of its slice, with its ``side`` of the comparison."""
    is_outer = col("root") != col("home")
    n_outer = col("n_outer")
    slice_id = when(is_outer, pmod("node", n_outer)).otherwise(
        n_outer + pmod("node", "n_inner")
    )
    n_partners = n_outer + when(is_outer, col("n_inner")).otherwise(0)
    tile_id = xxhash64("home", least("slice", "partner"), greatest("slice", "partner"))
    return (
        members.withColumn("slice", slice_id)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns({"tile": tile_id, "side": col("slice") - col("partner")})
        .select("tile", "side", "root", "text")
    )


def _extract_features(similarity: Similarity, texts: pa.Array) -> pa.Array:
    features = [similarity.features(row) for row in similarity.shingle(texts).rows()]
    return list_array(
        np.concatenate(features).view(np.int64),
        sizes_to_offsets(list(map(len, features))),
    )


def _link_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in rebatch_by_group(batches, "tile"):
        roots = rows["root"].to_numpy()
        sides = rows["side"].to_numpy()
        links = []
        for tile in (slice(*bounds) for bounds in pairwise(offsets)):
            shingles = similarity.shingle(rows["text"][tile].combine_chunks()).rows()
            links += _link_tile(similarity, shingles, roots[tile], sides[tile])
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _link_tile(
    similarity: Similarity,
    shingles: list[np.ndarray],
    roots: np.ndarray,
    sides: np.ndarray,
) -> list[tuple[int, int]]:
    """Return a spanning forest of root links that connects all similar texts on opposite sides.

    Side 0 belongs to both sides, which occurs when a tile compares a slice with itself.
    """
    left_mask, right_mask = sides <= 0, sides >= 0
    features = [similarity.features(row) for row in shingles]
    sizes = np.array([len(row) for row in features])
    min_overlap = similarity.least_overlap(
        sizes[left_mask, None], sizes[None, right_mask]
    )
    is_candidate = (
        _compute_intersection_sizes(features, left_mask, right_mask) >= min_overlap
    )
    if np.array_equal(left_mask, right_mask):
        is_candidate = np.triu(is_candidate, 1)

    roots = roots.copy()
    links = []
    right_indices = np.flatnonzero(right_mask)
    for i, row in zip(np.flatnonzero(left_mask), is_candidate):
        for j in right_indices[row & (roots[right_indices] != roots[i])]:
            if roots[i] != roots[j] and similarity.confirms(shingles[i], shingles[j]):
                links.append((roots[i], roots[j]))
                roots[roots == roots[j]] = roots[i]
    return links


def _compute_intersection_sizes(
    sets: list[np.ndarray], left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left-right pair as a product of incidence matrices."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    counts = np.diff(run_offsets(values[order]))
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    set_ids = set_ids[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]

    overlaps = np.zeros((left_mask.sum(), right_mask.sum()))
    offset = 0
    for start in range(0, len(counts), _FEATURES_AT_ONCE):
        chunk = counts[start : start + _FEATURES_AT_ONCE]
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[
            set_ids[offset : offset + chunk.sum()],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        overlaps += incidence[left_mask] @ incidence[right_mask].T
        offset += chunk.sum()
    return overlaps
