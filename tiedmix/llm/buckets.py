"""Skew-tolerant candidate generation that pairs each hash bucket's members with a single pivot.

Each text belongs to many buckets, and nearly all buckets are singletons. Shuffling one row per
membership would dominate the cost, so each task packs its memberships into one binary blob per
shard of the buckets (the ``share`` column), and Spark shuffles those blobs. The shard count scales
with the input so that each shard stays small.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, max_by

from tiedmix.hashing import mix64
from tiedmix.llm.arrays import HashIndex, binary_array, repeated, run_offsets
from tiedmix.llm.frames import broadcast
from tiedmix.llm.words import to_utf8_bytes
from tiedmix.plans.arrow import coalesce_batches

_MEMBER = np.dtype([("bucket", "<u8"), ("node", "<i8"), ("copies", "<u2")])
_PIVOT_COPIES = np.iinfo(np.uint16).max
_MEMBERS_PER_SHARE = 1 << 20
_CHUNK_BYTES = 4 << 20

# A bucket needs at least three members in a sample of the rows to count as large. Sampling only
# affects how buckets are partitioned across tasks; every node is still added to all of its buckets.
_PROBE_ONE_IN = 128
_PROBE_HITS = 3
_MAX_LARGE_BUCKETS = 1_000_000


def generate_pivot_pairs(signatures: DataFrame) -> DataFrame:
    """Return distinct pairs of each ``node`` and the ``pivot`` of each of its ``buckets``.

    The pivot is the node with the most rows, since a heavily duplicated text tends to be central
    among its variants. To avoid skew, large buckets have their pivots chosen up front and their
    members spread across all tasks.
    """
    spark = signatures.sparkSession
    signatures = signatures.select("node", "buckets")
    n_members = (signatures.agg(F.sum(length("buckets"))).first()[0] or 0) // 8
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shares = max(n_partitions, n_members // _MEMBERS_PER_SHARE)
    large_buckets = broadcast(signatures, _find_large_buckets(signatures, n_members))
    return (
        signatures.mapInArrow(
            partial(_partition_bucket_members, n_shares, large_buckets),
            "share int, members binary",
        )
        .repartitionById(n_shares, "share")
        .mapInArrow(_pair_with_pivots, "pivot long, node long")
        .distinct()
    )


def _find_large_buckets(
    signatures: DataFrame, n_members: int
) -> tuple[HashIndex, np.ndarray]:
    """Return the large buckets and their pivots. Others hold under a millionth of all members."""
    large_buckets = (
        signatures.sample(1 / _PROBE_ONE_IN, seed=0)
        .mapInArrow(_explode_bucket_members, "node long, bucket long")
        .groupBy("bucket", "node")
        .count()
        .groupBy("bucket")
        .agg(count("*").alias("hits"), max_by("node", "count").alias("pivot"))
        .where(
            col("hits")
            >= max(_PROBE_HITS, n_members / _PROBE_ONE_IN / _MAX_LARGE_BUCKETS)
        )
        .limit(_MAX_LARGE_BUCKETS)
        .toArrow()
    )
    buckets = large_buckets["bucket"].to_numpy().view(np.uint64)
    return HashIndex(buckets), large_buckets["pivot"].to_numpy()[np.argsort(buckets)]


def _flatten_buckets(
    signatures: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten signatures into parallel arrays of row indices and bucket keys."""
    row_idx = np.repeat(
        np.arange(len(signatures)), pc.binary_length(signatures).to_numpy() // 8
    )
    return row_idx, np.frombuffer(
        bytearray().join(to_utf8_bytes(signatures)), np.uint64
    )


def _explode_bucket_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_idx, buckets = _flatten_buckets(batch["buckets"])
        yield pa.record_batch(
            {"node": batch["node"].take(row_idx), "bucket": buckets.view(np.int64)}
        )


def _partition_bucket_members(
    n_shares: int, large: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    large_index, pivots = large.value
    for chunk in coalesce_batches(batches, _CHUNK_BYTES):
        nodes, first_idx, counts = np.unique(
            chunk["node"], return_index=True, return_counts=True
        )
        row_idx, buckets = _flatten_buckets(chunk["buckets"].take(first_idx))

        # Salt large bucket keys by node and replicate the pivot into each salted bucket.
        salted_idx, pivot_idx = large_index.find(buckets)
        buckets[salted_idx] ^= mix64(nodes[row_idx[salted_idx]].view(np.uint64))
        row_idx = np.r_[row_idx, len(nodes) + pivot_idx]
        buckets = np.r_[buckets, buckets[salted_idx]]
        nodes = np.r_[nodes, pivots]
        counts = np.r_[
            counts.clip(max=_PIVOT_COPIES - 1), np.full(len(pivots), _PIVOT_COPIES)
        ]

        shard_ids = (buckets % np.uint64(n_shares)).astype(np.min_scalar_type(n_shares))
        order = np.argsort(shard_ids, kind="stable")
        members = np.empty(len(order), _MEMBER)
        row_idx = row_idx[order]
        shard_ids = shard_ids[order]
        members["bucket"] = buckets[order]
        members["node"], members["copies"] = nodes[row_idx], counts[row_idx]
        offsets = run_offsets(shard_ids)
        blobs = binary_array(members, offsets)
        yield pa.record_batch(
            {"share": shard_ids[offsets[:-1]].astype(np.int32), "members": blobs}
        )


def _pair_with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blobs = (blob for batch in batches for blob in to_utf8_bytes(batch["members"]))
    members = np.frombuffer(b"".join(blobs), _MEMBER)
    members = members[repeated(np.ascontiguousarray(members["bucket"]))]
    members = members[np.lexsort((members["node"], members["bucket"]))]
    distinct_idx = run_offsets(members["bucket"], members["node"])[:-1]
    counts = np.add.reduceat(members["copies"], distinct_idx, dtype=np.int64)
    members = members[
        distinct_idx[np.lexsort((-counts, members["bucket"][distinct_idx]))]
    ]
    offsets = run_offsets(members["bucket"])
    pivots = np.repeat(members["node"][offsets[:-1]], np.diff(offsets))
    is_non_pivot = pivots != members["node"]
    yield pa.record_batch(
        {"pivot": pivots[is_non_pivot], "node": members["node"][is_non_pivot]}
    )
