"""Near-duplicate detection using Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats text as a set, so it cannot distinguish a copy from reordered or repeated
passages. Order MinHash labels each word k-mer with its occurrence number, samples the few smallest
under each hash function and keeps them in text order. Texts with a matching sample are candidates,
and are linked if a banded alignment finds them within the maximum edit distance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from tiedmix.hashing import mix64
from tiedmix.llm.alignment import within_edit_distance
from tiedmix.llm.arrays import Ragged, index_within_run, repeated, shingles
from tiedmix.llm.components import with_root
from tiedmix.llm.frames import (
    document_key,
    join_by_document_key,
    require,
    checkpoint_frame,
    checkpoint_narrow,
    text_or_empty,
    text_udf,
    unique_column_name,
)
from tiedmix.llm.linking import cluster_similar_nodes
from tiedmix.llm.similarity import Similarity
from tiedmix.llm.words import CASE_FOLD_TABLE, split_words


@dataclass(frozen=True)
class OrderMinHash(Similarity):
    """Edit similarity between two texts' sequences of ``width``-word k-mers.

    Similarity is ``1 - edit_distance / longer_sequence_length``. Word comparison ignores
    punctuation and ASCII case, and a text with fewer than ``width`` words is a single k-mer.

    Each of the ``sketches`` samples ``sample`` k-mers. With the defaults, long texts at the threshold
    match on a given sketch with probability at least 0.19, so share a bucket with probability 0.9999.
    """

    threshold: float = 0.8
    width: int = 5
    sample: int = 4
    sketches: int = 48

    def __post_init__(self):
        require(0 < self.threshold <= 1, "threshold must be in (0, 1]")
        require(
            min(self.width, self.sample, self.sketches) >= 1,
            "the counts must be positive",
        )

    def shingle(self, texts: pa.Array) -> Ragged:
        return shingles(split_words(texts, CASE_FOLD_TABLE).hashes, self.width)

    def bucket_keys(self, shingles: Ragged) -> np.ndarray:
        hashes = _rehash_repeated_kmers(
            shingles.values, shingles.keyed_by_row()
        ).astype(np.uint32)
        seeds = mix64(np.arange(1, self.sketches + 1, dtype=np.uint64))
        sketch_ids, positions = self._smallest(
            hashes, shingles, seeds.astype(np.uint32) | 1
        )
        kmers = np.zeros((self.sample, self.sketches * len(shingles)), np.uint64)
        kmers[index_within_run(sketch_ids), sketch_ids] = shingles.values[positions]
        keys = np.repeat(seeds, len(shingles))
        for next_kmers in kmers:
            keys = mix64(keys ^ next_kmers)
        return keys.reshape(self.sketches, len(shingles)).T

    def features(self, shingles: np.ndarray) -> np.ndarray:
        return _rehash_repeated_kmers(shingles, shingles)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return np.ceil(self.threshold * np.maximum(size, other_size) - 1e-6)

    def confirms(self, shingles: np.ndarray, other: np.ndarray) -> bool:
        max_length = max(len(shingles), len(other))
        return within_edit_distance(
            shingles, other, max_length - int(self.least_overlap(max_length, 0))
        )

    def _smallest(
        self, hashes: np.ndarray, kmers: Ragged, multipliers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketch ID and position of each sampled k-mer, in text order within a sketch.

        Only k-mers that hash below a cutoff are sorted. The cutoff keeps six times the default
        sample size on average, so it almost never leaves too few.
        """
        keep_fraction = np.minimum((4 * self.sample + 8) / kmers.sizes, 1)
        cutoffs = np.repeat((keep_fraction * 0xFFFFFFFF).astype(np.uint32), kmers.sizes)
        below_cutoff = [
            np.flatnonzero(hashes * multiplier <= cutoffs) for multiplier in multipliers
        ]
        hash_fn_ids = np.repeat(
            np.arange(len(below_cutoff)), list(map(len, below_cutoff))
        )
        positions = np.concatenate(below_cutoff)
        sketch_ids = hash_fn_ids * len(kmers) + kmers.owners()[positions]
        sort_keys = sketch_ids << 32 | hashes[positions] * multipliers[hash_fn_ids]
        counts = np.bincount(sketch_ids)
        last_sampled = np.cumsum(counts) - counts + np.minimum(counts, self.sample) - 1
        sampled = np.flatnonzero(
            sort_keys <= np.repeat(np.sort(sort_keys)[last_sampled], counts)
        )
        sampled = sampled[index_within_run(sketch_ids[sampled]) < self.sample]
        return sketch_ids[sampled], positions[sampled]


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each document.

    A cluster is a connected component of verified pairs. ``class_id`` is its smallest ``doc_id``,
    and that document is marked as ``kept``. Texts without words cluster only with identical texts,
    and null text is treated as empty. Rows with the same ID and text count as one document and are
    returned once. Ties on ID (including null) are broken by text hash. Texts with the same 64-bit
    hash are treated as equal.
    """
    members, _ = checkpoint_narrow(_assign_clusters(docs, similarity).distinct())
    aggregations = F.min("key").alias("first"), count("*").alias("size")
    clusters, _ = checkpoint_narrow(members.groupBy("root").agg(*aggregations))
    return members.join(clusters, "root").select(
        "key.doc_id",
        col("first.doc_id").alias("class_id"),
        col("size").alias("class_size"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = OrderMinHash()
) -> DataFrame:
    """Return one unmodified row per cluster: the one `cluster_near_duplicates` marks as ``kept``."""
    members = _assign_clusters(docs, similarity).groupBy("root", "key").count()
    first_member = F.min(struct("key", (col("count") > 1).alias("repeated"))).alias(
        "first"
    )
    representatives = members.groupBy("root").agg(first_member).select("first.*")
    match_col = unique_column_name(docs, "found")
    return (
        join_by_document_key(docs, representatives, match_col)
        .where(isnotnull(match_col))
        .drop(match_col)
    )


def _assign_clusters(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the document ``key`` and cluster ``root`` for each row."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    texts = texts.withColumn("node", col("key.fingerprint"))
    signature_udf = text_udf(similarity.sign, "binary", "order_minhash")
    signatures = checkpoint_frame(
        texts.select("key", "node", signature_udf("text").alias("buckets"))
    )
    clusters = cluster_similar_nodes(
        signatures, lambda nodes: texts.join(nodes, "node", "semi"), similarity
    )
    return with_root(signatures, clusters).select("key", "root")


def _rehash_repeated_kmers(kmers: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rehash k-mers with repeated ``keys`` so that each occurrence gets a distinct hash."""
    repeat_indices = repeated(keys)
    if not len(repeat_indices):
        return kmers
    repeat_indices = repeat_indices[np.argsort(keys[repeat_indices], kind="stable")]
    hashes = kmers.copy()
    hashes[repeat_indices] ^= mix64(
        kmers[repeat_indices] * index_within_run(keys[repeat_indices]).astype(np.uint64)
    )
    return hashes
