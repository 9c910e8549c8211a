"""Corpus-wide exact and near-duplicate line removal using MinHash LSH.

Each line gets a MinHash signature from its character shingles, and the signature bands serve as LSH
buckets. `linking` verifies candidate pairs by exact Jaccard similarity and clusters them. Lines are
shuffled as fingerprints; only those that share a bucket with a different line are read again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tiedmix.hashing import mix64
from tiedmix.llm.arrays import (
    Ragged,
    bounded_slices,
    sizes_to_offsets,
    shingles,
    sorted_distinct,
)
from tiedmix.llm.frames import (
    document_key,
    join_by_document_key,
    require,
    checkpoint_frame,
    checkpoint_lookup,
    checkpoint_narrow,
    text_or_empty,
    slice_text_batches,
    unique_column_name,
)
from tiedmix.llm.linking import cluster_similar_nodes
from tiedmix.llm.similarity import Similarity
from tiedmix.llm.words import to_utf8_bytes

# Each character expands to several 8-byte hashes, so compute signatures in small slices.
_SLICE_BYTES = 1 << 17
_EMPTY_BIN_HASH = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class LineJaccard(Similarity):
    """Jaccard similarity over the ``width``-character shingle sets of lowercased lines.

    Lines with similarity ``s`` share a bucket with probability ``1 - (1 - s^rows)^bands``. With the
    defaults, this is 0.998 at the threshold and 0.9999 at 0.85.
    """

    threshold: float = 0.8
    width: int = 7
    bands: int = 16
    rows: int = 5

    def __post_init__(self):
        require(0 < self.threshold <= 1, "threshold must be in (0, 1]")
        require(
            min(self.width, self.bands, self.rows) >= 1,
            "width, bands and rows must be positive",
        )

    def shingle(self, texts: pa.Array) -> Ragged:
        lines = pc.utf8_lower(texts)
        code_points = np.frombuffer(
            b"".join(to_utf8_bytes(lines)).decode().encode("utf-32-le"), "<u4"
        )
        return shingles(
            Ragged(code_points, sizes_to_offsets(pc.utf8_length(lines).to_numpy())),
            self.width,
        )

    def bucket_keys(self, shingles: Ragged) -> np.ndarray:
        signatures = _minhash(shingles, self.bands * self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys ^ signatures[:, row :: self.rows])
        return keys

    def features(self, shingles: np.ndarray) -> np.ndarray:
        return sorted_distinct(shingles)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * self.threshold / (1 + self.threshold) - 1e-6


def remove_duplicate_lines(
    docs: DataFrame, similarity: Similarity = LineJaccard()
) -> DataFrame:
    """Deduplicate similar lines in ``text`` across the corpus and add ``dropped_lines``.

    Text is split on ``\\n`` and lines are trimmed before comparison. A cluster is a connected
    component of verified pairs, and only its first line by ``doc_id`` and position is kept. Blank
    lines are always kept. ``dropped_lines`` holds zero-based positions, counting blank lines.

    Rows with null or blank text pass through unchanged. Other rows with the same ID and text count
    as one document and are returned once. Ties on ID (including null) are broken by text hash.
    Lines with the same 64-bit hash are treated as equal.
    """
    texts = docs.select(
        document_key().alias("key"), make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = StructType(
        [
            texts.schema["key"],
            *StructType.fromDDL("line int, node long, buckets binary"),
        ]
    )
    lines = checkpoint_frame(
        texts.mapInArrow(partial(_compute_line_signatures, similarity), schema)
    )

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        source_key = F.min("key.fingerprint").alias("holder")
        source_keys = lines.join(nodes, "node", "semi").groupBy("node").agg(source_key)
        source_keys = checkpoint_lookup(source_keys.select("holder").distinct())
        source_docs = texts.join(
            source_keys, col("key.fingerprint") == col("holder"), "semi"
        )
        return source_docs.mapInArrow(_extract_lines, "node long, text string").join(
            nodes, "node", "semi"
        )

    duplicates = _find_duplicate_lines(
        lines, cluster_similar_nodes(lines, fetch_texts, similarity)
    )
    match_col = unique_column_name(docs, "found")
    dropped_positions = col(match_col)["lines"]
    deduped_text = _join_lines_excluding(F.split("text", "\n"), dropped_positions)
    output_columns = {
        "text": when(dropped_positions.isNull(), col("text")).otherwise(deduped_text),
        "dropped_lines": coalesce(dropped_positions, array()),
    }
    return (
        join_by_document_key(docs, duplicates, match_col)
        .withColumns(output_columns)
        .drop(match_col)
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: Similarity = LineJaccard()
) -> DataFrame:
    """Apply `remove_duplicate_lines` and drop documents that become blank as a result.

    The input columns are preserved. If present, ``n_chars`` is recomputed where the text changed.
    """
    inputs = docs.select(struct("*").dropFields("text").alias("row"), "doc_id", "text")
    n_dropped = F.size("dropped_lines")
    deduped = remove_duplicate_lines(inputs, similarity)
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(n_dropped > 0, length).otherwise(columns["n_chars"])
    return deduped.where((n_dropped == 0) | col("text").rlike(r"\S")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def _find_duplicate_lines(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return, per document ``key``, the positions of ``lines`` that are not first in their cluster."""
    exact_duplicates = (
        lines.groupBy("node").count().where("count > 1").select("node", "node")
    )
    members = clusters.union(clusters.select("root", "root")).union(exact_duplicates)
    roots = checkpoint_lookup(members.groupBy("node").agg(F.min("root").alias("root")))
    occurrences, _ = checkpoint_narrow(
        lines.join(roots, "node").select("root", "key", "line")
    )
    first_occurrence = F.min(struct("key", col("line").alias("first")))
    first_occurrences = occurrences.groupBy("root").agg(first_occurrence.alias("at"))
    duplicate_positions = sort_array(
        array_except(collect_set("line"), collect_set("first"))
    )
    return (
        occurrences.unionByName(
            first_occurrences.select("at.*"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(
            duplicate_positions.alias("lines"),
            (count("line") > F.size(collect_set("line"))).alias("repeated"),
        )
        .where("size(lines) > 0 OR repeated")
    )


def _join_lines_excluding(lines: Column, positions: Column) -> Column:
    """Concatenate all lines except those at ``positions``, in time linear in the line count."""

    def join_remaining(line_array: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), F.size(line_array) - 1), positions
        )
        return array_join(
            transform(kept_positions, lambda position: line_array[position]), "\n"
        )

    return transform(array(lines), join_remaining)[0]


def _split_lines(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the document index, position, fingerprint and trimmed text of each non-blank line."""
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    offsets = split.offsets.to_numpy()
    non_blank = np.flatnonzero(pc.binary_length(lines))
    doc_indices = np.searchsorted(offsets, non_blank, "right") - 1
    lines = lines.take(non_blank)
    fingerprints = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(lines)), np.uint64, len(lines)
    )
    return (
        doc_indices,
        (non_blank - offsets[doc_indices]).astype(np.int32),
        fingerprints.view(np.int64),
        lines,
    )


def _compute_line_signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 32 * _SLICE_BYTES):
        doc_indices, positions, fingerprints, lines = _split_lines(batch["text"])
        slices = bounded_slices(pc.binary_length(lines).to_numpy(), _SLICE_BYTES)
        if signatures := [similarity.sign(lines[line_slice]) for line_slice in slices]:
            keys = batch["key"].take(doc_indices)
            buckets = pa.concat_arrays(signatures)
            yield pa.record_batch(
                {
                    "key": keys,
                    "line": positions,
                    "node": fingerprints,
                    "buckets": buckets,
                }
            )


def _extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 32 * _SLICE_BYTES):
        *_, fingerprints, lines = _split_lines(batch["text"])
        yield pa.record_batch({"node": fingerprints, "text": lines})


def _minhash(shingles: Ragged, n_bins: int) -> np.ndarray:
    """Return ``n_bins`` MinHash values per row using densified one-permutation hashing.

    The hash range is split into bins, each with its own minimum. Short lines leave some bins empty;
    each copies the first non-empty bin in its own fixed random probe order (Shrivastava, 2017).
    """
    bin_indices = (
        (shingles.values >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)
    ).view(np.int64)
    bin_indices += np.repeat(np.arange(len(shingles)) * n_bins, shingles.sizes)
    minima = np.full(len(shingles) * n_bins, _EMPTY_BIN_HASH, np.uint64)
    np.minimum.at(minima, bin_indices, shingles.values)

    signatures = minima.copy()
    empty_bins = np.flatnonzero(minima == _EMPTY_BIN_HASH)
    random_keys = mix64(np.arange(1, n_bins**2 + 1, dtype=np.uint64))
    probe_order = random_keys.reshape(n_bins, n_bins).argsort()
    for probe_offsets in probe_order.T - np.arange(n_bins):
        if not len(empty_bins):
            break
        signatures[empty_bins] = fill_values = minima[
            empty_bins + probe_offsets[empty_bins % n_bins]
        ]
        empty_bins = empty_bins[fill_values == _EMPTY_BIN_HASH]
    return signatures.reshape(len(shingles), n_bins)
