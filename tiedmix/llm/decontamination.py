"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles. With the shingles sorted by ascending
corpus frequency, a document span that contains a fraction ``t`` of a window's ``n`` shingles must
contain one of the first ``n - ceil(t n) + 1``, the *prefix*. Only prefixes therefore need to be
joined to the documents. Each match gives a candidate window position, which is discarded if the
document is too short or the window is out of bounds, and is otherwise verified word by word.

The benchmark's size is measured first. A small benchmark is indexed and broadcast, which takes two
document scans (one to count, one to join) and no shuffle of texts. For a larger one, the windows,
counts and prefixes are DataFrames that Spark joins to the document shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    md5,
    octet_length,
    sequence,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from tiedmix.llm.arrays import (
    HashIndex,
    Ragged,
    bounded_slices,
    expand_ranges,
    list_array,
    merge_ranges,
    sorted_distinct,
    struct_array,
    window_hashes,
)
from tiedmix.llm.frames import (
    broadcast,
    join_by_key,
    merge_spans,
    require,
    checkpoint_frame,
    checkpoint_lookup,
    text_or_empty,
    slice_text_batches,
    text_udf,
    unique_column_name,
    with_struct_fields,
)
from tiedmix.llm.words import CASE_FOLD_TABLE, split_words
from tiedmix.plans.frames import collect_distinct_values

_MATCHES_SCHEMA = (
    "n_words long, starts array<long>, ends array<long>, items array<string>"
)
_MAX_CANDIDATES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for matching a benchmark passage in a document.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It
    matches a document span of equal length if at least the fraction ``share`` of its shingles
    appear at the same positions. A benchmark of up to ``block_bytes`` is broadcast and uses about
    ten times that much memory in each task.
    """

    window: int = 10
    shingle: int = 3
    share: float = 1.0
    block_bytes: int = 16 << 20

    def __post_init__(self):
        require(1 <= self.shingle <= self.window, "need 1 <= shingle <= window")
        require(0 < self.share <= 1, "share must be in (0, 1]")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    ``hit_spans`` holds the merged ``(start, end)`` word ranges covered by matching windows, and
    ``hit_items`` holds the sorted ``item_id`` values, as strings, of the matching items.

    Null or empty text has no words, in either table. Every document row gets its own result.
    Items that share an id are treated as one item. An item with a null id contributes to
    ``hit_spans`` but is omitted from ``hit_items``.
    """
    texts = docs.select(text_or_empty().alias("text"))
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_bytes = octet_length("text") + octet_length(text_or_empty("item_id")) + 1
    temp_col = unique_column_name(docs, "found")
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= rule.block_bytes:
        docs = docs.withColumn(temp_col, _search_by_index(texts, items, rule))
    else:
        docs = join_by_key(
            docs, _text_digest(), _search_by_joins(texts, items, rule), temp_col
        )
    matches = col(temp_col)
    result = struct(
        matches["n_words"].alias("n_words"),
        merge_spans(matches["starts"], matches["ends"]).alias("hit_spans"),
        sort_array(array_distinct(array_compact(matches["items"]))).alias("hit_items"),
    )
    return with_struct_fields(docs, result).drop(temp_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the original rows for which `find_contamination` reports no matches."""
    inputs = docs.select(struct("*").alias("row"), "text")
    return (
        find_contamination(inputs, benchmark, rule)
        .where("size(hit_spans) = 0")
        .select("row.*")
    )


class WindowIndex:
    """Inverted index from prefix shingles to the distinct benchmark windows of one length."""

    def __init__(
        self,
        items: Ragged,
        length: int,
        rule: ContaminationRule,
        known: HashIndex,
        counts: np.ndarray,
    ):
        """Index the items' windows, given the corpus ``counts`` of the ``known`` shingles."""
        self.length = length
        self.width = min(rule.shingle, length)
        n_shingles = length - self.width + 1
        self._needed = max(math.ceil(rule.share * n_shingles - 1e-9), 1)
        self._words = items.values

        n_windows = (items.sizes - length + 1) * (
            np.minimum(items.sizes, rule.window) == length
        )
        starts = expand_ranges(items.bounds[:-1], n_windows)
        hashes = window_hashes(items.values, length)[starts]
        _, first_indices, window_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self._starts = starts[first_indices].astype(np.int32)
        self.items = _group_values(
            np.repeat(np.arange(len(items)), n_windows), window_ids
        )

        shingles = window_hashes(items.values, self.width)
        frequencies = np.zeros(len(shingles), np.float32)
        positions, shingle_ids = known.find(shingles)
        frequencies[positions] = counts[shingle_ids]
        window_frequencies = sliding_window_view(frequencies, n_shingles)[self._starts]
        frequency_order = window_frequencies.argsort(kind="stable")
        offsets = frequency_order[:, : n_shingles - self._needed + 1]
        prefixes = shingles[self._starts[:, None] + offsets].ravel()
        self._offsets = offsets.astype(np.int32)
        self._prefixes = HashIndex(prefixes)
        self._postings = _group_values(
            np.arange(len(prefixes)), self._prefixes.find(prefixes)[1]
        )

    def occurrences(
        self, docs: Ragged, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of document indices, start positions and window ids for verified matches."""
        positions, prefix_ids = self._prefixes.find(shingles)
        for matches, postings in _iter_join_batches(self._postings, prefix_ids):
            window_ids, rank = np.divmod(postings, self._offsets.shape[1])
            doc_idx = np.searchsorted(docs.bounds, positions[matches], "right") - 1
            starts = positions[matches] - self._offsets[window_ids, rank]
            in_bounds = (starts >= docs.bounds[doc_idx]) & (
                starts + self.length <= docs.bounds[doc_idx + 1]
            )
            doc_idx = doc_idx[in_bounds]
            starts = starts[in_bounds]
            window_ids = window_ids[in_bounds]

            word_offsets = np.arange(self.length)
            expected = self._words[self._starts[window_ids, None] + word_offsets]
            is_equal = docs.values[starts[:, None] + word_offsets] == expected
            n_matching = (
                sliding_window_view(is_equal, self.width, axis=1)
                .all(axis=2)
                .sum(axis=1)
            )
            verified = n_matching >= self._needed
            yield doc_idx[verified], starts[verified], window_ids[verified]


def _group_values(values: np.ndarray, group_ids: np.ndarray) -> Ragged:
    """Group values into one row per group id. Ids must be contiguous and start at 0."""
    order = np.argsort(group_ids, kind="stable")
    bounds = np.searchsorted(group_ids[order], np.arange(group_ids.max() + 2))
    return Ragged(values[order].astype(np.int32), bounds.astype(np.int32))


def _iter_join_batches(
    lookup: Ragged, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches that pair each key's position with every value in its lookup row."""
    starts = lookup.bounds[keys]
    sizes = lookup.bounds[keys + 1] - starts
    for chunk in bounded_slices(sizes, _MAX_CANDIDATES_PER_BATCH):
        positions = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
        yield positions, lookup.values[expand_ranges(starts[chunk], sizes[chunk])]


def _text_digest() -> Column:
    return unhex(md5(text_or_empty()))


def _search_by_joins(
    texts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the matches for each distinct text, with the text's digest as ``key``."""
    words = text_udf(_hash_words, "array<long>", "word_hashes")("text").alias("words")
    corpus = checkpoint_frame(
        texts.distinct().select(_text_digest().alias("key"), words)
    )
    item_windows = checkpoint_frame(
        items.select("item_id", words)
        .withColumn("length", least(F.size("words"), lit(rule.window)))
        .where("length > 0")
        .transform(_explode_ngrams, "words", "length")
        .select(
            "item_id",
            "length",
            xxhash64("run").alias("id"),
            col("run").alias("expected"),
        )
    )
    windows = checkpoint_frame(
        item_windows.drop("item_id")
        .distinct()
        .withColumn("width", least("length", lit(rule.shingle)))
        .withColumn("n_shingles", expr("length - width + 1"))
        .withColumn(
            "needed", greatest(ceil(rule.share * col("n_shingles") - 1e-9), lit(1))
        )
    )
    widths = lit(collect_distinct_values(windows, col("width"))).cast("array<int>")
    shingles = (
        corpus.select(
            "*", F.size("words").alias("n_words"), explode(widths).alias("width")
        )
        .transform(_explode_ngrams, "words", "width")
        .select("key", "n_words", "at", xxhash64("run").alias("shingle"))
    )
    n_matching = sum(
        expr(
            f"int({n} < n_shingles"
            f" AND slice(words, start + {n + 1}, width) = slice(expected, {n + 1}, width))"
        )
        for n in range(rule.window - rule.shingle + 1)
    )
    hits = checkpoint_frame(
        shingles.join(checkpoint_lookup(_prefixes(windows, shingles)), "shingle")
        .withColumn("start", col("at") - col("offset"))
        .where("start >= 0 AND start + length <= n_words")
        .select("key", "start", "id")
        .join(windows, "id")
        .join(corpus, "key")
        .where(n_matching >= col("needed"))
        .selectExpr(
            "key", "id", "bigint(start) AS starts", "bigint(start + length) AS ends"
        )
    )
    # Windows of different lengths can share a start or end, so deduplicate (start, end) pairs.
    spans = hits.groupBy("key").agg(
        collect_set(struct("starts", "ends")).alias("spans")
    )
    item_hits = hits.select("key", "id").distinct().join(item_windows, "id")
    return checkpoint_frame(
        corpus.selectExpr("key", "bigint(size(words)) AS n_words")
        .join(spans, "key", "left")
        .join(
            item_hits.groupBy("key").agg(collect_set("item_id").alias("items")),
            "key",
            "left",
        )
        .withColumns({name: coalesce(name, array()) for name in ("spans", "items")})
        .select("key", "n_words", "spans.starts", "spans.ends", "items")
    )


def _explode_ngrams(frame: DataFrame, words: str, size: str) -> DataFrame:
    """Return one row per n-gram, with its words in ``run`` and its zero-based offset in ``at``."""
    return (
        frame.where(F.size(words) >= col(size))
        .withColumn("at", explode(sequence(lit(0), F.size(words) - col(size))))
        .withColumn("run", F.slice(words, col("at") + 1, col(size)))
        .drop(words)
    )


def _prefixes(windows: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Return each window's prefix shingles, excluding those absent from the corpus."""
    shingles = _explode_ngrams(windows, "expected", "width").withColumn(
        "shingle", xxhash64("run")
    )
    lookup = checkpoint_lookup(shingles.select("shingle").distinct())
    counts = checkpoint_frame(
        doc_shingles.join(lookup, "shingle", "semi").groupBy("shingle").count()
    )
    sort_key = struct(
        zeroifnull("count").alias("n"), col("at").alias("offset"), "shingle"
    )
    return (
        shingles.join(counts, "shingle", "left")
        .groupBy("id", "length", expr("int(n_shingles - needed + 1)").alias("n_prefix"))
        .agg(sort_array(collect_list(sort_key)).alias("rarest_first"))
        .select("id", "length", inline(F.slice("rarest_first", 1, col("n_prefix"))))
        .where("n > 0")
        .drop("n")
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts, CASE_FOLD_TABLE).hashes
    return list_array(words.values.view(np.int64), words.bounds)


def _search_by_index(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> Column:
    """Count a small benchmark's shingles in the corpus and return a column of matches per text."""
    item_table = benchmark.select("item_id", col("text").cast("binary")).toArrow()
    item_ids = pa.array(item_table["item_id"].to_pylist(), pa.string())
    items = split_words(item_table["text"].combine_chunks(), CASE_FOLD_TABLE).hashes
    lengths = sorted(set(np.minimum(items.sizes, rule.window).tolist()) - {0})
    widths = sorted({min(rule.shingle, length) for length in lengths}) or [rule.shingle]
    known = HashIndex(
        np.concatenate([window_hashes(items.values, width) for width in widths])
    )

    count_fn = partial(_count_shingles, broadcast(texts, known), widths)
    totals = (
        texts.mapInArrow(count_fn, "shingle long, n long")
        .groupBy("shingle")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(len(known.hashes), np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()

    indexes = [WindowIndex(items, length, rule, known, counts) for length in lengths]
    join_fn = partial(_join_windows, broadcast(texts, (item_ids, indexes)))
    return text_udf(join_fn, _MATCHES_SCHEMA, "benchmark_windows")(text_or_empty())


def _count_shingles(
    known: Broadcast, widths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(known.value.hashes), np.int64)
    for batch in slice_text_batches(batches):
        docs = split_words(batch["text"], CASE_FOLD_TABLE).hashes
        for width in widths:
            positions, shingle_ids = known.value.find(window_hashes(docs.values, width))
            doc_ends = docs.bounds[np.searchsorted(docs.bounds, positions, "right")]
            np.add.at(counts, shingle_ids[positions + width <= doc_ends], 1)
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"shingle": seen_ids, "n": counts[seen_ids]})


def _join_windows(block: Broadcast, texts: pa.Array) -> pa.Array:
    item_ids, indexes = block.value
    docs = split_words(texts, CASE_FOLD_TABLE).hashes
    shingles = {
        width: window_hashes(docs.values, width) for width in {i.width for i in indexes}
    }
    # Pack each (document, window) or (document, item) pair into an int64's high and low 32 bits.
    starts = ends = doc_items = np.empty(0, np.int64)
    for index in indexes:
        for doc_idx, hit_starts, window_ids in index.occurrences(
            docs, shingles[index.width]
        ):
            starts, ends = merge_ranges(
                np.r_[starts, hit_starts], np.r_[ends, hit_starts + index.length]
            )
            doc_idx, window_ids = np.divmod(
                sorted_distinct(doc_idx << 32 | window_ids), 1 << 32
            )
            for matches, item_idx in _iter_join_batches(index.items, window_ids):
                doc_items = sorted_distinct(
                    np.r_[doc_items, doc_idx[matches] << 32 | item_idx]
                )

    span_bounds = np.searchsorted(starts, docs.bounds)
    doc_starts = np.repeat(docs.bounds[:-1], np.diff(span_bounds))
    doc_idx, item_idx = np.divmod(doc_items, 1 << 32)
    return struct_array(
        n_words=docs.sizes,
        starts=list_array(starts - doc_starts, span_bounds),
        ends=list_array(ends - doc_starts, span_bounds),
        items=list_array(
            item_ids.take(item_idx), np.searchsorted(doc_idx, np.arange(len(docs) + 1))
        ),
    )
