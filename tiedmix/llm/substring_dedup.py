"""Exact substring deduplication using a suffix array built one bucket at a time.

Suffixes that share a ``min_bytes`` prefix are adjacent in a suffix array. The array is never built
for the whole corpus. Each suffix is bucketed by its *anchor* (minimizer), the smallest hash of any
shorter window within its first ``min_bytes``, so equal prefixes always share a bucket. A *run* of
consecutive suffixes with the same anchor is shuffled as a single *segment* of text.

1. Runs are counted per bucket, without their text. Buckets with a single run need no more work.
2. Segments in the remaining buckets are shuffled to tasks, which sort their suffixes with
   `SuffixSorter`, a few buckets at a time, and compare adjacent suffixes byte by byte.
3. A skewed bucket that is too large for one task is split by a digest of the full ``min_bytes``
   prefix. All suffixes in each resulting group tie, so they only need counting, not sorting.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    length,
    lit,
    md5,
    sequence,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tiedmix.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    expand_ranges,
    list_array,
    run_offsets,
    struct_array,
    window_hashes,
)
from tiedmix.llm.frames import (
    SLICE_BYTES,
    join_by_key,
    merge_spans,
    require,
    checkpoint_frame,
    text_or_empty,
    slice_text_batches,
    text_udf,
    unique_column_name,
    rebatch_by_group,
)
from tiedmix.llm.suffix_sort import SuffixSorter
from tiedmix.llm.words import to_utf8_bytes

_RUNS_SCHEMA = (
    "bucket array<long>, start array<int>, size array<short>, periodic array<boolean>"
)
_SEGMENTS_SCHEMA = "bucket long, key binary, start long, segment binary"
_SPANS_SCHEMA = "key binary, start long, end long"
_MAX_RUN_LENGTH = 256
_POSITION_MASK = np.uint64(0xFFFFFF)
_SUFFIX_BATCH_SIZE = 1 << 15


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, max_bucket_runs: int = 1024
) -> DataFrame:
    """Remove repeated substrings, adding ``removed_spans`` and ``kept_bytes`` to each row.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also
    occurs at another position, in the same row or another. All occurrences are removed, including
    the first. ``removed_spans`` holds the maximal ``(start, end)`` byte ranges. ``kept_bytes`` is
    the remaining text, as binary because a span may end inside a multi-byte character.

    A null text is treated as empty. Ids are ignored, so duplicate rows count as repeats of each
    other. ``max_bucket_runs`` limits the size of a single sort and does not affect the result.
    """
    require(1 <= min_bytes <= 1 << 20, "min_bytes must be from 1 to 2^20")
    text_bytes = text_or_empty().cast("binary")
    digest = unhex(md5(text_bytes))
    texts = docs.select(digest.alias("key"), text_bytes.alias("text"))
    texts = texts.where(length("text") >= min_bytes)

    find_runs_udf = text_udf(
        partial(_find_runs, min_bytes), _RUNS_SCHEMA, "anchored_runs"
    )
    runs_by_text = checkpoint_frame(
        texts.select(
            "key", length("text").alias("n_bytes"), find_runs_udf("text").alias("runs")
        )
        .groupBy("key", "n_bytes")
        .agg(count("*").alias("copies"), first("runs").alias("runs"))
    )
    candidate_runs = checkpoint_frame(
        _find_candidate_runs(runs_by_text, max_bucket_runs)
    )
    candidates = checkpoint_frame(
        texts.dropDuplicates(["key"]).join(candidate_runs.hint("shuffle_hash"), "key")
    )

    def get_segments(runs_col: str) -> DataFrame:
        texts_with_runs = candidates.select(
            "key", "text", col(runs_col).alias("runs")
        ).where("size(runs) > 0")
        return texts_with_runs.mapInArrow(
            partial(_extract_segments, min_bytes), _SEGMENTS_SCHEMA
        )

    bucketed_segments = (
        get_segments("sortable").repartition("bucket").sortWithinPartitions("bucket")
    )
    spans = (
        bucketed_segments.mapInArrow(
            partial(_find_repeats_by_suffix_sort, min_bytes), _SPANS_SCHEMA
        )
        .union(_find_repeats_in_skewed_buckets(get_segments("crowded"), min_bytes))
        .union(runs_by_text.where("copies > 1").select("key", lit(0), "n_bytes"))
    )
    merged_spans = merge_spans(collect_list("start"), collect_list("end"))
    spans_by_text = checkpoint_frame(
        spans.groupBy("key").agg(merged_spans.alias("spans"))
    )

    match_col = unique_column_name(docs, "found")
    remove_spans_udf = text_udf(
        _remove_spans, "binary", "without_spans", 16 * SLICE_BYTES
    )
    return (
        join_by_key(docs, digest, spans_by_text, match_col)
        .withColumn("removed_spans", coalesce(col(match_col)["spans"], array()))
        .withColumn("kept_bytes", remove_spans_udf(text_bytes, "removed_spans"))
        .drop(match_col)
    )


def _find_candidate_runs(runs_by_text: DataFrame, max_bucket_runs: int) -> DataFrame:
    """Return each text's runs that may contain a repeat, as ``sortable`` and ``crowded`` (skewed)."""
    runs = runs_by_text.select("key", "runs.*").select(
        "key", inline(arrays_zip("bucket", "start", "size", "periodic"))
    )
    n_anchors = F.sum(col("periodic").cast("int") + 1).alias("n")
    candidate_buckets = checkpoint_frame(
        runs.groupBy("bucket").agg(n_anchors).where("n > 1")
    )
    run = struct("bucket", "start", "size")
    is_skewed = col("n") > max_bucket_runs
    return (
        runs.join(candidate_buckets.hint("shuffle_hash"), "bucket")
        .groupBy("key")
        .agg(
            collect_list(when(~is_skewed, run)).alias("sortable"),
            collect_list(when(is_skewed, run)).alias("crowded"),
        )
    )


def _find_repeats_in_skewed_buckets(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the repeated spans in segments by counting 128-bit digests of their substrings."""
    segments = segments.withColumn("name", xxhash64("segment"))
    offsets = sequence(lit(0), length("segment") - min_bytes)
    prefix = substring("segment", col("offset") + 1, min_bytes)
    unique_offsets = checkpoint_frame(
        segments.groupBy("name", "segment")
        .count()
        .withColumn("offset", explode(offsets))
        .groupBy(xxhash64(prefix), xxhash64(lit(1), prefix))
        .agg(
            F.sum("count").alias("n"),
            F.min("name").alias("name"),
            F.min("offset").alias("offset"),
        )
        .where("n = 1")
        .groupBy("name")
        .agg(collect_list("offset").alias("unique"))
    )
    repeated_offsets = array_except(offsets, coalesce("unique", array()))
    return (
        segments.join(unique_offsets.hint("shuffle_hash"), "name", "left")
        .select(
            "key",
            transform(repeated_offsets, lambda offset: col("start") + offset).alias(
                "starts"
            ),
        )
        .select(
            "key",
            inline(merge_spans("starts", transform("starts", lambda s: s + min_bytes))),
        )
    )


def _find_runs(min_bytes: int, texts: pa.Array) -> pa.Array:
    """Group each text's suffixes into runs that share an anchor. Texts need at least ``min_bytes``."""
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_bounds = sizes_to_offsets(np.array([len(text) for text in encoded], np.int64))
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[(text_bounds[1:, None] - np.arange(1, min_bytes)).clip(0)] = False

    runs = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, len(data) - min_bytes + 1, _SUFFIX_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _SUFFIX_BATCH_SIZE + min_bytes - 1)
        buckets, starts, sizes, periodic = _find_anchor_runs(
            data[chunk], is_valid_start[chunk], min_bytes
        )
        runs.append(np.stack([buckets, starts + chunk_start, sizes, periodic]))
    buckets, starts, sizes, periodic = np.concatenate(runs, axis=1)
    list_offsets = np.searchsorted(starts, text_bounds)
    starts = starts - np.repeat(text_bounds[:-1], np.diff(list_offsets))
    return struct_array(
        bucket=list_array(buckets, list_offsets),
        start=list_array(starts.astype(np.int32), list_offsets),
        size=list_array(sizes.astype(np.int16), list_offsets),
        periodic=list_array(periodic.astype(bool), list_offsets),
    )


def _find_anchor_runs(
    data: np.ndarray, is_valid_start: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each run's anchor, start and size, and whether the anchor repeats within the run."""
    anchor_bytes = max(min_bytes * 8 // 25, 1)
    hashes = window_hashes(data, anchor_bytes)
    # Pack the position into the low bits so that the sliding minimum also yields the argmin.
    window_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    target_size = min_bytes - anchor_bytes + 1
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size += step
    anchor_positions = (window_min & _POSITION_MASK).view(np.int64)
    anchors = hashes.view(np.int64)[anchor_positions]

    bounds = run_offsets(anchors, is_valid_start[: len(anchors)])
    n_parts = -(-np.diff(bounds) // _MAX_RUN_LENGTH) * is_valid_start[bounds[:-1]]
    starts = np.repeat(bounds[:-1], n_parts) + _MAX_RUN_LENGTH * expand_ranges(
        0 * n_parts, n_parts
    )
    sizes = np.minimum(np.repeat(bounds[1:], n_parts) - starts, _MAX_RUN_LENGTH)
    return (
        anchors[starts],
        starts,
        sizes,
        anchor_positions[starts] != anchor_positions[starts + sizes - 1],
    )


def _extract_segments(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts, row_indices = to_utf8_bytes(batch["text"]), pc.list_parent_indices(
            batch["runs"]
        )
        buckets, starts, sizes = batch["runs"].flatten().flatten()
        runs = zip(
            *(column.to_numpy().tolist() for column in (row_indices, starts, sizes))
        )
        segments = [
            texts[row][start : start + size + min_bytes - 1]
            for row, start, size in runs
        ]
        yield pa.record_batch(
            {
                "bucket": buckets,
                "key": batch["key"].take(row_indices),
                "start": starts.cast(pa.int64()),
                "segment": pa.array(segments, pa.binary()),
            }
        )


def _find_repeats_by_suffix_sort(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, bucket_bounds in rebatch_by_group(batches, "bucket"):
        lengths = pc.binary_length(rows["segment"]).to_numpy().astype(np.int64)
        for bucket_slice in bounded_slices(
            np.add.reduceat(lengths, bucket_bounds[:-1]), SLICE_BYTES
        ):
            row_slice = slice(
                bucket_bounds[bucket_slice.start], bucket_bounds[bucket_slice.stop]
            )
            (batch,) = rows[row_slice].combine_chunks().to_batches()
            n_suffixes = lengths[row_slice] - min_bytes + 1
            is_repeated = _flag_repeated_suffixes(batch, min_bytes)
            row_indices = np.repeat(np.arange(len(batch)), n_suffixes)
            span_bounds = run_offsets(is_repeated, row_indices)
            is_repeated_span = is_repeated[span_bounds[:-1]]
            first_suffixes = span_bounds[:-1][is_repeated_span]
            counts = np.diff(span_bounds)[is_repeated_span]
            starts = (batch["start"].to_numpy() - sizes_to_offsets(n_suffixes)[:-1])[
                row_indices[first_suffixes]
            ] + first_suffixes
            keys = batch["key"].take(row_indices[first_suffixes])
            ends = starts + counts + min_bytes - 1
            yield pa.record_batch({"key": keys, "start": starts, "end": ends})


def _flag_repeated_suffixes(batch: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    """Flag each segment suffix whose prefix is repeated. The batch must hold complete buckets."""
    encoded = batch["segment"].dictionary_encode()
    segments = encoded.dictionary
    segment_ids = encoded.indices.to_numpy()
    lengths = pc.binary_length(segments).to_numpy().astype(np.int64)
    n_suffixes = lengths - min_bytes + 1
    is_duplicate = np.bincount(segment_ids) > 1
    suffix_offsets = sizes_to_offsets(n_suffixes)[:-1]
    is_repeated = np.repeat(is_duplicate, n_suffixes)

    buckets = np.empty(len(segments), np.int64)
    buckets[segment_ids] = np.unique(batch["bucket"].to_numpy(), return_inverse=True)[1]
    needs_sort = np.isin(buckets, buckets[~is_duplicate])
    if needs_sort.any():
        text = b"".join(to_utf8_bytes(segments.filter(needs_sort)))
        positions = expand_ranges(
            sizes_to_offsets(lengths[needs_sort])[:-1], n_suffixes[needs_sort]
        )
        order = SuffixSorter(text).order(
            positions, np.repeat(buckets[needs_sort], n_suffixes[needs_sort])
        )
        matches = _find_adjacent_prefix_matches(text, positions[order], min_bytes)
        suffixes = expand_ranges(suffix_offsets[needs_sort], n_suffixes[needs_sort])[
            order
        ]
        is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True
    return is_repeated[
        expand_ranges(suffix_offsets[segment_ids], n_suffixes[segment_ids])
    ]


def _find_adjacent_prefix_matches(
    text: bytes, suffix_array: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return the suffix array indices whose suffix shares an ``n_bytes`` prefix with the next one."""
    compare_dtype = np.dtype(np.uint8 if n_bytes % 8 else np.uint64)
    prefixes = sliding_window_view(np.frombuffer(text, np.uint8), n_bytes)
    match_masks = [np.empty(0, bool)]
    chunk_size = max(SLICE_BYTES // n_bytes, 1)
    for chunk_start in range(0, len(suffix_array), chunk_size):
        chunk = prefixes[suffix_array[chunk_start : chunk_start + chunk_size + 1]].view(
            compare_dtype
        )
        match_masks.append((chunk[1:] == chunk[:-1]).all(axis=1))
    return np.flatnonzero(np.concatenate(match_masks))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    result = to_utf8_bytes(texts)
    starts, ends = (column.to_numpy().tolist() for column in spans.flatten().flatten())
    bounds = sizes_to_offsets(pc.list_value_length(spans).to_numpy())
    for row in np.flatnonzero(np.diff(bounds)):
        span_slice = slice(bounds[row], bounds[row + 1])
        retained_ranges = zip([0, *ends[span_slice]], [*starts[span_slice], None])
        result[row] = b"".join(result[row][start:end] for start, end in retained_ranges)
    return pa.array(result, pa.binary())
