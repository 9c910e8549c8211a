"""Pack documents into training sequences with hierarchical best-fit decreasing bin packing.

Each task packs its own pieces, longest first, into the fullest bin that has room. Most bins end up
nearly full and are final, so their tokens are never shuffled. Underfull bins are merged in a tree
reduction: each becomes a single (id, fill) item and is repacked by the same rule at every level.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tiedmix.llm.arrays import binary_array, sizes_to_offsets, expand_ranges
from tiedmix.llm.frames import (
    broadcast,
    require,
    checkpoint_frame,
    text_or_empty,
    slice_text_batches,
    unique_column_name,
)
from tiedmix.llm.vocabularies import HuggingFaceVocabulary
from tiedmix.plans.arrow import coalesce_batches

DEFAULT_SEQUENCE_LENGTH = 4096

# Bytes of input rows that a task packs at a time.
_CHUNK_BYTES = 32 << 20
# A sequence id is the id of the partition that opened the bin, followed by a counter of this width.
_COUNTER_BITS = 36


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: HuggingFaceVocabulary,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only
    ``end_id``. Every row is treated as a document, even if its id is null or duplicated.
    """
    require(capacity >= 1, "capacity must be at least 1")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    broadcast_vocabulary = broadcast(docs, vocabulary)
    split_fn = partial(_split_documents, broadcast_vocabulary, end_id, capacity)
    return texts.mapInArrow(
        split_fn, StructType([texts.schema["doc_id"], *piece_schema])
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    min_fill_ratio: float = 0.995,
    fan_in: int = 64,
    bins_per_task: int = 500_000,
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences, adding ``sequence_id`` and ``offset`` columns.

    A bin filled to at least ``min_fill_ratio`` is final. The remaining bins from ``fan_in`` tasks
    are merged in one task at the next level, up to the root. Each level uses enough tasks to keep
    them within ``bins_per_task`` bins; if a level sized by that limit stops making progress, its
    bins are final too.

    Offsets are contiguous from 0. Every row is assigned, including duplicates. A null length counts
    as 0, and a negative length or one above the capacity raises an error. The assignment depends on
    the input partitioning, but is checkpointed before returning and survives executor loss.
    """
    require(
        capacity >= 1 and 0 < min_fill_ratio <= 1,
        "need capacity >= 1 and nearly_full in (0, 1]",
    )
    require(
        fan_in >= 2 and bins_per_task >= 2,
        "fan_in and bins_per_task must be at least 2",
    )
    pieces = pieces.drop("sequence_id", "offset")
    fill_col = unique_column_name(pieces, "fill")
    # Rename columns by position, since the Python worker cannot handle arbitrary column names.
    inputs = pieces.select("*", "length").toDF(
        *map(str, range(len(pieces.columns))), "length"
    )
    assignment_schema = StructType.fromDDL("sequence_id long, offset long, fill long")
    pack_fn = partial(_pack_partition, capacity, assignment_schema.names)
    packed = inputs.mapInArrow(
        pack_fn, StructType([*inputs.schema, *assignment_schema])
    ).drop("length")
    packed = checkpoint_frame(
        packed.toDF(*pieces.columns, "sequence_id", "offset", fill_col)
    )

    min_fill = min_fill_ratio * capacity
    underfull = packed.where(col(fill_col) < min_fill)
    bins = underfull.select(
        col("sequence_id").alias("bin"), col(fill_col).alias("fill")
    ).distinct()
    bin_mapping = _merge_bins(
        bins, packed.rdd.getNumPartitions(), capacity, min_fill, fan_in, bins_per_task
    )
    mapping_col = unique_column_name(packed, "move")
    mapping = col(mapping_col)
    reassigned = (
        underfull.join(
            bin_mapping.select(struct("*").alias(mapping_col)),
            col("sequence_id") == mapping["bin"],
        )
        .withColumns(
            {
                "sequence_id": mapping["target"],
                "offset": col("offset") + mapping["shift"],
            }
        )
        .drop(mapping_col)
    )
    return packed.where(col(fill_col) >= min_fill).union(reassigned).drop(fill_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``ids`` and ``length``, and its pieces' ``doc_ids`` and ``offsets``.

    The offsets let a trainer mask attention across document boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items with best-fit decreasing, breaking ties by input order.

    Returns each item's bin id (the index of the bin's first item), its offset in that bin and the
    bin's final fill.
    """
    sizes = lengths.tolist()
    bin_ids = [0] * len(sizes)
    offsets = [0] * len(sizes)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for item in np.argsort(-lengths, kind="stable").tolist():
        bin_id, free_space = item, capacity
        best_fit_idx = bisect_left(free_spaces, sizes[item])
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        free_space -= sizes[item]
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append(bin_id)
    bins = np.array(bin_ids, np.int64)
    return (
        bins,
        np.array(offsets, np.int64),
        np.bincount(bins, lengths).astype(np.int64)[bins],
    )


def _merge_bins(
    bins: DataFrame,
    n_tasks: int,
    capacity: int,
    min_fill: float,
    fan_in: int,
    bins_per_task: int,
) -> DataFrame:
    """Map each underfull ``bin`` to its final ``target`` bin and its offset (``shift``) within it."""

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("bin")
        bin_ids = group["bin"].to_numpy()
        target_indices, shifts, fills = pack_best_fit_decreasing(
            group["fill"].to_numpy(), capacity
        )
        return pa.table(
            {
                "bin": bin_ids,
                "target": bin_ids[target_indices],
                "shift": shifts,
                "fill": fills,
            }
        )

    levels, n_bins = [], bins.count()
    while True:
        tasks_by_fan_in = -(-n_tasks // fan_in)
        tasks_by_size = -(-n_bins // bins_per_task)
        n_tasks = max(tasks_by_fan_in, tasks_by_size, 1)
        assigned_bins = bins.withColumn(
            "task", pmod(xxhash64("bin", lit(len(levels))), n_tasks)
        )
        schema = "bin long, target long, shift long, fill long"
        levels.append(
            checkpoint_frame(
                assigned_bins.groupBy("task").applyInArrow(merge_group, schema)
            )
        )
        bins = (
            levels[-1]
            .where("bin = target")
            .where(col("fill") < min_fill)
            .select("bin", "fill")
        )
        if n_tasks == 1:
            break
        prev_n_bins, n_bins = n_bins, bins.count()
        if tasks_by_size >= tasks_by_fan_in and n_bins >= 0.99 * prev_n_bins:
            break

    bin_mapping = levels.pop().drop("fill")
    for level in reversed(levels):
        bin_mapping = level.join(
            bin_mapping.toDF("target", "final", "further"), "target", "left"
        ).select(
            "bin",
            coalesce("final", "target").alias("target"),
            (col("shift") + coalesce("further", lit(0))).alias("shift"),
        )
    return bin_mapping


def _pack_partition(
    capacity: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << _COUNTER_BITS
    for chunk in coalesce_batches(batches, _CHUNK_BYTES):
        lengths = chunk["length"].fill_null(0).to_numpy().astype(np.int64)
        require(
            0 <= lengths.min() and lengths.max() <= capacity,
            f"lengths must be 0 to {capacity}",
        )
        bin_ids, offsets, fills = pack_best_fit_decreasing(lengths, capacity)
        for name, values in zip(names, (base_id + bin_ids, offsets, fills)):
            chunk = chunk.append_column(name, pa.array(values))
        base_id += len(chunk)
        yield from chunk.to_batches()


def _split_documents(
    vocabulary: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        tokens = vocabulary.value.encode_texts(batch["text"])
        token_ids = np.insert(tokens.values.astype("<u4"), tokens.bounds[1:], end_id)
        doc_lengths = tokens.sizes + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": binary_array(token_ids, sizes_to_offsets(lengths)),
            }
        )
