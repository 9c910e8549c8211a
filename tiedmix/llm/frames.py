"""DataFrame and Arrow patterns that the text operators share."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tiedmix.errors import ArgumentError
from tiedmix.llm.arrays import bounded_slices, run_offsets
from tiedmix.plans.frames import broadcast_if_small
from tiedmix.sources.workspace import materialize

# Kernels make several 8-byte numbers of each byte of text. In slices of this size those stay in the
# processor's cache, and a task's memory does not depend on Spark's batch size.
SLICE_BYTES = 1 << 18
_NARROW_ROWS_PER_TASK = 100_000


def require(condition: bool, message: str) -> None:
    """Reject a call whose arguments do not meet a condition."""
    if not condition:
        raise ArgumentError(message)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with the empty text in place of null."""
    return coalesce(col(column).cast("string"), lit(""))


def text_udf(
    kernel: Callable[..., pa.Array],
    return_type: str,
    name: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays, the first of them texts, so that it sees bounded slices."""

    def apply(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).to_numpy()
        parts = list(bounded_slices(sizes, slice_bytes)) or [slice(0, 0)]
        return pa.concat_arrays(
            [kernel(*(column[part] for column in columns)) for part in parts]
        )

    apply.__name__ = name
    return arrow_udf(apply, return_type)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with a bounded amount of ``text``, or with a single row."""
    for batch in batches:
        for part in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[part]


def broadcast(frame: DataFrame, value: object) -> Broadcast:
    """Send a value of bounded size, with its code, to the executors that will work on a frame."""
    return frame.sparkSession.sparkContext.broadcast(_PickledWithCode(value))


class _PickledWithCode(NamedTuple):
    """Unpickles as its value. Spark's plain pickle would need this package on the executors."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a name for a working column that none of the frame's columns has."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    name = unique_column_name(frame, "result")
    frame = frame.withColumn(name, result)
    fields = frame.schema[name].dataType.names
    return frame.drop(*fields).select("*", f"{name}.*").drop(name)


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint a frame in the shared folder and release the shuffle files that led to it.

    An aggregate is also stored before it is joined on a key that may be hot, because Spark splits a
    skewed join only if both of its sides come straight from a shuffle.
    """
    result = materialize(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return result


def checkpoint_narrow(frame: DataFrame) -> tuple[DataFrame, int]:
    """Store rows of a few numbers, and return them with their count, in as few tasks as will do."""
    result = checkpoint_frame(frame)
    n_rows = result.coalesce(frame.sparkSession.sparkContext.defaultParallelism).count()
    return result.coalesce(1 + n_rows // _NARROW_ROWS_PER_TASK), n_rows


def checkpoint_lookup(frame: DataFrame) -> DataFrame:
    """Store a narrow frame for joins: broadcast if it has few rows, and otherwise shuffled."""
    return broadcast_if_small(*checkpoint_narrow(frame))


def document_key() -> Column:
    """Identify a document by id and text. Keys are never null, and sort by id with nulls last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64(text_or_empty()).alias("fingerprint"),
    )


def join_by_key(
    docs: DataFrame, key: Column, findings: DataFrame, name: str
) -> DataFrame:
    """Add, as the struct column ``name``, the row of ``findings`` whose ``key`` column matches.

    The findings are hashed partition by partition, so the texts are shuffled once and never sorted,
    and Spark splits the partition of a key that very many documents share.
    """
    found = findings.select(struct("*").alias(name)).hint("shuffle_hash")
    return docs.join(found, key == col(name)["key"], "left")


def join_by_document_key(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """`look_up` findings by `document_key`, keeping one row where they say ``repeated``."""
    findings, _ = checkpoint_narrow(findings)
    docs = join_by_key(docs, document_key(), findings, name)
    if not findings.where("repeated").count():
        return docs
    repeated = coalesce(col(name)["repeated"], lit(False))
    return docs.where(~repeated).union(docs.where(repeated).dropDuplicates([name]))


def merge_spans(starts: Column | str, ends: Column | str) -> Column:
    """Return the union of half-open ranges as ordered, maximal ``(start, end)`` structs."""

    def merge(ordered: Column) -> Column:
        first, last = ordered["starts"], ordered["ends"]
        opening = F.filter(
            first, lambda at, i: coalesce(at > get(last, i - 1), lit(True))
        )
        closing = F.filter(
            last, lambda at, i: coalesce(at < get(first, i + 1), lit(True))
        )
        return zip_with(
            opening, closing, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    # Binding the sorted arrays to a lambda variable keeps Spark from sorting once per element.
    ordered = struct(sort_array(starts).alias("starts"), sort_array(ends).alias("ends"))
    return transform(array(ordered), merge)[0]


def total_span_length(spans: Column | str) -> Column:
    """Add up the lengths of ``(start, end)`` structs."""
    return aggregate(
        spans, lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Re-cut batches sorted by a numeric key between groups; yield each with its groups' bounds."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group:
            yield _concat_with_group_offsets([*held, batch[:last_group]], key)
            held = []
        elif held and held[-1][key][-1] != batch[key][0]:
            yield _concat_with_group_offsets(held, key)
            held = []
        held.append(batch[last_group:])
    if held:
        yield _concat_with_group_offsets(held, key)


def _concat_with_group_offsets(
    batches: list[pa.RecordBatch], key: str
) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return table, run_offsets(table[key].to_numpy())
