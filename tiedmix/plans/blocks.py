"""Block-based iterative scans over a table of points, used by EM and k-means.

Points stay in their input partition. For an iterative fit they are serialized once into dense
blocks and cached, so later scans pass whole matrices to Python instead of converting rows. A scan
reduces each partition to a few model-sized arrays, and only those are sent over the network.

The cache preserves lineage, so blocks on a lost executor are recomputed from the source.
"""

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, size, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tiedmix.errors import NO_VALID_ROWS_MESSAGE, TrainingError
from tiedmix.functions.vectors import as_vector, is_valid_vector
from tiedmix.moments import Sums, add_sums
from tiedmix.plans.arrow import coalesce_batches, group_indices_by_key, to_points
from tiedmix.plans.frames import arrow_schema, sum_arrays
from tiedmix.session import OWN_WORKERS_KEY, with_settings
from tiedmix.sources.tables import resolve_vector_column

# A block and its derived arrays should fit in the CPU cache. Blocks also stay under 512 KB, above
# which the JVM pads arrays with space that Spark's memory accounting does not track.
_BLOCK_ROWS = 16384
_BLOCK_BYTES = 511 << 10
_BLOCK_SETTINGS = {
    # Sending one block per Arrow batch is three times as fast as Spark's default 64 MB batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": _BLOCK_BYTES,
    # Caching one block per batch enables pruning by tag and uses less heap once blocks spill.
    "spark.sql.inMemoryColumnarStorage.batchSize": 1,
}
# Input bytes that a task converts at a time. The conversion makes several copies of the data.
_CHUNK_BYTES = 4 * _BLOCK_BYTES
# Per-task buffer limit for partial blocks; raising it gives fuller blocks when there are many tags.
_UNFINISHED_BYTES = 32 << 20
# Minimum input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 2 << 20
# Approximate decoded size of one full input split.
_SPLIT_BYTES = 256 << 20
# Results from up to this many tasks are collected directly. Above it, Spark merges them first.
MAX_DIRECT_TASKS = 32

_SUMS_SCHEMA = pa.schema(
    {
        "slot": pa.int32(),
        "name": pa.string(),
        "shape": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
    }
)


class Block(NamedTuple):
    """A batch of points with the same tag, stored as a ``d x n`` array."""

    tag: Any
    points: np.ndarray


Kernel = Callable[[Block], Sums | None]
"""Reduces one block to additive sums, or returns None to skip the block."""

Procedure = Generator[Kernel, Sums, Any]
"""An iterative algorithm written as a generator. It yields one kernel per scan, receives that
kernel's totals over the whole table, and returns its result. This lets procedures share scans."""

Route = Callable[[Any], set]
"""Maps a block's tag to the keys of the kernels that should process the block."""


def own_tag(tag: Any) -> set:
    """Route each block to the kernel whose key equals the block's tag."""
    return {tag}


def _sums_to_record_batch(totals: Mapping[int, Sums]) -> pa.RecordBatch:
    rows = [
        {
            "slot": slot,
            "name": name,
            "shape": np.shape(values),
            "values": np.ravel(values) * 1.0,
        }
        for slot, sums in totals.items()
        for name, values in sums.items()
    ]
    return pa.RecordBatch.from_pylist(rows, _SUMS_SCHEMA)


def _freeze_worker_gc() -> None:
    """Exclude a worker's imported modules from the garbage collection that runs after each task.

    Traversing them takes longer than a short scan and delays the worker's next task.
    """
    if len(gc.get_objects()) > 50_000:
        gc.freeze()


def split_into_blocks(tag: Any, points: np.ndarray) -> Iterator[Block]:
    """Split points into evenly sized blocks that fit in the CPU cache."""
    n_blocks = math.ceil(
        max(points.shape[1] / _BLOCK_ROWS, points.nbytes / _BLOCK_BYTES)
    )
    for chunk in np.array_split(points, min(n_blocks, points.shape[1]), axis=1):
        yield Block(tag, np.ascontiguousarray(chunk))


def _blocks_from_rows(batches: Iterable[pa.RecordBatch], d: int) -> Iterator[Block]:
    for chunk in coalesce_batches(batches, _CHUNK_BYTES):
        yield from split_into_blocks(0, to_points(chunk["points"], d))


def _blocks_from_tagged_batches(
    batches: Iterable[pa.RecordBatch], d: int
) -> Iterator[Block]:
    """Buffer points by tag and yield each block as soon as it is full.

    If there are enough tags for the buffers to reach the memory limit, flush all partial blocks.
    """
    buffers = defaultdict(bytearray)

    def flush(tag, n_bytes):
        buffer = buffers.pop(tag)
        if remainder := buffer[n_bytes:]:
            buffers[tag] = remainder
        return Block(
            tag, np.frombuffer(buffer, count=n_bytes // 8).reshape(-1, d).T.copy()
        )

    def flush_all():
        for tag in list(buffers):
            yield flush(tag, len(buffers[tag]))

    for chunk in coalesce_batches(batches, _CHUNK_BYTES):
        vectors = to_points(chunk["points"], d).T
        full_block_bytes = 8 * d * min(_BLOCK_ROWS, max(1, _BLOCK_BYTES // (8 * d)))
        for tag, indices in group_indices_by_key(chunk["tag"]):
            buffers[tag] += vectors[indices].tobytes()
            for _ in range(len(buffers[tag]) // full_block_bytes):
                yield flush(tag, full_block_bytes)
        if sum(map(len, buffers.values())) >= _UNFINISHED_BYTES:
            yield from flush_all()
    yield from flush_all()


def _serialize_points(points: np.ndarray) -> tuple[str, bytes]:
    """Return a block's dtype and bytes, downcasting to float32 to halve the size when lossless."""
    with np.errstate(over="ignore"):
        points_f32 = points.astype(np.float32)
    encoded = points_f32 if (points_f32 == points).all() else points
    return encoded.dtype.str, encoded.tobytes()


def _deserialize_blocks(batches: Iterable[pa.RecordBatch], d: int) -> Iterator[Block]:
    for batch in batches:
        for tag, element_type, payload in zip(*batch.columns):
            points = np.frombuffer(payload.as_buffer(), element_type.as_py())
            yield Block(tag.as_py(), points.astype(float, copy=False).reshape(d, -1))


@dataclass(frozen=True)
class PointBlocks:
    """The valid points of a table, exposed to each task as an iterator of `Block`."""

    frame: DataFrame
    d: int
    n_tasks: int
    decode: Callable[[Iterable[pa.RecordBatch], int], Iterator[Block]]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        column: str | Column,
        d: int,
        tag: Column | None = None,
        allow_missing: bool = False,
    ) -> "PointBlocks":
        """Select the vectors with exactly ``d`` finite elements, each with its ``tag`` value.

        With ``allow_missing``, only the length is checked and null elements become NaN. Counting
        partitions triggers any shuffle in the plan of ``rows``, so materialize expensive inputs.
        """
        column = resolve_vector_column(rows, column)
        is_valid = size(column) == d if allow_missing else is_valid_vector(column, d)
        points_df = rows.where(is_valid).select(
            (lit(0) if tag is None else tag).alias("tag"),
            as_vector(column).alias("points"),
        )
        decode = _blocks_from_rows if tag is None else _blocks_from_tagged_batches
        return cls(points_df, d, points_df.rdd.getNumPartitions(), decode)

    def _balanced(self, n_rows: int | None) -> "PointBlocks":
        """Repartition a small input that would leave cores idle; large inputs are never shuffled.

        Without a row count, size is estimated from the number of splits: Spark divides an input too
        small to fill the cluster into splits of about 4 MB. Rows are repartitioned before they are
        serialized, because a retried task yields the same rows but not necessarily the same blocks.
        """
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        if n_rows is None:
            should_repartition = 0 < 2 * self.n_tasks <= n_cores
            n_tasks = min(n_cores, 4 * self.n_tasks)
        else:
            n_bytes = 8 * self.d * n_rows
            should_repartition = n_bytes < n_cores * _SPLIT_BYTES
            n_tasks = min(n_cores, 1 + n_bytes // _MIN_TASK_BYTES)
        if not should_repartition:
            return self
        return replace(self, frame=self.frame.repartition(n_tasks), n_tasks=n_tasks)

    @contextmanager
    def cached(
        self, n_rows: int | None = None, balance: bool = True
    ) -> Iterator["PointBlocks"]:
        """Serialize the points and persist them on the executors for the ``with`` block's duration.

        Pass ``n_rows`` when the points are a small subset, of known size, of the scanned table.
        Disable ``balance`` when they are read too few times to justify a shuffle.
        """
        source = self._balanced(n_rows) if balance else self
        decode, d = self.decode, self.d
        schema = StructType([self.frame.schema["tag"]])
        schema = schema.add("element_type", "string").add("points", "binary")
        batch_schema = arrow_schema(schema)

        def serialize_blocks(batches):
            for tag, points in decode(batches, d):
                element_type, payload = _serialize_points(points)
                yield pa.record_batch(
                    [[tag], [element_type], [payload]], schema=batch_schema
                )

        blocks_df = with_settings(source.frame, _BLOCK_SETTINGS).mapInArrow(
            serialize_blocks, schema
        )
        blocks_df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            yield replace(source, frame=blocks_df, decode=_deserialize_blocks)
        finally:
            blocks_df.unpersist()

    def where(self, condition: Column) -> "PointBlocks":
        """Filter the points by a condition on the ``tag`` column."""
        return replace(self, frame=self.frame.where(condition))

    def tags(self) -> DataFrame:
        """Return the distinct non-null tags."""
        return self.frame.select("tag").dropna().distinct()

    def sum(self, kernel: Kernel) -> Sums | None:
        """Aggregate one kernel over all blocks, or return None if there are no blocks."""
        return self.sum_each({0: kernel}).get(0)

    def sum_each(
        self, kernels: Mapping[Hashable, Kernel], route: Route | None = None
    ) -> dict[Hashable, Sums]:
        """Aggregate several kernels in one scan. Without ``route``, each processes every block."""
        slots = {
            key: (slot, kernel) for slot, (key, kernel) in enumerate(kernels.items())
        }

        def compute_partial_sums(blocks):
            totals = {}
            for block in blocks:
                for key in slots.keys() & route(block.tag) if route else slots:
                    slot, kernel = slots[key]
                    if (sums := kernel(block)) is not None:
                        totals[slot] = add_sums(totals.get(slot), sums)
            yield _sums_to_record_batch(totals)

        def merge_partial_sums(partials_df):
            return sum_arrays(partials_df, ["slot", "name", "shape"], "values")

        results = self.scan(compute_partial_sums, _SUMS_SCHEMA, merge_partial_sums)
        keys, totals = list(kernels), {}
        for row, values in zip(
            results.drop_columns("values").to_pylist(), results["values"]
        ):
            sums, name = totals.setdefault(keys[row["slot"]], {}), row["name"]
            sums[name] = sums.get(name, 0.0) + values.values.to_numpy().reshape(
                row["shape"]
            )
        return totals

    def run(self, procedure: Procedure) -> Any:
        """Run one procedure to completion and return its result."""
        return raise_if_error(self.run_each({0: procedure})[0])

    def run_each(
        self, procedures: Mapping[Hashable, Procedure], route: Route | None = None
    ) -> dict[Hashable, Any]:
        """Run procedures in lockstep, sharing each scan among those still active.

        Returns each procedure's result, or the `TrainingError` it raised.
        """
        results, totals = {}, None
        while True:
            kernels = {}
            for key in [key for key in procedures if key not in results]:
                try:
                    sums = (
                        None if totals is None else require_non_empty(totals.get(key))
                    )
                    kernels[key] = procedures[key].send(sums)
                except StopIteration as stop:
                    results[key] = stop.value
                except TrainingError as error:
                    results[key] = error
            if not kernels:
                return {key: results[key] for key in procedures}
            totals = self.sum_each(kernels, route)

    def scan(
        self,
        partition_fn: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: pa.Schema,
        merge: Callable[[DataFrame], DataFrame],
    ) -> pa.Table:
        """Apply ``partition_fn`` per partition and collect the results, merging first if many."""
        decode, d = self.decode, self.d
        owns_workers = (
            self.frame.sparkSession.conf.get(OWN_WORKERS_KEY, "false") == "true"
        )

        def scan_blocks(batches):
            if owns_workers:
                _freeze_worker_gc()
            return partition_fn(decode(batches, d))

        results_df = self.frame.mapInArrow(scan_blocks, from_arrow_schema(schema))
        if self.n_tasks > MAX_DIRECT_TASKS**2:
            # Write one shuffle block per task instead of one per (task, reducer) pair.
            results_df = results_df.repartition(
                math.isqrt(self.n_tasks), spark_partition_id()
            )
        if self.n_tasks > MAX_DIRECT_TASKS:
            results_df = merge(results_df)
        return results_df.toArrow()


def require_non_empty(sums: Sums | None) -> Sums:
    """Return the totals of a scan, or raise `TrainingError` if it found no valid points."""
    if sums is None:
        raise TrainingError(NO_VALID_ROWS_MESSAGE)
    return sums


def raise_if_error(result: Any) -> Any:
    """Return a procedure's result, or raise it if it is a `TrainingError`."""
    if isinstance(result, TrainingError):
        raise result
    return result
