"""Map-side deduplication for streams in which a row may have unbounded duplicates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tiedmix.plans.arrow import coalesce_batches

_CHUNK_BYTES = 8 << 20


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Drop duplicates within each chunk of a partition, so few reach the downstream shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation and sends all duplicates of a row to one
    task. Here rows are matched by hash but dropped only if their values are equal, so every
    distinct row is preserved and hash collisions do not prevent deduplication.
    """

    def deduplicate_batches(batches):
        for chunk in coalesce_batches(batches, _CHUNK_BYTES):
            while len(chunk):
                _, first_idx, codes = np.unique(
                    chunk["_hash"], return_index=True, return_inverse=True
                )
                yield from chunk.take(np.sort(first_idx)).drop_columns(
                    "_hash"
                ).to_batches()
                repeat_idx = np.flatnonzero(first_idx[codes] != np.arange(len(codes)))
                candidates = chunk.take(repeat_idx)
                originals = chunk.take(first_idx[codes[repeat_idx]])
                column_matches = map(
                    _null_safe_equal, candidates.columns, originals.columns
                )
                chunk = candidates.filter(~np.logical_and.reduce(list(column_matches)))

    return df.withColumn("_hash", xxhash64("*")).mapInArrow(
        deduplicate_batches, df.schema
    )


def _null_safe_equal(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    """Compare two columns with Spark's grouping semantics: null equals null and NaN equals NaN."""
    if a.equals(b):
        return np.ones(len(a), bool)
    if pa.types.is_list(a.type):
        matches = _null_safe_equal(pc.list_value_length(a), pc.list_value_length(b))
        a, b, row_idx = a.filter(matches), b.filter(matches), np.flatnonzero(matches)
        parent_idx = np.repeat(row_idx, pc.list_value_length(a).fill_null(0))
        matches[
            parent_idx[~_null_safe_equal(pc.list_flatten(a), pc.list_flatten(b))]
        ] = False
        return matches
    if pa.types.is_nested(a.type):
        return np.array([x.equals(y) for x, y in zip(a, b)])
    equal = pc.equal(a, b)
    if pa.types.is_floating(a.type):
        equal = pc.or_(equal, pc.and_(pc.is_nan(a), pc.is_nan(b)))
    return np.array(pc.coalesce(equal, pc.and_(a.is_null(), b.is_null())))
