"""Generate synthetic points by sampling from a mixture."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiedmix.errors import ArgumentError
from tiedmix.mixture import Mixture
from tiedmix.plans.arrow import to_arrow

_BLOCK_ROWS = 8192
_TASK_BYTES = 128 << 20


def generate_points(
    spark: SparkSession, model: Mixture, n_rows: int, seed: int = 0
) -> DataFrame:
    """Return ``n_rows`` independent samples as ``(draw_id, component, points)``.

    Each fixed-size block of ids has its own random stream, so a seed gives the same rows on any
    cluster and across task retries, and a shorter table is a prefix of a longer one.
    """
    if n_rows < 0:
        raise ArgumentError(f"the number of rows must not be negative, not {n_rows}")
    covariance_factor = np.linalg.inv(model.whitener)

    def sample_blocks(batches):
        for block_id in (
            block_id for batch in batches for block_id in batch["id"].to_pylist()
        ):
            rng = np.random.default_rng([seed % 2**64, block_id])
            components = rng.choice(model.k, _BLOCK_ROWS, p=model.weights).astype(
                np.int32
            )
            noise = covariance_factor @ rng.standard_normal((model.d, _BLOCK_ROWS))
            start_id = block_id * _BLOCK_ROWS
            columns = {
                "draw_id": np.arange(start_id, start_id + _BLOCK_ROWS),
                "component": components,
                "points": to_arrow(model.means[components].T + noise),
            }
            yield pa.record_batch(columns)[: n_rows - start_id]

    n_blocks = -(-n_rows // _BLOCK_ROWS)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, 8 * model.d * n_rows // _TASK_BYTES
    )
    block_ids_df = spark.range(n_blocks, numPartitions=max(min(n_tasks, n_blocks), 1))
    return block_ids_df.mapInArrow(
        sample_blocks, "draw_id bigint, component int, points array<double>"
    )
