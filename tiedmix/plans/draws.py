"""Weighted random sampling of points, independent of partitioning and row order.

Points are hashed into strata. The first scan sums the weight of each stratum, and a stratum is
sampled from those totals. The second scan emits only that stratum's points, summing the weights of
duplicates. Each candidate gets an exponential variate derived from its hash, and the one with the
smallest ratio of variate to weight is selected. Duplicate rows therefore count towards the sampling
probability, while only a few ten-thousandths of the points are shuffled or collected.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, log, min_by, struct

from tiedmix.hashing import hashes_to_exponential, hash_points, mix64
from tiedmix.moments import Sums
from tiedmix.plans.arrow import to_arrow
from tiedmix.plans.blocks import Block, PointBlocks

_NUM_STRATA = 4096
# Weights are capped at this value so that their sum cannot overflow.
_MAX_WEIGHT = 1e290
_CANDIDATE_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "wait": pa.float64(),
        "weight": pa.float64(),
        "point": pa.list_(pa.float64()),
    }
)


def sample_weighted_points(
    blocks: PointBlocks,
    weight_fns: Sequence[Callable[[np.ndarray], np.ndarray]],
    n_samples: int,
    seed: Sequence[int],
) -> list[np.ndarray]:
    """Sample ``n_samples`` points with replacement for each weight function, in two scans.

    A row's probability is proportional to its weight. If all weights are 0, the sample is empty.
    """
    rng = np.random.default_rng([value % 2**64 for value in seed])
    hash_keys = rng.integers(2**64, size=blocks.d, dtype=np.uint64)
    slot_keys = rng.integers(2**64, size=len(weight_fns) * n_samples, dtype=np.uint64)

    def sum_stratum_weights(block: Block) -> Sums:
        strata = _hash_to_stratum(hash_points(block.points, hash_keys))
        weights = (
            np.minimum(weight_fn(block.points), _MAX_WEIGHT) for weight_fn in weight_fns
        )
        return {
            "weights": np.array([np.bincount(strata, w, _NUM_STRATA) for w in weights])
        }

    totals = (blocks.sum(sum_stratum_weights) or {}).get("weights", ())
    sampled_strata = {
        fn_idx: rng.choice(_NUM_STRATA, n_samples, p=weights / weights.sum())
        for fn_idx, weights in enumerate(totals)
        if weights.any()
    }

    def generate_candidates(
        partition_blocks: Iterator[Block],
    ) -> Iterator[pa.RecordBatch]:
        for _, points in partition_blocks:
            hashes = hash_points(points, hash_keys)
            for fn_idx, strata in sampled_strata.items():
                matched_idx = np.flatnonzero(np.isin(_hash_to_stratum(hashes), strata))
                if not len(matched_idx):
                    continue
                unique_hashes, first_idx, counts = np.unique(
                    hashes[matched_idx], return_index=True, return_counts=True
                )
                unique_points = points[:, matched_idx[first_idx]]
                weights = (
                    np.minimum(weight_fns[fn_idx](unique_points), _MAX_WEIGHT) * counts
                )
                sample_idx, point_idx = np.nonzero(
                    (strata[:, None] == _hash_to_stratum(unique_hashes)) & (weights > 0)
                )
                slots = fn_idx * n_samples + sample_idx
                variates = hashes_to_exponential(
                    mix64(unique_hashes[point_idx] ^ slot_keys[slots])
                )
                columns = [
                    slots,
                    variates,
                    weights[point_idx],
                    to_arrow(unique_points[:, point_idx]),
                ]
                yield pa.record_batch(columns, schema=_CANDIDATE_SCHEMA)

    samples = (
        _select_samples(
            blocks.scan(
                generate_candidates, _CANDIDATE_SCHEMA, _select_samples_in_spark
            )
        )
        if sampled_strata
        else []
    )
    samples_by_fn = dict(
        zip(
            sampled_strata,
            np.reshape(samples, (len(sampled_strata), n_samples, blocks.d)),
        )
    )
    return [
        samples_by_fn.get(fn_idx, np.empty((0, blocks.d)))
        for fn_idx in range(len(weight_fns))
    ]


def _hash_to_stratum(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_NUM_STRATA - 1)).view(np.int64)


def _select_samples_in_spark(entrants: DataFrame) -> DataFrame:
    merged_df = entrants.groupBy("slot", "wait").agg(F.sum("weight"), first("point"))
    best_candidate = min_by(
        struct("wait", "weight", "point"), log("wait") - log("weight")
    )
    selected_df = (
        merged_df.toDF(*_CANDIDATE_SCHEMA.names)
        .groupBy("slot")
        .agg(best_candidate.alias("winner"))
    )
    return selected_df.select("slot", "winner.*")


def _select_samples(entrants: pa.Table) -> list:
    """Return the selected point for each slot, ordered by slot."""
    indexed = entrants.append_column("row", pa.array(np.arange(len(entrants))))
    merged = indexed.group_by(["slot", "wait"]).aggregate(
        [("weight", "sum"), ("row", "min")]
    )
    slots = merged["slot"].to_numpy()
    order = np.lexsort((np.log(merged["wait"]) - np.log(merged["weight_sum"]), slots))
    selected_idx = order[np.unique(slots[order], return_index=True)[1]]
    return entrants["point"].take(merged["row_min"].take(selected_idx)).to_pylist()
