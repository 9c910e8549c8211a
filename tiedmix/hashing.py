"""Deterministic hashing of NumPy arrays, so that sampling does not depend on partitioning."""

import numpy as np

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_points(points: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Hash each column of a ``d x n`` batch with ``d`` random keys, treating -0.0 as 0.0."""
    bits = (points + 0.0).view(np.uint64)
    bits ^= bits >> np.uint64(32)
    bits *= keys[:, None] | np.uint64(1)
    return mix64(bits.sum(axis=0) + keys[0])


def hashes_to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Convert hashes to exponentially distributed values with mean 1."""
    return -np.log(((hashes >> np.uint64(12)) + 0.5) / 2.0**52)
