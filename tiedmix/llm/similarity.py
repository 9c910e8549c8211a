"""Interface for the similarity measures used to cluster texts."""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from tiedmix.llm.arrays import Ragged, binary_array, sizes_to_offsets, sorted_distinct


class Similarity(ABC):
    """A text similarity measure with a scheme for hashing similar texts to the same bucket."""

    @abstractmethod
    def shingle(self, texts: pa.Array) -> Ragged:
        """Return the hashes of each text's shingles, in text order."""

    @abstractmethod
    def bucket_keys(self, shingles: Ragged) -> np.ndarray:
        """Return one row of 64-bit bucket keys per text. Each text must have at least one shingle."""

    @abstractmethod
    def features(self, shingles: np.ndarray) -> np.ndarray:
        """Return the distinct features used to compute a text's overlap with other texts."""

    @abstractmethod
    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for feature sets of these sizes to be similar."""

    def confirms(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        """Return whether two texts that meet the overlap threshold are similar."""
        return True

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's bucket keys as a binary signature, empty if it has no shingles."""
        shingles = self.shingle(texts)
        keys = self.bucket_keys(
            Ragged(shingles.values, sorted_distinct(shingles.bounds))
        )
        return binary_array(
            keys.ravel(), sizes_to_offsets(shingles.sizes > 0) * keys.shape[1]
        )

    def is_similar(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        """Return whether two texts are similar, using an exact comparison."""
        a = self.features(shingles)
        b = self.features(other_shingles)
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return bool(overlap >= self.least_overlap(len(a), len(b))) and self.confirms(
            shingles, other_shingles
        )
