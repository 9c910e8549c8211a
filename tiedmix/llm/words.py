"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tiedmix.hashing import GOLDEN_GAMMA, mix64
from tiedmix.llm.arrays import Ragged, sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")

# Byte translation tables that map every word delimiter to a space.
# Split on ASCII whitespace and leave words unchanged:
CASE_SENSITIVE_TABLE = bytes(
    _SPACE if byte in WHITE_SPACE else byte for byte in range(256)
)
# Keep runs of ASCII letters, digits and any non-ASCII characters, and lowercase A to Z:
CASE_FOLD_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_IS_UPPERCASE = np.array([bytes([byte]).isupper() for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PERIOD_OR_COMMA = np.array([byte in b".," for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: byte offsets into ``data`` and 64-bit hashes grouped by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end].decode(errors="replace") for start, end in spans]

    def stems(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes of ``width``-byte prefixes that end on a character boundary.

        Width 0 selects whole words. A stem hashes differently from a whole word with the same bytes.
        """
        if not width:
            return np.arange(len(self.starts)), self.hashes.values
        indices = np.flatnonzero(self.ends - self.starts >= width)
        next_bytes = np.frombuffer(self.data, np.uint8)[self.starts[indices] + width]
        indices = indices[next_bytes & 0xC0 != 0x80]
        return indices, ~_hash_words(
            self.data, self.starts[indices], np.full(len(indices), width)
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Texts must be non-null."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into words and hash each word. Texts must be non-null."""
    return _build_hashed_words(*_locate_words(texts, translation_table))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split on whitespace and normalize words, so that "Word," becomes "word" followed by ",".

    An initial capital is lowercased only before an ASCII character, and a trailing period or comma
    is split off only after an ASCII letter, so Unicode normalization and special tokens are unaffected.
    """
    data, starts, ends, text_offsets = _locate_words(texts, CASE_SENSITIVE_TABLE)
    data = np.frombuffer(data, np.uint8).copy()
    capital_offsets = starts[_IS_UPPERCASE[data[starts]]]
    data[capital_offsets[data[capital_offsets + 1] < 128]] += ord("a") - ord("A")
    punctuated = np.flatnonzero(_IS_PERIOD_OR_COMMA[data[ends - 1]])
    punctuated = punctuated[_IS_LETTER[data[ends[punctuated] - 2]]]
    split_offsets = ends[punctuated] - 1
    starts = np.insert(starts, punctuated + 1, split_offsets)
    ends = np.insert(ends, punctuated, split_offsets)
    return _build_hashed_words(data.tobytes(), starts, ends, text_offsets)


def _locate_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated texts, the word start and end offsets, and the text offsets."""
    encoded = to_utf8_bytes(texts)
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    text_offsets = sizes_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return data, boundaries[0::2] + 1, boundaries[1::2] + 1, text_offsets


def _build_hashed_words(
    data: bytes, starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> Words:
    hashes = _hash_words(data, starts, ends - starts)
    return Words(
        data, starts, ends, Ragged(hashes, np.searchsorted(starts, text_offsets))
    )


def _hash_words(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte chunks, falling back to per-word xxHash for rare long words."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(first_chunks + sizes.astype(np.uint64) * np.uint64(GOLDEN_GAMMA))
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes
