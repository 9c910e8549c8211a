"""Wrappers for public tokenizer files that encode word by word through a bounded cache.

Most words in a corpus are repeats, and a cache lookup is about 50 times cheaper than encoding.
A vocabulary is read on the driver and broadcast, so executors do not need a copy of its file.
"""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from tiedmix.llm.arrays import Ragged, sizes_to_offsets, expand_ranges
from tiedmix.llm.frames import require
from tiedmix.llm.words import Words, split_normalized_words, to_utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20

# Pre-tokenization regex that byte-level BPE vocabularies apply before merging.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A single-token delimiter that is rare in words, and the number of words encoded per string.
_MARKER = "^"
_WORD_GROUP_SIZE = 100


class WordCache:
    """A direct-mapped cache from word hashes to token ids that is cleared when full."""

    def __init__(self, slot_bits: int = 20, max_ids: int = 1 << 23):
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("start", "u4"), ("size", "u4")]
        )
        self._max_ids = max_ids
        self._ids = np.empty(max_ids + max_ids // 8, np.uint16)
        self._used = 0

    def encode(self, words: Words, vocabulary: "Vocabulary") -> Ragged:
        """Return the token ids of each text, calling the vocabulary only for cache misses."""
        if self._used > self._max_ids:
            self._slots[:] = 0
            self._used = 0
        hashes = words.hashes.values
        entries = self._slots.take(self._slot_of(hashes))
        misses = np.flatnonzero(entries["hash"] != hashes)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            new_entries = self._add(
                new_hashes, vocabulary.encode_unseen(words.spell(misses[first_indices]))
            )
            entries[misses] = new_entries.take(inverse)
        starts = entries["start"].astype(np.int64)
        sizes = entries["size"].astype(np.int64)
        return Ragged(
            self._ids[expand_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.hashes.bounds],
        )

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def _add(self, hashes: np.ndarray, ids: Ragged) -> np.ndarray:
        end = self._used + len(ids.values)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        if ids.values.max(initial=0) > np.iinfo(self._ids.dtype).max:
            self._ids = self._ids.astype(np.uint32)
        self._ids[self._used : end] = ids.values
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["size"] = hashes, ids.sizes
        entries["start"] = self._used + ids.bounds[:-1]
        self._slots[self._slot_of(hashes)] = entries
        self._used = end
        return entries


class Vocabulary:
    """The contents of a tokenizer file. Each process lazily builds its own tokenizer and cache."""

    def __init__(self, file: str, directory: str | None = None):
        """Read ``file``, resolving a relative path against ``directory`` or ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
        require(
            path.is_file(),
            f"no tokenizer file {str(path)!r}; set {TOKENIZER_DIR_ENV_VAR}",
        )
        require(
            path.stat().st_size <= MAX_FILE_BYTES,
            f"{str(path)!r} is too large to broadcast",
        )
        self._content = path.read_bytes()
        self._tokenizer = None
        self._cache = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tokenizer": None, "_cache": None}

    @property
    def tokenizer(self):
        """The underlying library tokenizer, loaded on first access."""
        if self._tokenizer is None:
            self._tokenizer = self._load(self._content)
        return self._tokenizer

    def encode_words(self, words: Words) -> Ragged:
        """Return the concatenated token ids of each text's words."""
        self._cache = self._cache or WordCache()
        return self._cache.encode(words, self)

    def encode_each(self, texts: list[str]) -> Ragged:
        """Return the token ids of each string, bypassing the cache."""
        raise NotImplementedError

    def encode_unseen(self, words: list[str]) -> Ragged:
        """Return the token ids of words that are not in the cache."""
        return self.encode_each(words)

    def _load(self, content: bytes):
        raise NotImplementedError


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    _byte_ids = None

    def encode_each(self, texts: list[str]) -> Ragged:
        return Ragged.of_lists(self.tokenizer.encode(texts, num_threads=1), np.uint32)

    def is_byte(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ids that are byte-fallback tokens."""
        if self._byte_ids is None:
            self._byte_ids = np.array(
                self.tokenizer.is_byte(list(range(len(self.tokenizer))))
            )
        return self._byte_ids[ids]

    def _load(self, content: bytes):
        return sentencepiece.SentencePieceProcessor(model_proto=content)


class TiktokenVocabulary(Vocabulary):
    """A byte-level BPE vocabulary from a rank file. Strings are encoded with a leading space."""

    def encode_each(self, texts: list[str]) -> Ragged:
        encode = self.tokenizer.encode_ordinary
        return Ragged.of_lists([encode(" " + text) for text in texts], np.uint32)

    def _load(self, content: bytes):
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


class HuggingFaceVocabulary(Vocabulary):
    """A Hugging Face ``tokenizers`` file. No special tokens are added."""

    def __init__(
        self, file: str, directory: str | None = None, word_by_word: bool = False
    ):
        """Read a tokenizer file. If ``word_by_word`` is set, encode through the word cache.

        Use that for tokenizers that lowercase, drop whitespace and split letters from punctuation.
        """
        super().__init__(file, directory)
        self._word_by_word = word_by_word

    def encode_texts(self, texts: pa.Array) -> Ragged:
        """Return token ids identical to those from running the tokenizer on each full text."""
        if self._word_by_word:
            return self.encode_words(split_normalized_words(texts))
        return self.encode_each(
            [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
        )

    def encode_each(self, texts: list[str]) -> Ragged:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return Ragged.of_lists([encoding.ids for encoding in encodings], np.uint32)

    def encode_unseen(self, words: list[str]) -> Ragged:
        """Encode words in marker-delimited groups to amortize the fixed per-string overhead."""
        (marker_id,) = self.encode_each([_MARKER]).values
        groups = [
            words[start : start + _WORD_GROUP_SIZE]
            for start in range(0, len(words), _WORD_GROUP_SIZE)
        ]
        encoded_groups = self.encode_each(
            [f" {_MARKER} ".join([*group, ""]) for group in groups]
        )
        values, sizes = [], []
        for group, ids in zip(groups, encoded_groups.rows()):
            marker_indices = np.flatnonzero(ids == marker_id)
            if len(marker_indices) == len(group):
                ids_by_word = Ragged(
                    ids[ids != marker_id],
                    np.r_[0, marker_indices - np.arange(len(group))],
                )
            else:
                ids_by_word = self.encode_each(group)
            values.append(ids_by_word.values)
            sizes.append(ids_by_word.sizes)
        return Ragged(np.concatenate(values), sizes_to_offsets(np.concatenate(sizes)))

    def _load(self, content: bytes):
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return tokenizers.Tokenizer.from_buffer(content)
