"""Tests for tokenization, splitting and packing: lossless round trips and packing efficiency."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tiedmix.llm.jobs import TRAINING_VOCABULARY_FILE
from tiedmix.llm.packing import assemble_sequences, pack_pieces, tokenize_and_split
from tiedmix.llm.vocabularies import HuggingFaceVocabulary, WordCache
from tiedmix.llm.words import CASE_SENSITIVE_TABLE, split_words

TOKENIZER_EDGE_CASES = [
    "It's 'S 12.5, ...!? a.b, A. .'s ,'ll x.́ é. ́x ΟΔΟΣ. İ. J̌ É, é.",
    "a<|endoftext|>b <|ENDOFTEXT|>. <|startoftext|>, a b\x85c\x0bd\x1fe 1. §. ª. ×, ’.",
]


def assert_valid_sequences(rows, capacity: int) -> int:
    """Assert that pieces are contiguous and within capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize(
    ("file", "by_word"),
    [(TRAINING_VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_documents_round_trip_through_packed_sequences(spark, file, by_word):
    text_gen = TextGenerator()
    vocabulary = HuggingFaceVocabulary(file, word_by_word=by_word)
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "a " * 63,
        "a " * 64,
        text_gen.words(50_000),
    ]
    texts += [text_gen.words(n) for n in range(60)]
    pieces = tokenize_and_split(
        with_conflicting_columns(documents(spark, texts)), vocabulary, 1, 64
    )
    packed_df = pack_pieces(pieces, 64)
    rows = sorted(packed_df.collect(), key=lambda row: row.piece)
    assert_valid_sequences(rows, 64)
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, "<u4")
        for s in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for row in rows:
        assert row.start == 64 * row.piece == len(restored[row.doc_id])
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    encode = vocabulary.tokenizer.encode
    assert restored == [
        encode(text or "", add_special_tokens=False).ids + [1] for text in texts
    ]


def test_small_word_cache_matches_uncached_encoding():
    text_gen = TextGenerator(n_words=200)
    vocabulary = HuggingFaceVocabulary(TRAINING_VOCABULARY_FILE)
    cache = WordCache(slot_bits=4, max_ids=50)
    for n_words in (5, 300, 0, 40, 40):
        text = text_gen.words(n_words)
        actual = cache.encode(
            split_words(pa.array([text]), CASE_SENSITIVE_TABLE), vocabulary
        )
        assert actual.values.tolist() == vocabulary.encode_each([text]).values.tolist()


@pytest.mark.parametrize("tree", [{}, {"fan_in": 3}, {"bins_per_task": 8}])
def test_merging_residual_bins_is_near_optimal(spark, tree):
    rng = random.Random(0)
    lengths = [rng.randint(1, 60) for _ in range(400)]
    pieces = spark.createDataFrame(
        enumerate(lengths), "id long, length long"
    ).repartition(20)
    rows = pack_pieces(pieces, 4096, **tree).collect()
    assert sorted(row.id for row in rows) == list(range(400))
    assert assert_valid_sequences(rows, 4096) <= -(-sum(lengths) // 4096) + 1


def test_unmergeable_bins_are_not_collected_into_one_task(spark):
    pieces = spark.range(200).selectExpr("id", "60L AS length")
    assert (
        assert_valid_sequences(
            pack_pieces(pieces, 100, bins_per_task=20).collect(), 100
        )
        == 200
    )


def test_pack_pieces_handles_edge_case_rows(spark):
    rows = [(1, 5), (1, 5), (None, 5), (2, None), (3, 0), (4, 10)]
    pieces = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, length long")
    )
    packed_rows = pack_pieces(pieces, 10).collect()
    assert len(packed_rows) == 6 and assert_valid_sequences(packed_rows, 10) == 3
    assert {(row.fill, row.move) for row in packed_rows} == {("mine", "mine")}
    assert pack_pieces(pieces.limit(0)).collect() == []
    with pytest.raises(Exception, match="lengths must be 0 to 9"):
        pack_pieces(pieces, 9)
