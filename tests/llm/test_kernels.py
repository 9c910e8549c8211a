"""The NumPy pieces that run inside tasks, against their plain definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.prose import TextGenerator, edit_distance, lowercase_words
from tiedmix.llm.alignment import within_edit_distance
from tiedmix.llm.arrays import Ragged, shingles
from tiedmix.llm.frames import rebatch_by_group
from tiedmix.llm.line_dedup import LineJaccard
from tiedmix.llm.near_dedup import OrderMinHash
from tiedmix.llm.packing import pack_best_fit_decreasing
from tiedmix.llm.suffix_sort import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tiedmix.llm.words import CASE_FOLD_TABLE, split_words

fast_settings = settings(deadline=None, max_examples=150, derandomize=True)
sequences = st.lists(st.integers(1, 3), max_size=25)


@fast_settings
@given(
    st.lists(
        st.text("aB9 -\né\x00", max_size=70) | st.text("ab", min_size=45, max_size=60)
    )
)
def test_words_match_a_regular_expression_and_equal_words_hash_alike(texts):
    words = split_words(pa.array(texts, pa.string()), CASE_FOLD_TABLE)
    expected = [word for text in texts for word in lowercase_words(text)]
    assert words.spell(np.arange(len(words.starts))) == expected
    assert words.hashes.sizes.tolist() == [len(lowercase_words(text)) for text in texts]
    hashes = words.hashes.values.tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@fast_settings
@given(st.lists(sequences), st.integers(1, 7))
def test_shingles_are_equal_exactly_where_windows_are(rows, width):
    windows = [
        [tuple(row[i : i + width]) for i in range(max(len(row) - width + 1, bool(row)))]
        for row in rows
    ]
    found = shingles(Ragged.of_lists(rows, np.uint64), width)
    assert found.sizes.tolist() == list(map(len, windows))
    flat = sum(windows, [])
    hashes = found.values.tolist()
    assert len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes)))


@settings(fast_settings, max_examples=1500)
@given(sequences, sequences, st.integers(-2, 2))
def test_banded_alignment_agrees_with_the_full_table(a, b, margin):
    distance = edit_distance(a, b)
    limit = max(distance + margin, 0)
    assert within_edit_distance(np.array(a), np.array(b), limit) == (distance <= limit)


def test_banded_alignment_of_long_sequences():
    a = np.random.default_rng(0).integers(0, 1 << 40, 200_000)
    b = np.delete(a, np.arange(100, 200_000, 2000))
    b[50::4000] = -1
    assert within_edit_distance(a, b, 150) and not within_edit_distance(a, b, 149)


def test_the_cover_has_every_difference():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@fast_settings
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 20, b"a" * 50, b"\0" * 40]),
        min_size=1,
    )
)
def test_suffixes_are_sorted_within_their_buckets(pieces):
    text = b"".join(pieces)
    positions = np.arange(len(text))
    order = SuffixSorter(text).order(positions, positions % 3)
    assert order.tolist() == sorted(
        range(len(text)), key=lambda at: (at % 3, text[at:])
    )


@fast_settings
@given(st.lists(st.integers(0, 10), min_size=1))
def test_best_fit_always_takes_the_tightest_bin(lengths):
    fills = []
    for length in sorted(lengths, reverse=True):
        fitting = [fill for fill in fills if fill + length <= 10]
        if fitting:
            fills.remove(max(fitting))
        fills.append(max(fitting, default=0) + length)
    bins, _, found = pack_best_fit_decreasing(np.array(lengths), 10)
    assert sorted(found[np.unique(bins)]) == sorted(fills)


@fast_settings
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_groups_are_never_cut(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    parts = [
        rows["key"].to_pylist()
        for rows, _ in rebatch_by_group(table.to_batches(batch_size), "key")
    ]
    assert sum(parts, []) == sorted(keys)
    assert sum(len(set(part)) for part in parts) == len(set(keys))


def count_shared_buckets(similarity, texts, others) -> np.ndarray:
    a, b = (
        similarity.bucket_keys(similarity.shingle(pa.array(side)))
        for side in (texts, others)
    )
    return (a == b).sum(axis=1)


def test_similar_texts_nearly_always_share_a_bucket_and_unrelated_ones_never():
    writer = TextGenerator()
    for similarity, n_words, n_edits in (
        (LineJaccard(), 40, 3),
        (OrderMinHash(), 150, 6),
    ):
        texts = [writer.words(n_words) for _ in range(600)]
        edited = [writer.edited(text, n_edits) for text in texts]
        rows = [similarity.shingle(pa.array(side)).rows() for side in (texts, edited)]
        similar = np.array([similarity.is_similar(a, b) for a, b in zip(*rows)])
        assert 200 < similar.sum() < 590
        assert (
            count_shared_buckets(similarity, texts, edited)[similar] > 0
        ).mean() >= 0.99
        assert not count_shared_buckets(similarity, texts, edited[::-1]).any()


def test_order_sketches_tell_shuffled_and_repeated_passages_from_copies():
    writer = TextGenerator()
    passages = [writer.words(200) for _ in range(12)]
    text = " ".join(passages)
    others = [writer.edited(text, 3), " ".join(passages[::-1]), " ".join(passages * 3)]
    copy, shuffled, tripled = count_shared_buckets(OrderMinHash(), [text] * 3, others)
    assert copy > 40 and shuffled < 5 and tripled < 5
