"""Tests for quality metrics (text counts and tokenizer fertility) and the rules that use them."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tiedmix.llm.quality import (
    SENTENCEPIECE_MODEL_FILE,
    TIKTOKEN_RANK_FILE,
    drop_low_quality,
    apply_quality_rules,
    compute_quality_metrics,
    compute_fertility_baselines,
)
from tiedmix.llm.vocabularies import SentencePieceVocabulary, TiktokenVocabulary

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(
            bool(WORD_PATTERN.search(x)) and x in lines[:i] for i, x in enumerate(lines)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def windowed_entropy(token_ids: list[int]) -> float:
    windows = [token_ids[i : i + 128] for i in range(0, len(token_ids), 128)]
    bits = sum(n * math.log2(len(w) / n) for w in windows for n in Counter(w).values())
    return bits / max(sum(len(w) * math.log2(len(w)) for w in windows), 1)


def test_metrics_match_reference_implementation(spark):
    small_vocab_gen = TextGenerator(1, n_words=3)
    large_vocab_gen = TextGenerator(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n\n\nx\nx \n<#>\n<#>",
        large_vocab_gen.words(90_000),
    ]
    texts += [small_vocab_gen.words(n).replace("a", "\n") for n in range(60)]
    sp_tokenizer = SentencePieceVocabulary(SENTENCEPIECE_MODEL_FILE).tokenizer
    tiktoken_tokenizer = TiktokenVocabulary(TIKTOKEN_RANK_FILE).tokenizer
    for text, row in zip(
        texts,
        collect_sorted_by_id(compute_quality_metrics(documents(spark, texts))),
        strict=True,
    ):
        expected = base_counts(text or "")
        assert {name: row[name] for name in expected} == expected
        words = WORD_PATTERN.findall(text or "")
        sp_ids = sp_tokenizer.encode(" ".join(words))
        tiktoken_ids = [
            token
            for word in words
            for token in tiktoken_tokenizer.encode_ordinary(" " + word)
        ]
        assert row.chars_per_token == pytest.approx(
            row.word_chars / max((len(sp_ids) + len(tiktoken_ids)) / 2, 1)
        )
        assert row.byte_fallback_share == pytest.approx(
            sum(map(sp_tokenizer.is_byte, sp_ids)) / max(len(sp_ids), 1)
        )
        assert row.token_entropy == pytest.approx(
            (windowed_entropy(sp_ids) + windowed_entropy(tiktoken_ids)) / 2
        )


def test_thresholds_are_per_language_and_ignore_duplicates(spark):
    text_gen = TextGenerator()

    def generate_unicode_text(first_code_point: int) -> str:
        letters = [chr(first_code_point + n) for n in range(70)]
        return " ".join(
            "".join(text_gen.random.choices(letters, k=5)) for _ in range(80)
        )

    accented_texts = [generate_unicode_text(ord("Ā")) for _ in range(26)]
    runic_text = generate_unicode_text(ord("ᚠ"))
    bad_text_by_reason = {
        "short_tokens": accented_texts[0],
        "low_entropy": text_gen.words(300).replace(" ", " | | "),
        "byte_fallback": f"{text_gen.words(150)} {runic_text}",
    }
    english_df = documents(
        spark, [*bad_text_by_reason.values(), *(text_gen.words(250) for _ in range(30))]
    )
    duplicates_df = documents(
        spark, [bad_text_by_reason["short_tokens"]] * 100, range(100, 200)
    )
    accented_language_df = documents(
        spark, accented_texts[1:], range(200, 225), lang="xx"
    )
    rare_language_df = documents(
        spark,
        [bad_text_by_reason["low_entropy"], text_gen.words(250)],
        [300, 301],
        lang=None,
    )
    docs = (
        english_df.union(duplicates_df)
        .union(accented_language_df)
        .union(rare_language_df)
    )
    rows = collect_sorted_by_id(apply_quality_rules(compute_quality_metrics(docs)))
    assert all(reason in row.reasons for reason, row in zip(bad_text_by_reason, rows))
    assert [row.doc_id for row in rows if row.kept] == [
        *range(3, 33),
        *range(200, 225),
        301,
    ]


def test_many_short_near_duplicates_do_not_skew_baseline(spark):
    text_gen = TextGenerator()
    clean_texts = [text_gen.words(250) for _ in range(30)]
    # Synthetic garbled text.
    letters = [chr(ord("Ā") + n) for n in range(70)]
    garbled_text = " ".join(
        "".join(text_gen.random.choices(letters, k=3)) for _ in range(32)
    )
    near_duplicates = [text_gen.edited(garbled_text, 1) for _ in range(2000)]
    metrics_df = compute_quality_metrics(
        documents(spark, clean_texts + near_duplicates)
    )
    assert all(
        row.kept for row in collect_sorted_by_id(apply_quality_rules(metrics_df))[:30]
    )
    assert {
        row.n_documents for row in compute_fertility_baselines(metrics_df, 20).collect()
    } == {31}


def test_entropy_is_compared_among_texts_of_similar_length(spark):
    text_gen = TextGenerator(n_words=40)
    long_texts = [text_gen.words(250) for _ in range(25)]
    short_texts = [
        " ".join(text_gen.random.sample(text_gen.vocabulary, 11)) for _ in range(100)
    ]
    padded_text = text_gen.words(250).replace(" ", " | | ")
    rows = collect_sorted_by_id(
        apply_quality_rules(
            compute_quality_metrics(
                documents(spark, [padded_text, *long_texts, *short_texts])
            )
        )
    )
    assert [row.doc_id for row in rows if "low_entropy" in row.reasons] == [0]


def test_entropy_threshold_scales_with_per_language_dispersion(spark):
    text_gen = TextGenerator()
    texts = [text_gen.words(250) for _ in range(41)]
    docs = documents(spark, texts, lang="even").union(
        documents(spark, texts, lang="varied")
    )
    entropy_sql = "double(if(doc_id = 0, 0.8, 0.85 + (doc_id - 20) * if(lang = 'even', 2e-4, 2e-3)))"
    result_df = apply_quality_rules(
        compute_quality_metrics(docs).withColumn("token_entropy", expr(entropy_sql))
    )
    assert result_df.where("NOT kept").select("doc_id", "lang").collect() == [
        (0, "even")
    ]


@pytest.mark.parametrize(("n_junk", "lang"), [(3, "en"), (40, "en"), (40, "xx")])
def test_texts_without_letters_do_not_define_a_baseline(spark, n_junk, lang):
    text_gen = TextGenerator()
    clean_df = documents(spark, [text_gen.words(250) for _ in range(30)])
    # Synthetic texts consisting of random numbers.
    numeric_texts = [
        " ".join(map(str, text_gen.random.sample(range(10**6), 80)))
        for _ in range(n_junk)
    ]
    docs = clean_df.union(
        documents(spark, numeric_texts, range(100, 100 + n_junk), lang)
    )
    assert [row.doc_id for row in collect_sorted_by_id(drop_low_quality(docs))] == list(
        range(30)
    )


def test_drop_low_quality_returns_passing_rows_unchanged(spark):
    clean_text = TextGenerator().words(80)
    docs = with_conflicting_columns(
        documents(
            spark,
            [clean_text, clean_text, clean_text, *EDGE_CASE_TEXTS],
            [1, 1, None, *range(2, 10)],
        )
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_by_id(filtered_df) == collect_sorted_by_id(
        docs.where(docs.text == clean_text)
    )
    result_df = apply_quality_rules(compute_quality_metrics(docs))
    assert (
        len(set(result_df.columns)) == len(result_df.columns)
        and result_df.where("kept").count() == 3
    )
    assert drop_low_quality(docs.limit(0)).collect() == []
