"""Quality filtering based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so they are a cheap model of it. Garbled text
splits into short tokens or single bytes, and padded or repetitive text uses few distinct tokens.
Typical values vary by language and script, so each document is compared with thresholds around the
corpus-wide medians for its own language and script.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tiedmix.hashing import mix64
from tiedmix.llm.arrays import (
    Ragged,
    expand_ranges,
    list_array,
    repeated,
    run_offsets,
    shingles,
    struct_array,
)
from tiedmix.llm.frames import (
    broadcast,
    checkpoint_frame,
    text_or_empty,
    text_udf,
    unique_column_name,
    with_struct_fields,
)
from tiedmix.llm.vocabularies import SentencePieceVocabulary, TiktokenVocabulary
from tiedmix.llm.words import (
    CASE_SENSITIVE_TABLE,
    WHITE_SPACE,
    split_words,
    to_utf8_bytes,
)
from tiedmix.plans.frames import broadcast_if_small

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TIKTOKEN_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
ENTROPY_WINDOW = 128
# Lower bounds of the length buckets. Entropy decreases with length until a text fills one window.
LENGTH_BUCKET_BOUNDS = (0, 32, 64, ENTROPY_WINDOW)
# Each key combines four MinHashes of word bigrams. An edit changes some keys, but rarely all.
NUM_LSH_KEYS = 16
_MINHASH_MULTIPLIERS = (
    mix64(np.arange(1, 4 * NUM_LSH_KEYS + 1, dtype=np.uint64)).reshape(4, -1) | 1
)

# UTF-8 lead bytes of the letters in each script.
SCRIPT_LEAD_BYTES = {
    "other": [0xE1, 0xEF, 0xF0],
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": range(0xD0, 0xD5),
    "armenian": [0xD5, 0xD6],
    "hebrew": [0xD7],
    "arabic": range(0xD8, 0xDC),
    "brahmic": [0xE0],
    "han_kana": range(0xE3, 0xEA),
    "hangul": range(0xEA, 0xEE),
}
_BYTE_TO_SCRIPT = np.array(
    [np.isin(np.arange(256), lead_bytes) for lead_bytes in SCRIPT_LEAD_BYTES.values()],
    float,
).T
_IS_WORD_CHAR_START = ~np.isin(np.arange(256), [*WHITE_SPACE, *range(0x80, 0xC0)])

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, script string, has_letters boolean, n_tokens long, chars_per_token double,
    byte_fallback_share double, token_entropy double, family_keys array<long>
"""
_THRESHOLDED_METRICS = ("chars_per_token", "byte_fallback_share", "token_entropy")


@dataclass(frozen=True)
class QualityThresholds:
    """Allowed deviation of a document's metrics from the medians for its language and script.

    A language with fewer than ``min_documents`` documents falls back to the medians for its script.
    If the script also has too few, only the three absolute limits apply. Short documents are
    noisier, so tolerances are scaled by ``sqrt(1 + noise_tokens / n_tokens)``. A text without
    letters uses the medians for its language across all scripts, or else the corpus-wide medians.

    ``less_entropy`` is the maximum entropy tolerance. It narrows to ``spreads`` interquartile
    ranges of the baseline group (Tukey's outer fence by default), but not below
    ``least_entropy_band``. The other tolerances do not adapt, because good texts can fall well
    outside the fences for those metrics.
    """

    shorter_tokens: float = 0.2
    longer_tokens: float = 0.75
    more_byte_fallback: float = 0.15
    less_entropy: float = 0.07
    noise_tokens: int = 100
    min_documents: int = 20
    min_chars_per_token: float = 0.35
    max_byte_fallback: float = 0.95
    min_entropy: float = 0.5
    spreads: float = 3.5
    least_entropy_band: float = 0.035


def compute_quality_metrics(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add counts and fertility metrics for ``text`` to each row, without a shuffle.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in 5-grams that occur more than once). ``base_failed`` flags texts
    with fewer than ten words or more than 20% repeated words.

    ``n_tokens``, ``chars_per_token`` and ``token_entropy`` are averaged over two vocabularies, and
    ``byte_fallback_share`` is the fraction of tokens that encode bytes of an unknown character.
    Entropy is computed over 128-token windows and normalised by its maximum, so it does not grow
    with length. ``script`` is the dominant script when ``has_letters`` is true. All metrics are 0
    for a null or empty text. ``family_keys`` are MinHash LSH keys; near-duplicates share some.
    """
    vocabularies = broadcast(
        docs,
        (
            SentencePieceVocabulary(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
            TiktokenVocabulary(TIKTOKEN_RANK_FILE, tokenizer_dir),
        ),
    )
    metrics_udf = text_udf(
        partial(_compute_batch_metrics, vocabularies), _METRICS_SCHEMA, "fertility"
    )
    return with_struct_fields(docs, metrics_udf(text_or_empty()))


def compute_fertility_baselines(metrics: DataFrame, min_documents: int) -> DataFrame:
    """Return each metric's ``median`` and ``spread`` (IQR) by script and language.

    A null script or language marks a rollup over all values. Every document that has letters and
    passes the base rules is included, but exact and near-duplicates count once, so a heavily
    duplicated text cannot dominate the baseline. ``token_entropy`` has one entry per bucket in
    `LENGTH_BUCKET_BOUNDS`. A bucket with too few documents is pooled with the longer buckets, never
    the shorter ones, and is null if there are still too few. Quartiles come from histograms with a
    bin width of 0.001, which stay small regardless of how many documents a language has.
    """

    def aggregate_baseline(metric: str, condition: Column) -> Column:
        quartiles = percentile(when(condition, F.round(metric, 3)), [0.25, 0.5, 0.75])
        median = quartiles[1].alias("median")
        iqr = (quartiles[2] - quartiles[0]).alias("spread")
        return when(count_if(condition) >= min_documents, struct(median, iqr))

    *unbucketed_metrics, entropy_col = _THRESHOLDED_METRICS
    entropy_by_bucket = [
        coalesce(
            aggregate_baseline(entropy_col, _length_bucket_column() == n),
            aggregate_baseline(entropy_col, _length_bucket_column() >= n),
        )
        for n in range(len(LENGTH_BUCKET_BOUNDS))
    ]
    return (
        _deduplicate_by_lsh_keys(
            metrics.where(col("has_letters") & ~col("base_failed"))
        )
        .cube("script", "lang")
        .agg(
            count("*").alias("n_documents"),
            *(
                aggregate_baseline(metric, lit(True)).alias(metric)
                for metric in unbucketed_metrics
            ),
            array(*entropy_by_bucket).alias(entropy_col),
        )
        .where(col("n_documents") >= min_documents)
    )


def apply_quality_rules(
    metrics: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add ``reasons`` (the failed rules) and ``kept`` to the output of `compute_quality_metrics`.

    The input is checkpointed and read back, so drop unneeded columns first. Every row is evaluated,
    including duplicates. A null or missing ``lang`` is treated as a separate language.
    """
    metrics = checkpoint_frame(metrics)
    baselines = checkpoint_frame(
        compute_fertility_baselines(metrics, thresholds.min_documents)
    )
    n_baselines = baselines.count()
    lang_baseline_col = unique_column_name(metrics, "of_language")
    script_baseline_col = unique_column_name(metrics, "of_script")
    script = when(col("has_letters"), col("script"))
    for baseline_col, language in (
        (lang_baseline_col, _language_column(metrics)),
        (script_baseline_col, lit(None)),
    ):
        baseline = col(baseline_col)
        metrics = metrics.join(
            broadcast_if_small(
                baselines.select(struct("*").alias(baseline_col)), n_baselines
            ),
            baseline["script"].eqNullSafe(script)
            & baseline["lang"].eqNullSafe(language),
            "left",
        )
    reasons = _get_failed_rules(
        col(lang_baseline_col), col(script_baseline_col), thresholds
    )
    result = struct((size(reasons) == 0).alias("kept"), reasons.alias("reasons"))
    return with_struct_fields(metrics, result).drop(
        lang_baseline_col, script_baseline_col
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, unchanged. Null and empty texts are dropped."""
    inputs = docs.select(
        struct("*").alias("row"), "text", _language_column(docs).alias("lang")
    )
    evaluated = apply_quality_rules(
        compute_quality_metrics(inputs, tokenizer_dir).drop("text"), thresholds
    )
    return evaluated.where("kept").select("row.*")


def _language_column(docs: DataFrame) -> Column:
    return text_or_empty("lang") if "lang" in docs.columns else lit("")


def _length_bucket_column() -> Column:
    return sum(
        (col("n_tokens") >= lower_bound).cast("int")
        for lower_bound in LENGTH_BUCKET_BOUNDS[1:]
    )


def _deduplicate_by_lsh_keys(metrics: DataFrame) -> DataFrame:
    """Return the metrics of the texts that have the minimum row hash in all of their LSH buckets.

    Every step is a partial aggregation or a join of distinct rows, so no task receives an entire
    cluster of duplicates.
    """
    texts = metrics.select(
        "script",
        _language_column(metrics).alias("lang"),
        "n_tokens",
        *_THRESHOLDED_METRICS,
        "family_keys",
    ).withColumn("member", xxhash64("*"))
    representatives = (
        texts.withColumn("key", explode("family_keys"))
        .groupBy(xxhash64("script", "lang", "key"))
        .agg(F.min("member").alias("member"))
        .groupBy("member")
        .count()
        .where(col("count") == NUM_LSH_KEYS)
    )
    return (
        texts.drop("family_keys")
        .distinct()
        .join(representatives.hint("shuffle_hash"), "member", "semi")
    )


def _get_failed_rules(
    lang_baseline: Column, script_baseline: Column, thresholds: QualityThresholds
) -> Column:
    """Return the names of the rules a row fails. Without a baseline, only absolute limits apply."""
    noise_factor = sqrt(1 + thresholds.noise_tokens / greatest("n_tokens", lit(1)))
    token_length, fallback, entropy = map(col, _THRESHOLDED_METRICS)
    length_baseline, fallback_baseline = (
        coalesce(lang_baseline[metric], script_baseline[metric])
        for metric in _THRESHOLDED_METRICS[:2]
    )
    entropy_baseline = coalesce(
        *(
            baseline["token_entropy"][_length_bucket_column()]
            for baseline in (lang_baseline, script_baseline)
        )
    )
    iqr_tolerance = greatest(
        thresholds.spreads * entropy_baseline["spread"],
        lit(thresholds.least_entropy_band),
    )
    entropy_tolerance = least(iqr_tolerance, lit(thresholds.less_entropy))
    rules = {
        "base": col("base_failed"),
        "short_tokens": (token_length < thresholds.min_chars_per_token)
        | (
            token_length
            < length_baseline["median"] * (1 - thresholds.shorter_tokens * noise_factor)
        ),
        "long_tokens": token_length
        > length_baseline["median"] * (1 + thresholds.longer_tokens * noise_factor),
        "byte_fallback": (fallback > thresholds.max_byte_fallback)
        | (
            fallback
            > fallback_baseline["median"] + thresholds.more_byte_fallback * noise_factor
        ),
        "low_entropy": (entropy < thresholds.min_entropy)
        | (entropy < entropy_baseline["median"] - entropy_tolerance * noise_factor),
    }
    return array_compact(array(*(when(failed, name) for name, failed in rules.items())))


def _compute_batch_metrics(vocabularies: Broadcast, texts: pa.Array) -> pa.Array:
    sentencepiece_vocab, tiktoken_vocab = vocabularies.value
    encoded = to_utf8_bytes(texts)
    byte_counts = np.zeros((len(encoded), 256), np.int64)
    for counts, text in zip(byte_counts, encoded):
        counts[:] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_chars = byte_counts[:, _IS_WORD_CHAR_START].sum(axis=1)
    script_counts = byte_counts @ _BYTE_TO_SCRIPT

    words = split_words(texts, CASE_SENSITIVE_TABLE)
    n_words = words.hashes.sizes
    n_repeat_words = _count_repeat_words(words.hashes)
    sentencepiece_ids = sentencepiece_vocab.encode_words(words)
    tiktoken_ids = tiktoken_vocab.encode_words(words)
    n_tokens = (sentencepiece_ids.sizes + tiktoken_ids.sizes) / 2
    fallback_positions = np.flatnonzero(
        sentencepiece_vocab.is_byte(sentencepiece_ids.values)
    )
    n_fallbacks = np.diff(np.searchsorted(fallback_positions, sentencepiece_ids.bounds))
    return struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=byte_counts[:, list(SYMBOLS)].sum(axis=1),
        n_dup_lines=np.array([_count_dup_lines(text) for text in encoded], np.int64),
        n_repeat_words=n_repeat_words,
        base_failed=(n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        script=pa.array(list(SCRIPT_LEAD_BYTES)).take(script_counts.argmax(axis=1)),
        has_letters=script_counts.any(axis=1),
        n_tokens=np.ceil(n_tokens).astype(np.int64),
        chars_per_token=word_chars / np.maximum(n_tokens, 1),
        byte_fallback_share=n_fallbacks / np.maximum(sentencepiece_ids.sizes, 1),
        token_entropy=(
            _compute_token_entropy(sentencepiece_ids)
            + _compute_token_entropy(tiktoken_ids)
        )
        / 2,
        family_keys=_compute_lsh_keys(words.hashes),
    )


def _compute_lsh_keys(words: Ragged) -> pa.Array:
    bigrams = shingles(words, 2)
    non_empty = bigrams.sizes > 0
    starts = bigrams.bounds[:-1][non_empty]
    keys = np.tile(np.arange(NUM_LSH_KEYS, dtype=np.uint64), (len(words), 1))
    for multipliers in _MINHASH_MULTIPLIERS:
        minhashes = [
            np.minimum.reduceat(bigrams.values * multiplier, starts)
            for multiplier in multipliers
        ]
        keys[non_empty] = mix64(keys[non_empty] ^ np.stack(minhashes, axis=1))
    return list_array(
        keys.ravel().view(np.int64), np.arange(len(words) + 1) * NUM_LSH_KEYS
    )


def _count_dup_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeat_words(words: Ragged) -> np.ndarray:
    ngrams = shingles(words, REPEAT_WINDOW)
    repeat_positions = repeated(ngrams.keyed_by_row())
    row_indices = np.searchsorted(ngrams.bounds, repeat_positions, "right") - 1
    gaps = np.diff(
        repeat_positions + REPEAT_WINDOW * row_indices, prepend=-REPEAT_WINDOW
    )
    return np.bincount(row_indices, np.minimum(gaps, REPEAT_WINDOW), len(words)).astype(
        np.int64
    )


def _compute_token_entropy(tokens: Ragged) -> np.ndarray:
    """Return each text's windowed token entropy, normalised by the maximum (all tokens distinct)."""
    n_windows = -(-tokens.sizes // ENTROPY_WINDOW)
    row_indices = np.repeat(np.arange(len(tokens)), n_windows)
    window_starts = expand_ranges(np.zeros_like(n_windows), n_windows) * ENTROPY_WINDOW
    window_sizes = np.minimum(tokens.sizes[row_indices] - window_starts, ENTROPY_WINDOW)
    keys = np.sort(
        np.repeat(np.arange(len(window_sizes)) << 32, window_sizes) | tokens.values
    )
    run_bounds = run_offsets(keys)
    n_log_n = np.arange(ENTROPY_WINDOW + 1) * np.log2(
        np.arange(ENTROPY_WINDOW + 1).clip(1)
    )
    redundant_bits = np.bincount(
        row_indices[keys[run_bounds[:-1]] >> 32],
        n_log_n[np.diff(run_bounds)],
        len(tokens),
    )
    max_bits = np.bincount(row_indices, n_log_n[window_sizes], len(tokens))
    return (max_bits - redundant_bits) / np.maximum(max_bits, 1)
