"""Toxicity scoring with a weighted clause grammar whose insults and weights are learned from labels.

The score is a noisy-OR of the matched clauses and a small background rate, each treated as an
independent cause: ``score = 1 - (1 - background) * product(1 - sigmoid(clause weight))``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    length,
    lit,
    log,
    log1p,
    make_valid_utf8,
    size,
    sort_array,
    when,
    xxhash64,
)

from tiedmix.llm.arrays import HashIndex, Ragged, list_array, struct_array
from tiedmix.llm.frames import (
    broadcast,
    require,
    checkpoint_frame,
    checkpoint_narrow,
    text_or_empty,
    slice_text_batches,
    text_udf,
    with_struct_fields,
)
from tiedmix.llm.toxic_grammar import (
    MATCH_TAGS,
    ClauseMatcher,
    Grammar,
    tokenize_clauses,
)
from tiedmix.llm.words import Words
from tiedmix.plans.frames import pages

# Byte widths of the stems that can be learned as insults, in addition to whole words.
_STEM_WIDTHS = (4, 5, 6, 7, 8)
# Word counts are pre-aggregated over this many bytes of text before Spark sums them.
_COUNT_BATCH_BYTES = 4 << 20
# Candidates looked up per scan and compared per selection round. The rest go in later batches.
_LOCATE_BATCH_SIZE = 250_000
_COMPARE_BATCH_SIZE = 256
# One row per pattern (combination of tags), indexed by its bitmask.
_PATTERN_TAGS = (
    np.arange(1 << len(MATCH_TAGS))[:, None] >> np.arange(len(MATCH_TAGS))
) & 1


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Limits and thresholds for `fit_toxicity`.

    Training uses at most ``max_rows`` labelled rows, sampled by a hash of their ids, and considers
    all of their words and stems. A candidate is selected as an insult if, on the texts not covered
    by a previously selected insult, its precision is at least ``min_precision`` and its
    log-likelihood ratio against the base rate reaches ``min_evidence``.
    """

    max_rows: int = 50_000
    min_precision: float = 0.7
    min_evidence: float = 9.0


def score_toxicity(docs: DataFrame, grammar: Grammar = Grammar()) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_toxic_clauses`` and ``worst_pattern`` columns without a shuffle.

    Only ``text`` is read. ``n_toxic_clauses`` counts the clauses with a positive weight, and
    ``worst_pattern`` lists the tags of the highest-weight match, such as ``insult+aimed``. Every row
    is scored: unmatched texts, including null and empty ones, get the background rate and a null
    pattern.
    """
    matcher = broadcast(docs, ClauseMatcher(grammar))
    schema = "score double, n_toxic_clauses long, worst_pattern string"
    score_udf = text_udf(
        partial(_score, matcher, grammar.background), schema, "toxicity"
    )
    return with_struct_fields(docs, score_udf(make_valid_utf8(text_or_empty())))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    initial_grammar: Grammar = Grammar(),
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> Grammar:
    """Learn additional insults, then fit the grammar's weights, from ``(doc_id, toxic)`` labels.

    Labels with a null id or value are ignored, and an id is toxic if any of its labels is true.
    Examples are deduplicated by text and label. With no labels, ``initial_grammar`` is returned as is.
    """
    require(1 <= settings.max_rows <= 1_000_000, "max_rows must be from 1 to a million")
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_rows)
    )
    examples = checkpoint_frame(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(make_valid_utf8(text_or_empty()).alias("text"), "toxic")
        .withColumn("example", xxhash64("text", "toxic"))
        .dropDuplicates(["example"])
    )
    n_rows, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    if not n_rows:
        return initial_grammar
    insults = dict.fromkeys(
        _learn_insults(examples, n_rows, n_toxic, settings), "insult"
    )
    return _learn_weights(
        examples,
        replace(initial_grammar, lexicon=insults | dict(initial_grammar.lexicon)),
    )


def _learn_insults(
    examples: DataFrame, n_rows: int, n_toxic: int, settings: ToxicityTrainingSettings
) -> list[str]:
    """Find all words and stems associated with the toxic label, then select insults from them."""
    candidates, n_candidates = checkpoint_narrow(
        examples.mapInArrow(_count_features, "feature long, n long, n_toxic long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where(
            (col("n_toxic") > 1) & (col("n_toxic") >= settings.min_precision * col("n"))
        )
        .select("feature")
    )
    if not n_candidates:
        return []
    occurrence_dfs = []
    schema = "entry string, example long, toxic boolean, length int"
    for page in pages(candidates, _LOCATE_BATCH_SIZE):
        index = HashIndex(
            np.array([feature for (feature,) in page], np.int64).view(np.uint64)
        )
        locate = partial(_locate_features, broadcast(examples, index))
        occurrence_dfs.append(checkpoint_narrow(examples.mapInArrow(locate, schema))[0])
    return _select_lexicon_entries(
        reduce(DataFrame.union, occurrence_dfs), n_rows, n_toxic, settings
    )


def _select_lexicon_entries(
    occurrences: DataFrame,
    n_rows: int,
    n_toxic: int,
    settings: ToxicityTrainingSettings,
) -> list[str]:
    """Select insults while rejecting harmless rare words from near-duplicate toxic texts.

    Entries are selected greedily by log-likelihood ratio on the texts not yet covered, so a text's
    real insults explain away its other words. This misses an insult that only co-occurs with others,
    so a word is also added if it stays significant when toxic texts of similar length count once.

    Spark scores all entries. Selection continues among the top-ranked ones for as long as no other
    entry could score higher, and then all scores are recomputed.
    """
    false_positives = count_if(~col("toxic")).alias("misses")
    length_buckets = collect_set(when(col("toxic"), floor(10 * log1p("length"))))
    significant_words = (
        occurrences.where(~col("entry").endswith("*"))
        .groupBy("entry")
        .agg(size(length_buckets).alias("hits"), false_positives)
        .where(
            _log_likelihood_ratio_column(n_toxic / n_rows, settings)
            >= 1.5 * settings.min_evidence
        )
    )
    selected = [row.entry for row in significant_words.collect()]

    while n_toxic:
        counts = occurrences.groupBy("entry").agg(
            count_if("toxic").alias("hits"), false_positives
        )
        sort_keys = (
            col("evidence"),
            ~col("entry").endswith("*"),
            length("entry"),
            "entry",
        )
        top_rows = (
            counts.withColumn(
                "evidence", _log_likelihood_ratio_column(n_toxic / n_rows, settings)
            )
            .orderBy(*sort_keys, ascending=False)
            .take(_COMPARE_BATCH_SIZE)
        )
        if not top_rows or top_rows[0].evidence <= settings.min_evidence:
            break
        top_entries = [row.entry for row in top_rows]
        (max_other_hits,) = (
            counts.where(~col("entry").isin(top_entries)).agg(F.max("hits")).first()
        )
        new_entries, n_rows, n_toxic = _select_greedily(
            occurrences, top_entries, max_other_hits or 0, n_rows, n_toxic, settings
        )
        selected += new_entries
        covered_examples = (
            occurrences.where(col("entry").isin(new_entries))
            .select("example")
            .distinct()
        )
        occurrences, _ = checkpoint_narrow(
            occurrences.join(F.broadcast(covered_examples), "example", "anti")
        )
    return sorted(set(selected))


def _select_greedily(
    occurrences: DataFrame,
    entries: list[str],
    max_other_hits: int,
    n_rows: int,
    n_toxic: int,
    settings: ToxicityTrainingSettings,
) -> tuple[list[str], int, int]:
    """Select the first of ``entries``, then more while they outscore any with ``max_other_hits``.

    Return the selected entries and the total and toxic counts of the texts left uncovered.
    """
    grouped = (
        occurrences.where(col("entry").isin(entries))
        .withColumn(
            "place", (array_position(lit(entries), col("entry")) - 1).cast("short")
        )
        .groupBy("example", "toxic")
        .agg(sort_array(collect_list("place")).alias("places"))
        .groupBy("places", "toxic")
        .count()
        .toArrow()
    )
    entry_indices = grouped["places"].combine_chunks()
    has_entry = np.zeros((len(entry_indices), len(entries)), bool)
    has_entry[
        pc.list_parent_indices(entry_indices).to_numpy(),
        entry_indices.flatten().to_numpy(),
    ] = True
    is_toxic, group_sizes = grouped["toxic"].to_numpy(), grouped["count"].to_numpy()

    selected, best_idx = [], 0
    while True:
        selected.append(entries[best_idx])
        is_covered = has_entry[:, best_idx]
        n_rows -= int(group_sizes[is_covered].sum())
        n_toxic -= int(group_sizes[is_covered & is_toxic].sum())
        has_entry, is_toxic, group_sizes = (
            has_entry[~is_covered],
            is_toxic[~is_covered],
            group_sizes[~is_covered],
        )
        base_rate = n_toxic / max(n_rows, 1)
        hits, misses = (
            np.einsum("i,ij->j", group_sizes * mask, has_entry)
            for mask in (is_toxic, ~is_toxic)
        )
        llr = _log_likelihood_ratio(hits, misses, base_rate, settings)
        if llr.max() <= max(
            settings.min_evidence, -max_other_hits * np.log(_clip_base_rate(base_rate))
        ):
            return selected, n_rows, n_toxic
        tied = np.flatnonzero(llr == llr.max())
        best_idx = max(
            tied, key=lambda i: (entries[i][-1] != "*", len(entries[i]), entries[i])
        )


def _clip_base_rate(base_rate: float) -> float:
    """Clip the base rate away from 0 and 1 to allow for label noise."""
    return min(max(base_rate, 0.02), 0.98)


def _log_likelihood_ratio(
    hits: np.ndarray,
    misses: np.ndarray,
    base_rate: float,
    settings: ToxicityTrainingSettings,
) -> np.ndarray:
    """Return the log-likelihood ratio of toxic and non-toxic text counts against the base rate."""
    base_rate = _clip_base_rate(base_rate)
    precision = (hits + 0.25) / (hits + misses + 0.5)
    llr = hits * np.log(precision / base_rate) + misses * np.log(
        (1 - precision) / (1 - base_rate)
    )
    return np.where(
        (precision >= settings.min_precision) & (precision > base_rate), llr, 0
    )


def _log_likelihood_ratio_column(
    base_rate: float, settings: ToxicityTrainingSettings
) -> Column:
    """Return `_log_likelihood_ratio` as an expression over the ``hits`` and ``misses`` columns."""
    hits, misses = col("hits"), col("misses")
    base_rate = _clip_base_rate(base_rate)
    precision = (hits + 0.25) / (hits + misses + 0.5)
    llr = hits * log(precision / base_rate) + misses * log(
        (1 - precision) / (1 - base_rate)
    )
    return when(
        (precision >= settings.min_precision) & (precision > base_rate), llr
    ).otherwise(0.0)


def _learn_weights(examples: DataFrame, grammar: Grammar) -> Grammar:
    """Fit the weights by MAP estimation, with a Gaussian prior centred on the current weights."""
    grouped = examples.groupBy(
        _count_patterns(examples, grammar).alias("counts"), "toxic"
    ).count()
    grouped = grouped.toArrow()
    pattern_counts = np.array(grouped["counts"].to_pylist(), float)
    is_toxic = grouped["toxic"].to_numpy()
    group_sizes = grouped["count"].to_numpy()
    # Model the background as an extra noisy-OR cause that occurs once per text, with its own weight.
    cause_counts = np.c_[pattern_counts, np.ones(len(pattern_counts))]
    design = np.zeros((len(_PATTERN_TAGS) + 1, len(MATCH_TAGS) + 1))
    design[:-1, :-1], design[-1, -1] = _PATTERN_TAGS, 1

    prior = np.array(
        [*(grammar.weights[tag] for tag in MATCH_TAGS), grammar.background]
    )
    weights = prior.copy()
    step_sizes = np.full(len(prior), 0.5)
    prev_grad = np.zeros(len(prior))
    for _ in range(300):
        log_odds = design @ weights
        hazard = (cause_counts @ np.logaddexp(0, log_odds)).clip(1e-12, 500)
        hazard_grad = group_sizes * np.where(is_toxic, 1 / np.expm1(hazard), -1)
        grad = (hazard_grad @ cause_counts / (1 + np.exp(-log_odds))) @ design - (
            weights - prior
        ) / 4
        # Rprop: grow each step size while its gradient keeps the same sign, and halve it otherwise.
        step_sizes = np.minimum(
            step_sizes * np.where(grad * prev_grad < 0, 0.5, 1.2), 1
        )
        weights = weights + step_sizes * np.sign(grad)
        prev_grad = grad
    *tag_weights, background = weights.round(6).tolist()
    return replace(
        grammar, weights=dict(zip(MATCH_TAGS, tag_weights)), background=background
    )


def _count_patterns(examples: DataFrame, grammar: Grammar) -> Column:
    matcher = broadcast(examples, ClauseMatcher(grammar))

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(texts), len(_PATTERN_TAGS)), np.int32)
        for clause in matcher.value.clauses(texts):
            counts[
                clause.owner, sum(1 << MATCH_TAGS.index(tag) for tag in clause.tags)
            ] += 1
        return list_array(
            counts.ravel(), np.arange(len(texts) + 1) * len(_PATTERN_TAGS)
        )

    return text_udf(count_batch, "array<int>", "pattern_counts")("text")


def _score(matcher: Broadcast, background: float, texts: pa.Array) -> pa.Array:
    hazard = np.full(len(texts), np.logaddexp(0, background))
    n_toxic = np.zeros(len(texts), np.int64)
    worst_clauses = [None] * len(texts)
    for clause in matcher.value.clauses(texts):
        hazard[clause.owner] += np.logaddexp(0, clause.weight)
        n_toxic[clause.owner] += clause.weight > 0
        if (
            worst_clauses[clause.owner] is None
            or clause.weight > worst_clauses[clause.owner].weight
        ):
            worst_clauses[clause.owner] = clause
    patterns = pa.array(
        ["+".join(clause.tags) if clause else None for clause in worst_clauses],
        pa.string(),
    )
    return struct_array(
        score=-np.expm1(-hazard), n_toxic_clauses=n_toxic, worst_pattern=patterns
    )


def _features(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each stem width with the word indices and hashes of stems, deduplicated per text."""
    for width in (0, *_STEM_WIDTHS):
        word_indices, hashes = words.stems(width)
        hashes_by_text = Ragged(
            hashes, np.searchsorted(word_indices, words.hashes.bounds)
        )
        first_indices = np.unique(hashes_by_text.keyed_by_row(), return_index=True)[1]
        yield width, word_indices[first_indices], hashes[first_indices]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _COUNT_BATCH_BYTES):
        words = tokenize_clauses(batch["text"])
        is_toxic = np.repeat(
            batch["toxic"].to_numpy(zero_copy_only=False), words.hashes.sizes
        )
        for _, word_indices, hashes in _features(words):
            features, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            n_toxic = np.bincount(
                inverse[is_toxic[word_indices]], minlength=len(features)
            )
            yield pa.record_batch(
                {"feature": features.view(np.int64), "n": counts, "n_toxic": n_toxic}
            )


def _locate_features(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = tokenize_clauses(batch["text"])
        row_indices = words.hashes.owners()
        metadata = batch.select(["example", "toxic"])
        metadata = metadata.append_column("length", pc.binary_length(batch["text"]))
        for width, word_indices, hashes in _features(words):
            matched = word_indices[index.value.find(hashes)[0]]
            entries = words.spell(matched)
            if width:
                entries = [word.encode()[:width].decode() + "*" for word in entries]
            yield metadata.take(row_indices[matched]).add_column(
                0, "entry", pa.array(entries, pa.string())
            )
