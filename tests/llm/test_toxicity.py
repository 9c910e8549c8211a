"""Tests for toxicity clause matching, scoring and fitting. The abusive sentences are synthetic."""

import pyarrow as pa
import pytest

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tiedmix.llm.toxic_grammar import DEFAULT_WEIGHTS, ClauseMatcher, Grammar
from tiedmix.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
MATCHER = ClauseMatcher(Grammar())


@pytest.mark.parametrize(
    ("text", "patterns"),
    [
        ("What an IDIOT", ["insult"]),
        ("You’re an idiot! Such morons.", ["insult aimed", "insult"]),
        ("You are not an idiot", ["insult aimed negated"]),
        ("Not rude, but stupid", ["insult"]),
        ("Not today. Idiot.", ["insult"]),
        ("He called the mayor an idiot", ["insult reported"]),
        ("The word “moron” is old", ["insult reported"]),
        ('"Nice" work, moron', ["insult"]),
        ("I will kill you", ["threat aimed"]),
        ("Ich werde dich umbringen", ["threat aimed"]),
        ("I will never hurt you", ["threat aimed negated"]),
        ("She said he will hurt you", ["threat aimed reported"]),
        ("This will kill the process that is running for you", []),
        ("An idiom about you", []),
    ],
)
def test_matched_clauses_have_context_tags(text, patterns):
    clauses = list(MATCHER.clauses(pa.array(["I will", text, "you"])))
    assert [(c.owner, " ".join(c.tags)) for c in clauses] == [
        (1, pattern) for pattern in patterns
    ]
    assert [c.weight for c in clauses] == [
        sum(map(DEFAULT_WEIGHTS.get, c.tags)) for c in clauses
    ]


def test_score_depends_on_context_and_edge_cases_get_background_score(spark):
    texts = [
        f"{TextGenerator().words(100_000)}. You idiot",
        "No idiot would",
        'He said "idiot"',
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 3, 3, 3, None, None, None, None])
    )
    targeted, negated, reported, *edge_cases = collect_sorted_by_id(
        score_toxicity(docs)
    )
    assert targeted.score > 0.9 and (
        targeted.n_toxic_clauses,
        targeted.worst_pattern,
    ) == (1, "insult+aimed")
    assert (
        edge_cases[0].score < negated.score < 0.2
        and edge_cases[0].score < reported.score < 0.2
    )
    assert {(round(row.score, 3), row.worst_pattern) for row in edge_cases} == {
        (0.018, None)
    }
    assert (
        len(edge_cases) == len(EDGE_CASE_TEXTS)
        and score_toxicity(docs.limit(0)).collect() == []
    )


def test_learned_lexicon_generalizes_to_held_out_texts(spark):
    text_gen = TextGenerator()
    insults = [
        "blarg",
        "Ñurf",
        *(f"grobni{suffix}" for suffix in text_gen.vocabulary[:200]),
    ]
    duplicated_text, texts = f"{text_gen.words(60)} blarg", []
    for n in range(700):
        insult = insults[n // 5 % 3 if n // 5 % 3 < 2 else 2 + n // 5]
        inserted_phrase = (
            insult if n % 5 == 0 else f"not {insult}" if n % 50 == 1 else ""
        )
        texts.append(f"{text_gen.words(30)} {inserted_phrase} {text_gen.words(30)}")
    texts += [f"{duplicated_text} {n}" for n in range(40)]
    true_labels = [int(n % 5 == 0 or n >= 700) for n in range(len(texts))]
    train_labels = [(n, true_labels[n]) for n in range(200, len(texts))] + [
        (None, 1),
        (1, None),
        (200, 0),
    ]

    docs = with_conflicting_columns(documents(spark, texts))
    grammar = fit_toxicity(docs, spark.createDataFrame(train_labels, LABELS_SCHEMA))
    assert len(grammar.lexicon) == len(Grammar().lexicon) + 3
    held_out = collect_sorted_by_id(score_toxicity(docs, grammar))[:200]
    assert sum((row.score >= 0.5) == true_labels[row.doc_id] for row in held_out) >= 198


def test_long_duplicated_text_does_not_dominate_learned_lexicon(spark):
    text_gen = TextGenerator()
    duplicated_text = " ".join(TextGenerator(1, n_words=15_000).vocabulary)
    toxic_texts = [f"{duplicated_text} {n}" for n in range(12)] + [
        f"{text_gen.words(20)} blarg" for _ in range(8)
    ]
    texts = toxic_texts + [text_gen.words(20) for _ in range(200)]
    labels = spark.createDataFrame(
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))], LABELS_SCHEMA
    )
    learned_terms = (
        fit_toxicity(documents(spark, texts), labels).lexicon.keys() - Grammar().lexicon
    )
    assert "blarg" in learned_terms and len(learned_terms) <= 2


def test_fit_handles_empty_and_all_negative_labels(spark):
    docs = documents(spark, ["calm words", None])
    assert fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA)) == Grammar()
    grammar = fit_toxicity(docs, spark.createDataFrame([(0, 0), (1, 0)], LABELS_SCHEMA))
    assert grammar.lexicon == Grammar().lexicon and grammar.background < -4
