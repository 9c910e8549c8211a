"""Tests for license detection by diagonal voting, on exact phrases and edited notices."""

import re

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
    lowercase_words,
    with_conflicting_columns,
)
from tiedmix.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tiedmix.llm.licenses import scan_licenses


def test_finds_all_exact_matches(spark):
    text_gen = TextGenerator()
    text_gen.vocabulary = [
        "cc",
        "BY",
        "cc-by",
        "GNU general",
        "public license",
        "mit",
        "License,",
        "é",
        "la",
    ]
    templates = [
        *BASE_PHRASES,
        LicenseTemplate("echo", "la la"),
        LicenseTemplate("word", "é"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(text_gen.words(n) for n in range(80)),
        "MİT license",
        "ccby cc_by",
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(scan_licenses(documents(spark, texts), templates)),
        strict=True,
    ):
        words = lowercase_words(text)
        phrases = [lowercase_words(template.text) for template in templates]
        expected = [
            (start, start + len(phrase), template_index)
            for template_index, phrase in enumerate(phrases)
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        assert [match[:3] for match in row.matches] == sorted(expected)
        assert row.n_words == len(words)


def test_merges_only_nearby_diagonals(spark):
    words = lowercase_words(
        next(notice.text for notice in NOTICES if notice.label == "bsd")
    )
    a, b, c = (" ".join(part) for part in (words[:7], words[7:14], words[14:]))
    filler = TextGenerator().words(30)
    texts = [
        f"intro {a} two extra {b} {' '.join(words[15:])}",
        f"{a} {filler} {b} {filler} {c}",
        f"{c} {b} {a}",
        a,
    ]
    edited_row, *unmatched_rows = collect_sorted_by_id(
        scan_licenses(documents(spark, texts))
    )
    (match,) = edited_row.matches
    assert (match.label, match.start, match.end, match.coverage) == (
        "bsd",
        1,
        23,
        20 / 21,
    )
    assert [row.matches for row in unmatched_rows] == [[], [], []]


def test_handles_edge_case_rows_without_python_udfs(spark):
    texts = [
        "MIT License",
        "MIT License",
        "nothing",
        f"{TextGenerator().words(100_000)} cc by",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, 1, None, None]))
    scanned_df = scan_licenses(docs)
    actual = sorted(
        (row.n_words, row.doc_id, len(row.matches)) for row in scanned_df.collect()
    )
    assert actual == [(0, None, 0), (1, 1, 0), (2, 1, 1), (2, 1, 1), (100_002, None, 1)]
    assert scan_licenses(docs.limit(0)).collect() == []
    plan = scan_licenses(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("Exchange hashpartitioning") == 1
