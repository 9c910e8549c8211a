"""Tests for the prefix-filtered join against a brute-force sliding-window search."""

import math

import pytest

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
    lowercase_words,
    with_conflicting_columns,
)
from tiedmix.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    text, items, rule: ContaminationRule
) -> tuple[set[int], list[str]]:
    words = lowercase_words(text)
    hit_positions = set()
    hit_ids = set()
    for item_id, item in items:
        item = lowercase_words(item)
        window_size = min(len(item), rule.window)
        shingle_size = min(rule.shingle, window_size)
        for window in (
            item[i : i + window_size]
            for i in range(len(item) - window_size + 1)
            if window_size
        ):
            for start in range(len(words) - window_size + 1):
                matches = [
                    words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in range(window_size - shingle_size + 1)
                ]
                if sum(matches) >= math.ceil(rule.share * len(matches)):
                    hit_positions |= set(range(start, start + window_size))
                    hit_ids.add(item_id)
    return hit_positions, sorted(map(str, hit_ids - {None}))


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(share=0.6),
        ContaminationRule(block_bytes=250),
        ContaminationRule(share=0.6, block_bytes=250),
    ],
)
def test_hits_match_brute_force(spark, rule):
    generator = TextGenerator(n_words=60)
    repetitive_generator = TextGenerator(5, n_words=2)
    question = generator.words(25)
    shared_text = generator.words(12)
    items = [
        (2, question),
        (10, shared_text),
        (9, f"{shared_text} more"),
        (9, "Short item!"),
        (4, "solo"),
    ]
    items += [
        (5, None),
        (6, "..."),
        (None, "without any id"),
        (7, repetitive_generator.words(14)),
        (2, question),
    ]
    first_chunk = question.split()[:6]
    second_chunk = question.split()[6:12]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(first_chunk),
        " ".join(second_chunk),
        "SOLO solo short, item",
        "without any id",
    ]
    texts += [
        f"{generator.words(5)} {generator.edited(question, n)}, {shared_text}"
        for n in range(5)
    ]
    texts += [repetitive_generator.words(150) for _ in range(8)]
    result_df = find_contamination(
        documents(spark, texts).coalesce(1),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        rule,
    )
    for text, row in zip(texts, collect_sorted_by_id(result_df), strict=True):
        hit_positions = [
            pos for span in row.hit_spans for pos in range(span.start, span.end)
        ]
        assert (set(hit_positions), row.hit_items) == brute_force_contamination(
            text, items, rule
        )
        assert all(a.end < b.start for a, b in zip(row.hit_spans, row.hit_spans[1:]))
        assert row.n_words == len(lowercase_words(text))


def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    generator = TextGenerator()
    items = [(n, generator.words(15)) for n in range(40)]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    contaminated_text = f"{generator.words(20_000)} {items[39][1]}"
    docs = with_conflicting_columns(
        documents(spark, ["clean", None, contaminated_text, contaminated_text])
    )
    for method in ("toLocalIterator", "toArrow"):
        monkeypatch.setattr(
            type(benchmark_df), method, lambda *_: pytest.fail("rows were fetched")
        )
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark_df, ContaminationRule(block_bytes=1000))
    )
    assert [row.hit_items for row in rows] == [[], [], ["39"], ["39"]]
    assert rows[2].hit_spans == [(20_000, 20_015)] and rows[2].found == "mine"


def test_drop_contaminated_handles_edge_cases_and_match_at_end_of_long_text(spark):
    generator = TextGenerator()
    item = generator.words(10)
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    )
    texts = ["clean", "clean", None, f"{generator.words(100_000)} {item}", item]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, None, 2, None]))
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(clean_df)] == [
        "clean",
        "clean",
        None,
    ]
    result_df = find_contamination(docs, benchmark_df)
    assert result_df.where("first_block = 'mine' AND n_words > 9").count() == 2
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 5
    assert drop_contaminated(docs.limit(0), benchmark_df).count() == 0
