"""Tests for line, document and substring deduplication against brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    components,
    documents,
    edit_distance,
    lowercase_words,
    with_conflicting_columns,
)
from tiedmix import plans
from tiedmix.llm import buckets, frames, linking, tiles
from tiedmix.llm.components import connected_components
from tiedmix.llm.line_dedup import (
    LineJaccard,
    drop_duplicate_lines,
    remove_duplicate_lines,
)
from tiedmix.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tiedmix.llm.substring_dedup import remove_repeated_strings
from tiedmix.session import default_settings


def sliding_windows(sequence, width: int) -> list:
    return [
        tuple(sequence[i : i + width]) for i in range(max(len(sequence) - width + 1, 1))
    ]


def are_lines_similar(a: str, b: str) -> bool:
    a, b = (set(sliding_windows(line.strip(" \t\r").lower(), 7)) for line in (a, b))
    return 5 * len(a & b) >= 4 * len(a | b)


def make_near_duplicates(
    generator: TextGenerator, n_words: int, n_texts: int, max_edits: int
) -> list[str]:
    """Generate texts in which each one after the first is a random edit of an earlier one."""
    texts = [generator.words(n_words)]
    while len(texts) < n_texts:
        texts.append(
            generator.edited(
                generator.random.choice(texts), generator.random.randint(0, max_edits)
            )
        )
    return texts


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-corpus code paths: many tasks per table and no broadcast joins."""
    monkeypatch.setattr(frames, "_NARROW_ROWS_PER_TASK", 70)
    monkeypatch.setattr(plans.frames, "MAX_BROADCAST_ROWS", -1)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_connected_components_on_long_path_and_large_star_graphs(spark, as_if_large):
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 500)
    path, star = nodes[:150], nodes[150:]
    edges = [*zip(path, path[1:]), *((max(star), leaf) for leaf in star), (5000, 5000)]
    rng.shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(7)
    )
    expected = {
        node: min(group)
        for group in (path, star)
        for node in group
        if node != min(group)
    }
    assert sorted(result_df.collect()) == sorted(expected.items())


def test_line_dedup_matches_brute_force(spark, as_if_large):
    generator = TextGenerator()
    pool = [
        line for _ in range(5) for line in make_near_duplicates(generator, 40, 14, 3)
    ]
    pool += [
        "",
        "  ",
        "Of.",
        "of. \r",
        "OF.",
        *(generator.words(20) for _ in range(40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(generator.random.choices(pool, k=6)) for _ in range(40)),
    ]
    doc_lines = [(text or "").split("\n") for text in texts]
    positions = [
        (d, n)
        for d, lines in enumerate(doc_lines)
        for n, line in enumerate(lines)
        if line.strip()
    ]
    lines = [doc_lines[d][n] for d, n in positions]
    cluster_ids = components(
        len(lines), lambda a, b: are_lines_similar(lines[a], lines[b])
    )
    dropped = {position for i, position in enumerate(positions) if cluster_ids[i] != i}

    for d, row in enumerate(
        collect_sorted_by_id(remove_duplicate_lines(documents(spark, texts)))
    ):
        assert row.dropped_lines == [
            n for n in range(len(doc_lines[d])) if (d, n) in dropped
        ]
        expected_text = "\n".join(
            line for n, line in enumerate(doc_lines[d]) if (d, n) not in dropped
        )
        assert row.text == (None if texts[d] is None else expected_text)


@pytest.mark.parametrize(
    "few_slices", [0, 100], ids=["loners left out", "all compared"]
)
def test_clusters_match_brute_force_when_bucket_spans_many_tiles(
    spark, monkeypatch, few_slices
):
    monkeypatch.setattr(tiles, "SLICE_TEXTS", 8)
    monkeypatch.setattr(tiles, "_FEW_SLICES", few_slices)
    monkeypatch.setattr(buckets, "_PROBE_ONE_IN", 4)
    generator = TextGenerator(3)
    lines = sorted(
        {
            line
            for size in (50, 20, 5, 2, 1, 1)
            for line in make_near_duplicates(generator, 40, size, 3)
        }
    )
    texts_df = spark.createDataFrame(enumerate(lines), "node long, text string")
    single_bucket_df = texts_df.selectExpr("node", "binary('one key.') AS buckets")
    roots = dict(
        linking.cluster_similar_nodes(
            single_bucket_df, lambda _: texts_df, LineJaccard()
        ).collect()
    )
    expected = components(
        len(lines), lambda a, b: are_lines_similar(lines[a], lines[b])
    )
    assert [roots.get(node, node) for node in range(len(lines))] == expected


def test_drop_duplicate_lines_handles_edge_cases(spark):
    long_text = "\n".join(["again", *map(str, range(20_000))] + ["again"] * 20_000)
    texts = [
        "first\nshared",
        "first\nshared",
        "shared",
        "own\n\nshared",
        None,
        " ",
        long_text,
    ]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, 2, None, 3, 4, 5]))
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (1, "first\nshared"),
        (3, None),
        (4, " "),
        (5, long_text[: -6 * 20_000]),
        (None, "own\n"),
    ]
    rows = collect_sorted_by_id(deduped_df)
    assert [(row.doc_id, row.text) for row in rows] == expected
    assert all(row.n_chars == len(row.text or "") and row.key == "mine" for row in rows)
    assert remove_duplicate_lines(docs.limit(0)).collect() == []


def test_near_dedup_matches_brute_force(spark):
    generator = TextGenerator()
    texts = [
        text
        for size in (25, 12, 6, 2, 1, 1)
        for text in make_near_duplicates(generator, 70, size, 4)
    ]
    halves = [generator.words(60), generator.words(60)]
    texts += [
        " ".join(halves),
        " ".join(halves[::-1]),
        "Tiny text",
        "tiny, TEXT!",
        *EDGE_CASE_TEXTS,
    ]
    generator.random.shuffle(texts)
    kmers = [sliding_windows(lowercase_words(text), 5) for text in texts]

    def are_near_duplicates(a: int, b: int) -> bool:
        if [()] in (kmers[a], kmers[b]):
            return (texts[a] or "") == (texts[b] or "")
        max_len = max(len(kmers[a]), len(kmers[b]))
        return (
            bool({*kmers[a]} & {*kmers[b]})
            and 5 * edit_distance(kmers[a], kmers[b]) <= max_len
        )

    cluster_ids = components(len(texts), are_near_duplicates)
    expected = [
        (d, root, cluster_ids.count(root), d == root)
        for d, root in enumerate(cluster_ids)
    ]
    assert (
        collect_sorted_by_id(cluster_near_duplicates(documents(spark, texts)))
        == expected
    )


def test_drop_near_duplicates_handles_edge_cases_and_large_cluster(spark):
    generator = TextGenerator()
    long_text = generator.words(60_000)
    frequent_text = generator.words(100)
    texts = [
        long_text,
        long_text,
        generator.edited(long_text, 500),
        "alone",
        "other",
        None,
        "",
    ]
    texts += [frequent_text] * 300 + [
        generator.edited(frequent_text, 2) for _ in range(600)
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 1, None, None, 1, 2, 3, *range(10, 910)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = Counter((row.doc_id, row.text) for row in deduped_df.collect())
    assert actual == Counter(
        [(1, long_text), (None, "alone"), (1, "other"), (2, None), (10, frequent_text)]
    )
    assert cluster_near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("min_bytes", "max_bucket_runs"), [(200, 1024), (200, 3), (13, 20), (1, 1024)]
)
def test_substring_dedup_matches_brute_force(spark, min_bytes, max_bucket_runs):
    generator = TextGenerator()
    passage = generator.words(80).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicates(generator, 300, 12, 4),
        generator.words(12_000) + passage,
    ]
    texts += [f"{n}{passage[:n]}{n}" for n in (199, 200, 201)]
    texts += [
        "q" * 200,
        "z" * 201,
        "ab" * 5000,
        generator.words(9) * 5,
        TextGenerator(1, n_words=2).words(900),
    ]
    texts += [
        f"{generator.words(30)} {passage[100:]} {generator.words(30)}" for _ in range(8)
    ]
    texts += [passage[300:400], passage[400:], "once" * 49]
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        b[i : i + min_bytes] for b in encoded for i in range(len(b) - min_bytes + 1)
    )

    rows = collect_sorted_by_id(
        remove_repeated_strings(documents(spark, texts), min_bytes, max_bucket_runs)
    )
    for data, row in zip(encoded, rows, strict=True):
        starts = [i for i in range(len(data)) if counts[data[i : i + min_bytes]] > 1]
        removed = {pos for start in starts for pos in range(start, start + min_bytes)}
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed
        )
        assert len(row.removed_spans) == sum(pos - 1 not in removed for pos in removed)
        assert row.kept_bytes == bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )


def test_substring_dedup_removes_text_from_all_duplicate_rows(spark):
    duplicate_text = TextGenerator(1).words(60)
    unique_text = TextGenerator(2).words(60)
    docs = with_conflicting_columns(
        documents(spark, [duplicate_text, duplicate_text, unique_text], [1, 1, None])
    )
    rows = collect_sorted_by_id(remove_repeated_strings(docs))
    assert [row.kept_bytes for row in rows] == [b"", b"", unique_text.encode()]
    assert {row.found for row in rows} == {"mine"}
    assert remove_repeated_strings(docs.limit(0)).collect() == []
