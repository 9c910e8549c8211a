"""Tests for the corpus report jobs on full tables and the pipeline on synthetic documents."""

import html
import re
from pathlib import Path

import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tiedmix.jobs.inputs import table
from tiedmix.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    ("job", "statement", "n_columns"),
    [
        (jobs.quality_verdicts, jobs_sql.QUALITY_COUNTS_SQL, 7),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL, 6),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES_SQL, 5),
        (jobs.license_labels, jobs_sql.LICENSE_NAME_POSITIONS_SQL, 6),
    ],
    ids=["quality", "benchmark", "passages", "licences"],
)
def test_report_matches_reference_sql(spark, data_dir, job, statement, n_columns):
    report = job(spark, data_dir)
    assert_matches_sql(report.select(report.columns[:n_columns]), statement, data_dir)


def test_extract_page_texts_returns_article_blocks(spark, data_dir):
    rows_by_page_id = {
        row.page_id: row for row in jobs.extract_page_texts(spark, data_dir).collect()
    }
    for page in table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html or "", re.DOTALL)
        blocks = (
            re.split("</?(?:p|br|h1)>", article[1].replace("<b>", ""))
            if article
            else []
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert rows_by_page_id[page.page_id] == (
            page.page_id,
            page.url,
            text,
            len(text),
        )


def test_quality_and_toxicity_predictions_match_held_out_labels(spark, medium_dir):
    large_dir = str(Path(medium_dir).with_name("sf0.1"))
    labels = table(spark, large_dir, "labels")
    verdicts = jobs.quality_verdicts(spark, large_dir).join(labels, "doc_id")
    pass_rates = dict(
        verdicts.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.07
    scores = (
        jobs.compute_toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    flag_rates = dict(scores.groupBy("toxic").avg("predicted").collect())
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01


def test_pipeline_applies_each_stage_and_rerun_is_idempotent(spark, out):
    text_gen = TextGenerator()
    clean_texts = [text_gen.words(120) for _ in range(30)]
    footer = text_gen.words(12)
    question = text_gen.words(15)
    original = text_gen.words(300)
    cases = {
        "junk": text_gen.words(200).replace(" ", " | | "),
        "copy": clean_texts[0],
        "original": original,
        "rewrapped": re.sub(
            r"((?:\S+ ){19}\S+) ", "\\1\n", text_gen.edited(original, 3)
        ),
        "leak": f"{text_gen.words(50)} {question}",
        "first footer": f"{text_gen.words(80)}\n{footer}",
        "second footer": f"{text_gen.words(80)}\n{footer}s",
    }
    case_ids = {name: len(clean_texts) + n for n, name in enumerate(cases)}
    docs = with_conflicting_columns(
        documents(spark, [*clean_texts, *cases.values(), *EDGE_CASE_TEXTS])
    )
    docs.write.parquet(f"{out}/documents.parquet")
    benchmark = spark.createDataFrame([(0, question)], "item_id long, text string")
    benchmark.write.parquet(f"{out}/benchmark.parquet")

    packing_plan = corpus_pipeline.run(spark, out, f"{out}/run").collect()
    remaining_ids = {*range(len(clean_texts)), *case_ids.values()}
    for (stage, _), dropped_case in zip(
        corpus_pipeline.STAGES, ["junk", "copy", "rewrapped", "leak"]
    ):
        remaining_ids.remove(case_ids[dropped_case])
        stage_df = spark.read.parquet(f"{out}/run/{stage}/version=0")
        texts = dict(stage_df.select("doc_id", "text").collect())
        assert stage_df.dtypes == docs.dtypes and texts.keys() == remaining_ids
    assert (
        footer in texts[case_ids["first footer"]]
        and footer not in texts[case_ids["second footer"]]
    )
    assert sorted(piece.doc_id for piece in packing_plan) == sorted(remaining_ids)

    files_before_rerun = set(Path(out).rglob("*"))
    assert sorted(corpus_pipeline.run(spark, out, f"{out}/run").collect()) == sorted(
        packing_plan
    )
    assert set(Path(out).rglob("*")) == files_before_rerun


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        (stage, n)
        for (_, stage), n in zip(corpus_pipeline.STAGES, [2, 9, 8, 10, 10], strict=True)
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, out, stage, n_rows):
    spark.range(1).selectExpr("id AS item_id", "'unseen' AS text").write.parquet(
        f"{out}/benchmark.parquet"
    )
    texts = [*EDGE_CASE_TEXTS, *[TextGenerator().words(50)] * 2]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts), lang=None)
    )
    assert stage(spark, docs, out).count() == n_rows
    assert stage(spark, docs.limit(0), out).count() == 0
