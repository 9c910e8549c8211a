"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last return the columns of ``docs``. Nulls,
duplicate rows and other edge cases are handled by the stage's operator in `tiedmix.llm`, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tiedmix.jobs.inputs import table
from tiedmix.llm.decontamination import drop_contaminated
from tiedmix.llm.jobs import build_packing_plan
from tiedmix.llm.line_dedup import drop_duplicate_lines
from tiedmix.llm.near_dedup import drop_near_duplicates
from tiedmix.llm.quality import drop_low_quality
from tiedmix.sources.versions import Versions
from tiedmix.sources.workspace import resolve_output_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, very short, repetitive and garbled texts, checking rows independently."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents with no lines left.

    Null and blank texts pass through unchanged. Rows with the same id and text are deduplicated.
    """
    return drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of near-duplicates.

    Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences. A null or empty text yields a single end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back.

    Results are written under ``out_dir``, by default a new directory in ``spark.checkpoint.dir``.
    Pass the directory of an interrupted run to resume after its last completed stage.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Versions(spark, f"{out_dir}/{name}")
        if not stage_table.has(0):
            stage_table.write(0, stage(spark, docs, sf_dir))
        docs = stage_table.read(0)
    return docs
