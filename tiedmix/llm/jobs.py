"""Built-in report jobs over a corpus directory, each with the signature ``job(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
When an operator's output is as large as the corpus, the report returns counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tiedmix.jobs.inputs import table
from tiedmix.llm.decontamination import find_contamination
from tiedmix.llm.extraction import extract_main_text
from tiedmix.llm.frames import total_span_length, checkpoint_frame, text_or_empty
from tiedmix.llm.license_templates import BASE_PHRASES
from tiedmix.llm.licenses import scan_licenses
from tiedmix.llm.line_dedup import remove_duplicate_lines
from tiedmix.llm.near_dedup import cluster_near_duplicates
from tiedmix.llm.packing import pack_pieces, tokenize_and_split
from tiedmix.llm.quality import apply_quality_rules, compute_quality_metrics
from tiedmix.llm.substring_dedup import remove_repeated_strings
from tiedmix.llm.toxicity import fit_toxicity, score_toxicity
from tiedmix.llm.vocabularies import HuggingFaceVocabulary

TRAINING_VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_LABEL_FOLDS = 5


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and any rejection reasons."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return apply_quality_rules(compute_quality_metrics(docs).drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("reasons", ",").alias("reasons"),
        "script",
        "chars_per_token",
        "byte_fallback_share",
        "token_entropy",
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk to a training sequence, with a checksum of its token ids."""
    vocabulary = HuggingFaceVocabulary(TRAINING_VOCABULARY_FILE, word_by_word=True)
    chunks = tokenize_and_split(docs, vocabulary, EOS_TOKEN_ID)
    # Checkpoint the narrow rows first to avoid a second Python worker per task.
    return pack_pieces(
        checkpoint_frame(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on the whole corpus."""
    return build_packing_plan(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a summary of matching benchmark items."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length("hit_spans").alias("n_hit"),
        _array_size_long("hit_items").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on all but one held-out fold of the labels."""
    docs = table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % NUM_LABEL_FOLDS == 0
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_toxic_clauses",
        "worst_pattern",
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_lines(docs).select(
        "doc_id", _array_size_long("dropped_lines").alias("n_dropped"), "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte substrings."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length("removed_spans").alias("n_removed"),
        _array_size_long("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def assign_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return cluster_near_duplicates(table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes.

    The ``base`` columns cover the four most common license names. ``score`` is the highest coverage
    of any template, or 0 if none matches.
    """

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(matches_col)["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return (
        scan_licenses(table(spark, data_dir, "documents"))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            _array_size_long("base").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
        )
    )


def _array_size_long(column: str) -> Column:
    return size(column).cast("long")
