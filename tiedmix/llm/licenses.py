"""License detection by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to the template n-grams. A match at document
position ``p`` and template position ``q`` votes for the diagonal ``p - q``. An exact copy puts all
its votes on one diagonal. Each inserted or deleted word shifts the remaining votes to an adjacent
diagonal, so nearby diagonals are merged before a span is verified.

Only the votes are shuffled, once, by document. Document text is read once and never shuffled.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tiedmix.llm.frames import document_key, require, text_or_empty
from tiedmix.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Templates are broadcast with one row per word. This limit fits all common licenses in full.
MAX_TEMPLATE_CHARS = 4_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram: int = 3,
    max_drift: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.
    ``matches`` is sorted by position. Each match has ``start`` and ``end`` (zero-based word
    offsets, end exclusive), ``template`` (the template index), ``label`` and ``coverage`` (the
    fraction of template words matched in order). Exact occurrences are reported separately, even
    if they overlap. Other diagonals are merged into one span when at most ``max_drift`` apart.

    Null or empty text has no words and no matches. Duplicate rows are preserved, and rows that
    share an ID (including null) are scanned independently.
    """
    require(gram >= 1 and max_drift >= 0, "need gram >= 1 and max_drift >= 0")
    total_chars = sum(len(template.text) for template in templates)
    require(
        total_chars <= MAX_TEMPLATE_CHARS,
        "too many templates to broadcast; scan for them in parts",
    )
    word_counts = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    require(
        bool(word_counts) and all(word_counts),
        "need at least one template, and a word in each",
    )
    ngram_sizes = sorted({min(gram, word_count) for word_count in word_counts})

    votes = _match_ngrams(
        docs, _build_template_ngrams(docs.sparkSession, templates, gram), ngram_sizes
    )
    spans = _merge_nearby_diagonals(
        _aggregate_by_diagonal(votes.repartition("document")), max_drift
    )
    return (
        _verify_spans(spans)
        .groupBy("document")
        .agg(
            F.max("n_words").alias("n_words"),
            F.max("n_rows").alias("n_rows"),
            sort_array(collect_list("match")).alias("matches"),
        )
        .select(
            "document.doc_id", "n_words", "matches", explode(sequence(lit(1), "n_rows"))
        )
        .drop("col")
    )


def _words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram: int
) -> DataFrame:
    """Return each ``template``'s n-grams: offset (``place``), ``gram_hash`` and ``expected`` words."""
    literals = [
        struct(
            lit(template.label).alias("label"),
            lit(float(template.min_coverage)).alias("min_coverage"),
            _words(lit(template.text)).alias("words"),
        )
        for template in templates
    ]
    word_count = F.size("col.words")
    ngram_size = least(lit(gram), word_count)
    template = struct(
        col("pos").alias("number"),
        "col.label",
        "col.min_coverage",
        word_count.alias("length"),
        ngram_size.alias("width"),
    )
    starts = sequence(lit(1), word_count - ngram_size + 1)
    ngrams = transform(starts, lambda start: F.slice("col.words", start, ngram_size))
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(array(*literals)))
        .select(
            template.alias("template"), posexplode(ngrams).alias("place", "expected")
        )
        .withColumn("gram_hash", xxhash64("expected"))
    )


def _match_ngrams(
    docs: DataFrame, template_ngrams: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Join document n-grams to templates, plus one null-template sentinel row per input row."""
    tokenized = docs.select(
        document_key().alias("document"), _words(text_or_empty()).alias("words")
    )
    field_names = [f"word_{offset}" for offset in range(ngram_sizes[-1])]
    shifted = [
        F.slice("words", n + 1, F.size("words")).alias(name)
        for n, name in enumerate(field_names)
    ]
    ngrams = tokenized.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        arrays_zip(*shifted).alias("runs"),
    ).select("document", "n_words", posexplode_outer("runs").alias("position", "run"))

    words = [col("run")[name] for name in field_names]
    hashes = array(lit(None), *(xxhash64(*words[:size]) for size in ngram_sizes))
    is_sentinel = isnull("gram_hash") & (coalesce("position", lit(0)) == 0)
    words_match = F.slice(array(*words), 1, col("template.width")) == col("expected")
    return (
        ngrams.withColumn("gram_hash", explode(hashes))
        .join(broadcast(template_ngrams), "gram_hash", "left")
        .where(is_sentinel | isnotnull("place"))
        .select(
            "document",
            "n_words",
            "template",
            "position",
            "place",
            words_match.alias("genuine"),
        )
    )


def _aggregate_by_diagonal(votes: DataFrame) -> DataFrame:
    """Collect the distinct votes on each diagonal, at most one per template n-gram."""
    diagonal = (col("position") - col("place")).alias("diagonal")
    ngram_count = col("template.length") - col("template.width") + 1
    return (
        votes.groupBy("document", "template", diagonal)
        .agg(
            F.max("n_words").alias("n_words"),
            count_if(isnull("place")).alias("n_rows"),
            collect_set(when(col("genuine"), struct("position", "place"))).alias(
                "votes"
            ),
        )
        .withColumn(
            "verbatim_at", when(F.size("votes") == ngram_count, col("diagonal"))
        )
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of nearby diagonals into spans. Exact matches are never merged."""
    window = Window.partitionBy("document", "template", "verbatim_at").orderBy(
        "diagonal"
    )
    starts_new_span = col("diagonal") - lag("diagonal").over(window) > max_drift
    return (
        diagonals.withColumn("jumps", starts_new_span)
        .withColumn("span", count_if("jumps").over(window))
        .groupBy("document", "template", "verbatim_at", "span")
        .agg(
            F.max("n_words").alias("n_words"),
            F.max("n_rows").alias("n_rows"),
            sort_array(flatten(collect_list("votes"))).alias("votes"),
        )
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Chain votes that advance in both texts; set ``match`` if coverage reaches the minimum."""
    ngram_size = col("template.width")

    def make_chain(doc_pos: Column, template_pos: Column, covered: Column) -> Column:
        return struct(
            doc_pos.alias("position"),
            template_pos.alias("place"),
            covered.alias("covered"),
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        gain = least(
            ngram_size, vote["position"] - acc["position"], vote["place"] - acc["place"]
        )
        extended = make_chain(vote["position"], vote["place"], acc["covered"] + gain)
        return when(gain > 0, extended).otherwise(acc)

    coverage = col("chain.covered") / col("template.length")
    match = struct(
        get("votes", 0)["position"].cast("long").alias("start"),
        (col("chain.position") + ngram_size).cast("long").alias("end"),
        col("template.number").alias("template"),
        "template.label",
        coverage.alias("coverage"),
    )
    meets_min_coverage = (coverage > 0) & (coverage >= col("template.min_coverage"))
    chained = spans.withColumn(
        "chain",
        aggregate("votes", make_chain(-ngram_size, -ngram_size, lit(0)), extend_chain),
    )
    return chained.withColumn("match", when(meets_min_coverage, match))
