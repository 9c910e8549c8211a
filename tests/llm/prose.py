"""Text helpers for tests. All generated text is synthetic, built from random letters."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiedmix.plans.frames import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "...",
    "x",
    "\x00 a\x1cb\xa0c",
    "é" * 300,
    "😀 漢字 " * 40,
]
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "found",
    "result",
    "row",
    "node",
    "root",
    "fill",
    "move",
    "words",
    "line",
    "start",
    "n_words",
    "kept",
    "score",
    "offset",
    "first_block",
    "of_language",
    "count",
    "a.b",
)


class TextGenerator:
    """Seeded generator of random words, lines and word-level edits."""

    def __init__(self, seed: int = 0, n_words: int = 3000):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(
                self.random.choices(
                    string.ascii_lowercase + "éñ", k=self.random.randint(2, 9)
                )
            )
            for _ in range(n_words)
        ]

    def words(self, n: int) -> str:
        return " ".join(self.random.choices(self.vocabulary, k=n))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for _ in range(n_edits):
            pos = self.random.randrange(len(words))
            n_removed, n_added = self.random.choice([(0, 1), (1, 0), (1, 1)])
            words[pos : pos + n_removed] = self.random.choices(
                self.vocabulary, k=n_added
            )
        return " ".join(words)


def documents(
    spark: SparkSession, texts, ids=None, lang="en", n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame. By default, ids are sequential from 0."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": "s",
            "n_chars": len(text or ""),
        }
        for doc_id, text in zip(range(len(texts)) if ids is None else ids, texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    """Collect rows sorted by id, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col] or 0))


def lowercase_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def components(n: int, is_linked) -> list[int]:
    """Label each node with the smallest node in its connected component, by testing all pairs."""
    labels = list(range(n))
    for a in range(n):
        for b in range(a):
            if labels[a] != labels[b] and is_linked(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]
