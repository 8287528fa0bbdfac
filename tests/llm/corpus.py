"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "tur", "es", "ñu", "vé", "ob", "shi", "dra", "ün", "pel"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two Words",
    "?!... --",
    "a" * 300,
    "ab" * 200,
    "ÀÉ İı ẞ no-break em　wide\x85next \x1c\x00",
    "日本語のテキストには空白がありません。" * 4,
    "😀 emoji 👩‍👩‍👧 é it's  they'll \n\n 'S 12,5% <|endoftext|>  ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    version row identity spans starts span bucket kept fingerprint component_id scan score toxic
    fold partition ids start length n_tokens key range next item_id detections
""".split()


class TextGenerator(random.Random):
    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(SYLLABLES, k=self.randint(1, 4))) for _ in range(count)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build documents from (ID, text) rows, adding conflicting columns and one needing quoting."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b c"], lit("extra"))
    )


def make_edge_case_rows(long_words: int = 40_000) -> list[tuple]:
    """Return rows with unusual or long texts, extreme, null or reused IDs, and a duplicate row."""
    generator = TextGenerator(0)
    duplicate_row = (50, generator.text(40))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (40, generator.text(long_words)),
        duplicate_row,
        duplicate_row,
        (51, duplicate_row[1]),
        (60, generator.text(30)),
        (60, generator.text(30)),
        (None, duplicate_row[1]),
        (None, None),
        (-(2**63), generator.text(25)),
        (2**63 - 1, "a" * 120),
    ]
