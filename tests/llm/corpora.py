"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shard row line place text_key digest run kept keep_id score piece length start count "
    "carried_2 sequence_id n_lines n_bytes component_id findings a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        partitions
    )
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


class Prose(random.Random):
    """Generate random text with skewed word frequencies, and near-duplicates of existing text."""

    def word(self) -> str:
        word_id = int(self.paretovariate(0.25)) % 20_000
        return "".join(
            "ta ke mi ro su né lo ßa ni ñu".split()[int(digit)]
            for digit in str(word_id)
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.word() for _ in range(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            pos = self.randrange(len(words))
            words[pos : pos + self.randint(0, 1)] = [self.word()] * self.randint(
                len(words) < 2, 1
            )
        return " ".join(words)


def make_edge_case_rows(generator: Prose) -> list[tuple]:
    """Build rows covering nulls, blanks, duplicate rows and IDs, and very long texts and words."""
    duplicate_text = generator.text(60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (None, None),
        (None, generator.text(50)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, generator.text(40)),
        (9005, generator.text(45)),
        (-9006, "😀\x00 É"),
        (9007, "x" * 5000),
        (9008, generator.text(60_000)),
    ]


def tokenize_ascii(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()


def shingles(words: list, width: int) -> set[tuple]:
    """Return distinct n-grams of `width` words. Shorter non-empty input yields a single shingle."""
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def sort_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
