"""Builders for small test corpora. All text is synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [None, "", " \t\r\n ", "\n\n", "1234 !!", "é😀\x00 ", "x" * 200_000]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], conflicting_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with extra columns for testing column name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return docs_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("extra")))


def random_words(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(random_words(rng, num_words, alphabet))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
