"""Pipeline stages that turn raw documents into token ids for training.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the snapshot directory containing the
``labels`` and ``benchmark`` tables. Every stage but the last preserves all input columns. Null and
empty texts pass every filter, unless the model scores empty text as toxic, and produce no tokens.
Rows with the same ``doc_id`` are kept or dropped together. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm.bpe import encode_texts, load_ranks
from ratehouse.llm.decontamination import drop_contaminated, with_item_lines
from ratehouse.llm.line_dedup import dedup_lines
from ratehouse.llm.near_dedup import drop_near_duplicates
from ratehouse.llm.toxicity import drop_toxic, join_labels, train_toxicity_model
from ratehouse.session import make_scratch_path
from ratehouse.sources.snapshot import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    model = train_toxicity_model(join_labels(docs, read_table(spark, sf_dir, "labels")))
    return drop_toxic(docs, model)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many documents and recompute ``n_chars``."""
    return dedup_lines(docs, counts=False).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from one.

    Lines are matched too because ``remove_common_lines`` has already removed the inner lines of
    widely leaked items.
    """
    return drop_contaminated(
        docs, with_item_lines(read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    encoded_df = encode_texts(docs, load_ranks()).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
