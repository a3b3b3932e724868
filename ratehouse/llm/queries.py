"""Queries that apply the corpus operators to snapshot tables with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm.bpe import decode_tokens, encode_texts, load_ranks
from ratehouse.llm.columns import sanitize_text
from ratehouse.llm.decontamination import find_leaks
from ratehouse.llm.language import identify_language, train_language_model
from ratehouse.llm.line_dedup import dedup_lines
from ratehouse.llm.minhash import MinHashSettings
from ratehouse.llm.near_dedup import group_near_duplicates
from ratehouse.llm.packing import pack_documents, write_sequences
from ratehouse.llm.pseudonyms import pseudonymise
from ratehouse.llm.toxicity import join_labels, score_toxicity, train_toxicity_model
from ratehouse.llm.warc import read_archive, write_archive
from ratehouse.session import make_scratch_path
from ratehouse.sources.snapshot import read_table, read_tables

log = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.ratehouse.pseudonyms.secret"
_TRIAL_KEY = "a public key, for trials only"


def document_languages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, snapshot, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def token_round_trip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, snapshot, "documents")
    ranks = load_ranks()
    encoded = encode_texts(docs, ranks, packed=True).select("doc_id", "token_ids")
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    docs, labels = read_tables(spark, snapshot, "documents", "labels")
    is_held_out = _assign_fold(5) == 0
    model = train_toxicity_model(join_labels(docs, labels.filter(~is_held_out)))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def pseudonymised_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    docs = read_table(spark, snapshot, "documents").select("doc_id", "text")
    return pseudonymise(docs, (key or _TRIAL_KEY).encode())


def packed_sequences(spark: SparkSession, snapshot: str) -> DataFrame:
    """Pack all documents into training sequences, materialised in the shared scratch directory."""
    sequences = pack_documents(read_table(spark, snapshot, "documents"), load_ranks())
    return write_sequences(sequences, make_scratch_path(spark, "sequences"))


def deduplicated_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the number of common lines dropped per document and a digest of the remaining text."""
    docs = read_table(spark, snapshot, "documents").select("doc_id", "text")
    digest = F.sha2(sanitize_text("text"), 256).alias("kept_sha256")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", digest)


def archived_pages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write pages to a WARC archive in the shared scratch directory and read their records back."""
    archive_path = make_scratch_path(spark, "archive")
    write_archive(read_table(spark, snapshot, "pages"), archive_path)
    return read_archive(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copy_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_table(spark, snapshot, "documents")
    return group_near_duplicates(docs, MinHashSettings(shingle_words=4))


def benchmark_leaks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the benchmark items found in the documents, with their positions."""
    return find_leaks(*read_tables(spark, snapshot, "documents", "benchmark"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
