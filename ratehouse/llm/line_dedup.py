"""Cross-document line deduplication using only native DataFrame functions.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Only 128-bit key
hashes are counted and shuffled; ``LineIndex`` persists them between batches.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.columns import sanitize_text
from ratehouse.llm.line_index import LineIndex
from ratehouse.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    unused_column_name,
)
from ratehouse.session import pin, make_scratch_path


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    batches: int = 4,
    counts: bool = True,
) -> DataFrame:
    """Deduplicate lines whose key has at least ``min_chars`` code points and appears in at least
    ``min_docs`` documents, keeping each only in the one with the largest ``doc_id``.

    A new index is built in ``batches`` batches; the batch count never affects the result.
    See ``drop_common_lines`` for output columns and edge cases.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, make_scratch_path(spark, "line-index"), min_docs)
    lines = pin(hash_lines(docs, min_chars))
    for batch_id in range(batches):
        index.add(
            batch_id,
            lines.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id),
        )
    return drop_common_lines(docs, lines, index, counts)


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, 0-based ``line_no`` and ``line_hash`` for each long line."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.select(
        "doc_id", "text_hash", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    stripped = F.btrim("line", F.lit(string.whitespace))
    key_hash = F.unhex(F.substring(F.sha2(_lower_ascii(stripped), 256), 1, 32))
    long_lines = lines.filter(F.length(stripped) >= min_chars)
    return long_lines.withColumn("line_hash", key_hash).drop("line")


def drop_common_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex, counts: bool = True
) -> DataFrame:
    """Remove from ``text`` the common ``lines`` that ``index`` assigns to another document.

    If ``counts`` is set, adds ``n_lines`` (before removal) and ``n_dropped``. Rows are kept even if
    all their lines are removed. Null or empty text counts as one empty line and is unchanged. Rows
    with the same ``doc_id``, including null, count as one document; null sorts below all other IDs.
    """
    doc_id_col, text_hash_col, dropped_col, lines_col = (
        unused_column_name(docs, hint)
        for hint in ("doc_id", "text_hash", "dropped", "lines")
    )
    lines_to_drop = pin(
        null_safe_join(
            lines, index.common_lines().hint("merge"), ["line_hash"], "inner"
        )
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(
            F.col("doc_id").alias(doc_id_col), F.col("text_hash").alias(text_hash_col)
        )
        .agg(F.collect_set("line_no").alias(dropped_col))
    )
    n_to_drop = lines_to_drop.agg(F.zeroifnull(F.sum(F.size(dropped_col)))).first()[0]
    keyed = docs.withColumns(
        {doc_id_col: F.col("doc_id"), text_hash_col: F.xxhash64("text")}
    )
    joined = null_safe_join(
        keyed, broadcast_if_small(lines_to_drop, n_to_drop), [doc_id_col, text_hash_col]
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get(lines_col, i)), "\n"
    )
    output_cols = {
        "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            deduped_text
        )
    }
    if counts:
        output_cols["n_lines"] = F.size(lines_col).cast("long")
        output_cols["n_dropped"] = F.zeroifnull(F.array_size(dropped_col)).cast("long")
    rewritten = joined.withColumn(lines_col, _split_lines()).withColumns(output_cols)
    return rewritten.drop(doc_id_col, text_hash_col, dropped_col, lines_col)


def _split_lines() -> Column:
    return F.split(sanitize_text("text"), "\n")


def _lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster than ``translate``, but only safe on ASCII text."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
