"""Filtering documents by id."""

from pyspark.sql import DataFrame

from ratehouse.operators.joins import broadcast_if_small, null_safe_join
from ratehouse.session import pin


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``rejected``, using a null-safe anti-join.

    Texts are shuffled only if there are too many rejected ids to broadcast.
    """
    ids = pin(rejected.select("doc_id").distinct())
    return null_safe_join(
        docs, broadcast_if_small(ids, ids.count()), ["doc_id"], "left_anti"
    )
