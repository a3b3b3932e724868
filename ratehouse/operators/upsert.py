"""Keyed upsert with the same result as applying a batch to a table row by row."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.joins import unused_column_name
from ratehouse.operators.spreading import repartition_if_needed


class OnConflict(StrEnum):
    """Conflict resolution strategy for rows with the same key."""

    UPDATE = "update"
    """Replace the stored row with the batch's last row."""
    IGNORE = "ignore"
    """Keep the stored row; for a new key, insert the batch's first row."""
    NEWEST = "newest"
    """Keep the latest stored or batch row, for out-of-order loads. Order columns must be stored."""


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    keep_last: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return each key's last (or first) row by ``order_cols``, with the key's ``row_count``.

    Uses an aggregation instead of a window, so a skewed key is reduced to one row per task before
    the shuffle. A single order column must be non-null; with multiple columns, nulls sort first.

    Spark cannot partially aggregate before an explicit repartition. If ``num_partitions`` is set,
    rows are first deduplicated per key and input partition, then per key in a second shuffle.
    """
    agg_func = F.max_by if keep_last else F.min_by
    value_cols = [name for name in df.columns if name not in keys]

    def deduplicate(
        candidates: DataFrame, group_cols: Sequence[str], count_expr: Column
    ) -> DataFrame:
        groups = repartition_if_needed(candidates, group_cols, num_partitions).groupBy(
            *group_cols
        )
        row_count = count_expr.alias("row_count")
        if len(order_cols) == 1:
            # Without a struct, fixed-width values use hash aggregation instead of sort aggregation.
            return groups.agg(
                *(agg_func(name, order_cols[0]).alias(name) for name in value_cols),
                row_count,
            )
        deduplicated_df = groups.agg(
            agg_func(F.struct(*value_cols), F.struct(*order_cols)).alias("_winner"),
            row_count,
        )
        return deduplicated_df.select(*group_cols, "_winner.*", "row_count")

    if not num_partitions:
        return deduplicate(df, keys, F.count("*"))
    partition_id_col = unused_column_name(df, "origin")
    partial_df = deduplicate(
        df.withColumn(partition_id_col, F.spark_partition_id()),
        [*keys, partition_id_col],
        F.count("*"),
    )
    return deduplicate(partial_df, keys, F.sum("row_count"))


def upsert(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    on_conflict: OnConflict = OnConflict.UPDATE,
    num_partitions: int | None = None,
) -> DataFrame:
    """Upsert ``batch_df`` into ``stored_df``, applying rows in ``order_cols`` order.

    The selected row sets every column, including nulls. Batch rows with a null key are dropped.
    In addition to the stored columns, the result has ``action`` (``inserted``, ``updated`` or
    ``kept``) and ``ignored_rows``, the number of the key's batch rows that were discarded.
    ``num_partitions`` overrides the session's shuffle partition count.
    """
    on_conflict = OnConflict(on_conflict)
    value_cols = [name for name in stored_df.columns if name not in keys]
    incoming_df = batch_df.filter(all_not_null(keys)).select(
        *dict.fromkeys([*stored_df.columns, *order_cols])
    )
    deduplicated_df = deduplicate_by_key(
        incoming_df,
        keys,
        order_cols,
        on_conflict is not OnConflict.IGNORE,
        num_partitions,
    )
    target_df = (
        repartition_if_needed(stored_df, keys, num_partitions)
        .withColumn("_stored", F.lit(True))
        .alias("old")
    )
    joined_df = target_df.join(deduplicated_df.alias("new"), list(keys), "full")

    if on_conflict is OnConflict.NEWEST:
        new_sort_key, old_sort_key = (
            F.struct(*(f"{side}.{name}" for name in order_cols))
            for side in ("new", "old")
        )
        should_overwrite = new_sort_key >= old_sort_key
    else:
        should_overwrite = F.lit(on_conflict is OnConflict.UPDATE)
    is_new = F.col("_stored").isNull()
    batch_row_count = F.zeroifnull("new.row_count")
    use_batch_row = is_new | ((batch_row_count > 0) & should_overwrite)
    return joined_df.select(
        *keys,
        *(
            F.when(use_batch_row, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
            for name in value_cols
        ),
        F.when(is_new, "inserted")
        .when(use_batch_row, "updated")
        .otherwise("kept")
        .alias("action"),
        (batch_row_count - use_batch_row.cast("bigint")).alias("ignored_rows"),
    )
