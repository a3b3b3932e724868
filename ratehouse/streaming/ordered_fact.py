"""Upsert out-of-order batches into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.days import collect_distinct_dates
from ratehouse.operators.joins import null_safe_join
from ratehouse.schemas import FACT, QUOTE_KEY
from ratehouse.session import pin
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.merges import upsert_into
from ratehouse.warehouse.tables import DatePartitionedTable


class OrderedFact:
    """Wraps the fact table, tracking each key's highest ``sequence_col`` in the table ``name``.

    A row is stale if its sequence number is lower than the one stored for its key. Equal values
    are accepted, so a batch that failed between the two table writes can be safely replayed.
    """

    def __init__(self, warehouse: Warehouse, name: str, sequence_col: str):
        warehouse.create()
        schema = StructType(
            [*(FACT[key] for key in QUOTE_KEY), StructField(sequence_col, LongType())]
        )
        self._ranks = warehouse.add_table(
            DatePartitionedTable, name, schema, keys=QUOTE_KEY
        )
        self._fact = warehouse.fact
        self._rank = sequence_col

    def read(self) -> DataFrame:
        """Return fact rows with their sequence number, null for rows not written by a batch."""
        joined = self._fact.read().join(self._ranks.read(), list(QUOTE_KEY), "left")
        return joined.select(*FACT.names, self._rank)

    def without_outdated(self, batch: DataFrame) -> DataFrame:
        """Drop rows that have a null key or a lower sequence number than the one stored."""
        valid = batch.filter(all_not_null(QUOTE_KEY))
        self._ranks.recover()
        existing = self._ranks.read_days(collect_distinct_dates(valid, "close_date"))
        joined = null_safe_join(
            valid, existing.withColumnRenamed(self._rank, "_seen"), QUOTE_KEY
        )
        is_current = F.col("_seen").isNull() | (F.col(self._rank) >= F.col("_seen"))
        return pin(joined.filter(is_current).drop("_seen"))

    def upsert(self, updates: DataFrame, *tiebreakers: str) -> None:
        """Upsert the rows returned by :meth:`without_outdated` into both tables."""
        for table in (self._fact, self._ranks):
            upsert_into(table, updates, [self._rank, *tiebreakers])
