"""Streaming jobs over staged rows that may arrive out of order."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.history import EFFECTIVE_DATE_COLUMN, history_schema
from ratehouse.operators.validity import HistorySpec
from ratehouse.plans.dimension import to_currency_observations
from ratehouse.schemas import FACT, RATE_COLUMNS, STAGING, table_schema
from ratehouse.session import session_setting
from ratehouse.streaming.job import StreamJob
from ratehouse.streaming.ordered_fact import OrderedFact
from ratehouse.warehouse.currencies import CURRENCY, ENTRIES
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.merges import revise_history_in
from ratehouse.warehouse.tables import DatePartitionedTable, VersionedTable

_NUMBERED_HISTORY_SPEC = HistorySpec(
    CURRENCY.keys, CURRENCY.tracked, "version_no", ids_per_key=True
)
_DAILY_COUNTS_SCHEMA = table_schema(
    close_date=DateType(),
    row_count=LongType(),
    null_code_rows=LongType(),
    null_rate_rows=LongType(),
    zero_rate_rows=LongType(),
    late_rows=LongType(),
    last_processed_at=TimestampNTZType(),
)


class FactUpsert(StreamJob):
    """Upserts staged rows into the fact table, tracking ``last_seq`` per key to skip stale rows."""

    name = "fact_upsert"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.fact = OrderedFact(warehouse, "fact_quote_seq", "last_seq")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*FACT.names, F.col("seq").alias("last_seq"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.fact.upsert(self.fact.without_outdated(batch))


class CurrencyHistory(StreamJob):
    """Maintains the SCD Type 2 currency ``history``, correcting it for late-arriving data.

    Distinct observations are stored by date in ``entries``. A batch rebuilds each of its currencies
    by replaying the entries from the earliest affected date, so an in-order batch reads no older
    partitions. Versions are numbered per currency code, since a correction renumbers them.
    """

    name = "currency_history"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.entries = warehouse.add_table(
            DatePartitionedTable, "currency_entries", ENTRIES, day=EFFECTIVE_DATE_COLUMN
        )
        self.history = warehouse.add_table(
            VersionedTable,
            "live_currency_history",
            history_schema(STAGING, _NUMBERED_HISTORY_SPEC),
            keys=["currency_code", "version_no"],
            required=["valid_from"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return to_currency_observations(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        revise_history_in(self.history, self.entries, batch, _NUMBERED_HISTORY_SPEC)


class LoadQuality(StreamJob):
    """Maintains daily data quality ``counts`` of total, null, zero-rate and late rows.

    Counts are kept in Spark's state store, one row per date, so a restart does not double-count.
    """

    name = "load_quality"
    output_mode = "complete"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.counts = warehouse.add_table(
            VersionedTable, "live_load_quality", _DAILY_COUNTS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        has_zero_rate = reduce(or_, (F.col(name) == 0 for name in RATE_COLUMNS))
        is_late = F.col("processed_at").cast("date") > F.col("close_date")
        return stream.groupBy("close_date").agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("currency_code").isNull()).alias("null_code_rows"),
            F.count_if(~all_not_null(RATE_COLUMNS)).alias("null_rate_rows"),
            F.count_if(has_zero_rate).alias("zero_rate_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.max("processed_at").alias("last_processed_at"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.replace(batch)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        # Each state partition writes a file per batch, and a few are enough for one row per date.
        with session_setting(stream.sparkSession, "spark.sql.shuffle.partitions", "8"):
            return super().start(stream, every)
