"""End-to-end incremental load from a stream of daily files."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratehouse.operators.history import EFFECTIVE_DATE_COLUMN, to_observations
from ratehouse.plans.dimension import merge_observations
from ratehouse.plans.staging import summarise, with_processing_time, write_and_log
from ratehouse.schemas import NAME_COLUMNS, QUOTE, QUOTE_KEY, RATE_COLUMNS
from ratehouse.sources.file_checks import CheckedFiles, check_files
from ratehouse.sources.landing import read_deliveries
from ratehouse.streaming.job import StreamJob
from ratehouse.streaming.ordered_fact import OrderedFact
from ratehouse.warehouse.currencies import CURRENCY, ENTRIES, with_currency
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.merges import revise_history_in
from ratehouse.warehouse.tables import DatePartitionedTable

_DELIVERY_HISTORY_SPEC = replace(CURRENCY, deliveries=("fetch_id",))
_LOADED_COLUMNS = (*QUOTE.names, "processed_at", "fetch_id", "line_no")


class IncrementalLoad(StreamJob):
    """Loads :func:`ratehouse.sources.landing.stream_deliveries` into staging, dimension and fact.

    Staging holds the latest accepted file per date. The dimension and fact tables apply every
    accepted file in date, fetch and line order, so a currency missing from a redelivery keeps its
    row and version regardless of batching. An out-of-order file never overwrites a later fetch for
    its date. Rejected files, off-date lines and backdated changes are logged and the job continues.
    """

    name = "incremental_load"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.fact = OrderedFact(warehouse, "fact_quote_fetch", "fetch_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        files = check_files(read_deliveries(batch))
        report, writes = summarise(files), []
        if report.days:
            accepted = with_processing_time(files.accepted_quotes())
            updates = self.fact.without_outdated(accepted.select(*_LOADED_COLUMNS))
            writes = [
                partial(self._stage, files, report.days),
                partial(self._merge, accepted, updates),
                partial(self.fact.upsert, updates, "line_no"),
            ]
        write_and_log(self.warehouse, files, report, writes)

    def loaded_quotes(self) -> DataFrame:
        """Return fact rows with their ``fetch_id``, ``staged_rows`` and currency name."""
        staged_counts = self.warehouse.staging.read().groupBy(*QUOTE_KEY).count()
        quotes = self.fact.read().join(staged_counts, list(QUOTE_KEY), "left")
        quotes_with_lineage = quotes.select(
            *QUOTE_KEY,
            "fetch_id",
            *RATE_COLUMNS,
            "processed_at",
            F.zeroifnull("count").alias("staged_rows"),
        )
        return with_currency(
            quotes_with_lineage, self.warehouse.dimension.read(), *NAME_COLUMNS
        )

    def _stage(self, files: CheckedFiles, dates: tuple[date, ...]) -> None:
        loaded_fetches = (
            self.warehouse.file_log.read_days(dates)
            .filter(F.col("verdict") == "accepted")
            .groupBy("run_date")
            .agg(F.max("fetch_id").alias("loaded_id"))
        )
        # Safe to broadcast: one row per date.
        latest = files.newest_quotes().join(
            F.broadcast(loaded_fetches), "run_date", "left"
        )
        is_superseded = F.coalesce(F.col("fetch_id") < F.col("loaded_id"), F.lit(False))
        self.warehouse.staging.replace(
            with_processing_time(latest.filter(~is_superseded))
        )

    def _merge(self, accepted: DataFrame, updates: DataFrame) -> None:
        merge_observations(
            self.warehouse, _quotes_to_observations(updates), _DELIVERY_HISTORY_SPEC
        )


class RevisingLoad(IncrementalLoad):
    """An incremental load that applies backdated changes from out-of-order files.

    Stores the currency observations from every file and rebuilds the dimension from a late file's
    date onward. Every quote then has a version, and retained versions keep their surrogate keys.
    """

    name = "revising_load"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = StructType([*ENTRIES, StructField("fetch_id", LongType())])
        self.entries = warehouse.add_table(
            DatePartitionedTable,
            "delivered_currencies",
            schema,
            day=EFFECTIVE_DATE_COLUMN,
        )

    def _merge(self, accepted: DataFrame, updates: DataFrame) -> None:
        revise_history_in(
            self.warehouse.dimension,
            self.entries,
            _quotes_to_observations(accepted),
            _DELIVERY_HISTORY_SPEC,
        )


def _quotes_to_observations(quotes: DataFrame) -> DataFrame:
    return to_observations(
        quotes, _DELIVERY_HISTORY_SPEC, F.col("close_date"), F.col("line_no")
    )
