"""Compute daily import costs from an invoice stream with duplicates and late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from ratehouse.functions.rates import home_cost
from ratehouse.functions.times import in_dates
from ratehouse.operators.days import collect_distinct_dates
from ratehouse.reports.costs import INVOICE_COLUMNS, deduplicate_invoices, total
from ratehouse.schemas import MONEY, table_schema
from ratehouse.streaming.job import StreamJob
from ratehouse.streaming.rates_in_force import EffectiveRates
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.tables import DatePartitionedTable, VersionedTable

_RATE_JOIN_KEYS = ["invoice_date", "currency_code"]
_LEDGER_SCHEMA = table_schema(
    invoice_id=LongType(), invoice_date=DateType(), home_cost=MONEY
)
_TOTALS_SCHEMA = table_schema(
    invoice_date=DateType(),
    invoice_count=LongType(),
    unpriced_count=LongType(),
    home_cost=MONEY,
)


class ImportCosts(StreamJob):
    """Converts each invoice to the home currency once and maintains ``totals`` per invoice date.

    Rates come from the fact table as of the time each batch is processed.

    Duplicates can arrive at any time, so processed invoice IDs can never expire. They are stored
    in the ``ledger`` table rather than the state store. A duplicate has the same date as its
    original, so deduplication and aggregation read only the partitions for the batch's dates.
    """

    name = "import_costs"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        warehouse.create()
        self.rates = EffectiveRates(warehouse)
        self.ledger = warehouse.add_table(
            DatePartitionedTable, "invoice_ledger", _LEDGER_SCHEMA, day="invoice_date"
        )
        self.totals = warehouse.add_table(
            VersionedTable, "daily_import_costs", _TOTALS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*INVOICE_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(batch, "invoice_date")
        if not dates:
            return
        rates = self.rates.on([day for day in dates if day])
        costs = (
            deduplicate_invoices(batch)
            .join(
                rates.withColumnRenamed("close_date", "invoice_date"),
                _RATE_JOIN_KEYS,
                "left",
            )
            .withColumn("home_cost", home_cost(F.col("amount"), F.col("sell_rate")))
            .select(*_LEDGER_SCHEMA.names)
        )
        self.ledger.append(
            costs.join(self.ledger.read_days(dates), "invoice_id", "left_anti")
        )
        updated_totals = (
            self.ledger.read_days(dates)
            .groupBy("invoice_date")
            .agg(
                F.count("*").alias("invoice_count"),
                F.count_if(F.col("home_cost").isNull()).alias("unpriced_count"),
                total(F.zeroifnull("home_cost")).alias("home_cost"),
            )
        )
        unchanged_totals = self.totals.read().filter(~in_dates("invoice_date", dates))
        self.totals.replace(unchanged_totals.unionByName(updated_totals))
