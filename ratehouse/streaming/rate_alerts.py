"""Alert on large rate changes in a stream of fact rows that may arrive out of order."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType

from ratehouse.functions.times import date_literal
from ratehouse.operators.joins import broadcast_if_small, null_safe_join
from ratehouse.operators.upsert import deduplicate_by_key
from ratehouse.reports.moves import relative_change, with_previous_rate
from ratehouse.reports.rates import filter_valid_quotes
from ratehouse.schemas import QUOTE_KEY, RATE, table_schema
from ratehouse.session import pin
from ratehouse.streaming.job import StreamJob
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.merges import upsert_into
from ratehouse.warehouse.tables import DatePartitionedTable, VersionedTable

_QUOTES_SCHEMA = table_schema(
    close_date=DateType(), currency_code=LongType(), sell_rate=RATE
)
_MOVES_SCHEMA = table_schema(
    close_date=DateType(),
    currency_code=LongType(),
    sell_rate=RATE,
    previous_date=DateType(),
    previous_rate=RATE,
    relative_change=DoubleType(),
    is_alert=BooleanType(),
)


class RateMoveAlerts(StreamJob):
    """Flags quotes whose relative change from the currency's previous quote reaches ``threshold``.

    The ``moves`` table stores every valid quote with its previous quote and alert flag, because a
    late quote can add, change or retract the next quote's alert. A batch recomputes only its own
    currencies and rewrites only the partitions of its quotes and their successors. Partitions
    before the batch's earliest date are not read: the preceding quote comes from either the
    ``previous_*`` columns of later rows or the currency's row in the ``latest`` table.
    """

    name = "rate_move_alerts"

    def __init__(self, warehouse: Warehouse, threshold: Decimal = Decimal("0.02")):
        super().__init__(warehouse)
        self.threshold = threshold
        self.moves = warehouse.add_table(
            DatePartitionedTable, "rate_moves", _MOVES_SCHEMA, keys=QUOTE_KEY
        )
        self.latest = warehouse.add_table(
            VersionedTable, "latest_rates", _QUOTES_SCHEMA, keys=["currency_code"]
        )

    def alerts(self) -> DataFrame:
        """Return the currently active alerts."""
        return self.moves.read().filter("is_alert").drop("is_alert")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_quotes(stream).select(*_QUOTES_SCHEMA.names).dropna()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_stats = batch.agg(F.min("close_date"), F.count_distinct("currency_code"))
        min_date, code_count = batch_stats.first()
        if not code_count:
            return
        self.moves.recover()
        codes = broadcast_if_small(batch.select("currency_code").distinct(), code_count)
        in_range = F.col("close_date") >= date_literal(min_date)
        existing, latest = (
            df.join(codes, "currency_code", "left_semi").select(*df.columns)
            for df in (self.moves.read().filter(in_range), self.latest.read())
        )
        existing = pin(existing)
        predecessors = existing.select(
            "previous_date", "currency_code", "previous_rate"
        )
        prior_quotes = latest.union(predecessors).filter(~in_range)
        unmatched = existing.join(batch, list(QUOTE_KEY), "left_anti").select(
            *_QUOTES_SCHEMA.names
        )
        quotes = batch.unionByName(unmatched).unionByName(prior_quotes)
        changed = pin(
            null_safe_join(
                self._moves_of(quotes).filter(in_range),
                existing,
                _MOVES_SCHEMA.names,
                "anti",
            )
        )
        upsert_into(self.moves, changed, ["sell_rate"])

        updated_latest = deduplicate_by_key(
            latest.union(batch), ["currency_code"], ["close_date"]
        )
        if not updated_latest.select(*_QUOTES_SCHEMA.names).exceptAll(latest).isEmpty():
            upsert_into(self.latest, updated_latest, ["close_date"])

    def _moves_of(self, quotes: DataFrame) -> DataFrame:
        abs_change = F.abs(F.col("sell_rate") - F.col("previous_rate"))
        is_alert = F.coalesce(
            abs_change >= F.col("previous_rate") * self.threshold, F.lit(False)
        )
        return (
            with_previous_rate(quotes.dropDuplicates(list(QUOTE_KEY)))
            .withColumns({"relative_change": relative_change(), "is_alert": is_alert})
            .select(*_MOVES_SCHEMA.names)
        )
