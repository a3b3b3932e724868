"""Cache each currency's effective rate for the requested dates to avoid recomputing it."""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from ratehouse.functions.rates import currency_date_window
from ratehouse.reports.rates import filter_valid_quotes
from ratehouse.schemas import RATE, table_schema
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.tables import DatePartitionedTable, VersionedTable

_RATES_SCHEMA = table_schema(
    close_date=DateType(), currency_code=LongType(), sell_rate=RATE
)
_DIGESTS_SCHEMA = table_schema(close_date=DateType(), stamp=StringType())


class EffectiveRates:
    """Caches each currency's latest valid sell rate per date in the ``rates_in_force`` table.

    Each date stores a digest of the fact table's file names up to that date, so a load that changes
    its rates invalidates it. Missing or stale dates are recomputed from the nearest earlier valid
    date and the fact partitions in between. No other partitions of either table are read.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._fact = warehouse.fact
        self._rates = warehouse.add_table(
            DatePartitionedTable, "rates_in_force", _RATES_SCHEMA, rebuildable=True
        )
        self._stamps = warehouse.add_table(
            VersionedTable, "rates_in_force_days", _DIGESTS_SCHEMA
        )

    def on(self, dates: Sequence[date]) -> DataFrame:
        """Return ``currency_code`` and ``sell_rate`` for each ``close_date`` in ``dates``."""
        fact_dates, digests = self._fact_stamps()
        cached = dict(self._stamps.read().collect())
        expected = {
            day: digests[bisect_right(fact_dates, day)] for day in {*cached, *dates}
        }
        valid = {day for day, digest in cached.items() if digest == expected[day]}
        if misses := sorted(set(dates) - valid):
            seed_date = max((day for day in valid if day < misses[0]), default=None)
            offset = bisect_right(fact_dates, seed_date) if seed_date else 0
            self._fill(
                misses,
                seed_date,
                fact_dates[offset : bisect_right(fact_dates, misses[-1])],
            )
            self._stamps.replace(
                self._spark.createDataFrame(
                    [(day, expected[day]) for day in {*valid, *misses}], _DIGESTS_SCHEMA
                )
            )
        return self._rates.read_days(dates)

    def _fact_stamps(self) -> tuple[list[date], list[str]]:
        """Return sorted fact dates and cumulative digests; digest i covers the first i dates."""
        self._fact.refresh()
        hasher, digests = hashlib.sha256(), {}
        for path in sorted(self._fact.read().inputFiles()):
            if match := re.search(r"=(\d{4}-\d\d-\d\d)/[^/]+\Z", path):
                hasher.update(match[0].encode())
                digests[date.fromisoformat(match[1])] = hasher.hexdigest()
        return list(digests), ["", *digests.values()]

    def _fill(
        self, dates: list[date], seed_date: date | None, fact_dates: list[date]
    ) -> None:
        """Forward-fill each quote across ``dates`` until the currency's next quote."""
        seed_dates = [seed_date] if seed_date else []
        quotes = filter_valid_quotes(self._fact.read_days(fact_dates)).select(
            *_RATES_SCHEMA.names
        )
        # Both lookup tables are safe to broadcast: one row per date.
        start_indices = self._spark.createDataFrame(
            [(day, bisect_left(dates, day)) for day in seed_dates + fact_dates],
            "close_date date, first int",
        )
        date_index = self._spark.createDataFrame(
            list(enumerate(dates)), "place int, close_date date"
        )
        first, last = F.col("first"), F.col("last")
        self._rates.replace(
            quotes.unionByName(self._rates.read_days(seed_dates))
            .join(F.broadcast(start_indices), "close_date")
            .withColumn(
                "last",
                F.lead(first, default=len(dates)).over(currency_date_window()) - 1,
            )
            .filter(first <= last)
            .select(
                "currency_code",
                "sell_rate",
                F.explode(F.sequence(first, last)).alias("place"),
            )
            .join(F.broadcast(date_index), "place")
            # Add a null-code placeholder row so partitions with no rates left are overwritten too.
            .unionByName(date_index, allowMissingColumns=True)
        )
