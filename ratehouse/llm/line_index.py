"""An incremental index of line hashes, stored as tiered sorted runs like an LSM tree.

A run is a bucketed Parquet table, sorted by ``line_hash``, with the number of documents containing
the line (``n_docs``) and their maximum id (``keeper``). Each batch adds one run, and ``fanout``
runs of one level are compacted into one run of the next. After n batches there are O(log n) active
runs, and each entry has been rewritten O(log n) times. Runs are immutable, and the directory
listing is the only state.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.folders import Folder
from ratehouse.warehouse.tables import sql_string_literal

_ENTRY_SCHEMA = "line_hash binary, n_docs long, keeper long"


class IndexRun(NamedTuple):
    """A sorted run covering batches ``first`` to ``last``, inclusive."""

    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return f"run-{self.first}-{self.last}-{self.buckets}"


class LineIndex:
    """A new or existing line index stored at ``location``.

    A line is common once it appears in at least ``min_docs`` documents. Only one writer is
    supported at a time, and all writers must use the same ``min_docs``. Runs superseded by
    compaction are no longer read; they are left for a retention policy to delete.
    """

    def __init__(
        self, spark: SparkSession, location: str, min_docs: int = 5, fanout: int = 3
    ):
        if fanout < 2:
            raise ValueError(f"fanout must be at least 2, not {fanout}")
        self._spark = spark
        self._folder = Folder(spark, location)
        self.min_docs, self.fanout = min_docs, fanout

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        all_runs = [
            IndexRun(*map(int, re.findall(r"\d+", name)))
            for name in self._folder.glob("run-*")
        ]
        active_runs = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index the (``doc_id``, ``line_hash``) rows of batch ``batch_id`` (0, 1, ...).

        Each document must belong to a single batch. Adding a batch is idempotent, so a failed job
        can be retried. An anti-join drops lines that are already common in an existing run, unless
        this batch has a higher ``keeper`` id. The remaining entries are written as a new run.
        """
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            shuffle_partitions = int(
                self._spark.conf.get("spark.sql.shuffle.partitions")
            )
            n_buckets = runs[0].buckets if runs else shuffle_partitions
            occurrences = lines.select(
                "line_hash", F.col("doc_id").cast("long").alias("keeper")
            )
            entries = _aggregate_entries(
                occurrences.distinct().withColumn("n_docs", F.lit(1))
            )
            self._write(
                reduce(self._unsettled_by, runs, entries),
                IndexRun(batch_id, batch_id, n_buckets),
            )
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return ``line_hash`` and ``keeper`` for the common lines in the batches indexed so far."""
        return (
            self._merge(self.runs())
            .filter(F.col("n_docs") >= self.min_docs)
            .drop("n_docs")
        )

    def _unsettled_by(self, entries: DataFrame, run: IndexRun) -> DataFrame:
        common = self._read(run).filter(F.col("n_docs") >= self.min_docs)
        indexed = common.select(
            F.col("line_hash").alias("known"), F.col("keeper").alias("kept_by")
        )
        is_redundant = (F.col("line_hash") == F.col("known")) & (
            F.col("keeper") <= F.col("kept_by")
        )
        return entries.join(indexed.hint("merge"), is_redundant, "left_anti")

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self.fanout :]) == self.fanout:
            if len({run.last - run.first for run in latest_runs}) > 1:
                return
            self._write(
                self._merge(latest_runs),
                latest_runs[0]._replace(last=latest_runs[-1].last),
            )

    def _merge(self, runs: Sequence[IndexRun]) -> DataFrame:
        """Merge runs in one scan, as Spark 4.1 aggregates unioned bucketed scans separately."""
        paths = (f"{self._folder.location}/{run.name}" for run in runs)
        return _aggregate_entries(
            self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
        )

    def _write(self, entries: DataFrame, run: IndexRun) -> None:
        with self._folder.work_area() as staging_dir, self._table_name() as table:
            writer = entries.repartition(run.buckets, "line_hash").write
            writer.bucketBy(run.buckets, "line_hash").sortBy("line_hash").saveAsTable(
                table,
                format="parquet",
                path=f"{self._folder.absolute_location}/{staging_dir}/run",
            )
            self._folder.rename(f"{staging_dir}/run", run.name)

    def _read(self, run: IndexRun) -> DataFrame:
        with self._table_name() as table:
            location = sql_string_literal(
                f"{self._folder.absolute_location}/{run.name}"
            )
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION {location}"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Bucketing metadata exists only in the catalog. Dropping an external table keeps its files.
        """
        table = f"line_run_{uuid.uuid4().int}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    )
