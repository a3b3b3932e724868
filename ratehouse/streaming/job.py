"""Shared streaming job components: a file source, checkpointing and micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratehouse.sources.landing import arrival_reader
from ratehouse.warehouse.layout import Warehouse


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a streaming DataFrame."""
    reader = arrival_reader(spark).schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs. Checkpoints are stored alongside the warehouse tables."""

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.progress_folder = f"{warehouse.root}/progress/{self.name}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the target tables. Implementations must be idempotent."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint.

        If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running.
        Otherwise, it processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all available data and block until it is written."""
        self.start(stream).awaitTermination()
