"""Base class and helpers for streaming jobs that incrementally update stored tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barwright.scale.scratch import create_scratch_folder, scratch_scope


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs every `trigger_interval` (e.g. `5 minutes`) or, if unset, stops once caught up."""
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_dir).start()


class TableSink(ABC):
    """Applies each micro-batch to tables under `folder`, exactly once.

    A bar may be revised at any age, so no watermark could safely evict state. State is therefore stored
    in the partitioned tables rather than in Spark's state store. On restart Spark replays the unfinished
    batch, whose label makes the writes idempotent: each table skips a write it has already committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def reduce(self, batch: DataFrame) -> DataFrame:
        """Parse a micro-batch and reduce it to the data that `write` needs."""

    @abstractmethod
    def write(self, reduced: DataFrame, label: str) -> None:
        """Update the tables from a reduced batch, passing `label` to every write as its idempotency key."""

    def apply(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch, reading its source only once regardless of the number of target tables."""
        with scratch_scope():
            reduced = self.reduce(batch)
            path = f"{create_scratch_folder(self.spark, 'batch')}/rows"
            reduced.write.parquet(path)
            self.write(self.spark.read.schema(reduced.schema).parquet(path), label)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming `stream`, resuming from this folder's checkpoint if there is one."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so include the query ID to keep labels unique.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.apply(batch, f"{query_id}-{batch_id}")

        return start_query(
            stream.writeStream.foreachBatch(process_batch),
            f"{self.folder}/_checkpoint",
            trigger_interval,
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data currently available in `stream`, blocking until done."""
        self.start(stream).awaitTermination()
