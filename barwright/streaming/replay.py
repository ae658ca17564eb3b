"""Read Parquet tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from barwright.scale.scratch import create_scratch_folder
from barwright.schemas import TABLE_SCHEMAS
from barwright.sources.tables import read_table, table_path

# Small enough that each micro-batch of a large table is split across many parallel tasks.
_MAX_ROWS_PER_FILE = 100_000


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in `data_dir` as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(data_dir, name))


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a whole table as a stream of several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split into more files in a scratch folder.
    """
    table = read_table(spark, data_dir, name)
    if len(table.inputFiles()) < max(num_batches, 2):
        data_dir = create_scratch_folder(spark, "replay")
        rows_per_file = min(math.ceil(table.count() / num_batches), _MAX_ROWS_PER_FILE)
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(
            table_path(data_dir, name)
        )
        table = read_table(spark, data_dir, name)
    return stream_table(
        spark, data_dir, name, math.ceil(len(table.inputFiles()) / num_batches)
    )
