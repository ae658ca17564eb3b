"""Deduplicate feed rows redelivered by overlapping polls, emitting each version of a bar once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from barwright.operators.feed import filter_valid_rows
from barwright.schemas import (
    DOUBLE,
    FEED_BAR_KEY,
    INSTRUMENT_KEY,
    MEASURES,
    TEXT,
    TIME,
    schema_of,
)
from barwright.session import with_settings
from barwright.streaming.sink import start_query

_VERSION_SCHEMA = schema_of(
    **dict.fromkeys(INSTRUMENT_KEY, TEXT), ts=TIME, **dict.fromkeys(MEASURES, DOUBLE)
)

# Duplicates can arrive at any time, so state is never evicted. RocksDB keeps this unbounded state on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_versions(feed: DataFrame) -> DataFrame:
    """Deduplicate valid rows on the bar key and the five measures, comparing the measures numerically."""
    # The state store compares bytes; adding zero normalizes -0.0 to 0.0.
    measures = [(col(name) + 0.0).alias(name) for name in MEASURES]
    return filter_valid_rows(feed).select(*FEED_BAR_KEY, *measures).dropDuplicates()


def start_dedup(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each new version to the Parquet table `versions` under `folder`, exactly once."""
    writer = (
        deduplicate_versions(feed)
        .writeStream.format("parquet")
        .option("path", f"{folder}/versions")
    )
    with with_settings(feed.sparkSession, _STATE_SETTINGS):
        return start_query(writer, f"{folder}/_checkpoint", trigger_interval)


def read_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated bar versions written so far."""
    return spark.read.schema(_VERSION_SCHEMA).parquet(f"{folder}/versions")
