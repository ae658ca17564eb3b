"""Maintain each streamed instrument's latest close and its change from the previous bar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, when

from barwright.functions.prices import compute_close_changes
from barwright.operators.feed import filter_valid_rows
from barwright.scale.scratch import materialize
from barwright.scale.sequences import latest_n_per_key, latest_per_key
from barwright.schemas import (
    CHANGES,
    DOUBLE,
    FEED_BAR_KEY,
    INSTRUMENT_KEY,
    LONG,
    TEXT,
    TIME,
    schema_of,
)
from barwright.sources.versioned import VersionedTable
from barwright.streaming.sink import TableSink

_CLOSE_SCHEMA = schema_of(**dict.fromkeys(INSTRUMENT_KEY, TEXT), ts=TIME, close=DOUBLE)
_DELIVERY_SCHEMA = schema_of(_CLOSE_SCHEMA, seq=LONG)
_PUBLISHED_SCHEMA = schema_of(
    _CLOSE_SCHEMA,
    prev_ts=TIME,
    prev_close=DOUBLE,
    **dict.fromkeys(CHANGES, DOUBLE),
    batch=TEXT,
)


def _get_latest_two_bars(closes: DataFrame) -> DataFrame:
    """Return the latest two bars per instrument. Older bars can never affect a future quote."""
    return latest_n_per_key(
        latest_per_key(closes, FEED_BAR_KEY, ["seq"]), INSTRUMENT_KEY, "ts", 2
    ).drop("recency")


def _build_quotes(latest_two_bars: DataFrame) -> DataFrame:
    has_previous = count("*") > 1
    quotes = latest_two_bars.groupBy(*INSTRUMENT_KEY).agg(
        F.max("ts").alias("ts"),
        max_by("close", "ts").alias("close"),
        when(has_previous, F.min("ts")).alias("prev_ts"),
        when(has_previous, min_by("close", "ts")).alias("prev_close"),
    )
    return quotes.withColumns(compute_close_changes(col("close"), col("prev_close")))


class LatestQuotes(TableSink):
    """Appends the quotes changed by each batch to `published`. State is at most two rows per instrument."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.newest = VersionedTable(spark, f"{folder}/newest", _DELIVERY_SCHEMA)
        self.published = VersionedTable(spark, f"{folder}/published", _PUBLISHED_SCHEMA)

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Return the latest two bars per instrument in the batch."""
        return _get_latest_two_bars(
            filter_valid_rows(batch).select(*_DELIVERY_SCHEMA.names)
        )

    def write(self, reduced: DataFrame, label: str) -> None:
        """Publish changed quotes before overwriting the state; otherwise a restart could not detect the changes."""
        old_state = self.newest.read()
        new_state = materialize(_get_latest_two_bars(old_state.unionByName(reduced)))
        changed_quotes = _build_quotes(new_state).subtract(_build_quotes(old_state))
        self.published.append(changed_quotes.withColumn("batch", lit(label)), label)
        self.newest.replace(new_state, label=label)

    def quotes(self) -> DataFrame:
        """Return the current quote for each instrument."""
        return _build_quotes(self.newest.read())
