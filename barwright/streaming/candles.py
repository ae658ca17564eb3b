"""Maintain hourly candles from streamed minute bars, correcting them when a bar is revised or late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.functions.prices import candle_aggregates
from barwright.functions.times import hour_of
from barwright.operators.feed import filter_valid_rows
from barwright.operators.registry import INTRADAY_MINUTES
from barwright.scale.sequences import latest_per_key
from barwright.schemas import (
    DOUBLE,
    FEED_BAR_KEY,
    INSTRUMENT_KEY,
    LONG,
    MEASURES,
    TEXT,
    TIME,
    schema_of,
)
from barwright.sources.versioned import Layout, VersionedTable
from barwright.streaming.sink import TableSink

_SUB_HOURLY_INTERVALS = [
    code
    for code, minutes in INTRADAY_MINUTES.items()
    if minutes < 60 and 60 % minutes == 0
]
_CANDLE_KEY = [*INSTRUMENT_KEY, "hour_start"]
_NAMES = dict.fromkeys(INSTRUMENT_KEY, TEXT)
_VALUES = dict.fromkeys(MEASURES, DOUBLE)
_MINUTE_BAR_SCHEMA = schema_of(**_NAMES, ts=TIME, seq=LONG, **_VALUES)
_CANDLE_SCHEMA = schema_of(**_NAMES, hour_start=TIME, n_bars=LONG, **_VALUES)


class HourlyCandles(TableSink):
    """Maintains `candles`, and stores the latest version of each minute bar in `bars` to support corrections."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = VersionedTable(
            spark,
            f"{folder}/bars",
            _MINUTE_BAR_SCHEMA,
            Layout.by_day("ts", FEED_BAR_KEY),
        )
        self.candles = VersionedTable(
            spark,
            f"{folder}/candles",
            _CANDLE_SCHEMA,
            Layout.by_day("hour_start", _CANDLE_KEY),
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Return the latest valid record for each minute bar."""
        valid_rows = filter_valid_rows(
            batch.filter(col("interval_code").isin(_SUB_HOURLY_INTERVALS))
        )
        return latest_per_key(
            valid_rows.select(*_MINUTE_BAR_SCHEMA.names), FEED_BAR_KEY, ["seq"]
        )

    def write(self, reduced: DataFrame, label: str) -> None:
        """Upsert the bars and recompute the candles in the affected day partitions."""
        days = self.bars.partitions_of(reduced)
        if not days:
            return
        self.bars.replace(
            latest_per_key(self.bars.read(days).union(reduced), FEED_BAR_KEY, ["seq"]),
            days,
            label,
        )
        bars_by_hour = self.bars.read(days).groupBy(
            *INSTRUMENT_KEY, hour_of("ts").alias("hour_start")
        )
        self.candles.replace(bars_by_hour.agg(*candle_aggregates()), days, label)
