"""Convert streamed closes to baht using the FX rate from the same stream, correcting them when the rate is revised."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from barwright.functions.prices import last_non_null
from barwright.functions.times import day_of, month_of
from barwright.operators.feed import filter_valid_rows
from barwright.operators.registry import DAY
from barwright.operators.report import USD_THB, RateSeries
from barwright.scale.sequences import latest_per_key
from barwright.schemas import (
    DOUBLE,
    FEED_BAR_KEY,
    INSTRUMENT_KEY,
    LONG,
    TEXT,
    TIME,
    schema_of,
)
from barwright.sources.folders import Folder
from barwright.sources.versioned import Layout, VersionedTable
from barwright.streaming.sink import TableSink

_CLOSE_SCHEMA = schema_of(
    **dict.fromkeys(INSTRUMENT_KEY, TEXT), ts=TIME, seq=LONG, close=DOUBLE
)
_CONVERTED_SCHEMA = schema_of(_CLOSE_SCHEMA, rate=DOUBLE, close_thb=DOUBLE)
_STARTED = "_started"


class BahtConversion(TableSink):
    """Maintains `closes`: the latest version of each bar and its baht value, including the FX rate bars.

    A rate applies only to its own day, so one write of the affected days updates bars and rates together. Data is
    partitioned by day from the month in which the stream first `started` (default: today). The years of history
    backfilled by the initial polls are rarely revised and are partitioned by month.
    """

    def __init__(
        self,
        series: DataFrame,
        folder: str,
        rate_series: RateSeries = USD_THB,
        started: date | None = None,
    ):
        super().__init__(series.sparkSession, folder)
        job_dir = Folder(self.spark, folder)
        if not job_dir.holds(_STARTED):
            job_dir.publish_text(
                _STARTED,
                f"{started or date.today():%Y-%m}-01",
                f"{_STARTED}-{uuid.uuid4().hex}",
            )
        period = when(
            day_of("ts") >= job_dir.read_text(_STARTED), day_of("ts")
        ).otherwise(month_of("ts"))
        self.closes = VersionedTable(
            self.spark,
            f"{folder}/closes",
            _CONVERTED_SCHEMA,
            Layout("period", period, FEED_BAR_KEY),
        )
        fx_pair = (
            series.filter(rate_series.is_daily_rate())
            .select("symbol", "exchange")
            .first()
        )
        self._is_rate = (
            (col("symbol") == fx_pair.symbol) & (col("exchange") == fx_pair.exchange)
            if fx_pair
            else lit(False)
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Return the latest valid record for each bar."""
        return latest_per_key(
            filter_valid_rows(batch).select(*_CLOSE_SCHEMA.names), FEED_BAR_KEY, ["seq"]
        )

    def write(self, reduced: DataFrame, label: str) -> None:
        """Upsert the closes and recompute the baht values for the affected days."""
        # Safe to broadcast: at most one row per calendar day.
        days = broadcast(reduced.select(day_of("ts").alias("touched_day")).distinct())

        def merge(stored: DataFrame) -> DataFrame:
            affected, unaffected = (
                stored.join(days, day_of("ts") == col("touched_day"), how)
                for how in ("semi", "anti")
            )
            return unaffected.unionByName(
                self._convert(
                    affected.select(*_CLOSE_SCHEMA.names).union(reduced)
                ).drop("bar_day")
            )

        self.closes.update(reduced, merge, label)

    def converted(self) -> DataFrame:
        """Return all bars except the FX rate bars, each with its daily rate and its close in baht."""
        return self.closes.read().filter(~self._is_rate).drop("seq")

    def _convert(self, bar_versions: DataFrame) -> DataFrame:
        closes = latest_per_key(bar_versions, FEED_BAR_KEY, ["seq"]).withColumn(
            "bar_day", day_of("ts")
        )
        rate_bars = closes.filter(self._is_rate & (col("interval_code") == DAY))
        # Safe to broadcast: at most one row per calendar day.
        rates = broadcast(
            rate_bars.groupBy("bar_day").agg(last_non_null("close").alias("rate"))
        )
        return closes.join(rates, "bar_day", "left").withColumn(
            "close_thb", col("close") * col("rate")
        )
