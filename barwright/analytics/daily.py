"""Daily closes, returns and candles.

Bars are first aggregated to one row per series and day, which distributes even a very long series across all
tasks. Each series then has at most one row per day, so plain windows and single-series broadcasts are safe.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    log,
    max_by,
    sequence,
    when,
)

from barwright.functions.prices import candle_aggregates
from barwright.functions.times import day_of
from barwright.operators.changes import filter_bars_by_series
from barwright.operators.registry import DAY, FEED_ROUTE, INTRADAY_MINUTES, route


def _daily_window() -> WindowSpec:
    return Window.partitionBy("series_id").orderBy("bar_day")


def filter_daily_series(series: DataFrame) -> DataFrame:
    """Return the series registered with a daily interval, including inactive ones."""
    return series.filter(col("interval_code") == DAY)


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last non-null `close` per series and `bar_day`, omitting days without one."""
    valid_bars = bars.dropna(subset=["series_id", "ts", "close"])
    return valid_bars.groupBy("series_id", day_of("ts").alias("bar_day")).agg(
        max_by("close", "ts").alias("close")
    )


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill daily closes from each series' first day to its last. `days_carried` is the age of the close."""
    days_to_next = coalesce(
        datediff(lead("bar_day").over(_daily_window()), "bar_day"), lit(1)
    )
    spans = closes.withColumn("last_carried", days_to_next - 1)
    filled = spans.withColumn("days_carried", explode(sequence(lit(0), "last_carried")))
    return filled.select(
        "series_id",
        date_add("bar_day", "days_carried").alias("bar_day"),
        "close",
        "days_carried",
    )


def daily_moves(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each day's `price` (last positive close) and `prev_price` per daily series, regardless of gaps."""
    closes = get_daily_closes(
        filter_bars_by_series(bars.filter("close > 0"), filter_daily_series(series))
    )
    lagged = closes.withColumnRenamed("close", "price").withColumn(
        "prev_price", lag("price").over(_daily_window())
    )
    return lagged.dropna(subset=["prev_price"])


def compute_daily_returns(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the `log_return` for each row of `daily_moves`."""
    log_return = log(col("price") / col("prev_price")).alias("log_return")
    return daily_moves(series, bars).select("series_id", "bar_day", log_return)


def resample_intraday(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Resample intraday feed series to daily candles with `vwap`, the volume-weighted average close."""
    intraday = series.filter(
        (route() == FEED_ROUTE) & col("interval_code").isin(*INTRADAY_MINUTES)
    )
    valid_volume = when(col("close").isNotNull() & (col("volume") > 0), col("volume"))
    vwap = (F.sum(col("close") * valid_volume) / F.sum(valid_volume)).alias("vwap")
    return (
        filter_bars_by_series(bars, intraday)
        .groupBy("series_id", day_of("ts").alias("bar_day"))
        .agg(*candle_aggregates(), vwap)
    )
