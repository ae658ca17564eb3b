"""Market-wide reports: latest quotes, daily top movers and an index per exchange."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    product,
    row_number,
    when,
)

from barwright.analytics.daily import daily_moves
from barwright.functions.prices import percent_change, round_change
from barwright.operators.registry import filter_active_series
from barwright.scale.joins import join_series
from barwright.scale.scratch import materialize

_INDEX_BASE = 100


def quote_board(
    series: DataFrame, bars: DataFrame, horizons: tuple[int, ...] = (7, 30, 365)
) -> DataFrame:
    """Return each active series' latest close and its percent change over each horizon.

    The baseline for a horizon is the last close at least that many days before the latest one.
    """
    closes = bars.select("series_id", "ts", "close").dropna()
    latest_timestamps = materialize(
        closes.groupBy("series_id").agg(F.max("ts").alias("newest_ts"))
    )
    latest_close = max_by("close", "ts")
    changes = []
    for days in horizons:
        at_or_before_cutoff = col("ts") <= col("newest_ts") - timedelta(days=days)
        base_close = max_by("close", when(at_or_before_cutoff, col("ts")))
        changes.append(percent_change(latest_close, base_close).alias(f"pct_{days}d"))
    quotes = join_series(closes, latest_timestamps).groupBy("series_id")
    quotes = quotes.agg(F.max("ts").alias("ts"), latest_close.alias("close"), *changes)
    return (
        filter_active_series(series)
        .select("series_id", "name", "symbol")
        .join(quotes, "series_id", "left")
    )


def top_movers(series: DataFrame, bars: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each day's `top_k` gainers and losers among the daily series, breaking ties by lowest `series_id`."""
    change = round_change(percent_change(col("price"), col("prev_price")))
    moves = (
        daily_moves(series, bars)
        .withColumn("change_pct", change)
        .filter("change_pct != 0")
    )
    with_side = moves.withColumn(
        "side", when(col("change_pct") > 0, "gainer").otherwise("loser")
    )
    rank_window = Window.partitionBy("bar_day", "side").orderBy(
        F.abs("change_pct").desc(), "series_id"
    )
    ranked = with_side.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_k
    )
    return ranked.select("bar_day", "side", "place", "series_id", "price", "change_pct")


def exchange_index(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute an equal-weighted index per exchange by compounding the mean price ratio of its daily series."""
    ratio = col("price") / col("prev_price")
    constituents = daily_moves(series, bars).join(
        series.select("series_id", "exchange"), "series_id"
    )
    daily_stats = constituents.groupBy("exchange", "bar_day").agg(
        count("*").alias("n_series"),
        count_if(ratio > 1).alias("n_up"),
        count_if(ratio < 1).alias("n_down"),
        avg(ratio).alias("mean_ratio"),
    )
    cumulative_growth = product("mean_ratio").over(
        Window.partitionBy("exchange").orderBy("bar_day")
    )
    return daily_stats.withColumn("index_level", _INDEX_BASE * cumulative_growth)
