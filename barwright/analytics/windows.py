"""Trailing window statistics: moving averages, 52-week ranges and drawdowns."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    min_by,
    pmod,
    stddev_samp,
    struct,
    when,
)

from barwright.analytics.returns import log_return, build_price_histories
from barwright.functions.times import MICROS_PER_DAY, epoch_micros, floor_divide
from barwright.scale.joins import join_series
from barwright.scale.scratch import materialize
from barwright.scale.sequences import RunningAggregate, Sequences
from barwright.schemas import BAR_KEY


def rolling_stats(
    bars: DataFrame, spans: tuple[int, ...] = (20, 50), volatility_span: int = 20
) -> DataFrame:
    """Compute simple moving averages of the close and the volatility of log returns, null until a window is full."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        def aggregate_trailing(aggregate: Column, span: int, min_closes: int) -> Column:
            is_full = lag("close", min_closes - 1).over(window).isNotNull()
            return when(is_full, aggregate.over(window.rowsBetween(1 - span, 0)))

        averages = {
            f"sma_{span}": aggregate_trailing(avg("close"), span, span)
            for span in spans
        }
        volatility = aggregate_trailing(
            stddev_samp(log_return(window)), volatility_span, volatility_span + 1
        )
        return {**averages, f"volatility_{volatility_span}": volatility}

    return (
        build_price_histories(bars)
        .neighbours(build_columns, before=max(max(spans) - 1, volatility_span))
        .rows
    )


def compute_trailing_range(bars: DataFrame, days: int = 365) -> DataFrame:
    """Compute the high and low over the `days` before each bar, and flag breakouts from that range.

    Spark rescans a sliding frame for every row, which for minute bars is half a million rows each. Instead,
    time is bucketed into periods of the window's length, so a window is a suffix of one period plus a prefix
    of the next. Each bar is copied (`echo = 1`) to the same offset in the following period; a bar's window is
    then the originals before it and the copies after it, and both are running aggregates. Periods count back
    from the latest bar, so the last period, which holds most bars, doesn't need to be copied forward.
    """
    window_micros = days * MICROS_PER_DAY
    end_micros = (bars.agg(epoch_micros(F.max("ts"))).first()[0] or 0) + 1
    with_micros = bars.dropna(subset=BAR_KEY).select(
        *BAR_KEY, "high", "low", (epoch_micros("ts") - end_micros).alias("micros")
    )
    position_columns = {
        "period": floor_divide(col("micros"), window_micros) + col("echo"),
        "offset": pmod("micros", lit(window_micros)) * 2 + col("echo"),
    }
    replicated = (
        with_micros.withColumn("echo", explode(lit([0, 1])))
        .withColumns(position_columns)
        .filter("period < 0")
    )
    aggregates = {}
    for side, copy_flag in (("start", 0), ("end", 1)):
        for name, aggregate, value in (
            ("n", "sum", 1),
            ("high", "max", col("high")),
            ("low", "min", col("low")),
        ):
            side_value = when(col("echo") == copy_flag, value)
            aggregates[f"{side}_{name}"] = RunningAggregate(
                aggregate, side_value, reverse=bool(copy_flag), include_current=False
            )
    aggregated = (
        Sequences.of(replicated, ["series_id", "period"], ["offset"])
        .running(**aggregates)
        .rows
    )

    high = greatest("start_high", "end_high")
    low = least("start_low", "end_low")
    return aggregated.filter("echo = 0").select(
        *BAR_KEY,
        (col("start_n") + col("end_n")).alias("n_prior"),
        high.alias("prior_high"),
        low.alias("prior_low"),
        coalesce(col("high") > high, lit(False)).alias("new_high"),
        coalesce(col("low") < low, lit(False)).alias("new_low"),
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with the earliest timestamps of its peak, trough and recovery."""
    close = col("close")
    peak = col("peak")
    ts = col("ts")
    peaks = (
        build_price_histories(bars).running(peak=RunningAggregate("max", close)).rows
    )
    drawdown_order = struct(-(1 - close / peak), ts)
    trough = struct(
        (1 - close / peak).alias("max_drawdown"), ts.alias("trough_ts"), peak
    )
    troughs = peaks.groupBy("series_id").agg(
        min_by(trough, drawdown_order).alias("trough")
    )
    with_trough = join_series(
        bars.dropna(subset=BAR_KEY),
        materialize(troughs.select("series_id", "trough.*")),
    )

    def get_first_ts(condition: Column) -> Column:
        return F.min(when((col("max_drawdown") > 0) & condition, ts))

    return with_trough.groupBy("series_id", "max_drawdown").agg(
        get_first_ts(close == peak).alias("peak_ts"),
        get_first_ts(ts == col("trough_ts")).alias("trough_ts"),
        get_first_ts((ts > col("trough_ts")) & (close >= peak)).alias("recovered_ts"),
    )
