"""Bar-to-bar log returns and their distribution."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, lag, log, percentile_approx

from barwright.scale.hot_keys import min_block_rows
from barwright.scale.joins import join_series
from barwright.scale.scratch import materialize
from barwright.scale.sequences import Sequences, build_series_sequences
from barwright.schemas import BAR_KEY

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def _filter_positive_closes(bars: DataFrame) -> DataFrame:
    return bars.filter("close > 0").select(*BAR_KEY, "close").dropna()


def build_price_histories(
    bars: DataFrame, measured_on: DataFrame | None = None
) -> Sequences:
    """Build each series' time-ordered sequence of positive closes. Log returns are undefined for other closes."""
    return build_series_sequences(_filter_positive_closes(bars), measured_on)


def log_return(window: WindowSpec, offset: int = 0) -> Column:
    """Return the close-to-close log return lagged by `offset` bars. Requires `offset + 1` preceding rows."""
    return log(
        lag("close", offset).over(window) / lag("close", offset + 1).over(window)
    )


def compute_bar_returns(
    bars: DataFrame, measured_on: DataFrame | None = None
) -> DataFrame:
    """Compute each bar's `log_return` regardless of time gaps, dropping bars where it is undefined."""
    histories = build_price_histories(bars, measured_on)
    returns = histories.neighbours(
        lambda window: {"log_return": log_return(window)}, before=1
    )
    return returns.rows.select(*BAR_KEY, "log_return").dropna()


def split_returns_by_length(bars: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Compute bar returns split by series length, for statistics that need all of a series' returns at once.

    The first DataFrame holds the series short enough to fit in one task. The second holds all longer series,
    materialized, and is `None` if there are none.
    """
    closes = _filter_positive_closes(bars)
    counts = closes.groupBy("series_id").count()
    long_series = materialize(
        counts.filter(col("count") > min_block_rows(bars.sparkSession)).select(
            "series_id"
        )
    )
    short_series_closes = closes
    long_series_returns = None
    if not long_series.isEmpty():
        short_series_closes = join_series(closes, long_series, "left_anti")
        long_series_returns = materialize(
            compute_bar_returns(
                join_series(closes, long_series, "left_semi"), measured_on=closes
            )
        )
    window = Window.partitionBy("series_id").orderBy("ts")
    return (
        short_series_closes.select(
            *BAR_KEY, log_return(window).alias("log_return")
        ).dropna(),
        long_series_returns,
    )


def compute_return_quantiles(
    series: DataFrame, bars: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and tail returns per exchange and interval, with relative rank error up to 1/`accuracy`."""
    group_cols = ["exchange", "interval_code"]
    grouped = join_series(
        compute_bar_returns(bars), series.select("series_id", *group_cols)
    ).groupBy(*group_cols)
    quantiles = percentile_approx("log_return", list(_QUANTILES.values()), accuracy)
    return grouped.agg(
        count("*").alias("n_returns"),
        *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
    )
