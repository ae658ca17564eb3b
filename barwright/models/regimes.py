"""Label every bar as calm or turbulent relative to its own series.

A bar's local volatility is the mean absolute return in a centred window, excluding the two largest so that a single
bad close isn't labelled as turbulence. A boundary is then fitted per series: the threshold that splits its log
volatilities into two classes with maximum between-class variance (Otsu's method, on a histogram). If the
classes are no further apart than expected by chance, the whole series is labelled calm.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    floor,
    get,
    least,
    lit,
    log,
    reverse,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from barwright.analytics.returns import log_return
from barwright.scale.joins import join_series
from barwright.scale.scratch import materialize
from barwright.scale.sequences import RunningAggregate, build_series_sequences
from barwright.schemas import BAR_KEY

CALM, TURBULENT = "calm", "turbulent"

_TRIM_COUNT = 2
_BINS_PER_LOG_UNIT = 20


def _compute_local_volatility(bars: DataFrame, half_window: int) -> DataFrame:
    """Compute `volatility` over `half_window` bars on each side, for every bar with both key columns set.

    A return requires two consecutive positive closes, but a bar with no return of its own still uses its window.
    """

    def collect_abs_returns(window: WindowSpec) -> dict[str, Column]:
        return {
            "sizes": collect_list(F.abs(log_return(window))).over(
                window.rowsBetween(-half_window, half_window)
            )
        }

    closes = bars.select(*BAR_KEY, when(col("close") > 0, col("close")).alias("close"))
    windowed_bars = (
        build_series_sequences(closes)
        .neighbours(collect_abs_returns, before=half_window + 1, after=half_window)
        .rows
    )
    n_returns = size("sizes")
    trimmed_sum = sum(
        coalesce(get("sizes", index), lit(0.0))
        for index in range(_TRIM_COUNT, 2 * half_window + 1)
    )
    # If stale prices fill half the window, the volatility doesn't reflect the market.
    is_informative = (n_returns > half_window) & (
        get("sizes", (n_returns / 2).cast("int")) > 0
    )
    return windowed_bars.withColumn("sizes", reverse(sort_array("sizes"))).select(
        *BAR_KEY,
        when(n_returns > _TRIM_COUNT, trimmed_sum / (n_returns - _TRIM_COUNT)).alias(
            "volatility"
        ),
        n_returns.alias("n_returns"),
        is_informative.alias("is_telling"),
    )


def _fit_regime_boundaries(
    volatilities: DataFrame, min_bars: int, min_ratio: float
) -> DataFrame:
    """For each series with two regimes, fit the volatility `boundary` at or above which a bar is turbulent."""
    log_volatilities = volatilities.filter("is_telling AND volatility > 0").withColumn(
        "level", log("volatility")
    )
    histogram = log_volatilities.groupBy(
        "series_id", floor(col("level") * _BINS_PER_LOG_UNIT).alias("bin")
    )
    histogram = histogram.agg(count("*").alias("n"), F.sum("level").alias("total"))

    series_window = Window.partitionBy("series_id")
    n_low, total_low = (
        F.sum(name).over(series_window.orderBy("bin")) for name in ("n", "total")
    )
    n_high = F.sum("n").over(series_window) - n_low
    total_high = F.sum("total").over(series_window) - total_low
    mean_diff = try_divide(total_high, n_high) - total_low / n_low
    splits = histogram.select(
        "series_id",
        exp((col("bin") + 1) / _BINS_PER_LOG_UNIT).alias("boundary"),
        mean_diff.alias("distance"),
        when(
            least(n_low, n_high) >= min_bars, mean_diff * mean_diff * n_low * n_high
        ).alias("separation"),
    )
    best_splits = splits.groupBy("series_id").agg(
        F.max(struct("separation", "boundary", "distance")).alias("best")
    )
    has_two_regimes = col("best.separation").isNotNull() & (
        col("best.distance") >= math.log(min_ratio)
    )
    return best_splits.filter(has_two_regimes).select("series_id", "best.boundary")


def label_regimes(
    bars: DataFrame, half_window: int = 10, min_ratio: float = 1.6
) -> DataFrame:
    """Return the local volatility, series boundary and `regime` for every bar with both key columns set.

    A series has a boundary if its turbulent bars are on average at least `min_ratio` times as volatile as its calm
    ones. Labels are retrospective: they look ahead `half_window` bars. A bar with fewer than `half_window` returns in
    its window has an unreliable or null volatility, so it is labelled using the mean of the nearest bars on either
    side with nearly complete windows. If there are none, it uses its own volatility, and is calm if that is null.
    """
    volatilities = materialize(_compute_local_volatility(bars, half_window))
    reliable_volatility = when(
        col("n_returns") >= 2 * half_window - _TRIM_COUNT, struct("ts", "volatility")
    )
    fill_aggregates = {
        "last": RunningAggregate("max", reliable_volatility),
        "next": RunningAggregate("min", reliable_volatility, reverse=True),
    }
    filled = build_series_sequences(volatilities).running(**fill_aggregates).rows
    with_boundaries = join_series(
        filled,
        materialize(_fit_regime_boundaries(volatilities, half_window, min_ratio)),
        "left",
    )
    imputed_volatility = (
        coalesce("last", "next")["volatility"] + coalesce("next", "last")["volatility"]
    ) / 2
    effective_volatility = coalesce(
        when(col("n_returns") < half_window, imputed_volatility), "volatility"
    )
    regime = when(effective_volatility >= col("boundary"), TURBULENT).otherwise(CALM)
    return with_boundaries.select(
        *BAR_KEY, "volatility", "boundary", regime.alias("regime")
    )
