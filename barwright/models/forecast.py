"""Forecast a prediction interval for each next return, so that anomalous new bars can be detected.

Each return is scaled by a `unit` derived from the preceding bars in its series, normally their median move. The model
consists of the quantiles of these scaled returns for each of a few situations, such as after a rise or after a jump.
The quantiles come from a histogram of exact counts, so the forecasts are deterministic.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asinh,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    rint,
    sinh,
    size,
    sort_array,
    when,
)

from barwright.analytics.returns import log_return, build_price_histories
from barwright.functions.times import time_literal
from barwright.scale.scratch import materialize
from barwright.schemas import BAR_KEY

# Each quantile's level and its scaled default without training data, taken from a normal distribution.
_QUANTILES = {"q05": (0.05, -2.44), "q50": (0.5, 0.0), "q95": (0.95, 2.44)}

_LOOKBACK_RETURNS = 19
_MIN_SCALE = 1e-6

# A move above this multiple of the median move is a jump. Most are bad ticks that revert on the next bar.
_JUMP_THRESHOLD = 20

# Histogram bins per unit near zero; further out, bin width grows in proportion to the distance.
_BINS_PER_UNIT = 200

# Prior weight, in examples. Per-situation quantiles are shrunk towards the pooled quantiles, which are in turn
# shrunk towards those of the normal distribution.
_PRIOR_EXAMPLES = 20


def _build_examples(bars: DataFrame) -> DataFrame:
    """Build an example per bar with enough history: its `actual` return and the preceding `unit` and `situation`."""

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        abs_returns = collect_list(F.abs(log_return(window))).over(
            window.rowsBetween(-_LOOKBACK_RETURNS, -1)
        )
        returns = {
            name: log_return(window, lag)
            for lag, name in enumerate(("actual", "last", "before_last"))
        }
        return {**returns, "sizes": sort_array(abs_returns)}

    windowed_bars = (
        build_price_histories(bars)
        .neighbours(build_lookback_columns, before=_LOOKBACK_RETURNS + 1)
        .rows
    )
    nonzero_moves = array_remove("sizes", 0.0)
    median_move = greatest(
        get(nonzero_moves, (size(nonzero_moves) / 2).cast("int")), lit(_MIN_SCALE)
    )
    last_return = col("last")
    threshold = _JUMP_THRESHOLD * col("typical")
    is_jump = (F.abs(last_return) > threshold) & (
        F.abs(last_return + col("before_last")) > threshold
    )
    direction = (
        when(last_return > 0, "up").when(last_return < 0, "down").otherwise("flat")
    )
    situation = concat_ws(" ", when(is_jump, "jumped"), direction)
    scale = when(is_jump, F.abs(last_return)).otherwise(col("typical"))
    examples = windowed_bars.filter(size("sizes") == _LOOKBACK_RETURNS).withColumn(
        "typical", median_move
    )
    return examples.select(
        *BAR_KEY, "actual", scale.alias("unit"), situation.alias("situation")
    )


def _fit_quantiles(train_df: DataFrame) -> dict[str | None, dict[str, float]]:
    """Return the scaled-return quantiles and example count `n` per situation, with the pooled values under `None`."""
    binned = train_df.withColumn(
        "bin", rint(asinh(col("actual") / col("unit")) * _BINS_PER_UNIT)
    )
    histogram = binned.groupingSets(
        [["situation", "bin"], ["bin"]], "situation", "bin"
    ).agg(count("*").alias("n"))
    situation_window = Window.partitionBy("situation")
    cdf = histogram.withColumn(
        "share",
        F.sum("n").over(situation_window.orderBy("bin"))
        / F.sum("n").over(situation_window),
    )
    quantiles = [
        sinh(F.min(when(col("share") >= level, col("bin"))) / _BINS_PER_UNIT).alias(
            name
        )
        for name, (level, _) in _QUANTILES.items()
    ]
    fitted_quantiles = cdf.groupBy("situation").agg(F.sum("n").alias("n"), *quantiles)
    return {row.situation: row.asDict() for row in fitted_quantiles.collect()}


def _shrink_towards_prior(prior: float, observed: float, n_examples: float) -> float:
    """Take a weighted mean on the histogram's asinh scale, which dampens extreme quantiles from small samples."""
    return math.sinh(
        (n_examples * math.asinh(observed) + _PRIOR_EXAMPLES * math.asinh(prior))
        / (n_examples + _PRIOR_EXAMPLES)
    )


def forecast_returns(bars: DataFrame, train_before: datetime) -> DataFrame:
    """Train on bars before `train_before` and return three quantiles with the actual return for each held-out bar."""
    examples = materialize(_build_examples(bars))
    is_training = col("ts") < time_literal(train_before)
    fitted_quantiles = _fit_quantiles(examples.filter(is_training))
    pooled_quantiles = fitted_quantiles.pop(None, None)
    forecasts = []
    for name, (_, prior) in _QUANTILES.items():
        pooled_estimate = (
            _shrink_towards_prior(prior, pooled_quantiles[name], pooled_quantiles["n"])
            if pooled_quantiles
            else prior
        )
        scaled_forecast = lit(pooled_estimate)
        for situation, quantiles in fitted_quantiles.items():
            situation_estimate = _shrink_towards_prior(
                pooled_estimate, quantiles[name], quantiles["n"]
            )
            scaled_forecast = when(
                col("situation") == situation, situation_estimate
            ).otherwise(scaled_forecast)
        forecasts.append((scaled_forecast * col("unit")).alias(name))
    return examples.filter(~is_training).select(*BAR_KEY, "actual", *forecasts)
