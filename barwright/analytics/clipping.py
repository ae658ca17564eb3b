"""Mean return and volatility per series, estimated by iterative sigma clipping.

Each iteration drops returns more than `n_sigma` standard deviations from the mean of the remaining ones,
until no outliers are left. Short series run every iteration within one task. Long series stay distributed:
the retained values always form an interval, so each iteration is one aggregation within the current bounds.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from barwright.analytics.returns import split_returns_by_length
from barwright.scale.joins import join_series
from barwright.scale.scratch import materialize
from barwright.scale.workers import register_pickle_by_value
from barwright.schemas import DOUBLE, INT, LONG, schema_of

register_pickle_by_value(__name__)

_STATS_SCHEMA = schema_of(
    series_id=LONG,
    n_returns=LONG,
    n_kept=LONG,
    n_rounds=INT,
    mean_return=DOUBLE,
    std_return=DOUBLE,
)

# Floating-point tolerance: results this close to zero become zero. Also the relative tolerance on the clipping
# threshold, so a return exactly on it is retained (e.g. one distinct return alongside nine equal ones).
_EPSILON = 1e-12


def _clip_batch(batch: pd.DataFrame, n_sigma: float) -> pd.DataFrame:
    """Sigma-clip a batch of series. Each row of `batch` holds the list of one series' returns."""
    n_returns = batch["returns"].map(len).to_numpy()
    values = np.concatenate(batch["returns"].to_numpy())
    series_idx = np.repeat(np.arange(len(batch)), n_returns)
    n_rounds = np.zeros(len(batch), dtype=np.int32)
    while True:
        n_kept = np.bincount(series_idx)
        mean = np.bincount(series_idx, values) / n_kept
        abs_deviation = np.abs(values - mean[series_idx])
        std = np.sqrt(np.bincount(series_idx, abs_deviation**2) / n_kept)
        is_outlier = abs_deviation > n_sigma * std[series_idx]
        if not is_outlier.any():
            stats = {"n_returns": n_returns, "n_kept": n_kept, "n_rounds": n_rounds}
            return batch[["series_id"]].assign(
                **stats, mean_return=mean, std_return=std
            )
        n_rounds[np.unique(series_idx[is_outlier])] += 1
        values = values[~is_outlier]
        series_idx = series_idx[~is_outlier]


def _clip_in_pandas(returns: DataFrame, n_sigma: float) -> DataFrame:
    def clip_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_clip_batch(batch, n_sigma) for batch in batches if len(batch))

    return (
        returns.groupBy("series_id")
        .agg(collect_list("log_return").alias("returns"))
        .mapInPandas(clip_partition, _STATS_SCHEMA)
    )


def _compute_moments(returns: DataFrame) -> DataFrame:
    value = col("log_return")
    return returns.groupBy("series_id").agg(
        count("*").alias("n_kept"),
        avg(value).alias("mean_return"),
        stddev_pop(value).alias("std_return"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
    )


def _clip_by_aggregation(returns: DataFrame, n_sigma: float) -> DataFrame:
    min_return = col("least")
    max_return = col("most")
    mean = col("mean_return")
    threshold = n_sigma * col("std_return")
    lower_bound = greatest(min_return, mean - threshold)
    upper_bound = least(max_return, mean + threshold)
    has_converged = (min_return == max_return) | (
        (lower_bound == min_return) & (upper_bound == max_return)
    )

    iterations = [materialize(_compute_moments(returns))]
    while not (unconverged := iterations[-1].where(~has_converged)).isEmpty():
        bounds = unconverged.select(
            "series_id", lower_bound.alias("floor"), upper_bound.alias("ceiling")
        )
        iterations.append(
            materialize(
                _compute_moments(
                    join_series(returns, bounds).where(
                        "log_return BETWEEN floor AND ceiling"
                    )
                )
            )
        )
    converged = [
        stats.where(has_converged).withColumn("n_rounds", lit(i))
        for i, stats in enumerate(iterations)
    ]
    totals = iterations[0].select("series_id", col("n_kept").alias("n_returns"))
    return (
        reduce(DataFrame.unionByName, converged)
        .join(totals, "series_id")
        .select(*_STATS_SCHEMA.names)
    )


def compute_clipped_stats(bars: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Return the retained count, iteration count and clipped moments of each series with at least two returns."""
    n_sigma *= 1 + _EPSILON
    short_series_returns, long_series_returns = split_returns_by_length(bars)
    stats = _clip_in_pandas(short_series_returns, n_sigma)
    if long_series_returns is not None:
        stats = stats.unionByName(_clip_by_aggregation(long_series_returns, n_sigma))
    moment_cols = ("mean_return", "std_return")
    denoised = {
        name: when(F.abs(name) < _EPSILON, 0.0).otherwise(col(name))
        for name in moment_cols
    }
    return stats.where("n_returns >= 2").withColumns(denoised)
