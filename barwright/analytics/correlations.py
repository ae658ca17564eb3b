"""Exact top-k correlated peers for each daily series within its exchange.

One exchange may hold most of the series, so pairs are never expanded into rows. Instead, its series are split
into fixed-size tiles. Each task compares two tiles with a few matrix products and emits only the top peers
per series, so task input size does not grow with the exchange.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from barwright.analytics.vectors import (
    select_top_peers,
    get_common_days,
    to_dense_matrix,
    rank_top_candidates,
    build_return_vectors,
    is_non_constant,
)
from barwright.scale.hot_keys import task_count
from barwright.scale.scratch import materialize
from barwright.scale.sequences import RunningAggregate, Sequences
from barwright.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_DECIMALS = 6

# A variance below this fraction of its raw sum of squares is unreliable due to catastrophic cancellation.
_MIN_VARIANCE_RATIO = 1e-3


def _compute_centred_correlations(target: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Correlate `target` with each row of `peers`, mean-centring each pair over its common days."""
    is_common_day = ~np.isnan(target + peers)
    x, y = np.where(is_common_day, target, np.nan), np.where(
        is_common_day, peers, np.nan
    )
    both_vary = (np.nanmin(x, axis=1) < np.nanmax(x, axis=1)) & (
        np.nanmin(y, axis=1) < np.nanmax(y, axis=1)
    )
    x, y = (values - np.nanmean(values, axis=1, keepdims=True) for values in (x, y))
    norm_product = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
    return np.where(both_vary, np.nansum(x * y, axis=1) / norm_product, -np.inf)


def _compute_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rounded correlation and common-day count for each pair of rows. NaN marks a missing return."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    n_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = (x * x) @ has_y
    sum_sq_y = has_x @ (y * y)
    comparable = (n_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        scores = np.where(
            comparable,
            (x @ y - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y),
            -np.inf,
        )
        unstable = comparable & (
            (sq_dev_x < _MIN_VARIANCE_RATIO * sum_sq_x)
            | (sq_dev_y < _MIN_VARIANCE_RATIO * sum_sq_y)
        )
        for row in np.flatnonzero(unstable.any(axis=1)):
            scores[row, unstable[row]] = _compute_centred_correlations(
                left[row], right[unstable[row]]
            )
    return scores.round(_DECIMALS) + 0.0, n_days.astype(np.int64)


def _replicate_to_tile_pairs(
    series: DataFrame, vectors: DataFrame, tile_size: int
) -> DataFrame:
    """Assign each vector a `tile` and replicate it to every tile pair (`low`, `high`) containing that tile."""
    # Tile series with similar start dates together to keep each tile's matrix narrow.
    jittered_start = get("days", 0) + pmod(F.hash("series_id"), lit(1 << 20)) / (
        1 << 20
    )
    with_exchange = vectors.join(
        series.select("series_id", "exchange"), "series_id"
    ).withColumn("start", jittered_start)
    sequences = Sequences.of(
        materialize(with_exchange), ["exchange"], ["start", "series_id"]
    )
    indexed = sequences.running(
        before=RunningAggregate("sum", lit(1), include_current=False),
        after=RunningAggregate("sum", lit(1), reverse=True, include_current=False),
    ).rows
    last_tile = floor((col("before") + col("after")) / tile_size)
    tiled = indexed.withColumn("tile", floor(col("before") / tile_size))
    tiled = tiled.withColumn("other", explode(sequence(lit(0), last_tile)))
    low = least("tile", "other").alias("low")
    high = greatest("tile", "other").alias("high")
    return tiled.select("exchange", low, high, "tile", *vectors.columns)


def find_correlated_peers(
    series: DataFrame,
    bars: DataFrame,
    top_k: int = 3,
    min_days: int = 30,
    tile_size: int = 512,
) -> DataFrame:
    """Return each series' `top_k` peers by Pearson correlation.

    A pair needs at least `min_days` common days, over which neither series' returns are constant.
    """

    def correlate_tiles(key: tuple[str, int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        left, right = (
            pdf[pdf["tile"] == tile].sort_values("series_id") for tile in (low, high)
        )
        days = get_common_days(left, right)
        scores, n_days = _compute_correlations(
            to_dense_matrix(left, days, np.nan),
            to_dense_matrix(right, days, np.nan),
            min_days,
        )
        if low == high:
            return select_top_peers(
                np.minimum(scores, scores.T),
                left["series_id"],
                left["series_id"],
                top_k,
                n_days=n_days,
            )
        return pd.concat(
            [
                select_top_peers(
                    scores, left["series_id"], right["series_id"], top_k, n_days=n_days
                ),
                select_top_peers(
                    scores.T,
                    right["series_id"],
                    left["series_id"],
                    top_k,
                    n_days=n_days.T,
                ),
            ]
        )

    pair_key = ["exchange", "low", "high"]
    tiled = _replicate_to_tile_pairs(
        series,
        build_return_vectors(series, bars, min_days).where(is_non_constant()),
        tile_size,
    )
    grouped = tiled.repartition(task_count(bars.sparkSession), *pair_key).groupBy(
        *pair_key
    )
    candidates = grouped.applyInPandas(
        correlate_tiles, "series_id long, peer_id long, score double, n_days long"
    )
    top_peers = rank_top_candidates(candidates, top_k).withColumnRenamed(
        "score", "correlation"
    )
    return top_peers.select("series_id", "place", "peer_id", "n_days", "correlation")
