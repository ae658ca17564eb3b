"""Sparse daily return vectors, one per series, and NumPy helpers for processing batches of them on executors.

A vector has at most one entry per calendar day, so its length is bounded by the date range, not the data volume.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    desc,
    explode,
    row_number,
    size,
    sort_array,
    struct,
    unix_date,
)

from barwright.analytics.daily import compute_daily_returns
from barwright.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def build_return_vectors(
    series: DataFrame, bars: DataFrame, min_days: int, *aggregates: Column
) -> DataFrame:
    """Return `days`, `returns` and any `aggregates` of `log_return` per daily series with at least `min_days` returns."""
    entries = sort_array(
        collect_list(struct(unix_date("bar_day").alias("day"), "log_return"))
    )
    vectors = compute_daily_returns(series, bars).groupBy("series_id")
    vectors = vectors.agg(
        entries["day"].alias("days"),
        entries["log_return"].alias("returns"),
        *aggregates
    )
    return vectors.where(size("days") >= min_days)


def is_non_constant() -> Column:
    """Return a predicate that is true when a vector's returns aren't all equal."""
    return array_min("returns") < array_max("returns")


def get_trading_days(vectors: DataFrame) -> np.ndarray:
    """Return the sorted distinct days on which any vector has an entry."""
    return np.sort(
        vectors.select(explode("days").alias("day"))
        .distinct()
        .toArrow()["day"]
        .to_numpy()
    )


def flatten(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch of vectors into coordinate (COO) arrays of row indices, days and values."""
    row_indices = np.repeat(np.arange(len(batch)), batch["days"].map(len))
    return (
        row_indices,
        np.concatenate(batch["days"].to_numpy()),
        np.concatenate(batch["returns"].to_numpy()),
    )


def get_common_days(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Return the sorted days that occur in both batches."""
    return np.intersect1d(
        *(
            pd.unique(np.concatenate(batch["days"].to_numpy()))
            for batch in (left, right)
        )
    )


def to_dense_matrix(
    batch: pd.DataFrame, days: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Convert a batch to a dense matrix with one column per entry of `days`, which must be sorted."""
    row_indices, entry_days, values = flatten(batch)
    mask = np.isin(entry_days, days)
    matrix = np.full((len(batch), len(days)), fill_value)
    matrix[row_indices[mask], np.searchsorted(days, entry_days[mask])] = values[mask]
    return matrix


def select_top_peers(
    scores: np.ndarray,
    ids: pd.Series,
    peer_ids: pd.Series,
    k: int,
    skip_own: bool = True,
    **extra: np.ndarray
) -> pd.DataFrame:
    """Return the top `k` scores of each row, with the corresponding values from the `extra` matrices.

    Scores of `-inf` are treated as missing, and `skip_own` excludes self-matches. `peer_ids` must be sorted
    ascending so that ties go to the lowest id.
    """
    ids, peer_ids, row_indices = (
        ids.to_numpy(),
        peer_ids.to_numpy(),
        np.arange(len(ids)),
    )
    remaining = np.where(skip_own & (ids[:, None] == peer_ids), -np.inf, scores)
    peers_by_rank = []
    for _ in range(k):
        best = row_indices, remaining.argmax(axis=1)
        extra_values = {name: matrix[best] for name, matrix in extra.items()}
        peers_by_rank.append(
            pd.DataFrame(
                {
                    "series_id": ids,
                    "peer_id": peer_ids[best[1]],
                    "score": remaining[best],
                    **extra_values,
                }
            )
        )
        remaining[best] = -np.inf
    top_peers = pd.concat(peers_by_rank)
    return top_peers[top_peers["score"] > -np.inf]


def rank_top_candidates(
    candidates: DataFrame, k: int, *partition_columns: str
) -> DataFrame:
    """Return the top `k` candidates per series, with their rank in `place`. Ties go to the lower `peer_id`."""
    window = Window.partitionBy("series_id", *partition_columns).orderBy(
        desc("score"), "peer_id"
    )
    return candidates.withColumn("place", row_number().over(window)).where(
        col("place") <= k
    )
