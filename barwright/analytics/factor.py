"""Estimate the market factor as the first principal component of daily returns.

Let Z be the days-by-series matrix of standardised returns. Z'Z is quadratic in the number of series. ZZ' has
the same leading eigenvalue but only one row per day, so its eigenvector is computed instead, by block Krylov
iteration. Neither matrix is formed explicitly. Each iteration is one pass over the series that collects a
few values per day, and a final pass projects each series onto the daily factor to get its loading.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, transform

from barwright.analytics.vectors import (
    flatten,
    build_return_vectors,
    get_trading_days,
    is_non_constant,
)
from barwright.scale.scratch import materialize

_BLOCK_SIZE = 8

# Angular tolerance for the eigenvector (radians) and relative floating-point tolerance.
_TOLERANCE = 1e-6
_EPSILON = 1e-10


def _multiply_gram_matrix(
    vectors: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply ZZ' by `block`, summing the contribution of each series."""
    col_names = [f"c{col_idx}" for col_idx in range(block.shape[1])]

    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(block)
        for batch in filter(len, batches):
            series_idx, entry_days, values = flatten(batch)
            day_idx = np.searchsorted(days, entry_days)
            for col_idx, weights in enumerate(block.T):
                projections = np.bincount(series_idx, values * weights[day_idx])
                total[:, col_idx] += np.bincount(
                    day_idx, values * projections[series_idx], len(days)
                )
        yield pd.DataFrame(total, columns=col_names).assign(day=days)

    partial_sums = vectors.mapInPandas(
        multiply_partition,
        ", ".join([*(f"{name} double" for name in col_names), "day int"]),
    )
    sums = partial_sums.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in col_names]
    )
    return sums.toArrow().to_pandas().sort_values("day")[col_names].to_numpy()


def _find_leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its unit eigenvector for the symmetric linear operator `multiply`."""
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, _BLOCK_SIZE)))[
        0
    ]
    basis = np.empty((size, 0))
    products = np.empty((size, 0))
    while True:
        basis = np.hstack([basis, block])
        products = np.hstack([products, multiply(block)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][:_BLOCK_SIZE]
        eigvecs = eigvecs[:, ::-1][:, :_BLOCK_SIZE]
        residuals = products @ eigvecs - basis @ eigvecs * eigvals
        eigengap = eigvals[0] - eigvals[1:].max(initial=0.0)
        directions, singular_values, _ = np.linalg.svd(
            residuals - basis @ (basis.T @ residuals), full_matrices=False
        )
        block = directions[:, singular_values > _EPSILON * eigvals[0]]
        if np.linalg.norm(residuals[:, 0]) <= _TOLERANCE * eigengap or not block.size:
            return float(eigvals[0]), basis @ eigvecs[:, 0]
        block = np.linalg.qr(block - basis @ (basis.T @ block))[0]


def compute_market_factor(
    series: DataFrame, bars: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute each non-constant daily series' `loading` and the explained variance ratio, `variance_share`.

    The factor's sign is chosen so that the loadings have a positive sum.
    """
    moments = avg("log_return").alias("mean"), stddev_pop("log_return").alias(
        "deviation"
    )
    standardised = transform(
        "returns", lambda value: (value - col("mean")) / col("deviation")
    )
    vectors = build_return_vectors(series, bars, min_days, *moments).where(
        is_non_constant()
    )
    vectors = materialize(
        vectors.select("series_id", "days", standardised.alias("returns"))
    )

    days = get_trading_days(vectors)
    eigenvalue, factor = 1.0, np.empty(0)
    if len(days):
        eigenvalue, factor = _find_leading_eigenpair(
            lambda block: _multiply_gram_matrix(vectors, days, block), len(days)
        )

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            series_idx, entry_days, values = flatten(batch)
            loading = np.bincount(
                series_idx, values * factor[np.searchsorted(days, entry_days)]
            ) / np.sqrt(eigenvalue)
            yield batch[["series_id"]].assign(
                n_days=np.bincount(series_idx), loading=loading
            )

    loadings = materialize(
        vectors.mapInPandas(
            compute_loadings, "series_id long, n_days long, loading double"
        )
    )
    total_loading, total_variance = loadings.agg(
        F.sum("loading"), F.sum("n_days")
    ).first()
    sign = -1 if (total_loading or 0) < 0 else 1
    variance_share = eigenvalue / lit(total_variance).cast("double")
    return loadings.withColumns(
        {"loading": sign * col("loading"), "variance_share": variance_share}
    )
