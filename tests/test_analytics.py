"""Brute-force checks of statistics not expressible in SQL, and tests of tiled searches with very small tiles."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from barwright.analytics import queries
from barwright.analytics.backtest import backtest_breakout_strategy
from barwright.analytics.correlations import find_correlated_peers
from barwright.analytics.similarity import SearchSettings, find_similar_series
from barwright.analytics.windows import compute_trailing_range
from barwright.audits.duplicates import find_duplicate_groups
from barwright.audits.queries import distinct_bars_approx
from barwright.audits.revisions import get_versions_as_of, build_revision_history
from barwright.session import with_settings
from barwright.sources.tables import read_table, read_tables
from tests.compare import assert_same_rows, connect, run_reference_query
from tests.rows import (
    NOW,
    make_bar,
    make_delivery,
    make_series,
    day,
    history,
    table,
    values,
    write_tables,
)


def get_returns_by_series(data_dir):
    priced_bars = (
        run_reference_query("priced_bars", data_dir)
        .to_pandas()
        .dropna()
        .sort_values("ts")
    )
    return priced_bars.groupby("series_id")["log_return"]


def build_return_matrix(data_dir):
    """Pivot daily log returns into a day-by-series matrix, keeping series with at least 30 returns."""
    daily_returns = run_reference_query("daily_moves", data_dir).to_pandas()
    return daily_returns.pivot(
        index="bar_day", columns="series_id", values="log_return"
    ).dropna(axis=1, thresh=30)


@pytest.fixture(scope="module")
def sectors_dir(tmp_path_factory):
    """Write series in six sectors with staggered start dates, plus duplicate, flat and constant-growth series."""
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(0, 0.01, (6, 90))
    closes = {
        n: 100 * np.exp(np.cumsum(sector_returns[n % 6] + rng.normal(0, 0.01, 90)))
        for n in range(10, 130)
    }
    closes.update(
        {3: closes[12], 4: closes[12], 5: np.full(90, 7.0), 6: 2.0 ** np.arange(90)}
    )
    closes.update(dict.fromkeys(range(20, 29), closes[20]))
    closes.update(
        {7: np.r_[1.0, 3.0, 2.0 ** np.arange(88)], 8: np.r_[1.0, 3.0, np.full(88, 5.0)]}
    )
    bars = [
        bar
        for n, prices in closes.items()
        for bar in history(n, prices.tolist())[(n // 10) * 4 :]
    ]
    bars += [
        make_bar(10, day(50.5), -1.0),
        make_bar(11, day(50.5), 90.0),
        make_bar(11, None, 1.0),
        make_bar(12, day(95), None),
    ]
    series = [make_series(n, exchange="Y" if n % 5 == 1 else "X") for n in closes]
    return write_tables(tmp_path_factory.mktemp("sectors"), series=series, bars=bars)


def compute_ema(inputs, span):
    averages = [inputs[0]]
    for value in inputs[1:]:
        averages.append(averages[-1] + (value - averages[-1]) * 2 / (span + 1))
    return np.array(averages)


def test_sigma_clipping_matches_reference_implementation(
    spark, awkward_dir, either_plan
):
    expected = []
    for series_id, returns in get_returns_by_series(awkward_dir):
        inliers, n_rounds = returns, 0
        while (
            is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std(ddof=0)
        ).any():
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        expected.append(
            pytest.approx(
                (
                    series_id,
                    len(returns),
                    len(inliers),
                    n_rounds,
                    inliers.mean(),
                    inliers.std(ddof=0),
                )
            )
        )
    assert values(queries.clipped_return_stats(spark, awkward_dir), "*") == expected


def test_sigma_clipping_keeps_return_at_exactly_three_sigma(
    spark, tmp_path, either_plan
):
    bars = (
        history(1, [1.0] * 10 + [1.7])
        + history(2, [3.0**n for n in range(8)])
        + history(3, [1.0, 2.0])
    )
    stats = queries.clipped_return_stats(spark, write_tables(tmp_path, bars=bars))
    assert values(stats, "series_id", "n_kept", "n_rounds", "std_return") == [
        (1, 10, 0, pytest.approx(0.3 * np.log(1.7))),
        (2, 7, 0, 0.0),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sectors_dir"])
def test_market_factor_matches_first_principal_component(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = build_return_matrix(data_dir)
    returns = returns.loc[:, returns.nunique() > 1]
    standardised = (
        ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(standardised.T @ standardised)

    actual = (
        queries.market_factor(spark, data_dir)
        .toPandas()
        .set_index("series_id")
        .sort_index()
    )
    assert actual["n_days"].to_dict() == returns.count().to_dict()
    assert (
        np.linalg.norm(
            actual["loading"] - eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
        )
        < 1e-5
    )
    assert np.allclose(
        actual["variance_share"], eigenvalues[-1] / eigenvalues.sum(), rtol=1e-9, atol=0
    )


def test_correlations_are_independent_of_tile_size(spark, sectors_dir, split):
    actual = find_correlated_peers(
        *read_tables(spark, sectors_dir, "series", "bars"), tile_size=16
    )
    assert_same_rows(actual, run_reference_query("return_correlations", sectors_dir))


@pytest.mark.parametrize(
    ("settings", "slack", "share"),
    [
        (SearchSettings(target=1.0, slack=0.0, tile_size=32), 1e-9, 1.0),
        (SearchSettings(tile_size=10, audited=60), 0.02, 0.9),
        (SearchSettings(), 0.02, 0.9),
    ],
    ids=["thorough", "in small tiles", "by default"],
)
def test_similar_series_meet_recall_target_against_exact_cosine_search(
    spark, sectors_dir, settings, slack, share
):
    returns = build_return_matrix(sectors_dir).fillna(0)
    unit_vectors = (returns / np.linalg.norm(returns, axis=0)).dropna(axis=1)
    cosines = unit_vectors.T @ unit_vectors
    top_k_cutoffs = {
        series_id: cosines[series_id].drop(series_id).nlargest(5).iloc[-1]
        for series_id in cosines
    }

    actual = find_similar_series(
        *read_tables(spark, sectors_dir, "series", "bars"), settings=settings
    ).toPandas()
    actual = actual.sort_values(
        ["series_id", "similarity", "peer_id"], ascending=[True, False, True]
    )
    assert actual.groupby("series_id")["peer_id"].nunique().to_dict() == dict.fromkeys(
        top_k_cutoffs, 5
    )
    assert actual["place"].tolist() == [1, 2, 3, 4, 5] * len(top_k_cutoffs)
    assert (actual["series_id"] != actual["peer_id"]).all()
    assert np.allclose(
        actual["similarity"],
        [cosines.at[row.series_id, row.peer_id] for row in actual.itertuples()],
    )
    assert (
        actual["similarity"] >= actual["series_id"].map(top_k_cutoffs) - slack
    ).mean() >= share


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = run_reference_query("priced_bars", data_dir).to_pandas().dropna()
    groups = returns.merge(pd.read_parquet(f"{data_dir}/series.parquet")).groupby(
        ["exchange", "interval_code"]
    )
    actual = values(queries.return_quantiles_approx(spark, data_dir), "*")
    assert {
        (exchange, code): n for exchange, code, n, *_ in actual
    } == groups.size().to_dict()
    for exchange, code, n, *estimates in actual:
        sorted_returns = np.sort(groups.get_group((exchange, code))["log_return"])
        for quantile, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), estimates, strict=True
        ):
            ranks = (
                np.flatnonzero(np.isclose(sorted_returns, estimate, rtol=1e-9, atol=0))
                + 1
            )
            assert np.abs(ranks - quantile * n).min() <= 0.001 * n + 1


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_approx_distinct_bar_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bars_by_day = connect(data_dir).sql(
        "SELECT landed_at::DATE AS day, list(concat_ws('|', symbol, exchange, interval_code, ts)) "
        "FROM feed WHERE ts IS NOT NULL GROUP BY day ORDER BY day"
    )
    expected, seen = [], set()
    for landing_day, bars in bars_by_day.fetchall():
        seen |= set(bars)
        expected.append(
            (
                landing_day,
                len(bars),
                *[pytest.approx(len(keys), 0.05, 2) for keys in (set(bars), seen)],
            )
        )
    assert values(distinct_bars_approx(spark, data_dir), "*") == expected


def test_duplicate_groups_handle_exact_transitive_and_below_threshold_matches(
    spark, tmp_path
):
    days_by_series = {n: range(30) for n in range(1, 13)}
    days_by_series.update({n: range(n - 20, n - 12) for n in range(20, 50)})
    days_by_series.update({n: range(n * 5, n * 5 + 10) for n in range(60, 72)})
    days_by_series.update(
        {
            80: range(500, 504),
            81: range(500, 504),
            90: range(600, 605),
            91: range(600, 605),
        }
    )
    bars = [
        make_bar(n, day(d), d + 1.0, open=1.0, high=999.0, low=0.0)
        for n, days in days_by_series.items()
        for d in days
    ]
    data_dir = write_tables(tmp_path, bars=bars)
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = find_duplicate_groups(read_table(spark, data_dir, "bars"), tile_size=8)
    assert_same_rows(actual, run_reference_query("duplicate_series_groups", data_dir))
    assert values(actual.select("group_id", "group_size").distinct(), "*") == [
        (1, 42),
        (60, 12),
        (90, 2),
    ]


def test_revision_history_supports_point_in_time_reads(spark):
    closes = ["1.5", " 1.50", "2", "1.5"]
    feed = table(
        spark,
        "feed",
        [make_delivery(seq, "A", day(1), close) for seq, close in enumerate(closes)],
    )
    versions = build_revision_history(feed)
    assert values(versions, "version_no", "close", "n_deliveries") == [
        (1, 1.5, 2),
        (2, 2.0, 1),
        (3, 1.5, 1),
    ]
    assert values(
        get_versions_as_of(versions, NOW + timedelta(seconds=2)), "close"
    ) == [(2.0,)]


def compute_reference_trades(closes, lookback, stop):
    """Simulate the strategy bar by bar and return each trade's entry and exit indices."""
    trades, pending_order = [], None
    for i, close in enumerate(closes):
        if pending_order == "buy":
            trades.append([i, None])
        elif pending_order == "sell":
            trades[-1][1] = i
        if trades and trades[-1][1] is None:
            pending_order = (
                "sell" if close < stop * max(closes[trades[-1][0] : i + 1]) else None
            )
        else:
            pending_order = (
                "buy"
                if i >= lookback and close > max(closes[i - lookback : i])
                else None
            )
    return trades


@pytest.mark.parametrize(("lookback", "stop"), [(20, 0.95), (2, 0.99), (2, 0.8)])
def test_trade_state_carries_across_blocks_of_skewed_series(
    spark, split, lookback, stop
):
    rng = np.random.default_rng(lookback)
    closes_by_series = {
        n_bars: np.exp(np.cumsum(rng.normal(0, 0.02, n_bars))).round(2).tolist()
        for n_bars in (900, 400, 30)
    }
    bars = table(
        spark,
        "bars",
        [
            bar
            for series_id, closes in closes_by_series.items()
            for bar in history(series_id, closes)
        ],
    )
    assert values(
        backtest_breakout_strategy(bars, lookback, stop),
        "series_id",
        "trade_no",
        "entry_ts",
        "exit_ts",
    ) == sorted(
        (series_id, trade_no, day(entry_idx + 1), exit_idx and day(exit_idx + 1))
        for series_id, closes in closes_by_series.items()
        for trade_no, (entry_idx, exit_idx) in enumerate(
            compute_reference_trades(closes, lookback, stop), start=1
        )
    )


@pytest.mark.parametrize("n_series", [1, 600])
def test_trailing_range_keeps_partition_size_bounded(spark, n_series):
    rows = [
        make_bar(
            n % n_series, day(n // n_series / 10), 1.0, high=n % 97 + n / 50, low=n % 89
        )
        for n in range(6000)
    ]
    bars = table(spark, "bars", rows)
    with with_settings(
        spark, {"spark.barwright.taskRows": "200", "spark.barwright.minBlockRows": "20"}
    ):
        ranges = (
            compute_trailing_range(bars)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert np.bincount(ranges["task"]).max() < 800
    assert_same_rows(compute_trailing_range(bars), ranges.drop_columns("task"))
