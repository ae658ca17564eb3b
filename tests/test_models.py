"""Tests for the models: held-out accuracy against simple baselines, look-ahead leakage, and edge cases."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from barwright.models import queries
from barwright.models.clusters import cluster_series
from barwright.models.direction import predict_direction
from barwright.models.failures import predict_failures
from barwright.models.forecast import forecast_returns
from barwright.models.regimes import label_regimes
from barwright.schemas import BAR_KEY
from barwright.session import with_settings
from tests.compare import assert_same_rows, run_reference_query
from tests.conftest import SPLIT_SETTINGS
from tests.rows import make_bar, make_series, make_attempt, day, history, table, values

QUANTILE_LEVELS = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


def build_train_test_split(data_dir, warmup_bars):
    priced_bars = (
        run_reference_query("priced_bars", data_dir).to_pandas().sort_values(BAR_KEY)
    )
    priced_bars["last_move"] = np.sign(
        priced_bars.groupby("series_id")["log_return"].shift()
    )
    samples = priced_bars[priced_bars["ordinal"] > warmup_bars]
    is_held_out = samples["ts"] >= queries.BARS_HELD_OUT_FROM
    return samples[~is_held_out], samples[is_held_out]


def join_predictions(held_out, predictions, join_key):
    predictions_pdf = predictions.toPandas()
    merged = held_out.merge(predictions_pdf, on=join_key, validate="one_to_one")
    assert len(merged) == len(predictions_pdf) == len(held_out)
    return merged


def returns_to_prices(returns):
    return (100 * np.exp(np.cumsum(returns))).tolist()


def pinball_loss(actual, forecasts):
    residuals = [
        (level, actual - forecasts[name]) for name, level in QUANTILE_LEVELS.items()
    ]
    return np.mean(
        [
            np.maximum(level * residual, (level - 1) * residual)
            for level, residual in residuals
        ]
    )


def brier_score(y_true, y_prob):
    return ((y_true.astype(float) - y_prob) ** 2).mean()


def test_forecasts_have_90_percent_coverage_and_beat_pooled_quantiles(
    spark, sample_dir
):
    training, held_out = build_train_test_split(sample_dir, 20)
    scored = join_predictions(
        held_out, queries.close_forecast(spark, sample_dir), BAR_KEY
    )
    pooled_quantiles = {
        name: training["log_return"].quantile(level)
        for name, level in QUANTILE_LEVELS.items()
    }
    assert np.allclose(scored["actual"], scored["log_return"])
    assert scored["q50"].between(scored["q05"], scored["q95"]).all()
    assert 0.85 <= scored["actual"].between(scored["q05"], scored["q95"]).mean() <= 0.95
    assert pinball_loss(scored["actual"], scored) < pinball_loss(
        scored["actual"], pooled_quantiles
    )


def test_direction_model_is_as_accurate_as_previous_move_baseline(spark, sample_dir):
    training, held_out = build_train_test_split(sample_dir, 2)
    scored = join_predictions(
        held_out, queries.direction_model(spark, sample_dir), BAR_KEY
    )
    baseline = scored["last_move"].map(
        (training["log_return"] > 0).groupby(training["last_move"]).mean()
    )
    assert scored["went_up"].equals(scored["log_return"] > 0)
    assert brier_score(scored["went_up"], scored["p_up"]) <= 1.005 * brier_score(
        scored["went_up"], baseline
    )


def test_failure_model_beats_per_series_failure_rate(spark, sample_dir):
    samples = (
        pd.read_parquet(f"{sample_dir}/attempts.parquet")
        .query("attempt == 1")
        .drop_duplicates()
    )
    samples["fails"] = samples["error_text"].notna() | ~(samples["n_rows"] > 0)
    is_held_out = samples["finished_at"] >= queries.ATTEMPTS_HELD_OUT_FROM
    scored = join_predictions(
        samples[is_held_out],
        queries.load_failure_model(spark, sample_dir),
        ["run_id", "series_id"],
    )
    training = samples[~is_held_out]
    failure_stats = (
        training.groupby("series_id")["fails"]
        .agg(["sum", "count"])
        .reindex(scored["series_id"], fill_value=0)
    )
    baseline = (
        (failure_stats["sum"] + 3 * training["fails"].mean())
        / (failure_stats["count"] + 3)
    ).to_numpy()
    assert scored["failed"].equals(scored["fails"])
    assert brier_score(scored["failed"], scored["p_fail"]) <= brier_score(
        scored["failed"], baseline
    )


@pytest.mark.parametrize(
    ("model", "outcome"), [(forecast_returns, "actual"), (predict_direction, "went_up")]
)
def test_predictions_have_no_lookahead_and_are_independent_of_partitioning(
    spark, model, outcome
):
    closes = returns_to_prices(np.random.default_rng(0).normal(0, 0.01, 150))
    closes[30:34] = [None, 0.0, -1.0, closes[29]]

    def predict(prices):
        return (
            model(table(spark, "bars", history(1, prices)), day(121))
            .drop(outcome)
            .toArrow()
            .sort_by("ts")
        )

    with with_settings(spark, SPLIT_SETTINGS):
        perturbed = predict([*closes[:139], 1.0, 500.0, 2.0])
    assert predict(closes).slice(0, 20).equals(perturbed.slice(0, 20))


def test_failure_predictions_use_only_previously_finished_attempts(spark):
    series = table(spark, "series", [make_series(1), make_series(2)])
    prior_attempts = [
        make_attempt(run, n, 1, (run + n) % 3)
        for run, n in product(range(1, 9), (1, 2, 99))
    ]

    def predict(n_rows):
        attempts = table(
            spark,
            "attempts",
            prior_attempts * 2
            + [make_attempt(9, n, 1, n_rows) for n in (1, 2, 99, 100)],
        )
        return predict_failures(series, attempts, day(9)).drop("failed").toArrow()

    predictions_on_success = predict(10)
    assert predictions_on_success.drop_null().num_rows == 4
    assert_same_rows(predict(None), predictions_on_success)


def test_models_predict_with_empty_training_set(spark):
    bars = table(spark, "bars", history(1, [5.0] * 22))
    assert values(predict_direction(bars, day(0)), "p_up") == [(0.5,)] * 20
    assert (
        forecast_returns(bars, day(0)).where("q05 <= actual AND actual <= q95").count()
        == 2
    )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_clustering_matches_brute_force_optimum(spark, either_plan):
    rng = np.random.default_rng(3)
    returns_by_series = {
        n: rng.normal(rng.normal(0, 0.005), 0.01 * rng.uniform(0.5, 4), 30 + n).round(2)
        for n in range(8)
    }
    bars = [
        bar
        for n, returns in returns_by_series.items()
        for bar in history(n, returns_to_prices([0, *returns]))
    ]
    bars += [
        *history(9, returns_to_prices([0.01] * 30)),
        make_bar(1, day(5.5), None),
        make_bar(1, None, 3.0),
        make_bar(2, day(5.5), 0.0),
    ]
    result = (
        cluster_series(table(spark, "bars", bars)).toPandas().sort_values("series_id")
    )

    features = np.array(
        [
            (np.median(np.abs(returns)), np.mean(returns > 0))
            for returns in returns_by_series.values()
        ]
    )
    assert np.allclose(result[["typical_move", "up_share"]], features)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array([0, *labels]))
        for labels in product(range(4), repeat=7)
    )
    assert within_cluster_sum_of_squares(
        points, result["cluster_no"].to_numpy()
    ) == pytest.approx(min_wcss)
    assert result["cluster_no"].drop_duplicates().tolist() == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("steps", "clusters"),
    [
        ([2.0, 4.0, 2.0], [0, 1, 0]),
        ([2.0, 2.0], [0, 0]),
        ([2.0, 2.000001, 2.000002, 900.0], [0, 1, 2, 3]),
    ],
)
def test_small_inputs_get_one_cluster_per_distinct_point(spark, steps, clusters):
    bars = [bar for n, step in enumerate(steps) for bar in history(n, [1.0, step] * 16)]
    assert values(
        cluster_series(table(spark, "bars", bars)), "series_id", "cluster_no"
    ) == list(enumerate(clusters))


def test_regime_model_detects_only_injected_turbulence(spark, either_plan):
    rng = np.random.default_rng(0)
    true_labels = np.repeat([False, True, False, True, False], [150, 70, 120, 60, 100])
    switching = returns_to_prices(rng.normal(0, np.where(true_labels, 0.003, 0.001)))
    steady = returns_to_prices(rng.normal(0, 0.05, 500))
    switching[40], switching[180], switching[181] = switching[40] * 10, None, -1.0
    bars = (
        history(1, switching)
        + history(2, steady)
        + history(3, [1.0] * 30)
        + [make_bar(4, day(1), None)]
    )
    result = label_regimes(table(spark, "bars", bars)).toPandas().sort_values(BAR_KEY)

    assert len(result) == len(bars)
    turbulent = (result["regime"] == "turbulent").groupby(result["series_id"])
    assert (turbulent.get_group(1) == true_labels).mean() > 0.93
    assert turbulent.get_group(1).iloc[[180, 181]].all()
    assert turbulent.any().to_dict() == {1: True, 2: False, 3: False, 4: False}


def test_regimes_are_accurate_across_series_and_missing_prices(spark):
    rng = np.random.default_rng(1)
    bars = []
    true_labels = []
    for series_id in range(12):
        turbulent = np.repeat(
            np.arange(series_id, series_id + 4) % 2 == 0, rng.integers(80, 160, 4)
        )
        closes = list(
            returns_to_prices(
                rng.normal(0, np.where(turbulent, 3, 1) * 10 ** rng.uniform(-4, -2))
            )
        )
        closes[25:55] = [None] * 30
        bars += history(series_id, closes)
        true_labels += list(turbulent)
    result = label_regimes(table(spark, "bars", bars)).toPandas().sort_values(BAR_KEY)
    is_correct = (result["regime"] == "turbulent") == true_labels
    assert is_correct.groupby(result["series_id"]).mean().min() > 0.85
    assert is_correct[result["volatility"].isna()].mean() > 0.9
