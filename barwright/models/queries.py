"""Named queries that train a model on the tables in a data directory and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.models.clusters import cluster_series
from barwright.models.direction import predict_direction
from barwright.models.failures import predict_failures
from barwright.models.forecast import forecast_returns
from barwright.models.regimes import label_regimes
from barwright.sources.tables import read_table, read_tables

# Rows before these cutoffs are used for training; the rest are held out for prediction.
BARS_HELD_OUT_FROM = datetime(2024, 1, 1)
ATTEMPTS_HELD_OUT_FROM = datetime(2024, 1, 30)


def close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a prediction interval for each held-out bar's return."""
    return forecast_returns(read_table(spark, data_dir, "bars"), BARS_HELD_OUT_FROM)


def direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out bar closes above the previous close."""
    return predict_direction(read_table(spark, data_dir, "bars"), BARS_HELD_OUT_FROM)


def load_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out first attempt fails."""
    return predict_failures(
        *read_tables(spark, data_dir, "series", "attempts"), ATTEMPTS_HELD_OUT_FROM
    )


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into four clusters by the magnitude and direction of their returns."""
    return cluster_series(read_table(spark, data_dir, "bars"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every bar as calm or turbulent, using a volatility boundary fitted per series."""
    return label_regimes(read_table(spark, data_dir, "bars"))
