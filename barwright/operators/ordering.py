"""Rank each series' bars by time and select the latest. Bars with a null `series_id` or `ts` are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barwright.scale.sequences import (
    RunningAggregate,
    latest_n_per_key,
    build_series_sequences,
)
from barwright.schemas import BAR_KEY


def get_latest_bars(bars: DataFrame, n_bars: int) -> DataFrame:
    """Return the latest `n_bars` bars of each series, regardless of age, with `recency` 1 for the latest."""
    return latest_n_per_key(bars.dropna(subset=BAR_KEY), ["series_id"], "ts", n_bars)


def with_row_numbers(
    bars: DataFrame, measured_on: DataFrame | None = None
) -> DataFrame:
    """Add per-series row numbers: `ordinal` counts from the oldest bar and `recency` from the latest."""
    increment = lit(1)
    sequences = build_series_sequences(bars, measured_on)
    return sequences.running(
        ordinal=RunningAggregate("sum", increment),
        recency=RunningAggregate("sum", increment, reverse=True),
    ).rows
