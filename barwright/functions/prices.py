"""Price arithmetic and OHLCV aggregates for resampling bars."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    nanvl,
    rint,
    sort_array,
    try_divide,
    when,
)

_CHANGE_SCALE = 1e6


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, since the store contains neither."""
    # Infinity times zero is NaN. Unlike `when`, this lets Spark evaluate an expensive `value` only once.
    return nanvl(value + value * 0.0, lit(None))


def round_change(value: Column) -> Column:
    """Round to six decimals in double arithmetic: scale, round half to even, scale back.

    `round` and `bround` convert via a decimal string and differ near ties. Adding zero normalises -0.0 to 0.0.
    """
    return rint(value * _CHANGE_SCALE) / _CHANGE_SCALE + 0.0


def percent_change(value: Column, base: Column) -> Column:
    """Return the unrounded percentage change from `base`, or null if `base` is null or zero."""
    return try_divide(value - base, base) * 100


def compute_close_changes(close: Column, prev_close: Column) -> dict[str, Column]:
    """Return `close_change` and `close_change_pct`. Both are null if either close is null or `prev_close` is zero."""
    return {
        "close_change": when(prev_close != 0, round_change(close - prev_close)),
        "close_change_pct": round_change(percent_change(close, prev_close)),
    }


def row_median(values: Sequence[Column]) -> Column:
    """Return the row-wise median of an odd number of non-null values."""
    # Non-nullable elements let Spark sort primitive doubles instead of boxed ones.
    return sort_array(array(*[coalesce(value, lit(0.0)) for value in values]))[
        len(values) // 2
    ]


def first_non_null(col_name: str, order_by: str = "ts") -> Column:
    """Return an aggregate expression for the earliest non-null value of a column."""
    return min_by(col_name, when(col(col_name).isNotNull(), col(order_by)))


def last_non_null(col_name: str, order_by: str = "ts") -> Column:
    """Return an aggregate expression for the latest non-null value of a column."""
    return max_by(col_name, when(col(col_name).isNotNull(), col(order_by)))


def candle_aggregates() -> list[Column]:
    """Return the `n_bars` and OHLCV aggregates that roll a group of bars up into one candle."""
    return [
        count("*").alias("n_bars"),
        first_non_null("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_non_null("close").alias("close"),
        F.sum("volume").alias("volume"),
    ]
