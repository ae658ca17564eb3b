"""Historical-simulation value at risk (VaR) in baht for an equal-weighted basket of each exchange's daily series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    count,
    lag,
    lit,
    size,
    sort_array,
)

from barwright.analytics.baht import convert_at_latest_rate
from barwright.analytics.daily import get_daily_closes, filter_daily_series
from barwright.schemas import BAR_KEY

# Floating-point tolerance: a loss must exceed VaR by more than this to count as a breach.
_EPSILON = 1e-12


def compute_basket_losses(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the mean baht `loss` per exchange and day over the `n_series` with a current and a previous price."""
    converted = convert_at_latest_rate(filter_daily_series(series), bars).filter(
        "rate > 0 AND close_thb > 0"
    )
    prices = get_daily_closes(
        converted.select(*BAR_KEY, col("close_thb").alias("close"))
    )
    prev_close = lag("close").over(Window.partitionBy("series_id").orderBy("bar_day"))
    losses = prices.withColumn("loss", 1 - col("close") / prev_close).dropna(
        subset=["loss"]
    )
    with_exchange = losses.join(series.select("series_id", "exchange"), "series_id")
    return with_exchange.groupBy("exchange", "bar_day").agg(
        count("*").alias("n_series"), avg("loss").alias("loss")
    )


def value_at_risk(
    losses: DataFrame, window_days: int = 250, exceedance_period: int = 20
) -> DataFrame:
    """Compute VaR for each row of `compute_basket_losses` from the preceding `window_days` rows.

    VaR is the loss at tail probability 1/`exceedance_period`. `expected_shortfall` is the mean of the tail losses,
    including the VaR itself, and `breach` flags days whose loss exceeds VaR. Days with fewer than `exceedance_period`
    prior observations are dropped. Each exchange has at most one row per day, which bounds the window partition size.
    """
    frame = (
        Window.partitionBy("exchange").orderBy("bar_day").rowsBetween(-window_days, -1)
    )
    windowed = losses.withColumn("earlier", collect_list("loss").over(frame)).filter(
        size("earlier") >= exceedance_period
    )
    tail_size = ceil(size("earlier") / exceedance_period).cast("int")
    windowed = windowed.withColumn(
        "worst", F.slice(sort_array("earlier", asc=False), 1, tail_size)
    )
    return windowed.select(
        *losses.columns,
        size("earlier").cast("long").alias("n_days"),
        array_min("worst").alias("value_at_risk"),
        (
            aggregate("worst", lit(0.0), lambda total, loss: total + loss) / tail_size
        ).alias("expected_shortfall"),
        (col("loss") - array_min("worst") > _EPSILON).alias("breach"),
    )
