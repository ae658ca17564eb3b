"""Reports that use one USD/THB rate per day, so rate joins never duplicate rows.

The rate tables have at most one row per calendar day, so they are safe to broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    date_sub,
    datediff,
    lag,
    least,
    regr_intercept,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from barwright.analytics.daily import (
    get_daily_closes,
    compute_daily_returns,
    forward_fill_closes,
)
from barwright.functions.prices import last_non_null, percent_change
from barwright.operators.changes import filter_bars_by_series
from barwright.operators.report import (
    USD_THB,
    RateSeries,
    with_baht_prices,
    with_calendar_keys,
)
from barwright.schemas import BAR_KEY, PRICES


def convert_at_latest_rate(
    series: DataFrame, bars: DataFrame, rates: RateSeries = USD_THB
) -> DataFrame:
    """Convert each bar's prices to baht at the latest daily rate on or before its date.

    Forward-filling the rates turns this as-of join into an equi-join. For bars after the last rate,
    the join key is capped at that rate's date.
    """
    daily_rates = get_daily_closes(bars.filter(rates.is_daily_rate()))
    filled_rates = forward_fill_closes(daily_rates).select(
        col("bar_day").alias("lookup_day"),
        date_sub("bar_day", "days_carried").alias("rate_day"),
        col("close").alias("rate"),
    )
    last_rate_day = daily_rates.select(F.max("bar_day")).scalar()
    dated_bars = with_calendar_keys(
        filter_bars_by_series(bars.filter(rates.is_converted()), series)
    )
    with_rates = dated_bars.withColumn(
        "lookup_day", least("bar_day", last_rate_day)
    ).join(broadcast(filled_rates), "lookup_day", "left")
    rate_age = datediff("bar_day", "rate_day").alias("rate_age_days")
    return with_baht_prices(with_rates).select(
        *BAR_KEY, "rate_day", "rate", rate_age, *[f"{name}_thb" for name in PRICES]
    )


def compute_monthly_summary(
    series: DataFrame, bars: DataFrame, rates: RateSeries = USD_THB
) -> DataFrame:
    """Aggregate each registered series by month: mean and last close, mean baht close, volume and monthly change."""
    daily_rates = get_daily_closes(bars.filter(rates.is_daily_rate())).select(
        "bar_day", col("close").alias("rate")
    )
    with_rates = with_calendar_keys(bars.dropna(subset=BAR_KEY)).join(
        broadcast(daily_rates), "bar_day", "left"
    )
    monthly = with_rates.groupBy("series_id", "bar_month").agg(
        count("*").alias("n_bars"),
        avg("close").alias("avg_close"),
        last_non_null("close").alias("last_close"),
        F.sum("volume").alias("volume"),
        avg(when(rates.is_converted(), col("close") * col("rate"))).alias(
            "avg_close_thb"
        ),
    )
    window = Window.partitionBy("series_id").orderBy("bar_month")
    is_consecutive = add_months(lag("bar_month").over(window), 1) == col("bar_month")
    change = percent_change(
        col("last_close"), when(is_consecutive, lag("last_close").over(window))
    )
    return monthly.withColumn("month_change_pct", change).join(
        series.select("series_id"), "series_id"
    )


def compute_rate_sensitivity(
    series: DataFrame, bars: DataFrame, min_days: int = 20, rates: RateSeries = USD_THB
) -> DataFrame:
    """Regress each daily series' returns on FX returns (OLS), skipping series where either is constant."""
    rate_returns = compute_daily_returns(
        series.filter(rates.is_daily_rate()), bars.filter(rates.is_daily_rate())
    )
    pairs = compute_daily_returns(
        series, bars.filter(rates.is_converted())
    ).withColumnRenamed("log_return", "y")
    pairs = pairs.join(
        broadcast(rate_returns.select("bar_day", col("log_return").alias("x"))),
        "bar_day",
    )
    fits = pairs.groupBy("series_id").agg(
        count("*").alias("n_days"),
        regr_intercept("y", "x").alias("alpha"),
        regr_slope("y", "x").alias("beta"),
        try_divide(covar_pop("y", "x") ** 2, var_pop("y") * var_pop("x")).alias(
            "r_squared"
        ),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("both_vary"),
    )
    return fits.filter((col("n_days") >= min_days) & col("both_vary")).drop("both_vary")
