"""Named queries that compute reports and statistics from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import (
    baht,
    clipping,
    correlations,
    daily,
    factor,
    market,
    returns,
    similarity,
    windows,
)
from barwright.analytics.backtest import backtest_breakout_strategy
from barwright.analytics.risk import compute_basket_losses, value_at_risk
from barwright.analytics.splicing import splice_histories
from barwright.audits.duplicates import find_duplicate_groups
from barwright.operators.changes import filter_bars_by_series
from barwright.scale.scratch import create_scratch_folder
from barwright.sources.tables import read_table, read_tables, write_table


def report_asof_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bars to baht at the as-of rate, so weekend bars are priced and no rows are duplicated."""
    return baht.convert_at_latest_rate(*read_tables(spark, data_dir, "series", "bars"))


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by month: mean and last close, mean baht close, volume and month-over-month change."""
    return baht.compute_monthly_summary(*read_tables(spark, data_dir, "series", "bars"))


def fx_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each daily series' sensitivity to the USD/THB rate."""
    return baht.compute_rate_sensitivity(
        *read_tables(spark, data_dir, "series", "bars")
    )


def daily_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample intraday bars to daily candles."""
    return daily.resample_intraday(*read_tables(spark, data_dir, "series", "bars"))


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each daily series' close to every calendar day, covering weekends and outages."""
    series, bars = read_tables(spark, data_dir, "series", "bars")
    return daily.forward_fill_closes(
        daily.get_daily_closes(
            filter_bars_by_series(bars, daily.filter_daily_series(series))
        )
    )


def quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active series' latest close and its performance over a week, a month and a year."""
    return market.quote_board(*read_tables(spark, data_dir, "series", "bars"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.top_movers(*read_tables(spark, data_dir, "series", "bars"))


def exchange_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index per exchange, with counts of advancing and declining constituents."""
    return market.exchange_index(*read_tables(spark, data_dir, "series", "bars"))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and rolling volatility for every bar with a price."""
    return windows.rolling_stats(read_table(spark, data_dir, "bars"))


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-year high and low for every bar, and flag breakouts."""
    return windows.compute_trailing_range(read_table(spark, data_dir, "bars"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown and when it recovered."""
    return windows.compute_max_drawdowns(read_table(spark, data_dir, "bars"))


def clipped_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean return and volatility after removing outliers by sigma clipping."""
    return clipping.compute_clipped_stats(read_table(spark, data_dir, "bars"))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of bar-to-bar returns per exchange and interval."""
    return returns.compute_return_quantiles(
        *read_tables(spark, data_dir, "series", "bars")
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each daily series' three most correlated peers on the same exchange."""
    return correlations.find_correlated_peers(
        *read_tables(spark, data_dir, "series", "bars")
    )


def similar_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each daily series' five approximate nearest neighbours by return similarity, across all exchanges."""
    return similarity.find_similar_series(
        *read_tables(spark, data_dir, "series", "bars")
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily series' loading on the first principal component of returns."""
    return factor.compute_market_factor(*read_tables(spark, data_dir, "series", "bars"))


def continuous_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice duplicate series into one history per instrument and write the result to a separate table."""
    bars = read_table(spark, data_dir, "bars")
    return write_table(
        splice_histories(bars, find_duplicate_groups(bars)),
        create_scratch_folder(spark, "spliced"),
        "history",
    )


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' trades for a 20-bar breakout strategy with a 5 percent trailing stop."""
    return backtest_breakout_strategy(read_table(spark, data_dir, "bars"))


def baht_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily 95 percent value at risk in baht for each exchange's basket, and flag breaches."""
    return value_at_risk(
        compute_basket_losses(*read_tables(spark, data_dir, "series", "bars"))
    )
