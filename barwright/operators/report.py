"""Build the market report: every series with its bars, calendar keys and THB prices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from barwright.functions.times import day_of, month_of
from barwright.scale.joins import join_series, lookup_join
from barwright.schemas import BAR_KEY, INSTRUMENT_KEY, PRICES

CONVERTED_COLUMNS = [*PRICES, "close_change"]

# Column names mapped to report headers, in output order.
REPORT_HEADERS = {
    "series_id": "ID",
    "name": "Name",
    "symbol": "Symbol",
    "exchange": "Exchange",
    "interval_code": "Interval",
    "ts": "DateTime",
    "bar_day": "Date",
    "bar_month": "YM1",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "close_change": "CloseChange",
    "close_change_pct": "CloseChangePct",
    "volume": "Volume",
    "currency": "Currency",
    "unit": "Unit",
    "rate": "1USD_THB",
    "open_thb": "Open_THB",
    "high_thb": "High_THB",
    "low_thb": "Low_THB",
    "close_thb": "Close_THB",
    "close_change_thb": "CloseChange_THB",
}


@dataclass(frozen=True)
class RateSeries:
    """Ids of the daily USD/THB series used for conversion and of all USD/THB series, which are not converted."""

    daily_id: int = 1
    unconverted_ids: tuple[int, ...] = (1, 2)

    def is_daily_rate(self) -> Column:
        """Check whether a row belongs to the daily rate series."""
        return col("series_id") == self.daily_id

    def is_converted(self) -> Column:
        """Check whether a row's prices should be converted. Its currency is ignored."""
        return ~col("series_id").isin(*self.unconverted_ids)


USD_THB = RateSeries()


def select_series_attributes(series: DataFrame) -> DataFrame:
    """Select the series columns included in the report."""
    return series.select("series_id", "name", *INSTRUMENT_KEY, "currency", "unit")


def _get_series_without_bars(series: DataFrame, bars: DataFrame) -> DataFrame:
    return select_series_attributes(series).join(
        bars.select("series_id").distinct(), "series_id", "left_anti"
    )


def left_join_series_to_bars(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Left join the registry to the bars. A series without bars keeps one row with null bar columns.

    Spark can't broadcast the preserved side of an outer join and would shuffle all bars by series. To avoid
    that, this unions an inner join with an anti join against the bars' distinct series ids.
    """
    return join_series(bars, select_series_attributes(series)).unionByName(
        _get_series_without_bars(series, bars), allowMissingColumns=True
    )


def with_calendar_keys(bars: DataFrame) -> DataFrame:
    """Add `bar_day` and `bar_month` (first day of the month), reusing the `bar_month` partition column if present."""
    month = col("bar_month") if "bar_month" in bars.columns else month_of("ts")
    return bars.withColumns({"bar_day": day_of("ts"), "bar_month": month})


def with_same_day_rate(
    df: DataFrame,
    bars: DataFrame,
    rates: RateSeries = USD_THB,
    n_rate_bars: int | None = None,
) -> DataFrame:
    """Add `rate`, the close of a rate bar on the same calendar day.

    No match gives null, and multiple matches give one row each. If both sides have `bar_month`, a filter on it
    is pushed down to both scans. Pass `n_rate_bars`, if known, to avoid counting the rate bars.
    """
    partition_keys = (
        ["bar_month"] if "bar_month" in {*df.columns} & {*bars.columns} else []
    )
    rate_bars = bars.filter(rates.is_daily_rate() & col("ts").isNotNull())
    daily_rates = rate_bars.select(
        day_of("ts").alias("_rate_day"), *partition_keys, col("close").alias("rate")
    )
    keyed_df = df.withColumn("_rate_day", when(rates.is_converted(), day_of("ts")))
    joined_df = lookup_join(
        keyed_df,
        daily_rates,
        ["_rate_day", *partition_keys],
        "left",
        spread=BAR_KEY,
        lookup_rows=n_rate_bars,
    )
    return joined_df.drop("_rate_day")


def with_baht_prices(df: DataFrame) -> DataFrame:
    """Add unrounded `_thb` columns for the prices and close change. Volume and percentages are not converted."""
    return df.withColumns(
        {f"{name}_thb": col(name) * col("rate") for name in CONVERTED_COLUMNS}
    )


def build_report(
    series: DataFrame,
    bars: DataFrame,
    rates: RateSeries = USD_THB,
    *,
    raw_bars: DataFrame | None = None,
    n_rate_bars: int | None = None,
) -> DataFrame:
    """Build the report with its output headers. Row order is not guaranteed.

    If `bars` is expensive to compute, pass `raw_bars` with the same keys and closes for the series and rate lookups.
    """
    lookup_bars = bars if raw_bars is None else raw_bars
    bars_with_rates = with_same_day_rate(
        with_calendar_keys(join_series(bars, select_series_attributes(series))),
        lookup_bars,
        rates,
        n_rate_bars,
    )
    report_df = with_baht_prices(bars_with_rates).unionByName(
        _get_series_without_bars(series, lookup_bars), allowMissingColumns=True
    )
    return report_df.select(
        *[col(name).alias(header) for name, header in REPORT_HEADERS.items()]
    )


def create_report_view(
    series: DataFrame,
    bars: DataFrame,
    name: str = "market_report",
    rates: RateSeries = USD_THB,
) -> DataFrame:
    """Register the report as a temporary view for `spark.sql` and return it."""
    build_report(series, bars, rates).createOrReplaceTempView(name)
    return bars.sparkSession.table(name)
