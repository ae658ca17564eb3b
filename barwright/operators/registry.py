"""Plan loads from the registry: select the active series and resolve their sources and load depths."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, when

# Source keys in the registry: the bar feed (the default) and captured web charts.
FEED_ROUTE = "TV"
CHART_ROUTE = "TE"
BUILT_IN_ROUTES = (FEED_ROUTE, CHART_ROUTE)
UNKNOWN_ROUTE = "unknown"

INITIAL = "initial"
INCREMENTAL = "incremental"

# Feed interval codes. Intraday codes map to their duration in minutes.
INTRADAY_MINUTES = {
    "1": 1,
    "3": 3,
    "5": 5,
    "15": 15,
    "30": 30,
    "45": 45,
    "1H": 60,
    "2H": 120,
    "3H": 180,
    "4H": 240,
}
DAY, WEEK, MONTH = "Day", "Week", "Month"
FEED_INTERVALS = (*INTRADAY_MINUTES, DAY, WEEK, MONTH)

# Chart interval codes and their user-facing aliases.
CHART_DAY, CHART_WEEK = "1d", "1w"
CHART_INTERVALS = {
    DAY: CHART_DAY,
    WEEK: CHART_WEEK,
    CHART_DAY: CHART_DAY,
    CHART_WEEK: CHART_WEEK,
}

DEFAULT_RETRY_LIMIT = 3
DEFAULT_CHART_URL = "https://charts.example.invalid/"


@dataclass(frozen=True)
class Depths:
    """Lookback sizes for a run, in bars per series.

    An initial load reads the latest `initial_bars`. An incremental load reads the latest `recent_bars`
    to pick up revisions, then recomputes changes for the latest `refresh_bars`.
    """

    initial_bars: int = 2000
    recent_bars: int = 10
    refresh_bars: int = 10

    def __post_init__(self) -> None:
        if min(self.initial_bars, self.recent_bars, self.refresh_bars) < 1:
            raise ValueError(f"Depths must be at least 1: {self}")


DEFAULT_DEPTHS = Depths()


def route(routes: Collection[str] = BUILT_IN_ROUTES) -> Column:
    """Resolve a series' source key, defaulting to the feed if null or empty. Keys are case-sensitive."""
    source = coalesce(nullif("source", lit("")), lit(FEED_ROUTE))
    return when(source.isin(*routes), source).otherwise(UNKNOWN_ROUTE)


def retry_limit() -> Column:
    """Return a series' maximum number of load attempts per run."""
    return coalesce("retry_max", lit(DEFAULT_RETRY_LIMIT))


def load_mode() -> Column:
    """Return `initial` until a series has loaded once, then `incremental`. `last_success` is not a watermark."""
    return when(col("last_success").isNull(), INITIAL).otherwise(INCREMENTAL)


def filter_active_series(series: DataFrame) -> DataFrame:
    """Return the active series, treating a null `is_active` as inactive."""
    return series.filter("is_active")


def with_routes(
    series: DataFrame, routes: Collection[str] = BUILT_IN_ROUTES
) -> DataFrame:
    """Add `route` and `resolved_interval`, the source-specific interval code.

    The feed falls back to daily bars and charts to weekly bars. Other sources use the registered code unchanged.
    """
    interval_code = col("interval_code")
    source = col("route")
    resolved_interval = (
        when(
            source == FEED_ROUTE,
            when(interval_code.isin(*FEED_INTERVALS), interval_code).otherwise(DAY),
        )
        .when(
            source == CHART_ROUTE,
            when(interval_code == DAY, CHART_DAY).otherwise(CHART_WEEK),
        )
        .when(source != UNKNOWN_ROUTE, interval_code)
    )
    return series.withColumn("route", route(routes)).withColumn(
        "resolved_interval", resolved_interval
    )


def plan_loads(
    series: DataFrame,
    depths: Depths = DEFAULT_DEPTHS,
    routes: Collection[str] = BUILT_IN_ROUTES,
    chart_url: str = DEFAULT_CHART_URL,
) -> DataFrame:
    """Build the load plan for each active series. A null `depth` on a known route means no limit."""
    is_chart = col("route") == CHART_ROUTE
    depth = when(load_mode() == INCREMENTAL, depths.recent_bars).when(
        ~is_chart, depths.initial_bars
    )
    return with_routes(filter_active_series(series), routes).select(
        "series_id",
        "symbol",
        "exchange",
        "source",
        "last_success",
        "route",
        "resolved_interval",
        load_mode().alias("load_mode"),
        when(col("route") != UNKNOWN_ROUTE, depth).alias("depth"),
        when(is_chart, concat(lit(chart_url), "symbol")).alias("locator"),
        retry_limit().alias("retry_limit"),
    )


def get_series_for_source(plan: DataFrame, source: str) -> DataFrame:
    """Return the planned series for one source, with `interval_code` matching that source's landed rows."""
    return plan.filter(col("route") == source).withColumnRenamed(
        "resolved_interval", "interval_code"
    )
