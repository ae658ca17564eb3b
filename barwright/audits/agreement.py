"""Reconcile the stored bars with other sources of the same prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from barwright.analytics.daily import get_daily_closes, filter_daily_series
from barwright.functions.prices import candle_aggregates
from barwright.functions.times import week_of
from barwright.operators.changes import filter_bars_by_series
from barwright.operators.feed import get_landed_bars
from barwright.operators.registry import (
    CHART_ROUTE,
    FEED_ROUTE,
    WEEK,
    plan_loads,
    route,
    get_series_for_source,
)
from barwright.scale.joins import join_series, lookup_join
from barwright.scale.scratch import materialize
from barwright.schemas import BAR_KEY, MEASURES, PRICES


def reconcile_feed_with_store(
    series: DataFrame, bars: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count matching, revised, feed-only and store-only bars per feed series, within the feed's time range."""
    plan = plan_loads(series)
    landed = materialize(
        get_landed_bars(plan, feed).select(*BAR_KEY, struct(*MEASURES).alias("landed"))
    )
    time_ranges = landed.groupBy("series_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    stored = join_series(bars.dropna(subset=BAR_KEY), time_ranges).filter(
        "ts BETWEEN first_ts AND last_ts"
    )
    joined = landed.join(
        stored.select(*BAR_KEY, struct(*MEASURES).alias("stored")), BAR_KEY, "full"
    )

    is_revised = col("landed") != col("stored")
    counts = joined.groupBy("series_id").agg(
        count_if(~is_revised).alias("n_same"),
        count_if(is_revised).alias("n_revised"),
        count_if(col("stored").isNull()).alias("n_feed_only"),
        count_if(col("landed").isNull()).alias("n_store_only"),
        F.min(when(is_revised, col("ts"))).alias("oldest_revised"),
    )
    return (
        get_series_for_source(plan, FEED_ROUTE)
        .select("series_id")
        .join(counts, "series_id", "left")
        .fillna(0)
    )


def reconcile_weekly_with_daily(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each weekly bar with the candle aggregated from the same instrument's daily bars for that week."""
    join_keys = ["symbol", "exchange"]
    daily_ids = filter_daily_series(series).select(
        *join_keys, col("series_id").alias("daily_id")
    )
    weekly_series = series.filter(col("interval_code") == WEEK)
    pairs = materialize(
        weekly_series.join(daily_ids, join_keys).select("series_id", "daily_id")
    )

    with_week = bars.dropna(subset=BAR_KEY).select(
        *BAR_KEY, *MEASURES, week_of("ts").alias("week")
    )
    weekly_bars = materialize(join_series(with_week, pairs))
    daily_bars = filter_bars_by_series(
        with_week, pairs.select(col("daily_id").alias("series_id"))
    )
    resampled = daily_bars.groupBy("series_id", "week").agg(*candle_aggregates())
    resampled = resampled.select(
        col("series_id").alias("daily_id"),
        "week",
        "n_bars",
        struct(*PRICES).alias("daily"),
    )

    daily = col("daily")
    status = (
        when(daily.isNull(), "no_days")
        .when(daily == struct(*PRICES), "agrees")
        .otherwise("differs")
    )
    return lookup_join(
        weekly_bars, materialize(resampled), ["daily_id", "week"], "left", spread=["ts"]
    ).select(
        *BAR_KEY,
        coalesce("n_bars", lit(0)).alias("n_days"),
        *[daily[name].alias(f"daily_{name}") for name in PRICES],
        status.alias("verdict"),
    )


def reconcile_feed_with_charts(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare daily closes for each pair of feed and chart series with the same name."""

    def select_source_series(source: str, prefix: str) -> DataFrame:
        source_series = filter_daily_series(series).filter(route() == source)
        return source_series.select(
            "name", col("series_id").alias(f"{prefix}_series_id")
        )

    pair_key = ["tv_series_id", "te_series_id"]
    name_matches = lookup_join(
        select_source_series(FEED_ROUTE, "tv"),
        select_source_series(CHART_ROUTE, "te"),
        ["name"],
        spread=["tv_series_id"],
    )
    pairs = materialize(name_matches.select(*pair_key))
    series_ids = pairs.select(explode(array(*pair_key)).alias("series_id")).distinct()
    closes = materialize(get_daily_closes(filter_bars_by_series(bars, series_ids)))
    totals = closes.groupBy("series_id").count()

    feed_closes = closes.toDF("tv_series_id", "bar_day", "tv_close")
    feed_days = lookup_join(feed_closes, pairs, ["tv_series_id"], spread=["bar_day"])
    common_days = feed_days.join(
        closes.toDF("te_series_id", "bar_day", "te_close"), ["te_series_id", "bar_day"]
    )
    difference = F.abs(col("tv_close") - col("te_close"))
    overlap_stats = common_days.groupBy(*pair_key).agg(
        count("*").alias("n_both"),
        count_if(difference > 0).alias("n_different"),
        F.max(difference).alias("max_abs_diff"),
        min_by("bar_day", struct(-difference, "bar_day")).alias("worst_day"),
    )
    return (
        pairs.join(overlap_stats, pair_key, "left")
        .join(totals.toDF("tv_series_id", "n_tv"), "tv_series_id", "left")
        .join(totals.toDF("te_series_id", "n_te"), "te_series_id", "left")
        .fillna(0, ["n_both", "n_different", "n_tv", "n_te"])
        .withColumns(
            {f"{total}_only": col(total) - col("n_both") for total in ("n_tv", "n_te")}
        )
        .select(
            *pair_key,
            "n_both",
            "n_tv_only",
            "n_te_only",
            "n_different",
            "max_abs_diff",
            "worst_day",
        )
    )
