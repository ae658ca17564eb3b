"""Summaries of the stored bars, one row per series and month, that let jobs prune the months they read.

A summary holds the month's bar count, its first and last closes, and the position of the latest stale change (a stored
value that differs from the recomputed one). That is enough to locate a series' latest bars, the bar preceding any
month, and every stale change without scanning the bar files.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from barwright.functions.prices import compute_close_changes
from barwright.functions.times import month_of
from barwright.operators.registry import INITIAL
from barwright.schemas import BAR_KEY, CHANGES, DOUBLE, INT, LONG, TEXT, TIME, schema_of

# `stale_recency` counts back from 1 at the month's latest bar. The change columns hold the first bar's stored values.
MONTH_SUMMARY_SCHEMA = schema_of(
    series_id=LONG,
    month=TEXT,
    n_bars=LONG,
    stale_recency=INT,
    first_close=DOUBLE,
    **dict.fromkeys(CHANGES, DOUBLE),
    last_ts=TIME,
    last_close=DOUBLE,
)

STALE_ORDINAL = "stale_ordinal"


def _series_month_window() -> WindowSpec:
    return Window.partitionBy("series_id").orderBy("month")


def _is_stale(close_column: str, prev_close: Column) -> Column:
    """Check whether the changes from `prev_close` to `close_column` are defined and differ from the stored values."""
    recomputed = compute_close_changes(col(close_column), prev_close)
    differs = struct(*[recomputed[name].alias(name) for name in CHANGES]) != struct(
        *CHANGES
    )
    return recomputed["close_change"].isNotNull() & differs


def with_stale_ordinal(bars: DataFrame, month_window: WindowSpec) -> DataFrame:
    """Add `stale_ordinal`: the bar's row number within its series and month if its changes are stale, otherwise null."""
    is_stale = _is_stale("close", lag("close").over(month_window))
    return bars.withColumn(
        STALE_ORDINAL, when(is_stale, row_number().over(month_window))
    )


def summarize_months(bars: DataFrame) -> DataFrame:
    """Summarize bars by series and `month`. A precomputed `stale_ordinal` avoids the shuffle needed to derive it.

    A single series has few enough bars per month to use a plain window.
    """
    monthly_bars = bars.dropna(subset=BAR_KEY).withColumn("month", month_of("ts"))
    if STALE_ORDINAL not in bars.columns:
        monthly_bars = with_stale_ordinal(
            monthly_bars, Window.partitionBy("series_id", "month").orderBy("ts")
        )
    return (
        monthly_bars.groupBy("series_id", "month")
        .agg(
            count("*").alias("n_bars"),
            (count("*") - F.max(STALE_ORDINAL) + 1).cast(INT).alias("stale_recency"),
            min_by("close", "ts").alias("first_close"),
            *[min_by(name, "ts").alias(name) for name in CHANGES],
            F.max("ts").alias("last_ts"),
            max_by("close", "ts").alias("last_close"),
        )
        .withColumn("month", col("month").cast("string"))
    )


def _with_first_bar_staleness(summaries: DataFrame) -> DataFrame:
    """Extend `stale_recency` to cover each month's first bar, whose changes depend on an earlier month."""
    first_is_stale = _is_stale(
        "first_close", lag("last_close").over(_series_month_window())
    )
    return summaries.withColumn(
        "stale_recency", coalesce("stale_recency", when(first_is_stale, col("n_bars")))
    )


def find_months_to_refresh(
    summaries: DataFrame, plan: DataFrame, refresh_bars: int, revised: DataFrame | None
) -> DataFrame:
    """Return the planned series that need a refresh, with their `load_mode` and each `month` the refresh covers.

    A series needs a refresh if it has `revised` bars or a stale change within its refresh scope.
    """
    n_newer = F.sum("n_bars").over(
        _series_month_window().rowsBetween(1, Window.unboundedFollowing)
    )
    months = _with_first_bar_staleness(summaries).withColumn(
        "n_newer", coalesce(n_newer, lit(0))
    )
    if revised is not None:
        # Treat a revised bar like a stale latest bar, so it triggers a refresh of its series.
        revised_months = revised.select(
            "series_id", month_of("ts").cast("string").alias("month")
        ).distinct()
        revised_months = revised_months.withColumns(
            {"n_newer": lit(0), "stale_recency": lit(1)}
        )
        months = months.unionByName(revised_months, allowMissingColumns=True)
    months = months.join(plan.select("series_id", "load_mode"), "series_id")

    recency_offset = when(col("load_mode") == INITIAL, -float("inf")).otherwise(
        col("n_newer")
    )
    needs_refresh = bool_or(recency_offset + col("stale_recency") <= refresh_bars).over(
        Window.partitionBy("series_id")
    )
    months_to_refresh = months.withColumn("is_due", needs_refresh).filter(
        col("is_due") & (recency_offset <= refresh_bars)
    )
    return months_to_refresh.select("series_id", "load_mode", "month")


def find_adjacent_months(summaries: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the months needed to recompute the changes around `incoming` bars.

    Within each series, `is_read` is true for a month that receives a bar or follows one that does.
    The other rows are the months immediately before those, for which only `last_ts` and `last_close` are needed.
    """
    affected_months = incoming.select(
        "series_id", month_of("ts").cast("string").alias("month")
    ).distinct()
    stored_months = summaries.join(affected_months, "series_id", "left_semi")
    months = stored_months.join(
        affected_months.withColumn("is_touched", lit(True)),
        ["series_id", "month"],
        "full",
    )
    needs_read = coalesce(
        "is_touched", lag("is_touched").over(_series_month_window()), lit(False)
    )
    months = months.withColumn("is_read", needs_read).withColumn(
        "is_before", lead("is_read").over(_series_month_window())
    )
    return months.filter("is_read OR is_before").select(
        "series_id", "month", "is_read", "last_ts", "last_close"
    )


def find_months_to_recompute(
    summaries: DataFrame, series: DataFrame, revised: DataFrame
) -> DataFrame:
    """Return the months of `series` in which a bar or change may differ after the `revised` bars are merged.

    These months receive a bar, follow a month whose last close is revised, or contain a stale change. Each row has the
    month start as `ts` and the preceding post-merge close as `close_before`, so it can be recomputed independently.
    """
    last_revised_bars = revised.groupBy("series_id", month_of("ts").alias("month"))
    last_revised_bars = last_revised_bars.agg(
        F.max("ts").alias("new_ts"), max_by("close", "ts").alias("new_close")
    )
    stored_months = summaries.join(series, "series_id", "left_semi")
    months = stored_months.join(
        last_revised_bars.withColumn("month", col("month").cast("string")),
        ["series_id", "month"],
        "full",
    )

    has_revised_bars = col("new_ts").isNotNull()
    is_last_bar_revised = coalesce(col("new_ts") >= col("last_ts"), has_revised_bars)
    final_close = when(is_last_bar_revised, col("new_close")).otherwise(
        col("last_close")
    )
    last_close_differs = col("last_ts").isNull() | ~final_close.eqNullSafe(
        col("last_close")
    )
    columns_to_lag = {
        "close_before": final_close,
        "follows_revised": last_close_differs,
    }
    months = months.withColumns(
        {
            name: lag(value).over(_series_month_window())
            for name, value in columns_to_lag.items()
        }
    )
    is_stale = col("stale_recency").isNotNull() | _is_stale(
        "first_close", col("close_before")
    )
    months_to_recompute = months.filter(
        has_revised_bars | col("follows_revised") | is_stale
    )
    return months_to_recompute.select(
        "series_id", col("month").cast(TIME).alias("ts"), "close_before"
    )
