"""Cross-table completeness checks: stale series, orphaned rows, and days without an exchange rate."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    trim,
    upper,
    when,
)

from barwright.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    floor_divide,
    micros_between,
)
from barwright.operators.outcomes import series_ref
from barwright.operators.registry import filter_active_series
from barwright.operators.report import USD_THB, RateSeries
from barwright.scale.joins import join_series

# For each table, its foreign key columns and the series registry columns that they reference.
_SERIES_FOREIGN_KEYS = {
    "bars": (["series_id"], ["series_id"]),
    "loader_rows": (["series_id"], ["series_id"]),
    "attempts": (["series_id"], ["series_id"]),
    "run_log": (["series_ref"], ["series_id"]),
    "feed": (["symbol", "exchange"], ["symbol", "exchange"]),
    "captures": (["symbol"], ["symbol"]),
}
REFERENCING_TABLES = tuple(_SERIES_FOREIGN_KEYS)


def audit_freshness(
    series: DataFrame, bars: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Report each active series' bar time range, lag behind the latest successful load, and last log entry."""
    time_ranges = bars.groupBy("series_id").agg(
        count("ts").alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    latest_logs = run_log.groupBy("series_ref").agg(
        max_by("status", "log_id").alias("last_status"),
        max_by("message", "log_id").alias("last_message"),
    )
    latest_success = filter_active_series(series).select(F.max("last_success")).scalar()
    lag = floor_divide(micros_between("last_success", latest_success), MICROS_PER_HOUR)
    return (
        filter_active_series(series)
        .select("series_id", series_ref(), lag.alias("hours_behind"))
        .join(time_ranges, "series_id", "left")
        .join(latest_logs, "series_ref", "left")
        .fillna({"n_bars": 0})
        .select(
            "series_id",
            "n_bars",
            "first_ts",
            "last_ts",
            "hours_behind",
            "last_status",
            "last_message",
        )
    )


def find_orphans(series: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per `ref` with no exact match in the registry, for each of the given `REFERENCING_TABLES`."""
    orphan_dfs = []
    for name, df in tables.items():
        foreign_key, registry_key = _SERIES_FOREIGN_KEYS[name]
        ref = when(col(foreign_key[0]).isNotNull(), concat_ws("|", *foreign_key))
        counts = df.groupBy(ref.alias("ref")).agg(count("*").alias("n_rows"))
        registered_refs = series.select(
            concat_ws("|", *registry_key).alias("ref")
        ).distinct()
        unmatched = counts.join(registered_refs, "ref", "left_anti")
        orphan_dfs.append(
            unmatched.fillna({"ref": "(null)"}).withColumn("table_name", lit(name))
        )
    return (
        reduce(DataFrame.unionByName, orphan_dfs)
        .groupBy("table_name", "ref")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def audit_rate_coverage(
    series: DataFrame, bars: DataFrame, rates: RateSeries = USD_THB
) -> DataFrame:
    """Check each day for a missing rate (no THB prices in the report) or duplicate rates (join fan-out)."""
    with_day = bars.dropna(subset=["series_id", "ts"]).withColumn(
        "bar_day", day_of("ts")
    )
    is_usd = upper(trim("currency")).eqNullSafe("USD").alias("is_usd")
    converted = join_series(
        with_day, series.filter(rates.is_converted()).select("series_id", is_usd)
    )
    daily_counts = converted.groupBy("bar_day").agg(
        count("*").alias("n_bars"), count_if(~col("is_usd")).alias("n_not_usd")
    )
    rate_counts = with_day.filter(rates.is_daily_rate()).groupBy("bar_day")
    rate_counts = rate_counts.agg(
        count("*").alias("n_rate_bars"), count("close").alias("n_rates")
    )
    coverage_columns = {
        "n_report_rows": col("n_bars") * greatest("n_rate_bars", lit(1)),
        "coverage": when(col("n_rates") == 0, "missing")
        .when(col("n_rate_bars") > 1, "repeated")
        .otherwise("ok"),
    }
    return (
        daily_counts.join(rate_counts, "bar_day", "left")
        .fillna(0)
        .withColumns(coverage_columns)
    )
