"""Named queries that audit the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from barwright.audits import (
    agreement,
    bars,
    coverage,
    duplicates,
    feed_volume,
    loads,
    revisions,
)
from barwright.scale.scratch import create_scratch_folder
from barwright.sources.tables import read_table, read_tables, write_table


def bar_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bars that fail quality checks and read them back, listing every failed check."""
    _, invalid = bars.quarantine_faulty_bars(
        read_table(spark, data_dir, "bars"), create_scratch_folder(spark, "quality")
    )
    return invalid.select("bar_id", "series_id", "ts", "faults")


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in stored histories, such as those left by an outage longer than the incremental lookback."""
    return bars.find_gaps(*read_tables(spark, data_dir, "series", "bars"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that are outliers among neighbouring bars, such as those with a misplaced decimal point."""
    return bars.find_spikes(read_table(spark, data_dir, "bars"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars with an unchanged close, which indicate a stale source."""
    return bars.find_stale_price_runs(read_table(spark, data_dir, "bars"))


def change_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which series need a rebuild because close changes are missing or wrong after the regular refresh."""
    return bars.audit_close_changes(*read_tables(spark, data_dir, "series", "bars"))


def duplicate_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series that store the same instrument, linked transitively by overlapping history."""
    return duplicates.find_duplicate_groups(read_table(spark, data_dir, "bars"))


def feed_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed bars with stored bars for each feed series."""
    return agreement.reconcile_feed_with_store(
        *read_tables(spark, data_dir, "series", "bars", "feed")
    )


def weekly_daily_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each weekly bar with the daily bars of the same instrument."""
    return agreement.reconcile_weekly_with_daily(
        *read_tables(spark, data_dir, "series", "bars")
    )


def cross_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed and chart closes for instruments tracked through both sources."""
    return agreement.reconcile_feed_with_charts(
        *read_tables(spark, data_dir, "series", "bars")
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each feed bar to a history table and read it back."""
    history = revisions.build_revision_history(read_table(spark, data_dir, "feed"))
    return write_table(
        history, create_scratch_folder(spark, "revisions"), "bar_history"
    )


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each active series' high-water mark, lag and latest logged status."""
    return coverage.audit_freshness(
        *read_tables(spark, data_dir, "series", "bars", "run_log")
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and landed rows that reference no registered series. The store has no foreign keys."""
    tables = {
        name: read_table(spark, data_dir, name) for name in coverage.REFERENCING_TABLES
    }
    return coverage.find_orphans(read_table(spark, data_dir, "series"), tables)


def fx_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the days on which the report's FX rate is unique, missing or duplicated."""
    return coverage.audit_rate_coverage(*read_tables(spark, data_dir, "series", "bars"))


def load_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged successes, errors and failures by day and source, with totals."""
    return loads.compute_health_rollup(
        *read_tables(spark, data_dir, "series", "run_log")
    )


def log_load_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct individual loads from the run log, which has no run id."""
    return loads.build_load_episodes(read_table(spark, data_dir, "run_log"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' streaks of consecutive failed loads and their recovery times."""
    return loads.failure_streaks(read_table(spark, data_dir, "run_log"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged errors by normalised message to identify common causes."""
    return loads.error_signatures(read_table(spark, data_dir, "run_log"))


def retry_wait_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backoff time with the number of loads that succeeded on retry, per run and exchange."""
    return loads.compute_retry_costs(
        *read_tables(spark, data_dir, "series", "attempts")
    )


def distinct_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct bar counts in the feed; the remaining rows are redeliveries."""
    return feed_volume.estimate_distinct_bars_by_day(
        read_table(spark, data_dir, "feed")
    )


def feed_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the instruments that account for at least a thousandth of the feed."""
    return feed_volume.find_heavy_hitters(read_table(spark, data_dir, "feed"))
