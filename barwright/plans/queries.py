"""Named queries that run a job end to end on a working copy of a data folder and return the stored result."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from barwright.functions.times import time_literal
from barwright.operators.adapters import Sources, deduplicate_deliveries
from barwright.operators.ordering import with_row_numbers
from barwright.operators.outcomes import should_attempt_load, series_ref
from barwright.operators.registry import DAY, WEEK, load_mode, plan_loads
from barwright.plans import exports, staging
from barwright.plans.bars import backfill_gaps, load_rows, refresh_changes
from barwright.plans.csv_import import import_csv
from barwright.plans.ingest import IngestRun, run_ingest
from barwright.plans.registry import register_series, record_last_successes
from barwright.plans.report_table import ReportTable
from barwright.plans.run_log import log_attempts
from barwright.plans.status import get_store_status
from barwright.plans.working_copy import RUN_TIME, working_copy
from barwright.scale.jobs import run_concurrently
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize, create_scratch_folder
from barwright.schemas import BAR_KEY, CHANGES, MEASURES
from barwright.sources.csv_export import read_export
from barwright.sources.store import Store
from barwright.sources.tables import read_table, read_tables, write_table

EARLIER_RUN_TIME = datetime(2024, 1, 28)


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both sources in a single run and return the stored bars."""
    store = run_ingest(
        spark, working_copy(spark, data_dir, "series", "bars").root, data_dir, RUN_TIME
    )
    return store.read_bars().dropna(subset=BAR_KEY)


def ingest_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after the bars are written, restart it, and return the status of each active series."""
    store = working_copy(spark, data_dir, "series", "bars")
    next(
        IngestRun(
            store, Sources(*read_tables(spark, data_dir, "feed", "captures")), RUN_TIME
        ).steps()
    )
    return get_store_status(run_ingest(spark, store.root, data_dir, RUN_TIME))


def ingest_two_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the data in two incremental runs, split at `EARLIER_RUN_TIME`, and return the stored bars."""
    root = working_copy(spark, data_dir, "series", "bars").root
    feed, captures = read_tables(spark, data_dir, "feed", "captures")
    landed, captured = (
        col(name) < time_literal(EARLIER_RUN_TIME)
        for name in ("landed_at", "captured_at")
    )
    IngestRun(
        Store(spark, root),
        Sources(feed.filter(landed), captures.filter(captured)),
        EARLIER_RUN_TIME,
    ).finish()
    IngestRun(
        Store(spark, root),
        Sources(feed.filter(~landed), captures.filter(~captured)),
        RUN_TIME,
    ).finish()
    return Store(spark, root).read_bars().dropna(subset=BAR_KEY)


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accepted deliveries of the latest bars for each active feed series."""
    series, feed = read_tables(spark, data_dir, "series", "feed")
    accepted = staging.stage_deliveries(
        plan_loads(series), Sources(feed=feed), create_scratch_folder(spark, "feed")
    )
    return accepted.select("series_id", "seq", "ts", *MEASURES)


def capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bar for every valid point within the load depth of each active chart series."""
    series, captures = read_tables(spark, data_dir, "series", "captures")
    sources = Sources(captures=captures)
    accepted = staging.stage_deliveries(
        plan_loads(series), sources, create_scratch_folder(spark, "captures")
    )
    point_key_cols = [
        col("seq").alias("capture_id"),
        col("position").alias("point_idx"),
    ]
    return accepted.select("series_id", *point_key_cols, "ts", *MEASURES)


def source_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars a run would load from all sources, deduplicated to the latest delivery of each."""
    series, feed, captures = read_tables(spark, data_dir, "series", "feed", "captures")
    plan = plan_loads(series).filter(should_attempt_load())
    return deduplicate_deliveries(
        staging.stage_deliveries(
            plan, Sources(feed, captures), create_scratch_folder(spark, "sources")
        )
    )


def capture_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid chart points with their reject reasons."""
    _, rejects = staging.stage_capture_points(
        read_table(spark, data_dir, "captures"), create_scratch_folder(spark, "points")
    )
    return rejects


def bars_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars partitioned by month and return them by series and time, with forward and reverse row numbers."""
    bars = read_table(spark, data_dir, "bars")
    numbered = with_row_numbers(
        staging.write_bars_by_month(bars, create_scratch_folder(spark, "layout")),
        measured_on=bars,
    )
    return numbered.select(
        *BAR_KEY, "bar_id", "bar_month", "ordinal", "recency", "close"
    ).orderBy(*BAR_KEY)


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the loader rows and return the stored bars."""
    store = working_copy(spark, data_dir, "bars")
    load_rows(store, read_table(spark, data_dir, "loader_rows"), RUN_TIME)
    return store.read_bars().dropna(subset=BAR_KEY)


def change_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the change columns of the active series, then return all bars."""
    store = working_copy(spark, data_dir, "series", "bars")
    refresh_changes(store)
    return store.read_bars()


def gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps from the feed and return the inserted or repaired bars as stored."""
    store = working_copy(spark, data_dir, "series", "bars")
    affected = backfill_gaps(store, read_table(spark, data_dir, "feed"), RUN_TIME)
    return (
        store.read_bars()
        .join(affected, BAR_KEY)
        .select(*BAR_KEY, "action", *MEASURES, *CHANGES)
    )


def report_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the loader rows, refresh the affected month partitions, and return the stored report."""
    store = working_copy(spark, data_dir, "series", "bars")
    report = ReportTable(store)
    report.rebuild()
    load_rows(store, read_table(spark, data_dir, "loader_rows"), RUN_TIME)
    report.refresh()
    return report.table.read()


def series_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the requested series and return each outcome, with the stored id and defaults of added series."""
    store = working_copy(spark, data_dir, "series")
    outcomes = register_series(
        store, read_table(spark, data_dir, "series_requests"), RUN_TIME
    )
    is_added = col("series_id").isNotNull()
    defaults = [
        when(is_added, col(name)).alias(name) for name in ("is_active", "retry_max")
    ]
    return outcomes.select(
        "request_id", "outcome", "series_id", *defaults, "created_at"
    )


def success_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update `last_success` from the recorded attempts and return it with the next load mode of each series."""
    store = working_copy(spark, data_dir, "series")
    successes = record_last_successes(store, read_table(spark, data_dir, "attempts"))
    has_success = col("succeeded_at").isNotNull().alias("stamped")
    joined = store.series.read().join(successes, "series_id", "left")
    return joined.select(
        "series_id", "last_success", has_success, load_mode().alias("next_mode")
    )


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the outcomes of the recorded attempts and return the full run log."""
    store = working_copy(spark, data_dir, "series", "run_log")
    log_attempts(store, read_table(spark, data_dir, "attempts"), RUN_TIME)
    return store.read_log()


def bars_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bars of all registered series to CSV and read them back."""
    root = create_scratch_folder(spark, "export")
    exports.export_bars(*read_tables(spark, data_dir, "series", "bars"), root)
    return read_export(spark, root)


def capture_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest capture of each chart to CSV and read it back."""
    root = create_scratch_folder(spark, "export")
    exports.export_captures(read_table(spark, data_dir, "captures"), root)
    return read_export(spark, root)


def csv_bars_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import CSV exports of the daily and weekly charts and return each bar's import action and stored values."""
    roots = {
        interval: create_scratch_folder(spark, "export") for interval in (DAY, WEEK)
    }
    captures = read_table(spark, data_dir, "captures")
    export_jobs = [
        partial(exports.export_captures, captures, root, interval_code=code)
        for code, root in roots.items()
    ]
    store, *_ = run_concurrently(
        spark, partial(working_copy, spark, data_dir, "series", "bars"), *export_jobs
    )
    actions = import_csv(store, list(roots.values()), RUN_TIME)
    return actions.join(
        store.read_bars().select(*BAR_KEY, *MEASURES, *CHANGES), BAR_KEY, "left"
    )
