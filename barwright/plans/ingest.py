"""Ingest job: load every active series from its source, refresh changes, log outcomes and update `last_success`.

A run is identified by its run time, and each write is atomic and labelled with that time. Restarting an
interrupted run skips completed writes, leaving the store in the same state as an uninterrupted run. The
registry is updated last, so until then it still shows which series are on their initial load.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, lit, min_by

from barwright.functions.times import time_literal
from barwright.operators import batches, outcomes
from barwright.operators.adapters import (
    DELIVERY_SCHEMA,
    Sources,
    deduplicate_deliveries,
    get_rejected_deliveries,
)
from barwright.operators.changes import upsert_with_changes
from barwright.operators.registry import DEFAULT_DEPTHS, Depths, plan_loads
from barwright.plans.bars import find_bars_to_upsert, find_pending_changes
from barwright.plans.run_log import append_outcomes
from barwright.scale.scratch import materialize, scratch_scope
from barwright.sources.store import Store
from barwright.sources.tables import read_present_tables
from barwright.sources.versioned import VersionedTable

_LOGGER = logging.getLogger(__name__)


def run_label(run_time: datetime) -> str:
    """Return the label that identifies the run at `run_time`."""
    return f"run-{run_time:%Y%m%dT%H%M%S%f}"


def read_landed_sources(spark: SparkSession, landing_dir: str) -> Sources:
    """Read the feed and captures from the landing directory. A missing source yields no rows."""
    return Sources(**read_present_tables(spark, landing_dir, "feed", "captures"))


def build_run_outcomes(
    plan: DataFrame, load_counts: DataFrame, validated_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a run's log rows, treating each series' landed data as its first attempt."""
    error_message = format_string(
        "batch rejected: %s row at seq %s", min_by("fault", "seq"), F.min("seq")
    )
    errors = (
        validated_df.filter("spoils_batch")
        .groupBy("series_id")
        .agg(error_message.alias("error_text"))
    )
    run_id = lit(
        (run_time.replace(tzinfo=None) - datetime.min) // timedelta(microseconds=1)
    )
    attempts = plan.select("series_id", run_id.alias("run_id"), lit(1).alias("attempt"))
    attempts = attempts.join(load_counts, "series_id", "left").join(
        errors, "series_id", "left"
    )
    skipped_outcomes = outcomes.build_skipped_outcomes(plan).withColumn(
        "run_id", run_id
    )
    return outcomes.build_attempt_outcomes(plan, attempts).unionByName(skipped_outcomes)


@dataclass(frozen=True)
class IngestRun:
    """A single resumable ingest run against a store."""

    store: Store
    sources: Sources
    run_time: datetime
    depths: Depths = DEFAULT_DEPTHS

    @property
    def label(self) -> str:
        """The label that identifies this run's writes."""
        return run_label(self.run_time)

    def finish(self) -> None:
        """Run all remaining steps."""
        with scratch_scope():
            for table_name in self.steps():
                _LOGGER.info("%s: %s written", self.label, table_name)

    def steps(self) -> Iterator[str]:
        """Write the store's tables in sequence, yielding each table's name once it is written."""
        store = self.store
        series = store.series.read()
        plan = plan_loads(series, self.depths, self.sources.routes)
        validated_df = batches.with_reject_reason(self._deliveries(plan))
        incoming_df = deduplicate_deliveries(batches.accepted(validated_df))

        # A run that changed no bars leaves no label on that table, but its registry write shows this step completed.
        if not (
            store.bars.has_written(self.label) or store.series.has_written(self.label)
        ):
            incoming_df = materialize(incoming_df)
            self._write_bars(plan, incoming_df)
        yield "bars"

        run_time = time_literal(self.run_time)
        store.rejects.append(
            get_rejected_deliveries(validated_df).withColumn("rejected_at", run_time),
            self.label,
        )
        yield "rejects"

        # After a restart, this reads only the key columns of the deliveries.
        load_counts = materialize(
            incoming_df.groupBy("series_id").agg(count("*").alias("n_rows"))
        )
        append_outcomes(
            store.run_log,
            build_run_outcomes(plan, load_counts, validated_df, self.run_time),
            self.run_time,
            self.label,
        )
        yield "run_log"

        updated_series = outcomes.update_last_success(
            series, load_counts.withColumn("succeeded_at", run_time)
        )
        store.series.replace(updated_series, label=self.label)
        yield "series"

    def _deliveries(self, plan: DataFrame) -> DataFrame:
        """Return a persisted snapshot of the source deliveries, so a restart ignores rows that landed later."""
        table = VersionedTable(
            self.store.spark, self.store.deliveries_path(self.label), DELIVERY_SCHEMA
        )
        if not table.exists():
            table.replace(
                self.sources.deliveries(plan.filter(outcomes.should_attempt_load()))
            )
        return table.read()

    def _write_bars(self, plan: DataFrame, incoming_df: DataFrame) -> None:
        """Write measures and close changes together, rewriting only the month partitions where either differs.

        Most polled bars are already stored, and a monthly series' latest bars span most of a year. Skipping
        unchanged bars usually limits the write to the current month.
        """
        bar_table = self.store.bars
        upserts = find_bars_to_upsert(bar_table, incoming_df)
        changes = find_pending_changes(
            bar_table, plan, self.depths.refresh_bars, upserts
        )
        affected_timestamps = upserts.select("ts").union(changes.select("ts"))
        bar_table.update(
            affected_timestamps,
            lambda stored_df: upsert_with_changes(
                stored_df, upserts, changes, self.run_time
            ),
            self.label,
        )


def run_ingest(
    spark: SparkSession,
    store_dir: str,
    landing_dir: str,
    run_time: datetime,
    depths: Depths = DEFAULT_DEPTHS,
) -> Store:
    """Load the sources available in `landing_dir` into the store, or resume the run identified by `run_time`."""
    store = Store.existing(spark, store_dir)
    IngestRun(store, read_landed_sources(spark, landing_dir), run_time, depths).finish()
    return store
