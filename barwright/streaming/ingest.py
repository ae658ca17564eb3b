"""Ingest the feed into the store: upsert new, revised and late bars, and recompute their price changes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, struct, when

from barwright.functions.times import time_literal
from barwright.operators import batches, changes, feed, outcomes
from barwright.operators.outlines import find_months_to_recompute
from barwright.operators.registry import FEED_ROUTE, plan_loads
from barwright.operators.upsert import NOTE, upsert_bars
from barwright.plans.run_log import append_outcomes
from barwright.scale.months import series_month_window
from barwright.scale.scratch import materialize
from barwright.schemas import BAR_KEY, CHANGES, FEED_BAR_KEY, MEASURES
from barwright.sources.store import Store
from barwright.streaming.sink import TableSink


class FeedIngest(TableSink):
    """Applies feed rows to a store with no history depth limit. `clock` provides the timestamp of each batch.

    Two metadata columns on each bar make the result independent of batch boundaries. `feed_seq` stops a stale,
    out-of-order record from overwriting a newer one. `earlier_changes` restores the bar's pre-stream price changes
    if a revision makes them undefined.
    """

    def __init__(self, store: Store, clock: Callable[[], datetime] = datetime.now):
        super().__init__(store.spark, f"{store.root}/feed_stream")
        self.store = store
        self.clock = clock

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Return typed rows, with `reason` and the raw `content` set on rejected rows."""
        typed = feed.normalize_feed(batch, keep_faulty=True)
        return typed.select(
            "seq",
            *FEED_BAR_KEY,
            *MEASURES,
            feed.row_reject_reason().alias("reason"),
            "content",
        )

    def write(self, reduced: DataFrame, label: str) -> None:
        """Write the bars, rejected rows, run log and series registry, in that order."""
        store, now = self.store, self.clock()
        if store.series.has_written(label):
            return
        series = store.series.read()
        incoming = materialize(
            feed.get_latest_deliveries(plan_loads(series), batches.accepted(reduced))
        )
        if not store.bars.has_written(label):
            self._write_bars(incoming, now, label)

        rejects = (
            batches.rejected(reduced)
            .select("seq", "ts", "reason", "content")
            .distinct()
        )
        store.set_aside(rejects, FEED_ROUTE, now, label)
        row_counts = incoming.groupBy("series_id").agg(count("*").alias("n_rows"))
        append_outcomes(
            store.run_log, outcomes.build_success_outcomes(row_counts), now, label
        )
        updated_series = outcomes.update_last_success(
            series, row_counts.withColumn("succeeded_at", time_literal(now))
        )
        store.series.replace(updated_series, label=label)

    def _write_bars(self, incoming: DataFrame, now: datetime, label: str) -> None:
        """Rewrite only the month partitions around the incoming bars or with stale price changes for their series."""
        bars = self.store.bars
        newer_closes = _drop_stale_deliveries(
            incoming, bars.read(bars.partitions_of(incoming))
        )
        months = materialize(
            find_months_to_recompute(
                bars.outlines(), incoming.select("series_id").distinct(), newer_closes
            )
        )
        if partitions := bars.partitions_of(months):
            updates = incoming.filter(
                bars.layout.partition_text().isin(partitions)
            ).withColumnRenamed("seq", "feed_seq")
            merged = upsert_bars(
                bars.read(partitions), updates, now, version="feed_seq", notes=months
            )
            bars.replace(_with_recomputed_changes(merged), partitions, label)


def _drop_stale_deliveries(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the closes of `incoming` bars that have no stored `feed_seq` or whose `seq` exceeds it."""
    recent_bars = stored.filter(
        col("feed_seq") >= lit(incoming.agg(F.min("seq")).first()[0])
    )
    joined = incoming.join(recent_bars.select(*BAR_KEY, "feed_seq"), BAR_KEY, "left")
    return joined.filter("feed_seq IS NULL OR seq > feed_seq").select(*BAR_KEY, "close")


def _with_recomputed_changes(merged: DataFrame) -> DataFrame:
    """Recompute price changes for each series-month whose `NOTE` gives the prior close. Other bars are unchanged."""
    needs_recompute = col(NOTE).isNotNull()
    current_changes = struct(*CHANGES)
    is_first = lag("ts").over(series_month_window()).isNull()
    prev_close = when(is_first, col(NOTE)["close_before"]).otherwise(
        lag("close").over(series_month_window())
    )
    fallback = when(
        needs_recompute, coalesce("earlier_changes", current_changes)
    ).otherwise(current_changes)
    with_prev = merged.withColumns(
        {"prev_close": when(needs_recompute, prev_close), "_earlier": fallback}
    )
    refreshed = changes.with_refreshed_changes(
        with_prev.withColumns({name: col("_earlier")[name] for name in CHANGES})
    )
    is_modified = needs_recompute & (
        col("feed_seq").isNotNull() | (current_changes != col("_earlier"))
    )
    original_changes = coalesce("earlier_changes", when(is_modified, col("_earlier")))
    return refreshed.withColumn("earlier_changes", original_changes).drop(
        "_earlier", NOTE
    )
