"""Jobs that write bars outside an ingest run. Only the affected month partitions are rewritten."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from barwright.functions.prices import compute_close_changes
from barwright.operators import changes
from barwright.operators.feed import get_landed_bars
from barwright.operators.loader import (
    align_rows,
    collapse_rows_per_bar,
    get_rejected_rows,
)
from barwright.operators.outlines import find_months_to_refresh
from barwright.operators.registry import DEFAULT_DEPTHS, plan_loads
from barwright.operators.upsert import exclude_stored_rows, upsert_bars
from barwright.scale.jobs import run_concurrently
from barwright.scale.scratch import materialize, create_scratch_folder, scratch_scope
from barwright.scale.sequences import build_series_sequences
from barwright.schemas import BAR_KEY, CHANGES, MEASURES
from barwright.sources.store import BarTable, Store
from barwright.sources.tables import write_table

_LOGGER = logging.getLogger(__name__)

LOADER_ROUTE = "loader"


def find_bars_to_upsert(bar_table: BarTable, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming bars that are new or have changed measures, reading only their month partitions."""
    return materialize(
        exclude_stored_rows(
            incoming_df, bar_table.read(bar_table.partitions_of(incoming_df)), MEASURES
        )
    )


def find_pending_changes(
    bar_table: BarTable,
    plan: DataFrame,
    refresh_bars: int,
    upserts: DataFrame | None = None,
) -> DataFrame:
    """Return the close changes that need updating for the planned series once any `upserts` are merged.

    Reads only the series that may be affected, and only the months containing the bars to refresh.
    """
    refresh_months = materialize(
        find_months_to_refresh(bar_table.outlines(), plan, refresh_bars, upserts)
    )
    refresh_plan = refresh_months.select("series_id", "load_mode").distinct()
    return materialize(
        changes.compute_change_updates(
            bar_table.read_months(refresh_months), refresh_plan, refresh_bars, upserts
        )
    )


@scratch_scope()
def load_rows(store: Store, loader_rows: DataFrame, loaded_at: datetime) -> int:
    """Upsert positional loader rows and quarantine the rejects. Return the number of bars inserted or updated."""
    aligned_df = materialize(align_rows(loader_rows))
    upserts, _ = run_concurrently(
        store.spark,
        lambda: find_bars_to_upsert(store.bars, collapse_rows_per_bar(aligned_df)),
        lambda: store.set_aside(
            get_rejected_rows(aligned_df, loader_rows), LOADER_ROUTE, loaded_at
        ),
    )
    store.bars.update(
        upserts, lambda stored_df: upsert_bars(stored_df, upserts, loaded_at)
    )
    return upserts.count()


@scratch_scope()
def refresh_changes(
    store: Store, refresh_bars: int = DEFAULT_DEPTHS.refresh_bars
) -> int:
    """Recompute and store the close changes of all active series. Return the number of bars updated.

    Series that have never loaded are refreshed over their full history, and the rest over their latest bars.
    """
    updates = find_pending_changes(
        store.bars, plan_loads(store.series.read()), refresh_bars
    )
    store.bars.update(
        updates, lambda stored_df: changes.apply_changes(stored_df, updates)
    )
    n_updated = updates.count()
    _LOGGER.info("Updated the changes of %d bars", n_updated)
    return n_updated


def rebuild_all_changes(store: Store) -> None:
    """Recompute and store the close changes of every series over its full history, ignoring the registry."""
    store.bars.replace(changes.rebuild_changes(store.bars.read()))


def backfill_gaps(store: Store, feed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Insert every landed feed bar missing from the store, regardless of age. Stored measures are never updated.

    Close changes are recomputed for each inserted bar and any stored bar directly after one. Returns the keys
    of these bars, with `action` set to `inserted` or `repaired`. Reads only the feed's months, plus the
    series' next month after each month with an insert.
    """
    result_dir = create_scratch_folder(store.spark, "backfill")
    with scratch_scope():
        return write_table(_backfill(store, feed, loaded_at), result_dir, "affected")


def _backfill(store: Store, feed: DataFrame, loaded_at: datetime) -> DataFrame:
    stored_keys = store.bars.read(
        store.bars.partitions_of(feed.dropna(subset="ts"))
    ).select(*BAR_KEY)
    missing_bars = materialize(
        get_landed_bars(plan_loads(store.series.read()), feed).join(
            stored_keys, BAR_KEY, "left_anti"
        )
    )

    adjacent_bars, all_keys = store.bars.read_around(missing_bars)
    stored_closes = adjacent_bars.select(*BAR_KEY, "close", lit(False).alias("is_new"))
    history = stored_closes.unionByName(
        missing_bars.select(*BAR_KEY, "close", lit(True).alias("is_new"))
    )
    lagged_df = (
        build_series_sequences(history, measured_on=all_keys)
        .previous(prev_close="close", follows_new="is_new")
        .rows
    )
    affected_bars = materialize(
        lagged_df.filter(col("is_new") | col("follows_new"))
        .withColumns(compute_close_changes(col("close"), col("prev_close")))
        .select(
            *BAR_KEY,
            when(col("is_new"), "inserted").otherwise("repaired").alias("action"),
            *CHANGES
        )
    )
    updates = changes.filter_defined_changes(affected_bars)
    store.bars.update(
        affected_bars,
        lambda stored_df: changes.upsert_with_changes(
            stored_df, missing_bars, updates, loaded_at
        ),
    )
    return affected_bars.select(*BAR_KEY, "action")
