"""Import chart histories from CSV exports into the store."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from barwright.functions.rows import as_json
from barwright.operators.batches import NO_TS
from barwright.operators.changes import filter_bars_by_series, upsert_with_changes
from barwright.operators.registry import (
    CHART_ROUTE,
    DEFAULT_DEPTHS,
    INITIAL,
    with_routes,
)
from barwright.plans.bars import find_pending_changes
from barwright.scale.jobs import run_concurrently
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize, create_scratch_folder, scratch_scope
from barwright.schemas import BAR_KEY, MEASURES
from barwright.sources.csv_export import PARTITION_KEYS, file_name, read_export
from barwright.sources.store import Store
from barwright.sources.tables import write_table

CSV_ROUTE = "csv"
CONFLICT = "conflict"
INSERTED = "inserted"
UNCHANGED = "unchanged"
UPDATED = "updated"
NO_SERIES = "no_series"


def _join_chart_series(csv_rows: DataFrame, series: DataFrame) -> DataFrame:
    """Left join CSV rows to all chart series, active or not, by export partition. Unmatched rows get a null id."""
    chart_series = with_routes(series).filter(col("route") == CHART_ROUTE)
    series_lookup = chart_series.select(
        "series_id", file_name(), col("resolved_interval").alias("interval_code")
    )
    return lookup_join(csv_rows, series_lookup, PARTITION_KEYS, "left", spread=["ts"])


def _classify_bar_actions(store: Store, csv_rows: DataFrame) -> DataFrame:
    """Return one row per bar with its import `action`, source row count (`n_rows`) and measures."""
    measures = struct(*MEASURES)
    incoming_bars = csv_rows.dropna(subset=BAR_KEY).groupBy(*BAR_KEY)
    incoming_bars = incoming_bars.agg(
        count("*").alias("n_rows"),
        F.min(measures).alias("new"),
        F.max(measures).alias("rival"),
    )
    stored_df = filter_bars_by_series(
        store.bars.read(store.bars.partitions_of(csv_rows)),
        csv_rows.select("series_id").distinct(),
    )
    stored_df = stored_df.select(*BAR_KEY, measures.alias("held"))
    action = (
        when(col("new") != col("rival"), CONFLICT)
        .when(col("held").isNull(), INSERTED)
        .when(col("new") == col("held"), UNCHANGED)
        .otherwise(UPDATED)
    )
    return incoming_bars.join(stored_df, BAR_KEY, "left").select(
        *BAR_KEY, action.alias("action"), "n_rows", "new.*"
    )


def _get_rejected_lines(csv_rows: DataFrame, bar_actions: DataFrame) -> DataFrame:
    """Return the rejected CSV rows with their `reason`. Line numbers are unavailable, so `seq` is a row hash."""
    reason = (
        when(col("series_id").isNull(), NO_SERIES)
        .when(col("ts").isNull(), NO_TS)
        .when(col("action") == CONFLICT, CONFLICT)
    )
    joined_df = csv_rows.join(bar_actions.select(*BAR_KEY, "action"), BAR_KEY, "left")
    validated_df = joined_df.select(
        *BAR_KEY,
        reason.alias("reason"),
        as_json(*PARTITION_KEYS, "ts", *MEASURES).alias("content")
    )
    return validated_df.dropna(subset=["reason"]).withColumn(
        "seq", xxhash64("series_id", "content")
    )


def import_csv(
    store: Store, export_roots: Sequence[str], loaded_at: datetime
) -> DataFrame:
    """Upsert exported charts into the bars table and return each incoming bar's key, `action` and `n_rows`.

    Rows that conflict with each other or match no series are quarantined. Close changes are recomputed over the
    full history of every series with an inserted or updated bar. The import is idempotent.
    """
    result_dir = create_scratch_folder(store.spark, "import")
    with scratch_scope():
        # Materialize first: the join may scan its input twice, and opening many small files dominates the cost.
        raw_df = materialize(
            reduce(
                DataFrame.union,
                (read_export(store.spark, root) for root in export_roots),
            )
        )
        csv_rows = materialize(_join_chart_series(raw_df, store.series.read()))
        bar_actions = write_table(
            _classify_bar_actions(store, csv_rows), result_dir, "actions"
        )

        upserts = bar_actions.filter(col("action").isin(INSERTED, UPDATED))
        full_refresh_plan = upserts.select(
            "series_id", lit(INITIAL).alias("load_mode")
        ).distinct()
        changes, _ = run_concurrently(
            store.spark,
            lambda: find_pending_changes(
                store.bars, full_refresh_plan, DEFAULT_DEPTHS.refresh_bars, upserts
            ),
            lambda: store.set_aside(
                _get_rejected_lines(csv_rows, bar_actions), CSV_ROUTE, loaded_at
            ),
        )
        affected_timestamps = upserts.select("ts").union(changes.select("ts"))
        store.bars.update(
            affected_timestamps,
            lambda stored_df: upsert_with_changes(
                stored_df, upserts, changes, loaded_at
            ),
        )
        return bar_actions.drop(*MEASURES)
