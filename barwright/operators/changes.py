"""Close-to-close changes: select the bars a run refreshes, compute their changes and apply the updates.

A bar's change is measured against the immediately preceding bar, regardless of the time gap. It is undefined
if either close is null or the previous close is zero, in which case the stored values are preserved.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from barwright.functions.prices import compute_close_changes
from barwright.operators.ordering import get_latest_bars
from barwright.operators.registry import DEFAULT_DEPTHS, INCREMENTAL, INITIAL
from barwright.operators.upsert import NOTE, upsert_bars
from barwright.scale.joins import join_series
from barwright.scale.scratch import materialize
from barwright.scale.sequences import build_series_sequences
from barwright.schemas import BAR_KEY, CHANGES


def _get_series_in_mode(plan: DataFrame, mode: str) -> DataFrame:
    return plan.filter(col("load_mode") == mode).select("series_id")


def _with_computed_changes(bars_with_prev_close: DataFrame) -> DataFrame:
    return bars_with_prev_close.withColumns(
        compute_close_changes(col("close"), col("prev_close"))
    )


def filter_bars_by_series(bars: DataFrame, series: DataFrame) -> DataFrame:
    """Return the bars of the given series, excluding those with a null timestamp."""
    return join_series(
        bars.dropna(subset=BAR_KEY), series.select("series_id"), "left_semi"
    )


def _get_recent_bars(bars: DataFrame, plan: DataFrame, refresh_bars: int) -> DataFrame:
    """Return the bars to refresh for each incremental series, plus one earlier bar for the previous close."""
    latest_bars = get_latest_bars(bars, refresh_bars + 1).drop("recency")
    # Use an inner join: Spark would push a semi join below the window and shuffle every bar by series.
    return latest_bars.join(_get_series_in_mode(plan, INCREMENTAL), "series_id")


def with_previous_close(
    bars: DataFrame, measured_on: DataFrame | None = None
) -> DataFrame:
    """Add `prev_close`, dropping bars with a null key column. Null closes aren't skipped."""
    return build_series_sequences(bars, measured_on).previous(prev_close="close").rows


def compute_changes(bars: DataFrame) -> DataFrame:
    """Add `prev_close` and recompute both change columns, which are null where undefined."""
    return _with_computed_changes(with_previous_close(bars))


def filter_defined_changes(changes: DataFrame) -> DataFrame:
    """Keep the rows where both change columns are defined."""
    return changes.dropna(subset=CHANGES)


def compute_full_changes(bars: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the defined changes over the full history of each series on its initial load."""
    bars_with_prev_close = with_previous_close(
        filter_bars_by_series(bars, _get_series_in_mode(plan, INITIAL)),
        measured_on=bars,
    )
    return filter_defined_changes(
        _with_computed_changes(bars_with_prev_close)
    ).withColumn("load_mode", lit(INITIAL))


def compute_incremental_changes(
    bars: DataFrame, plan: DataFrame, refresh_bars: int = DEFAULT_DEPTHS.refresh_bars
) -> DataFrame:
    """Compute the defined changes for the latest `refresh_bars` bars of each incremental series."""
    prev_close = lag("close").over(Window.partitionBy("series_id").orderBy("ts"))
    bars_with_prev_close = _get_recent_bars(bars, plan, refresh_bars).withColumn(
        "prev_close", prev_close
    )
    return filter_defined_changes(
        _with_computed_changes(bars_with_prev_close)
    ).withColumn("load_mode", lit(INCREMENTAL))


def compute_planned_changes(
    bars: DataFrame, plan: DataFrame, refresh_bars: int = DEFAULT_DEPTHS.refresh_bars
) -> DataFrame:
    """Compute all changes that a run must write for the planned series."""
    return compute_full_changes(bars, plan).unionByName(
        compute_incremental_changes(bars, plan, refresh_bars)
    )


def get_post_merge_refresh_scope(
    bars: DataFrame,
    incoming: DataFrame,
    plan: DataFrame,
    refresh_bars: int = DEFAULT_DEPTHS.refresh_bars,
) -> DataFrame:
    """Return the closes and stored changes that a refresh reads after `incoming` is merged.

    A merge never deletes bars, so a bar outside the refresh scope before the merge is still outside it afterwards.
    """
    bars = bars.select(*BAR_KEY, "close", *CHANGES)
    scope = filter_bars_by_series(bars, _get_series_in_mode(plan, INITIAL)).unionByName(
        _get_recent_bars(bars, plan, refresh_bars)
    )
    merged = scope.join(
        incoming.select(*BAR_KEY, struct("close").alias("_new")), BAR_KEY, "full"
    )
    return materialize(
        merged.withColumn("close", coalesce("_new", struct("close"))["close"]).drop(
            "_new"
        )
    )


def compute_change_updates(
    bars: DataFrame,
    plan: DataFrame,
    refresh_bars: int,
    revised: DataFrame | None = None,
) -> DataFrame:
    """Return the changes from `compute_planned_changes` that differ from those stored, after merging any `revised` bars."""
    merged = (
        bars
        if revised is None
        else get_post_merge_refresh_scope(bars, revised, plan, refresh_bars)
    )
    planned_changes = compute_planned_changes(
        merged.withColumn("_held", struct(*CHANGES)), plan, refresh_bars
    )
    return planned_changes.filter(struct(*CHANGES) != col("_held")).select(
        *BAR_KEY, *CHANGES
    )


def apply_changes(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Update `bars` with `changes`. Unmatched bars keep their values, or get nulls if `bars` lacks the columns."""
    updates = changes.select(*BAR_KEY, struct(*CHANGES).alias("_update"))
    update = col("_update")
    columns = {
        name: when(update.isNotNull(), update[name]).otherwise(
            col(name) if name in bars.columns else None
        )
        for name in CHANGES
    }
    return bars.join(updates, BAR_KEY, "left").withColumns(columns).drop("_update")


def upsert_with_changes(
    stored: DataFrame, revised: DataFrame, changes: DataFrame, created_at: datetime
) -> DataFrame:
    """Upsert the `revised` bars into `stored` and apply `changes` to both existing and inserted bars."""
    merged = upsert_bars(
        stored, revised, created_at, notes=changes.select(*BAR_KEY, *CHANGES)
    )
    update = col(NOTE)
    columns = {
        name: when(update["ts"] == col("ts"), update[name]).otherwise(col(name))
        for name in CHANGES
    }
    return merged.withColumns(columns).drop(NOTE)


def with_refreshed_changes(bars_with_prev_close: DataFrame) -> DataFrame:
    """Recompute the changes from `prev_close`, keeping the existing values where the result is undefined."""
    recomputed = compute_close_changes(col("close"), col("prev_close"))
    return bars_with_prev_close.withColumns(
        {name: coalesce(recomputed[name], name) for name in CHANGES}
    ).drop("prev_close")


def rebuild_changes(bars: DataFrame) -> DataFrame:
    """Recompute the changes over every series' full history. Bars with a null key pass through unchanged."""
    null_key_bars = bars.filter(col("series_id").isNull() | col("ts").isNull())
    return with_refreshed_changes(with_previous_close(bars)).unionByName(null_key_bars)
