"""Upsert incoming bars into stored bars so that reloading a bar never creates a duplicate."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    last,
    lead,
    lit,
    md5,
    struct,
    when,
)

from barwright.functions.times import time_literal
from barwright.scale.months import (
    PARTITION_COLUMNS,
    repartition_by_month,
    series_month_window,
)
from barwright.schemas import BAR_KEY, MEASURES

NOTE = "_note"


def _new_bar_id() -> Column:
    """Hash the bar key into a deterministic id that is stable across task retries and reruns."""
    return md5(concat_ws("|", *[col(name).cast("string") for name in BAR_KEY]))


def _with_asof_updates(
    stored_df: DataFrame, updates_by_name: dict[str, DataFrame]
) -> DataFrame:
    """Return the stored rows plus one row per new key in the updates, repartitioned by month.

    Each named update becomes a struct column with its latest record as of the row's `ts`, within the series and month.
    """
    combined_df = stored_df.withColumn("_is_stored", lit(True))
    for name, update_df in updates_by_name.items():
        struct_df = update_df.select(
            *BAR_KEY, struct(*update_df.drop("series_id").columns).alias(name)
        )
        combined_df = combined_df.unionByName(
            struct_df.withColumn("_is_stored", lit(False)), allowMissingColumns=True
        )
    updates_first_window = series_month_window("_is_stored")
    running_window = updates_first_window.rowsBetween(Window.unboundedPreceding, 0)
    latest_updates = {
        name: last(name, ignorenulls=True).over(running_window)
        for name in updates_by_name
    }
    forward_filled_df = repartition_by_month(combined_df).withColumns(
        {**latest_updates, "_next_ts": lead("ts").over(updates_first_window)}
    )
    return forward_filled_df.filter(
        col("_is_stored") | ~col("ts").eqNullSafe(col("_next_ts"))
    )


def upsert_bars(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    created_at: datetime,
    version: str | None = None,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Upsert `incoming_df` into `stored_df`. Incoming keys (series and timestamp) must be unique and non-null.

    Matched rows update only the five measures, including nulls. Inserted rows take every stored column
    present in `incoming_df` and get an id and `created_at`. Nothing is deleted. If `version` names a column
    on both sides, it is updated too, and a match is skipped unless the incoming version is higher.

    Each row is shuffled once and keeps its `PARTITION_COLUMNS`, so a store can write it without another shuffle.
    `notes`, keyed like bars, are as-of joined in the same shuffle: a bar's `NOTE` is the latest note at or before
    its timestamp within its series and month.
    """
    shared_columns = [
        name
        for name in stored_df.columns
        if name in incoming_df.columns and name not in BAR_KEY
    ]
    note_updates = {} if notes is None else {NOTE: notes}
    incoming_row = col("_new")
    is_insert = col("bar_id").isNull()
    joined_df = (
        _with_asof_updates(
            stored_df,
            {"_new": incoming_df.select(*BAR_KEY, *shared_columns), **note_updates},
        )
        .withColumn("_new", when(incoming_row["ts"] == col("ts"), incoming_row))
        .filter(col("_is_stored") | incoming_row.isNotNull())
    )
    update_columns, should_write = MEASURES, incoming_row.isNotNull()
    if version:
        update_columns, should_write = [*MEASURES, version], coalesce(
            incoming_row[version] > col(version), should_write
        )
    new_values = {name: incoming_row[name] for name in shared_columns}
    new_values.update(bar_id=_new_bar_id(), created_at=time_literal(created_at))
    merged_columns = {
        name: when(
            should_write if name in update_columns else is_insert, value
        ).otherwise(col(name))
        for name, value in new_values.items()
    }
    return joined_df.withColumns(merged_columns).select(
        *stored_df.columns, *note_updates, *PARTITION_COLUMNS
    )


def exclude_stored_rows(
    df: DataFrame, stored_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop rows that already exist in `stored_df` with the same key and the same values in `columns`."""
    values = struct(*columns)
    stored_values_df = stored_df.select(*BAR_KEY, values.alias("_held"))
    return (
        df.join(stored_values_df, BAR_KEY, "left")
        .filter(~values.eqNullSafe(col("_held")))
        .drop("_held")
    )
