"""Compute dry-run counts for a load of positional rows, without writing anything."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from barwright.operators.changes import (
    compute_planned_changes,
    get_post_merge_refresh_scope,
)
from barwright.operators.loader import BAD_SHAPE, collapse_rows_per_bar
from barwright.operators.registry import DEFAULT_DEPTHS
from barwright.scale.scratch import materialize
from barwright.schemas import BAR_KEY


def compute_load_counts(
    plan: DataFrame,
    bars: DataFrame,
    aligned: DataFrame,
    refresh_bars: int = DEFAULT_DEPTHS.refresh_bars,
) -> DataFrame:
    """Count the rows submitted, inserted and updated per planned series, and flag rejected batches.

    `n_changes` counts the changes that the post-load refresh would write.
    """
    incoming = materialize(collapse_rows_per_bar(aligned))
    submitted_counts = incoming.groupBy("series_id").agg(
        F.sum("n_deliveries").alias("n_submitted"), count("*").alias("n_bars")
    )
    updated_counts = (
        bars.join(incoming, BAR_KEY, "left_semi")
        .groupBy("series_id")
        .agg(count("*").alias("n_updated"))
    )
    changes = compute_planned_changes(
        get_post_merge_refresh_scope(bars, incoming, plan, refresh_bars),
        plan,
        refresh_bars,
    )
    change_counts = changes.groupBy("series_id").agg(count("*").alias("n_changes"))
    malformed_counts = aligned.groupBy("series_id").agg(
        count_if(col("reason") == BAD_SHAPE).alias("n_bad")
    )

    counts = plan.select("series_id")
    for metric_df in (
        submitted_counts,
        updated_counts,
        change_counts,
        malformed_counts,
    ):
        counts = counts.join(metric_df, "series_id", "left")
    return counts.fillna(0).select(
        "series_id",
        (col("n_bad") > 0).alias("rejected"),
        "n_submitted",
        (col("n_bars") - col("n_updated")).alias("n_inserted"),
        "n_updated",
        "n_changes",
    )
