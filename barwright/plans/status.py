"""Summarize the stored data for each active series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from barwright.operators.outcomes import series_ref, status_counts
from barwright.operators.registry import filter_active_series
from barwright.sources.store import Store


def get_store_status(store: Store) -> DataFrame:
    """Return each active series' last success, log counts by status, bar count and non-null `close_change` count."""
    log_counts = store.read_log().groupBy("series_ref").agg(*status_counts())
    timestamped_bars = store.read_bars().dropna(subset=["ts"])
    bar_counts = timestamped_bars.groupBy("series_id").agg(
        count("*").alias("n_bars"), count("close_change").alias("n_with_change")
    )
    series = filter_active_series(store.series.read()).select(
        "series_id", "last_success", series_ref()
    )
    return (
        series.join(log_counts, "series_ref", "left")
        .join(bar_counts, "series_id", "left")
        .drop("series_ref")
        .fillna(0)
    )
