"""Track the bar versions that upserts overwrite, to support point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct

from barwright.functions.times import time_literal
from barwright.operators.feed import filter_valid_rows
from barwright.scale.sequences import Sequences
from barwright.schemas import FEED_BAR_KEY, MEASURES


def build_revision_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar. Consecutive deliveries with the same measures form one version."""
    deliveries = filter_valid_rows(feed).distinct()
    sequences = Sequences.of(deliveries, FEED_BAR_KEY, ["seq"], measured_on=feed)
    versioned = sequences.runs(struct(*MEASURES), next_landed_at="landed_at").rows
    return versioned.groupBy(
        *FEED_BAR_KEY, col("run_no").alias("version_no"), *MEASURES
    ).agg(
        count("*").alias("n_deliveries"),
        min_by("landed_at", "seq").alias("valid_from"),
        max_by("next_landed_at", "seq").alias("valid_to"),
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Filter the output of `build_revision_history` to the versions that were current at `as_of`."""
    as_of_ts = time_literal(as_of)
    return history.filter(
        (col("valid_from") <= as_of_ts)
        & (col("valid_to").isNull() | (col("valid_to") > as_of_ts))
    )
