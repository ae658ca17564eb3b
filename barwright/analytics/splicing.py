"""Splice the series that store one instrument, such as under earlier symbols, into a single history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, max_by, struct

from barwright.functions.prices import compute_close_changes
from barwright.scale.joins import join_series
from barwright.scale.scratch import materialize
from barwright.scale.sequences import Sequences
from barwright.schemas import BAR_KEY, MEASURES


def splice_histories(bars: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one bar per instrument and timestamp, with close changes computed across series boundaries.

    `groups` maps the series of one instrument to a `group_id`; an ungrouped series is its own instrument. Bars
    without a close are dropped. Where series overlap, the one whose history ends latest takes precedence, with ties
    going to the lowest id; `disputed` flags conflicting closes. Prices aren't adjusted.
    """
    valid_bars = bars.dropna(subset=[*BAR_KEY, "close"]).select(*BAR_KEY, *MEASURES)
    members = (
        valid_bars.groupBy("series_id")
        .agg(F.max("ts").alias("newest_ts"))
        .join(groups, "series_id", "left")
    )
    members = members.select(
        "series_id",
        coalesce("group_id", "series_id").alias("instrument_id"),
        "newest_ts",
    )
    candidates = join_series(valid_bars, materialize(members))

    precedence = struct("newest_ts", bitwise_not("series_id"))
    deduplicated = candidates.groupBy("instrument_id", "ts").agg(
        max_by(struct("series_id", *MEASURES), precedence).alias("bar"),
        count("*").alias("n_series"),
        (F.min("close") != F.max("close")).alias("disputed"),
    )
    measures = [f"bar.{name}" for name in MEASURES]
    spliced = materialize(
        deduplicated.select(
            "instrument_id", "ts", "bar.series_id", "n_series", "disputed", *measures
        )
    )
    with_prev_close = (
        Sequences.of(spliced, ["instrument_id"], ["ts"])
        .previous(prev_close="close")
        .rows
    )
    return with_prev_close.withColumns(
        compute_close_changes(col("close"), col("prev_close"))
    ).drop("prev_close")
