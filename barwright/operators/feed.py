"""Parse raw bar feed rows, whose measures are strings, into typed bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, flatten, sort_array, when

from barwright.functions.rows import as_json
from barwright.functions.text import are_parseable, parse_measure
from barwright.functions.times import month_of
from barwright.operators.batches import NO_TS
from barwright.operators.registry import FEED_ROUTE, get_series_for_source
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize
from barwright.scale.sequences import latest_per_key
from barwright.schemas import BAR_KEY, FEED_BAR_KEY, INSTRUMENT_KEY, MEASURES

UNREADABLE = "unreadable"


def _is_readable() -> Column:
    return are_parseable(*map(col, MEASURES))


def row_reject_reason() -> Column:
    """Return the reject reason for a normalized row: `no_ts`, `unreadable`, or null if it is valid."""
    return when(col("ts").isNull(), NO_TS).when(~col("readable"), UNREADABLE)


def normalize_feed(feed: DataFrame, keep_faulty: bool = False) -> DataFrame:
    """Parse the five measures as numbers. An unparseable value becomes null and sets `readable` to false.

    With `keep_faulty`, the raw fields of invalid rows are preserved as JSON in `content`.
    """
    validated = feed.withColumn("readable", _is_readable())
    if keep_faulty:
        validated = validated.withColumn(
            "content",
            when(row_reject_reason().isNotNull(), as_json(*FEED_BAR_KEY, *MEASURES)),
        )
    parseable_measures = {
        name: when(col("readable") | are_parseable(col(name)), col(name))
        for name in MEASURES
    }
    return with_typed_measures(validated.withColumns(parseable_measures))


def with_typed_measures(parseable_rows: DataFrame) -> DataFrame:
    """Convert the five measures to numbers. The rows must already be known to be parseable."""
    return parseable_rows.withColumns(
        {name: parse_measure(col(name)) for name in MEASURES}
    )


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the parseable rows that have a timestamp, with typed measures. Supports streaming DataFrames."""
    return with_typed_measures(feed.filter(col("ts").isNotNull() & _is_readable()))


def _latest_timestamps(timestamps: Column) -> Column:
    return F.slice(sort_array(timestamps, asc=False), 1, col("depth"))


def _get_depth_cutoffs(plan: DataFrame, timestamped_rows: DataFrame) -> DataFrame:
    """For each feed series with landed bars, return the timestamp of the oldest bar within its depth.

    The latest `depth` timestamps are taken per month first, so no task collects a long series' full history.
    """
    monthly_timestamps = timestamped_rows.groupBy(*INSTRUMENT_KEY, month_of("ts")).agg(
        collect_set("ts").alias("times")
    )
    feed_series = (
        get_series_for_source(plan, FEED_ROUTE)
        .filter("depth > 0")
        .select("series_id", *INSTRUMENT_KEY, "depth")
    )
    candidates = flatten(collect_set(_latest_timestamps(col("times"))))
    per_series = monthly_timestamps.join(feed_series, INSTRUMENT_KEY).groupBy(
        *feed_series.columns
    )
    return per_series.agg(
        array_min(_latest_timestamps(candidates)).alias("oldest_ts")
    ).drop("depth")


def feed_deliveries(plan: DataFrame, feed: DataFrame) -> DataFrame:
    """Return all deliveries of each feed series' latest `depth` bars. An unparseable row rejects its series' batch.

    The depth cutoff is computed from the key columns alone, so only the rows within it are parsed and shuffled.
    """
    timestamped_rows = feed.dropna(subset=["ts"])
    rows_with_cutoff = lookup_join(
        timestamped_rows,
        materialize(_get_depth_cutoffs(plan, timestamped_rows)),
        INSTRUMENT_KEY,
        spread=["seq"],
    )
    parsed = normalize_feed(
        rows_with_cutoff.filter(col("ts") >= col("oldest_ts")), keep_faulty=True
    )
    deliveries = parsed.select(
        *BAR_KEY, "seq", *MEASURES, "content", (~col("readable")).alias("spoils_batch")
    )
    return deliveries.distinct().withColumn(
        "fault", when(col("spoils_batch"), UNREADABLE)
    )


def get_latest_deliveries(plan: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Return the latest delivery per bar of each feed series, with its `seq`. Expects valid, typed rows."""
    latest = latest_per_key(
        valid_rows.select(*FEED_BAR_KEY, "seq", *MEASURES), FEED_BAR_KEY, ["seq"]
    )
    feed_series = get_series_for_source(plan, FEED_ROUTE).select(
        "series_id", *INSTRUMENT_KEY
    )
    return lookup_join(latest, feed_series, INSTRUMENT_KEY, spread=["ts"]).select(
        *BAR_KEY, "seq", *MEASURES
    )


def get_landed_bars(plan: DataFrame, feed: DataFrame) -> DataFrame:
    """Return all landed bars of each feed series, regardless of depth. Invalid rows are dropped individually."""
    return get_latest_deliveries(plan, filter_valid_rows(feed))
