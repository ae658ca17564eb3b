"""Profile the feed's data volume: distinct bar counts and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from barwright.functions.times import day_of
from barwright.schemas import FEED_BAR_KEY, INSTRUMENT_KEY

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def estimate_distinct_bars_by_day(feed: DataFrame) -> DataFrame:
    """Return the row count and the approximate daily and cumulative distinct bar counts per landing day.

    Only sketches are shuffled, and the running union is over one sketch per calendar day.
    """
    daily = feed.dropna(subset=["ts"]).groupBy(day_of("landed_at").alias("landing_day"))
    sketch = hll_sketch_agg(xxhash64(*FEED_BAR_KEY), _SKETCH_BITS)
    daily = daily.agg(count("*").alias("n_rows"), sketch.alias("bars"))
    cumulative_sketch = hll_union_agg("bars").over(Window.orderBy("landing_day"))
    estimates = {
        "day_bars": hll_sketch_estimate("bars"),
        "total_bars": hll_sketch_estimate(cumulative_sketch),
    }
    return daily.withColumns(estimates).drop("bars")


def find_heavy_hitters(feed: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find the instruments that account for at least `1 / share_denominator` of the feed's rows.

    Counts are partially aggregated before the shuffle, so exact counting costs no more than a sketch would.
    """
    counts = feed.groupBy(*INSTRUMENT_KEY).agg(count("*").alias("est_rows"))
    with_total = counts.withColumn("total_rows", feed.select(count("*")).scalar())
    return with_total.filter(col("est_rows") * share_denominator >= col("total_rows"))
