"""Repartition bars by month and series, so that merging, comparing and writing them share a single shuffle.

Months map to consecutive offset ranges, and the total is split evenly across tasks. A small month becomes one file,
and a large one is split across tasks by series. A series has few enough bars per month for a regular window.
"""

import json
import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    from_json,
    inline,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from barwright.functions.times import month_of
from barwright.scale.hot_keys import min_block_rows, task_count_for_rows
from barwright.sources.versioned import NO_PARTITION

MONTH, _TASK = "month", "_task"
PARTITION_COLUMNS = [MONTH, _TASK]
_WINDOW_KEYS = [MONTH, "series_id", _TASK]
_NULL_MONTH = -(2**31)

# Opening a file takes about as long as writing this many rows.
_ROWS_PER_FILE = 3_000


def repartition_by_month(bars: DataFrame) -> DataFrame:
    """Add `PARTITION_COLUMNS` and repartition so that bars of the same series and month share a partition."""
    spark = bars.sparkSession
    bars_with_month = bars.withColumn(
        "_first_day", coalesce(unix_date(month_of("ts")), lit(_NULL_MONTH))
    )
    month_ranges, total_cost = [], 0
    for first_day, n_rows in sorted(
        bars_with_month.groupBy("_first_day").count().collect()
    ):
        month_ranges.append(
            {"_first_day": first_day, "_start": total_cost, "_size": n_rows}
        )
        total_cost += n_rows + _ROWS_PER_FILE
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_cost / min_block_rows(spark)),
    )
    n_tasks = max(parallelism, task_count_for_rows(spark, total_cost))

    ranges_col = from_json(
        lit(json.dumps(month_ranges)),
        "array<struct<_first_day: int, _start: long, _size: long>>",
    )
    first_day_str = date_from_unix_date("_first_day").cast("string")
    partition_name = when(col("_first_day") == _NULL_MONTH, NO_PARTITION).otherwise(
        first_day_str
    )
    months = (
        spark.range(1, numPartitions=1)
        .select(inline(ranges_col))
        .withColumn(MONTH, partition_name)
    )
    null_key_salt = when(col("series_id").isNull() | col("ts").isNull(), col("bar_id"))
    offset = col("_start") + pmod(xxhash64("series_id", null_key_salt), col("_size"))
    task_id = (offset * n_tasks / max(total_cost, 1)).cast("int").alias(_TASK)
    assigned = bars_with_month.join(broadcast(months), "_first_day", "left").select(
        *bars.columns, MONTH, task_id
    )
    return assigned.repartitionById(n_tasks, _TASK)


def is_partitioned_by_month(bars: DataFrame) -> bool:
    """Return whether `bars` still has the partition columns added by `repartition_by_month`."""
    return set(PARTITION_COLUMNS) <= set(bars.columns)


def series_month_window(*tiebreakers: str) -> WindowSpec:
    """Return a time-ordered window per series and month. It needs no extra shuffle after `repartition_by_month`."""
    return Window.partitionBy(*_WINDOW_KEYS).orderBy("ts", *tiebreakers)


def sort_for_write(partitioned_bars: DataFrame) -> DataFrame:
    """Sort each partition by month, series and time. This needs no extra sort after a `series_month_window`."""
    return partitioned_bars.sortWithinPartitions(*_WINDOW_KEYS, "ts")
