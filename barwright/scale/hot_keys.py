"""Detect data skew by finding hot keys, which have too many rows for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, xxhash64

from barwright.schemas import LONG, TEXT

MIN_BLOCK_ROWS_SETTING = "spark.barwright.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = 20_000
_BLOCKS_PER_TASK = 4

TASK_ROWS_SETTING = "spark.barwright.taskRows"
_DEFAULT_TASK_ROWS = 400_000

# Sampling this many rows per block gives size estimates accurate to about five percent.
_SAMPLES_PER_BLOCK = 400


def min_block_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_DEFAULT_MIN_BLOCK_ROWS)))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the minimum number of tasks needed to sort `n_rows` in memory."""
    return max(
        1,
        math.ceil(
            n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
        ),
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, their combined row count, and the number of task-sized blocks they need.

    Keys are identified by hash; a collision only causes an unnecessary split. `leading_values` holds their
    values in the first key column, if it is a long or string, so that a scan can skip most files.
    `table_rows` is the estimated total row count, or 0 if the table is too small to split.
    """

    keys: Sequence[str]
    hashes: Sequence[int]
    leading_values: Sequence[int | str | None]
    n_rows: int
    n_blocks: int
    table_rows: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        hash_match = _key_hash(self.keys).isin(*self.hashes)
        return (
            hash_match
            if None in self.leading_values
            else col(self.keys[0]).isin(*self.leading_values) & hash_match
        )

    def sample(self, df: DataFrame) -> DataFrame:
        """Sample enough hot-key rows to estimate the block boundaries."""
        return df.filter(self.matches()).sample(
            min(1.0, _SAMPLES_PER_BLOCK * self.n_blocks / self.n_rows), seed=0
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], *, for_sorting: bool = False
) -> HotKeys:
    """Estimate each key's row count from a sample of the key columns, and return the keys that exceed one block.

    The estimate only affects how work is distributed, never which rows are processed. A block is a fixed fraction
    of the table, so there are fewer hot keys than blocks: the rows collected to the driver are bounded by the
    session's parallelism, regardless of table size. `for_sorting` caps the block size at a fraction of task capacity.
    """
    spark = df.sparkSession
    min_rows = min_block_rows(spark)
    max_blocks = _BLOCKS_PER_TASK * task_count(spark)
    stride = max(1, min_rows // _SAMPLES_PER_BLOCK)
    supports_pushdown = bool(keys) and df.schema[keys[0]].dataType in (LONG, TEXT)
    leading_key = col(keys[0]) if supports_pushdown else lit(None).cast(LONG)
    sampled = df.select(
        _key_hash(keys).alias("key_hash"), leading_key.alias("leading")
    ).sample(1 / stride, seed=0)
    key_counts = sampled.groupingSets([sampled.columns, []], *sampled.columns).agg(
        (count("*") * stride).alias("n")
    )
    top_counts = (
        key_counts.filter(col("n") > min_rows)
        .orderBy(desc("n"))
        .limit(max_blocks + 1)
        .collect()
    )

    # The grand total has a null key, and sorts first if any count exceeds `min_rows`.
    table_rows = top_counts[0].n if top_counts else 0
    table_blocks = (
        max(max_blocks, _BLOCKS_PER_TASK * task_count_for_rows(spark, table_rows))
        if for_sorting
        else max_blocks
    )
    block_rows = max(min_rows, table_rows / table_blocks)
    hot_keys = [
        key for key in top_counts if key.key_hash is not None and key.n > block_rows
    ]
    n_rows = sum(key.n for key in hot_keys)
    hashes = [key.key_hash for key in hot_keys]
    leading_values = [key.leading for key in hot_keys]
    return HotKeys(
        keys, hashes, leading_values, n_rows, math.ceil(n_rows / block_rows), table_rows
    )
