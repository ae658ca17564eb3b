"""Skew-resistant window calculations over ordered rows.

A regular `Window.partitionBy(key)` sends all rows of a key to one task. `Sequences` first detects the hot
keys and splits them into consecutive blocks at quantiles of the order column. Windows run per block, and
results stay exact across block boundaries because each block also receives:

* for a bounded window frame, copies of the few adjacent rows;
* for a running aggregate, one partial aggregate of all preceding blocks.

Without hot keys the plan is a regular window. For a large table the task count scales with the row count,
regardless of the session's shuffle partition setting, so that per-task memory stays bounded.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from barwright.functions.times import epoch_micros
from barwright.scale.hot_keys import HotKeys, find_hot_keys, task_count_for_rows
from barwright.scale.scratch import materialize
from barwright.schemas import TIME

BLOCK = "_block"
_IS_COPY = "_is_copy"
_POSITION = "_position"

# Maps each running aggregate to its aggregate function and a function that combines two partial results.
_AGGREGATES = {
    "sum": (
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    ),
    "max": (F.max, greatest),
    "min": (F.min, least),
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative `sum`, `max` or `min` of `value`, starting from a key's first row (its last if `reverse`).

    Nulls are ignored. If there are no values, `sum` is 0 and the others are null.
    """

    aggregate: str
    value: Column
    reverse: bool = False
    include_current: bool = True


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Build with `of`, chain calculations, then read the result from `rows`."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        measured_on: DataFrame | None = None,
    ) -> Sequences:
        """Detect hot keys and split them into blocks.

        Key and order columns must be non-null, and the order must be unique within a key. Blocks are split on
        the first order column. `measured_on` is a table with a similar key distribution that is cheaper to read
        than `df`; it affects load balancing, never the result.
        """
        stats_df = df if measured_on is None else measured_on
        hot_keys = find_hot_keys(stats_df, keys, for_sorting=True)
        if not hot_keys:
            return cls(df.withColumn(BLOCK, lit(0)), keys, order_cols, hot_keys)

        split_col = order_cols[0]
        position = (
            epoch_micros(split_col)
            if df.schema[split_col].dataType == TIME
            else col(split_col)
        )
        position = when(hot_keys.matches(), position.cast("double"))
        probabilities = [
            block / hot_keys.n_blocks for block in range(1, hot_keys.n_blocks)
        ]
        positions = hot_keys.sample(stats_df).select(position.alias(_POSITION))
        quantiles = positions.approxQuantile(
            _POSITION, probabilities, 0.1 / hot_keys.n_blocks
        )
        # Bucketizer needs at least one finite split, which a small sample may not provide.
        splits = sorted({-math.inf, *quantiles, sys.float_info.max, math.inf})
        bucketizer = Bucketizer(splits=splits, inputCol=_POSITION, outputCol=BLOCK)
        bucketed = bucketizer.transform(df.withColumn(_POSITION, position)).drop(
            _POSITION
        )
        return cls(
            bucketed.withColumn(BLOCK, coalesce(col(BLOCK).cast("int"), lit(0))),
            keys,
            order_cols,
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.blocked.drop(BLOCK)

    def neighbours(
        self,
        columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> Sequences:
        """Add window `columns` that read at most `before` preceding and `after` following rows."""
        new_cols = columns(self._block_window())
        if not self.hot:
            return replace(
                self, blocked=self._in_tasks(self.blocked).withColumns(new_cols)
            )
        padded = self.blocked.withColumn(_IS_COPY, lit(False))
        for overlap, reverse in ((before, False), (after, True)):
            if overlap:
                padded = padded.unionByName(self._edge_copies(overlap, reverse))
        return replace(
            self,
            blocked=self._in_tasks(padded)
            .withColumns(new_cols)
            .filter(~col(_IS_COPY))
            .drop(_IS_COPY),
        )

    def previous(self, **columns: str) -> Sequences:
        """Add columns lagged by one row, e.g. `previous(prev_close="close")`."""
        return self.neighbours(
            lambda w: {alias: lag(source).over(w) for alias, source in columns.items()},
            before=1,
        )

    def running(self, **columns: RunningAggregate) -> Sequences:
        """Add running aggregates."""
        carry_cols = {name: f"_carried_{name}" for name in columns}
        df = self._in_tasks(self.blocked)
        if self.hot:
            prefix_aggs = self._earlier_blocks(columns).withColumnsRenamed(carry_cols)
            df = df.join(prefix_aggs, [*self.keys, BLOCK], "left")
        new_cols = {}
        for name, spec in columns.items():
            aggregate, combine = _AGGREGATES[spec.aggregate]
            frame_end = 0 if spec.include_current else -1
            frame = self._block_window(spec.reverse).rowsBetween(
                Window.unboundedPreceding, frame_end
            )
            prefix_agg = col(carry_cols[name]) if self.hot else lit(None)
            new_cols[name] = combine(aggregate(spec.value).over(frame), prefix_agg)
        return replace(
            self, blocked=df.withColumns(new_cols).drop(*carry_cols.values())
        )

    def runs(self, value: Column, **lead_cols: str) -> Sequences:
        """Add `run_no`, a 1-based number for each run of consecutive rows with the same `value`.

        The comparison is null-safe. `lead_cols` adds columns from the next row, which show how a run ends.
        """

        def build_boundary_cols(window: WindowSpec) -> dict[str, Column]:
            is_first = lag(self.order[0]).over(window).isNull()
            starts_run = is_first | ~value.eqNullSafe(lag(value).over(window))
            lead_exprs = {
                alias: lead(source).over(window) for alias, source in lead_cols.items()
            }
            return {"run_no": starts_run.cast("long"), **lead_exprs}

        flagged = self.neighbours(build_boundary_cols, before=1, after=1)
        if self.hot:
            # The running sum reads its input twice, so materialize it to avoid recomputing the block overlaps.
            flagged = replace(flagged, blocked=materialize(flagged.blocked))
        return flagged.running(run_no=RunningAggregate("sum", col("run_no")))

    def _in_tasks(self, df: DataFrame) -> DataFrame:
        """Repartition a large table for windowing. Spark would size the tasks by compressed bytes, or not at all."""
        spark = df.sparkSession
        n_tasks = task_count_for_rows(spark, self.hot.table_rows)
        if n_tasks <= min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        ):
            return df
        return df.repartition(n_tasks, *self._block_keys())

    def _block_keys(self) -> list[str]:
        return [*self.keys, BLOCK] if self.hot else list(self.keys)

    def _sorted(self, reverse: bool) -> list[Column]:
        return [desc(name) if reverse else asc(name) for name in self.order]

    def _block_window(self, reverse: bool = False) -> WindowSpec:
        return Window.partitionBy(*self._block_keys()).orderBy(*self._sorted(reverse))

    def _edge_copies(self, overlap: int, reverse: bool) -> DataFrame:
        """Return copies of the `overlap` rows preceding each block of a hot key (following it if `reverse`).

        Only a block's last `overlap` rows can be needed by a later block. Each of these boundary rows is copied
        to the blocks of the next `overlap` boundary rows, which also handles blocks shorter than the overlap.
        """
        boundary_rank = row_number().over(self._block_window(not reverse))
        ranked = self.blocked.filter(self.hot.matches()).withColumn(
            "_rank", boundary_rank
        )
        lookahead_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*self._sorted(reverse))
            .rowsBetween(1, overlap)
        )
        return (
            ranked.filter(col("_rank") <= overlap)
            .withColumn(
                "_targets",
                array_remove(collect_set(BLOCK).over(lookahead_window), col(BLOCK)),
            )
            .withColumn(BLOCK, explode("_targets"))
            .withColumn(_IS_COPY, lit(True))
            .drop("_rank", "_targets")
        )

    def _earlier_blocks(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per hot-key block, with each aggregate over the preceding blocks (following if `reverse`)."""
        block_aggs, prefix_aggs = [], {}
        for name, spec in columns.items():
            aggregate, _ = _AGGREGATES[spec.aggregate]
            window = Window.partitionBy(*self.keys).orderBy(
                desc(BLOCK) if spec.reverse else asc(BLOCK)
            )
            block_aggs.append(aggregate(spec.value).alias(name))
            prefix_aggs[name] = aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        per_block = (
            self.blocked.filter(self.hot.matches())
            .groupBy(*self.keys, BLOCK)
            .agg(*block_aggs)
        )
        return per_block.withColumns(prefix_aggs)


def build_series_sequences(
    bars: DataFrame, measured_on: DataFrame | None = None
) -> Sequences:
    """Build time-ordered `Sequences` per series, dropping bars with a null `series_id` or `ts`."""
    return Sequences.of(
        bars.dropna(subset=["series_id", "ts"]), ["series_id"], ["ts"], measured_on
    )


def latest_n_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, n: int
) -> DataFrame:
    """Return the top `n` rows per key by descending `order_col`, ranked from 1 in `recency`."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold Spark applies the per-key limit before the shuffle, so hot keys cause no skew.
        latest_first = Window.partitionBy(*keys).orderBy(desc(order_col))
        ranked = df.withColumn("recency", row_number().over(latest_first))
    else:
        ranked = (
            Sequences.of(df, keys, [order_col])
            .running(recency=RunningAggregate("sum", lit(1), reverse=True))
            .rows
        )
    return ranked.filter(col("recency") <= n).withColumn(
        "recency", col("recency").cast("int")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by `order_cols`, plus any `extra_aggs`. Tied rows must be exact duplicates.

    This uses an aggregation instead of a window, so each key's rows are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_cols) == 1:
        # One aggregate per column lets Spark use hash aggregation for numeric rows, which avoids a sort.
        return df.groupBy(*keys).agg(
            *[max_by(name, order_cols[0]).alias(name) for name in value_cols],
            *extra_aggs,
        )
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select("*", "_latest.*")
        .drop("_latest")
    )
