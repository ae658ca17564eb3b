"""Detect exchange-wide outages as bursts of errors in the streamed run log.

Errors no more than the gap threshold apart form a burst. They are pre-aggregated into time slots of that length:
all errors in a slot belong to one burst, and the number of slots per exchange is bounded regardless of error volume.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    greatest,
    lag,
    lit,
)

from barwright.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_divide,
    micros_between,
)
from barwright.operators.outcomes import ERROR, series_ref
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize
from barwright.schemas import LONG, TEXT, TIME, schema_of
from barwright.sources.versioned import Layout, VersionedTable
from barwright.streaming.sink import TableSink

_SPAN_SCHEMA = schema_of(exchange=TEXT, burst_start=TIME, burst_end=TIME, n_errors=LONG)
_SLOT_SCHEMA = schema_of(_SPAN_SCHEMA, slot=LONG, series_ref=TEXT)
_BURST_SCHEMA = schema_of(_SPAN_SCHEMA, n_series=LONG)


def _get_exchange_time_ranges(errors: DataFrame) -> DataFrame:
    return errors.groupBy("exchange").agg(
        F.min("burst_start").alias("since"), F.max("burst_end").alias("until")
    )


def _get_date_range(time_ranges: DataFrame) -> tuple[date, date]:
    return tuple(
        time_ranges.agg(
            F.min("since").cast("date"), F.max("until").cast("date")
        ).first()
    )


class ErrorBursts(TableSink):
    """Maintains errors per series and slot in `slots` and bursts of any size in `all_bursts`, partitioned by day."""

    def __init__(self, series: DataFrame, folder: str, gap_minutes: int = 5):
        super().__init__(series.sparkSession, folder)
        self.exchanges = series.select(series_ref(), "exchange")
        self.gap = gap_minutes * MICROS_PER_MINUTE
        sort_key = ["exchange", "burst_start"]
        self.slots = VersionedTable(
            self.spark,
            f"{folder}/slots",
            _SLOT_SCHEMA,
            Layout.by_day("burst_start", sort_key),
        )
        self.all_bursts = VersionedTable(
            self.spark,
            f"{folder}/bursts",
            _BURST_SCHEMA,
            Layout.by_day("burst_end", sort_key),
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Aggregate the errors of registered series by series and time slot."""
        errors = batch.filter((col("status") == ERROR) & col("created_at").isNotNull())
        slots = errors.groupBy(
            "series_ref",
            floor_divide(epoch_micros("created_at"), self.gap).alias("slot"),
        ).agg(
            F.min("created_at").alias("burst_start"),
            F.max("created_at").alias("burst_end"),
            count("*").alias("n_errors"),
        )
        return lookup_join(slots, self.exchanges, ["series_ref"], spread=["slot"])

    def write(self, reduced: DataFrame, label: str) -> None:
        """Recompute the bursts that the new errors could extend or merge, pruning older day partitions."""
        partitions = self.slots.partitions_of(reduced)
        if not partitions:
            return
        self.slots.append(reduced, label)
        affected = materialize(self._within_reach(reduced, min(partitions)))
        time_ranges = materialize(
            _get_exchange_time_ranges(
                reduced.select(*_SPAN_SCHEMA.names).union(
                    affected.select(*_SPAN_SCHEMA.names)
                )
            )
        )
        slots = self.slots.read_partitioned().filter(
            col("day").between(*_get_date_range(time_ranges))
        )
        slots = lookup_join(
            slots, time_ranges, ["exchange"], spread=["slot", "series_ref"]
        )
        recomputed = materialize(
            self._bursts_of(
                materialize(slots.filter("burst_start BETWEEN since AND until"))
            )
        )
        self.all_bursts.update(
            affected.unionByName(recomputed),
            lambda stored: stored.join(
                affected, ["exchange", "burst_start"], "left_anti"
            ).unionByName(recomputed),
            label,
        )

    def bursts(self, min_errors: int = 3) -> DataFrame:
        """Return bursts with at least `min_errors` errors, including each exchange's most recent one."""
        return self.all_bursts.read().filter(col("n_errors") >= min_errors)

    def _within_reach(self, reduced: DataFrame, first_day: str) -> DataFrame:
        """Return stored bursts within the gap threshold of the time range of their exchange's new errors."""
        earliest_end = date_sub(lit(first_day), math.ceil(self.gap / MICROS_PER_DAY))
        recent_bursts = self.all_bursts.read_partitioned().filter(
            col("day") >= earliest_end
        )
        bursts = lookup_join(
            recent_bursts,
            _get_exchange_time_ranges(reduced),
            ["exchange"],
            spread=["burst_start"],
        )
        distance = greatest(
            micros_between("burst_end", "since"), micros_between("until", "burst_start")
        )
        return bursts.filter(distance <= self.gap).select(*_BURST_SCHEMA.names)

    def _bursts_of(self, slots: DataFrame) -> DataFrame:
        span_aggs = [
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
        ]
        window = Window.partitionBy("exchange").orderBy("slot")
        is_new_burst = (
            micros_between(lag("burst_end").over(window), "burst_start") > self.gap
        )
        burst_ids = slots.groupBy("exchange", "slot").agg(*span_aggs)
        burst_ids = burst_ids.select(
            "exchange", "slot", count_if(is_new_burst).over(window).alias("burst_no")
        )
        return (
            lookup_join(slots, burst_ids, ["exchange", "slot"], spread=["series_ref"])
            .groupBy("exchange", "burst_no")
            .agg(
                *span_aggs,
                F.sum("n_errors").alias("n_errors"),
                count_distinct("series_ref").alias("n_series"),
            )
            .drop("burst_no")
        )
