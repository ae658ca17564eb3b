"""Parse chart captures as they arrive, keep the latest version of each bar, and quarantine invalid points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from barwright.operators import batches
from barwright.operators.captures import validate_points
from barwright.operators.registry import CHART_ROUTE, plan_loads, get_series_for_source
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize
from barwright.scale.sequences import latest_per_key
from barwright.schemas import (
    BAR_KEY,
    CHART_KEY,
    DOUBLE,
    INT,
    LONG,
    POINT_KEY,
    PRICES,
    TEXT,
    TIME,
    schema_of,
)
from barwright.sources.versioned import Layout, VersionedTable
from barwright.streaming.sink import TableSink

_RAW_TEXT_COLUMNS = ["date_label", "tooltip"]
_CHART_BAR_SCHEMA = schema_of(
    series_id=LONG,
    ts=TIME,
    capture_id=LONG,
    point_idx=INT,
    **dict.fromkeys(PRICES, DOUBLE),
)
_QUARANTINE_SCHEMA = schema_of(
    capture_id=LONG,
    point_idx=INT,
    **dict.fromkeys([*CHART_KEY, "reason", *_RAW_TEXT_COLUMNS], TEXT),
)


class CaptureIngest(TableSink):
    """Maintains `bars` for the active chart series in `series`, and records each invalid point once in `quarantine`."""

    def __init__(self, series: DataFrame, folder: str):
        super().__init__(series.sparkSession, folder)
        self.charts = get_series_for_source(plan_loads(series), CHART_ROUTE).select(
            "series_id", *CHART_KEY
        )
        self.bars = VersionedTable(
            self.spark,
            f"{folder}/bars",
            _CHART_BAR_SCHEMA,
            Layout.by_month("ts", BAR_KEY),
        )
        self.quarantine = VersionedTable(
            self.spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Deduplicate, parse and validate the points."""
        return validate_points(batch, *_RAW_TEXT_COLUMNS)

    def write(self, reduced: DataFrame, label: str) -> None:
        """Upsert each bar from its latest capture's rightmost point. Duplicate or stale points cause no rewrite."""
        points = lookup_join(
            batches.accepted(reduced), self.charts, CHART_KEY, spread=POINT_KEY
        )
        existing = self.bars.read(self.bars.partitions_of(points)).select(
            *BAR_KEY, struct(*POINT_KEY).alias("held")
        )
        updates = points.join(existing, BAR_KEY, "left").filter(
            coalesce(struct(*POINT_KEY) > col("held"), lit(True))
        )
        updates = materialize(updates.select(*_CHART_BAR_SCHEMA.names))
        self.bars.update(
            updates,
            lambda stored: latest_per_key(stored.union(updates), BAR_KEY, POINT_KEY),
            label,
        )
        self.quarantine.append_missing(batches.rejected(reduced), POINT_KEY, label)
