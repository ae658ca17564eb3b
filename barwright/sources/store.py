"""The bar store: the series registry, bars, run log and rejected rows under one root directory."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from barwright.functions.times import time_literal
from barwright.operators.outlines import (
    MONTH_SUMMARY_SCHEMA,
    STALE_ORDINAL,
    find_adjacent_months,
    summarize_months,
    with_stale_ordinal,
)
from barwright.scale.jobs import run_concurrently
from barwright.scale.months import (
    MONTH,
    PARTITION_COLUMNS,
    sort_for_write,
    is_partitioned_by_month,
    repartition_by_month,
    series_month_window,
)
from barwright.scale.scratch import materialize
from barwright.schemas import (
    BAR_KEY,
    BARS,
    CHANGES,
    DOUBLE,
    INT,
    LONG,
    RUN_LOG,
    SERIES,
    SERIES_REQUESTS,
    TEXT,
    TIME,
    schema_of,
)
from barwright.sources.folders import Folder
from barwright.sources.versioned import Layout, VersionedTable

# For each bar, the feed stream records the last sequence number it applied and the previous change values.
STORED_BARS = schema_of(
    BARS, feed_seq=LONG, earlier_changes=schema_of(**dict.fromkeys(CHANGES, DOUBLE))
)

# Log rows store their run ID and attempt number so that appends can be deduplicated.
STORED_LOG = schema_of(RUN_LOG, run_id=LONG, attempt=INT)

# `route`, `seq` and `position` identify the source row, and `content` stores its values as JSON for later repair.
REJECTS = schema_of(
    route=TEXT,
    series_id=LONG,
    seq=LONG,
    position=INT,
    ts=TIME,
    reason=TEXT,
    content=TEXT,
    rejected_at=TIME,
)

REJECTED_REQUESTS = schema_of(SERIES_REQUESTS, outcome=TEXT)

_MONTH_SUMMARIES = "outlines"

# IDs and prices have high cardinality, so they benefit little from dictionary encoding or Snappy.
_BAR_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


class BarTable(VersionedTable):
    """Bars partitioned by month. Each write commits its month summaries with the data, keeping the two consistent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_BARS, Layout.by_month("ts", BAR_KEY))

    def outlines(self) -> DataFrame:
        """Return one summary per series and month, as computed by `summarize_months`."""
        data_dirs = [
            data_dir.removeprefix(f"{self.path}/") for data_dir in self.folders()
        ]
        write_dirs = {data_dir.partition("/")[0] for data_dir in data_dirs}
        root = Folder(self.spark, self.path)
        if not write_dirs or not all(
            root.holds(f"{write_dir}/{_MONTH_SUMMARIES}") for write_dir in write_dirs
        ):
            # A store that predates month summaries needs a full scan until it is compacted.
            return summarize_months(self.read())
        paths = [
            f"{self.path}/{write_dir}/{_MONTH_SUMMARIES}" for write_dir in write_dirs
        ]
        summaries_df = self.spark.read.schema(
            schema_of(MONTH_SUMMARY_SCHEMA, folder=TEXT)
        ).parquet(*paths)
        return summaries_df.filter(
            f"folder IN ({', '.join(map(repr, data_dirs))})"
        ).drop("folder")

    def read_months(self, months_df: DataFrame) -> DataFrame:
        """Read the bars for each `month` in `months_df`, which is derived from the month summaries."""
        return self.read(
            {row.month for row in months_df.select("month").distinct().collect()}
        )

    def read_around(self, incoming_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored bars around `incoming_df`, and a lightweight DataFrame of keys for hot key detection.

        `find_adjacent_months` selects the months to read. The bar preceding each range of months comes from the
        month summaries. It has only its key and close, and is flagged with `is_edge`.
        """
        months_df = materialize(find_adjacent_months(self.outlines(), incoming_df))
        scan_months_df = months_df.filter("is_read").select("series_id", "month")
        stored_df = self.read_months(scan_months_df).withColumns(
            {"month": self.layout.partition_text(), "is_edge": lit(False)}
        )
        boundary_df = months_df.filter("NOT is_read").selectExpr(
            "series_id", "last_ts AS ts", "last_close AS close"
        )
        history_df = stored_df.join(scan_months_df, scan_months_df.columns, "left_semi")
        history_df = history_df.unionByName(
            boundary_df.withColumn("is_edge", lit(True)), allowMissingColumns=True
        )
        return history_df, stored_df.select(*BAR_KEY).union(
            incoming_df.select(*BAR_KEY)
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append bars by rewriting their month partitions, so that each month keeps one summary per series."""
        self.update(
            df,
            lambda stored_df: stored_df.union(
                self._conformed(df).drop(*PARTITION_COLUMNS)
            ),
            label,
        )

    def _conformed(self, df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        return super()._conformed(
            df, PARTITION_COLUMNS if is_partitioned_by_month(df) else extra_cols
        )

    def _write_partitions(self, df: DataFrame, path: str) -> None:
        """Write bars, reusing the partitioning of an upstream merge if present. Their order also identifies stale bars."""
        partitioned_df = df if is_partitioned_by_month(df) else repartition_by_month(df)
        sorted_df = sort_for_write(
            with_stale_ordinal(partitioned_df, series_month_window())
        )
        writer = sorted_df.select(
            *self.schema.names, STALE_ORDINAL, MONTH
        ).write.options(**_BAR_WRITE_OPTIONS)
        writer.partitionBy(MONTH).parquet(path)

    def _write(self, df: DataFrame, write_dir: str) -> dict[str, str]:
        partition_dirs = super()._write(df, write_dir)
        if partition_dirs:
            schema = schema_of(self.schema, **{STALE_ORDINAL: INT})
            bars = self._scan(
                [f"{self.path}/{month_dir}" for month_dir in partition_dirs.values()],
                schema,
            )
            summaries_df = summarize_months(bars).withColumn(
                "folder", concat(lit(f"{write_dir}/month="), "month")
            )
            summaries_df.write.parquet(f"{self.path}/{write_dir}/{_MONTH_SUMMARIES}")
        return partition_dirs


class Store:
    """The tables under `root`. A new root is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.series = VersionedTable(spark, f"{root}/series", SERIES)
        self.bars = BarTable(spark, f"{root}/bars")
        self.run_log = VersionedTable(spark, f"{root}/run_log", STORED_LOG)
        self.rejects = VersionedTable(spark, f"{root}/rejects", REJECTS)
        self.refused_requests = VersionedTable(
            spark, f"{root}/refused_requests", REJECTED_REQUESTS
        )
        self.added_requests = VersionedTable(
            spark, f"{root}/added_requests", schema_of(request_id=LONG, digest=LONG)
        )
        self._deliveries = Folder(spark, f"{root}/deliveries")

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Store":
        """Open an existing store. Requires a series registry, so a mistyped root isn't mistaken for an empty store."""
        store = cls(spark, root)
        if not store.series.exists():
            raise FileNotFoundError(
                f"{root} holds no store; import tables or register series first"
            )
        return store

    @property
    def tables(self) -> list[VersionedTable]:
        """All tables in the store."""
        return [
            self.series,
            self.bars,
            self.run_log,
            self.rejects,
            self.refused_requests,
            self.added_requests,
        ]

    def deliveries_path(self, label: str) -> str:
        """Return the path where an ingest run stages its source data for recovery after a restart."""
        return f"{self._deliveries.path}/{label}"

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories and completed runs' staging data. Safe to delete when no job is running."""
        completed_run_dirs = [
            self.deliveries_path(label)
            for label in self._deliveries.names()
            if self.series.has_written(label)
        ]
        return [
            data_dir for table in self.tables for data_dir in table.unused_folders()
        ] + completed_run_dirs

    def import_tables(
        self,
        series: DataFrame | None = None,
        bars: DataFrame | None = None,
        run_log: DataFrame | None = None,
    ) -> "Store":
        """Initialize tables from existing data, such as a database. The target tables must not exist yet."""
        candidates = ((self.series, series), (self.bars, bars), (self.run_log, run_log))
        imports = [(table, df) for table, df in candidates if df is not None]
        for table, _ in imports:
            if table.exists():
                raise FileExistsError(f"{table.path} already holds a table")
        run_concurrently(
            self.spark, *(partial(table.replace, df) for table, df in imports)
        )
        return self

    def set_aside(
        self, df: DataFrame, route: str, rejected_at: datetime, label: str | None = None
    ) -> None:
        """Append source rows to the rejects table, skipping those already present. Requires `seq` and `reason` columns."""
        rejects_df = df.withColumns(
            {"route": lit(route), "rejected_at": time_literal(rejected_at)}
        )
        self.rejects.append_missing(rejects_df, ["seq", "route", "reason"], label)

    def read_bars(self) -> DataFrame:
        """Read all stored bars, excluding the streaming metadata columns."""
        return self.bars.read().select(*BARS.names)

    def read_bars_by_month(self) -> DataFrame:
        """Read all stored bars with a `bar_month` column that supports partition pruning."""
        return self.bars.read_partitioned().select(
            *BARS.names, col("month").try_cast("date").alias("bar_month")
        )

    def read_log(self) -> DataFrame:
        """Read the full run log, excluding its metadata columns."""
        return self.run_log.read().select(*RUN_LOG.names)
