"""Versioned Parquet tables with immutable data files.

Overwriting partitions in place loses data if the job fails midway, and breaks concurrent readers. Instead,
every write goes to a new directory, and a small JSON manifest then lists the directories that make up the
table. Commits are therefore atomic, and a DataFrame stays pinned to the snapshot it was read from.
Only one writer per table is supported at a time. Nothing is deleted; `unused_folders` lists what can be cleaned up.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from threading import Lock
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from barwright.functions.times import day_of, month_of
from barwright.schemas import TEXT, schema_of
from barwright.session import with_settings
from barwright.sources.folders import Folder

NO_PARTITION = "none"

# On a mounted disk, listing a few thousand directories on the driver is faster than scheduling a task for each.
_LOCAL_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"
}
_listing_lock = Lock()


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme and the sort order within each file.

    The partition count must be low enough to list, as with calendar days or months.
    """

    name: str
    partition: Column
    order: Sequence[str]

    @classmethod
    def by_month(cls, ts_col: str, sort_cols: Sequence[str]) -> "Layout":
        """Partition by the calendar month of `ts_col`."""
        return cls("month", month_of(ts_col), sort_cols)

    @classmethod
    def by_day(cls, ts_col: str, sort_cols: Sequence[str]) -> "Layout":
        """Partition by the calendar day of `ts_col`."""
        return cls("day", day_of(ts_col), sort_cols)

    def partition_text(self) -> Column:
        """Return a row's partition value as a string, or `NO_PARTITION` if it is null."""
        return coalesce(self.partition.cast("string"), lit(NO_PARTITION))


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, sort_cols: Sequence[str]
) -> None:
    """Write a new Parquet table partitioned by `partition_col`, with each file sorted by `sort_cols`.

    Rows are range-partitioned evenly across tasks. A small partition becomes one file, and a large one many files
    with non-overlapping `sort_cols` ranges. Hashing the partition value spreads the small partitions across tasks.
    """
    sorted_df = df.repartitionByRange(
        F.hash(partition_col), *sort_cols
    ).sortWithinPartitions(partition_col, *sort_cols)
    sorted_df.write.partitionBy(partition_col).parquet(path)


@dataclass
class _Version:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


def _marker_name(label: str) -> str:
    return f"{quote(label, safe='')}.done"


class VersionedTable:
    """A versioned table under `path`. It is empty until first written.

    A write may pass a `label`, such as a run or micro-batch ID, as an idempotency key. Any later write with the
    same label is a no-op, which makes restarts and replays safe. Each manifest records its own label, and the
    next write persists that label as a permanent marker file before committing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = layout
        self._versions = Folder(spark, f"{path}/_versions")
        self._labels = Folder(spark, f"{path}/_labels")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        data_dirs = self.folders(partitions)
        if not data_dirs:
            return self._conformed(self.spark.range(0).select())
        return self._scan(data_dirs, self.schema)

    def read_partitioned(self) -> DataFrame:
        """Read the current snapshot with its partition column, to allow partition pruning."""
        data_dirs = self.folders()
        partition_col = self.layout.name
        if not data_dirs:
            return self.read().withColumn(partition_col, lit(None).cast(TEXT))
        reader = self.spark.read.schema(schema_of(self.schema, **{partition_col: TEXT}))
        # Partitions are spread across different write directories.
        return reader.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        ).parquet(*data_dirs)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the plain Parquet directories in the current snapshot."""
        return [
            f"{self.path}/{data_dir}"
            for partition, data_dirs in self._current().folders.items()
            if partitions is None or partition in partitions
            for data_dir in data_dirs
        ]

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted writes. Safe to delete when no job is using the table."""
        active_dirs = set(self.folders())
        active_parents = {data_dir.rpartition("/")[0] for data_dir in active_dirs}
        candidates = []
        for write_dir in self._subfolders(self.path, "write-"):
            candidates += (
                self._subfolders(write_dir, f"{self.layout.name}=")
                if write_dir in active_parents
                else [write_dir]
            )
        return [data_dir for data_dir in candidates if data_dir not in active_dirs]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions written or removed since `version`."""
        old_dirs = self._load(version).folders
        new_dirs = self._current().folders
        return {
            partition
            for partition in {*old_dirs, *new_dirs}
            if old_dirs.get(partition) != new_dirs.get(partition)
        }

    def last_label(self) -> str | None:
        """Return the label of the latest commit, if any."""
        return next(reversed(self._current().labels), None)

    def has_written(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and (
            label in self._current().labels or self._labels.holds(_marker_name(label))
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        if self.layout is None:
            return [] if df.isEmpty() else [NO_PARTITION]
        partitions_df = (
            df.select(self.layout.partition.alias("value"))
            .distinct()
            .select(col("value").cast("string"))
        )
        return [
            NO_PARTITION if value is None else value
            for (value,) in partitions_df.collect()
        ]

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to the table."""
        self._commit(df, (), label)

    def append_missing(
        self, df: DataFrame, key_cols: Sequence[str], label: str | None = None
    ) -> None:
        """Append the rows whose key is not already in the table.

        The first key column should increase with arrival order, so files outside its min/max range in `df` are skipped.
        """
        min_key, max_key = df.agg(F.min(key_cols[0]), F.max(key_cols[0])).first()
        if min_key is not None:
            existing_df = self.read().filter(col(key_cols[0]).between(min_key, max_key))
            self.append(df.join(existing_df, list(key_cols), "left_anti"), label)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        label: str | None = None,
    ) -> None:
        """Replace the whole table, or only the given partitions, with `df`."""
        self._commit(df, partitions, label)

    def update(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite the partitions present in `affected_df` by applying `transform` to their rows. Others aren't read."""
        partitions = [] if self.has_written(label) else self.partitions_of(affected_df)
        if partitions:
            self.replace(transform(self.read(partitions)), partitions, label)

    def compact(self) -> None:
        """Rewrite the table to compact many small appends into a few files."""
        self.replace(self.read())

    def _scan(self, data_dirs: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if len(data_dirs) == 1 or not self._versions.mounted_path():
            return reader.parquet(*data_dirs)
        with _listing_lock, with_settings(self.spark, _LOCAL_LISTING_SETTINGS):
            return reader.parquet(*data_dirs)

    def _subfolders(self, path: str, prefix: str) -> list[str]:
        return [
            f"{path}/{name}"
            for name in Folder(self.spark, path).names()
            if name.startswith(prefix)
        ]

    def _current(self) -> _Version:
        """Load the latest manifest. Versions are consecutive, so exponential search finds it without a full listing."""
        version, step = 0, 1
        while step:
            found = self._versions.holds(_file_name(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        return self._load(version)

    def _load(self, version: int) -> _Version:
        return (
            _Version(**json.loads(self._versions.read_text(_file_name(version))))
            if version
            else _Version()
        )

    def _conformed(self, df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Align `df` to the table schema, filling missing columns with null and keeping `extra_cols` at the end."""
        missing_cols = {
            f.name: lit(None).cast(f.dataType)
            for f in self.schema
            if f.name not in df.columns
        }
        return df.withColumns(missing_cols).to(
            StructType([*self.schema, *(df.schema[name] for name in extra_cols)])
        )

    def _write(self, df: DataFrame, write_dir: str) -> dict[str, str]:
        """Write the data files and return a mapping from each written partition to its directory."""
        path = f"{self.path}/{write_dir}"
        if self.layout is None:
            df.write.parquet(path)
            return {NO_PARTITION: write_dir}
        partition_col = self.layout.name
        self._write_partitions(df, path)
        partitions = [
            data_dir.rpartition("=")[2]
            for data_dir in self._subfolders(path, f"{partition_col}=")
        ]
        return {
            partition: f"{write_dir}/{partition_col}={partition}"
            for partition in partitions
        }

    def _write_partitions(self, df: DataFrame, path: str) -> None:
        partition_col = self.layout.name
        write_partitioned(
            df.withColumn(partition_col, self.layout.partition_text()),
            path,
            partition_col,
            self.layout.order,
        )

    def _commit(
        self,
        df: DataFrame,
        replaced_partitions: Collection[str] | None,
        label: str | None,
    ) -> None:
        if self.has_written(label):
            return
        old_version = self._current()
        for old_label in old_version.labels:
            self._labels.mark(_marker_name(old_label))
        retained_dirs = (
            {}
            if replaced_partitions is None
            else {
                p: dirs
                for p, dirs in old_version.folders.items()
                if p not in replaced_partitions
            }
        )
        new_version = _Version(
            old_version.number + 1, retained_dirs, [] if label is None else [label]
        )
        write_dir = f"write-{new_version.number:010d}-{uuid.uuid4().hex[:12]}"
        for partition, data_dir in self._write(self._conformed(df), write_dir).items():
            new_version.folders.setdefault(partition, []).append(data_dir)
        self._versions.publish_text(
            _file_name(new_version.number),
            json.dumps(asdict(new_version)),
            f"{write_dir}.draft",
        )
