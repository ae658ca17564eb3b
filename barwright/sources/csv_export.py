"""CSV exports of bars for downstream tools, partitioned by symbol and interval.

An export is written to a staging directory and then renamed to `current` under its root, so a failed write replaces
nothing. The previous export is deleted if this application wrote it. Otherwise it is renamed to `_replaced-...`,
which table readers ignore. Nothing else under the root is modified.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    from_csv,
    inline,
    lit,
    regexp_replace,
    translate,
)

from barwright.functions.times import iso_text
from barwright.scale.hot_keys import task_count
from barwright.schemas import DOUBLE, MEASURES, TEXT, TIME, schema_of
from barwright.sources.csv_files import HIVE_DEFAULT_PARTITION, read_lines, write_lines
from barwright.sources.folders import Folder, PublishedFolder, TemporaryFolder

_LOGGER = logging.getLogger(__name__)

# Maps column names to the header names written to every file.
_CSV_HEADERS = {
    "ts": "DateTime",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}
PARTITION_KEYS = ["file_name", "interval_code"]
_CURRENT = "current"

# The latest export that this application wrote under each root.
_published_exports: dict[str, PublishedFolder] = {}


@dataclass(frozen=True)
class ExportResult:
    """The output directory and row count of an export."""

    folder: str
    n_rows: int


def _publish(spark: SparkSession, staging_dir: TemporaryFolder, root: str) -> str:
    parent = Folder(spark, root)
    if parent.path in _published_exports:
        _published_exports.pop(parent.path).withdraw()
    if parent.holds(_CURRENT):
        parent.rename(_CURRENT, f"_replaced-{uuid.uuid4().hex}")
    _published_exports[parent.path] = PublishedFolder(
        spark, root, staging_dir, _CURRENT
    )
    return _published_exports[parent.path].path


def file_name() -> Column:
    """Return the export name for `symbol`, with slashes replaced by underscores."""
    return translate("symbol", "/", "_").alias("file_name")


def _write_partitions(sorted_df: DataFrame, staging_dir: Folder) -> int:
    """Write sorted bars to their partition directories and return the row count."""
    fields = [iso_text(name) if name == "ts" else col(name) for name in _CSV_HEADERS]
    if local_path := staging_dir.mounted_path():
        line = concat_ws(
            ",", *[coalesce(field.cast("string"), lit("")) for field in fields]
        ).alias("line")
        return write_lines(
            sorted_df.select(*PARTITION_KEYS, line),
            local_path,
            PARTITION_KEYS,
            ",".join(_CSV_HEADERS.values()),
        )
    observation = Observation()
    renamed_df = sorted_df.select(*PARTITION_KEYS, *fields).toDF(
        *PARTITION_KEYS, *_CSV_HEADERS.values()
    )
    observed_df = renamed_df.observe(observation, count("*").alias("n_rows"))
    observed_df.write.partitionBy(*PARTITION_KEYS).csv(
        staging_dir.path, mode="append", header=True, encoding="UTF-8"
    )
    return observation.get.get("n_rows", 0)


def write_export(bars: DataFrame, root: str, order: Sequence[str]) -> ExportResult:
    """Export bars, sorted by `order` within each partition. Requires `symbol` and `interval_code` columns.

    Rows are range-partitioned evenly across tasks, so a very long series is split into several consecutive files.
    """
    spark = bars.sparkSession
    # Add an extra `_` to values that start with the Hive default partition name, to distinguish them from empty strings.
    escaped_keys = {
        name: regexp_replace(name, f"^{HIVE_DEFAULT_PARTITION}", "$0_")
        for name in PARTITION_KEYS
    }
    keyed_df = bars.withColumn("file_name", file_name()).withColumns(escaped_keys)
    partitioned_df = keyed_df.repartitionByRange(
        task_count(spark), *PARTITION_KEYS, *order
    )
    staging_dir = TemporaryFolder(spark, root, "_export")
    n_rows = _write_partitions(
        partitioned_df.sortWithinPartitions(*PARTITION_KEYS, *order), staging_dir
    )
    export = ExportResult(_publish(spark, staging_dir, root), n_rows)
    _LOGGER.info("Exported %d bars to %s", export.n_rows, export.folder)
    return export


def _read_partitions(spark: SparkSession, export_dir: Folder) -> DataFrame:
    schema = schema_of(
        **{
            header: TIME if name == "ts" else DOUBLE
            for name, header in _CSV_HEADERS.items()
        }
    )
    if export_dir.holds(".") and (local_path := export_dir.mounted_path()):
        parsed = from_csv("line", schema.simpleString(), {"mode": "FAILFAST"})
        return read_lines(spark, local_path, PARTITION_KEYS).select(
            *PARTITION_KEYS, inline(array(parsed))
        )
    reader = spark.read.schema(schema_of(schema, **dict.fromkeys(PARTITION_KEYS, TEXT)))
    return reader.csv(export_dir.path, header=True, encoding="UTF-8", mode="FAILFAST")


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the bars in the current export, including the `file_name` and `interval_code` partition columns."""
    df = _read_partitions(spark, Folder(spark, f"{root}/{_CURRENT}"))
    keys = [
        regexp_replace(
            coalesce(name, lit("")),
            f"^{HIVE_DEFAULT_PARTITION}_",
            HIVE_DEFAULT_PARTITION,
        )
        for name in PARTITION_KEYS
    ]
    return df.select(*keys, *_CSV_HEADERS.values()).toDF(
        *PARTITION_KEYS, "ts", *MEASURES
    )
