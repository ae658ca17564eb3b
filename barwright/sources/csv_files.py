"""Read and write many small CSV partitions on a mounted file system, with all per-directory I/O on the executors.

On a mounted file system, Spark's built-in writer may spawn a process to set permissions on each file and directory,
then commits every file from a single thread. Its reader keeps every file status on the driver. Here Spark still
partitions, sorts, formats and parses the lines, and Python tasks only do the file I/O. Directory names follow Spark's
Hive-style partition naming.
"""

import io
import os
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, substring_index

from barwright.scale.hot_keys import task_count
from barwright.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark's partition directory name for an empty string, which is read back as null.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_RESERVED_CHAR_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_ESCAPED_CHAR_PATTERN = re.compile("%([0-9A-Fa-f]{2})")
_BATCH_ROWS = 20_000


def _partition_dir_name(key: str, value: str | None) -> bytes:
    escaped = _RESERVED_CHAR_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or HIVE_DEFAULT_PARTITION
    )
    return f"{key}={escaped}".encode()


def _parse_partition_values(path: bytes, keys: Sequence[str]) -> list[str | None]:
    partition_spec = dict(
        segment.split("=", 1)
        for segment in path.decode().split("/")[:-1]
        if "=" in segment
    )
    values = [partition_spec.get(key, HIVE_DEFAULT_PARTITION) for key in keys]
    return [
        (
            None
            if value == HIVE_DEFAULT_PARTITION
            else _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), value)
        )
        for value in values
    ]


def _iter_partition_chunks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, bytes]]:
    """Yield the partition values and newline-joined lines for each run of rows with equal keys in a batch."""
    for batch in filter(len, batches):
        offsets = sorted(
            {0}.union(
                *(pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys)
            )
        )
        partition_values = zip(
            *(batch[key].take(offsets[:-1]).to_pylist() for key in keys), strict=True
        )
        line_groups = pa.ListArray.from_arrays(offsets, batch["line"].cast(pa.binary()))
        yield from zip(
            partition_values,
            pc.binary_join(line_groups, b"\n").to_pylist(),
            strict=True,
        )


def write_lines(
    lines_df: DataFrame, root: str, keys: Sequence[str], header: str
) -> int:
    """Write the `line` column partitioned by `keys` and return the line count.

    Rows must be sorted by `keys` within each Spark partition. Files are committed atomically and named by Spark
    partition ID, so task retries don't create duplicates.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context, n_lines = TaskContext.get(), 0
        for values, chunks in groupby(
            _iter_partition_chunks(batches, keys), itemgetter(0)
        ):
            partition_dir = os.path.join(
                root.encode(), *map(_partition_dir_name, keys, values)
            )
            os.makedirs(partition_dir, exist_ok=True)
            temp_path = b"%b/.attempt-%d" % (
                partition_dir,
                task_context.taskAttemptId(),
            )
            with open(temp_path, "wb") as file:
                file.write(f"{header}\n".encode())
                for _, chunk in chunks:
                    file.write(chunk + b"\n")
                    n_lines += chunk.count(b"\n") + 1
            os.replace(
                temp_path,
                b"%b/part-%05d.csv" % (partition_dir, task_context.partitionId()),
            )
        yield pa.record_batch({"n_lines": [n_lines]})

    return (
        lines_df.mapInArrow(write_batches, "n_lines long")
        .agg(F.sum("n_lines"))
        .first()[0]
        or 0
    )


def _iter_visible_entries(directory: bytes) -> Iterator[bytes]:
    with os.scandir(directory) as entries:
        yield from (
            entry.path for entry in entries if not entry.name.startswith((b"_", b"."))
        )


def _walk_files(path: bytes) -> Iterator[bytes]:
    if os.path.isdir(path):
        for entry in _iter_visible_entries(path):
            yield from _walk_files(entry)
    else:
        yield path


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _batch_paths(paths: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(paths, _BATCH_ROWS)):
        yield pa.record_batch({"path": chunk})


def _read_line_chunks(path: bytes) -> Iterator[list[str]]:
    """Yield chunks of non-blank lines, skipping the header. The file may be compressed."""
    stream = (
        open(path, "rb")
        if path.endswith(b".csv")
        else pa.input_stream(os.fsdecode(path))
    )
    with io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace") as file:
        lines = filter(str.strip, file)
        next(lines, None)
        while chunk := list(islice(lines, _BATCH_ROWS)):
            yield chunk


def read_lines(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Read the files under `root` into a `line` column plus the partition columns in `keys`, skipping headers."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(dict.fromkeys(("folder", "lines"), pa.list_(pa.string())))
        buffer, n_lines = [], 0
        for path in _iter_paths(batches):
            partition_values = _parse_partition_values(
                path.removeprefix(root.encode()), keys
            )
            for lines in _read_line_chunks(path):
                buffer.append({"folder": partition_values, "lines": lines})
                n_lines += len(lines)
                if n_lines >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_lines = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_paths(
            file for path in _iter_paths(batches) for file in _walk_files(path)
        )

    seed_df = spark.range(1, numPartitions=1)
    dirs_df = seed_df.mapInArrow(
        lambda _: _batch_paths(_iter_visible_entries(root.encode())), "path binary"
    )
    # Repartition again after listing, since a single directory may contain many large files.
    files_df = dirs_df.repartition(task_count(spark), "path").mapInArrow(
        list_files, "path binary"
    )
    chunks_df = files_df.repartition(task_count(spark), "path").mapInArrow(
        read_files, "folder array<string>, lines array<string>"
    )
    partition_cols = [col("folder")[index].alias(key) for index, key in enumerate(keys)]
    return chunks_df.select(*partition_cols, explode("lines").alias("line")).withColumn(
        "line", substring_index("line", "\n", 1)
    )
