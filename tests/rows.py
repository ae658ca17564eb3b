"""Helpers for building small test tables. Omitted columns are null unless the builder provides a default."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.schemas import TABLE_SCHEMAS

NOW = datetime(2024, 3, 1)


def day(number: float) -> datetime:
    """Return midnight on the given day of January 2024, rolling over into later months."""
    return datetime(2023, 12, 31) + timedelta(days=number)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to the folder as Parquet. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_stream_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a streaming source table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


@contextmanager
def unreadable(folders: Sequence[str]) -> Iterator[None]:
    """Temporarily overwrite the Parquet files in the given folders with zeros so that reading them fails."""
    contents = {
        file: file.read_bytes()
        for folder in folders
        for file in Path(folder).glob("*.parquet")
    }
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_series(series_id: int, **columns) -> dict:
    defaults = {
        "name": f"Series {series_id}",
        "symbol": f"S{series_id}",
        "exchange": "X",
        "interval_code": "Day",
    }
    return {
        "series_id": series_id,
        **defaults,
        "is_active": True,
        "retry_max": 3,
        **columns,
    }


def make_bar(
    series_id: int | None, ts: datetime | None, close: float | None, **columns
) -> dict:
    return {
        "bar_id": f"{series_id}@{ts}",
        "series_id": series_id,
        "ts": ts,
        "close": close,
        **columns,
    }


def history(series_id: int, closes, start: int = 1) -> list[dict]:
    """Build consecutive daily bars with the given close prices."""
    return [
        make_bar(series_id, day(start + index), close)
        for index, close in enumerate(closes)
    ]


def make_delivery(seq: int, symbol: str, ts: datetime | None, close, **columns) -> dict:
    series_key = {"symbol": symbol, "exchange": "X", "interval_code": "Day"}
    raw_close = None if close is None else str(close)
    return {
        "seq": seq,
        "landed_at": NOW + timedelta(seconds=seq),
        **series_key,
        "ts": ts,
        "close": raw_close,
        **columns,
    }


def make_row(
    seq: int, series_id: int, ts: datetime | None, *bar_values: float | None
) -> dict:
    return {"seq": seq, "series_id": series_id, "ts": ts, "bar_values": bar_values}


def make_log_rows(*entries: tuple) -> list[dict]:
    """Build log rows from (series_ref, status[, created_at[, message]]) tuples, with sequential IDs from 1."""
    column_names = ("series_ref", "status", "created_at", "message")
    return [
        {"log_id": log_id, **dict(zip(column_names, entry))}
        for log_id, entry in enumerate(entries, start=1)
    ]


def make_point(
    capture_id: int, point_idx: int, ts: datetime, close: float, **columns
) -> dict:
    return {
        "capture_id": capture_id,
        "captured_at": NOW,
        "symbol": "goods/ore",
        "interval_code": "1d",
        "point_idx": point_idx,
        "drawn": True,
        "date_label": f"{ts:%b %d %Y}",
        "tooltip": f"Open: 1\nHigh: 2\nLow: 0.5\nClose: {close}",
        **columns,
    }


def make_attempt(
    run_id: int, series_id: int, attempt: int, n_rows: int | None = None, **columns
) -> dict:
    keys = {"run_id": run_id, "series_id": series_id, "attempt": attempt}
    return {
        **keys,
        "n_rows": n_rows,
        "finished_at": day(run_id) + timedelta(seconds=attempt),
        **columns,
    }
