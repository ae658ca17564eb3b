"""Compare a DataFrame with what DuckDB computes from the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barwright.schemas import TABLE_SCHEMAS
from barwright.sql_statements import load_statement


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """The result of the SQL statement of a named query."""
    return connect(data_dir).sql(load_statement(name)).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sorted by the exact columns first, so that rounding noise doesn't reorder rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in fields]
    ).combine_chunks()


def assert_same_rows(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Same columns, types and rows in any order. Doubles may differ by rounding noise."""
    actual, wanted = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, wanted)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in wanted.schema
    ], actual.schema
    assert (
        actual.num_rows == wanted.num_rows
    ), f"{actual.num_rows} rows, not {wanted.num_rows}"
    actual, wanted = _sort_rows(actual), _sort_rows(wanted)
    for field, left, right in zip(
        actual.schema, actual.columns, wanted.columns, strict=True
    ):
        if pa.types.is_floating(field.type):
            equal = np.isclose(left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-10)
        else:
            equal = pc.equal(left, right).fill_null(False).to_numpy()
        differing = np.flatnonzero(
            ~(equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        assert not len(differing), (
            f"{len(differing)} rows differ in {field.name}, the first being\n"
            f"{actual.take(differing[:1]).to_pylist()}, not\n{wanted.take(differing[:1]).to_pylist()}"
        )
