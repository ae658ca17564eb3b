"""Helpers that work on whole rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, to_json


def as_json(*col_names: str) -> Column:
    """Serialise the named columns to a JSON string, with microsecond-precision timestamps."""
    return to_json(
        struct(*col_names), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows, preventing pushdown of downstream filters.

    Spark pushes a filter below a projection by inlining each column's expression once per reference, which
    repeats the work for expensive columns. It can't push a filter on a generator's output below the generator.
    """
    return df.select(inline(array(struct(*df.columns))))
