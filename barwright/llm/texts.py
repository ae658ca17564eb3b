"""Pass whole texts to Python as UTF-8 bytes in Arrow batches. Null texts are treated as empty.

On bytes, `lower` affects only A-Z and `split` splits on ASCII whitespace, which is how words are defined here.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from barwright.scale.joins import estimated_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHEAP_TO_SHUFFLE_BYTES = 64 << 20


def text_bytes() -> Column:
    """Return the `text` column cast to binary, with nulls replaced by empty values."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def row_key(*content: str) -> Column:
    """Build a document join key from the id and a hash of the `content` columns, allowing null and duplicate ids."""
    # The hash skips nulls, so the null flags are needed to distinguish which columns hold a value.
    return struct(
        col("doc_id"), xxhash64(*content, *map(isnull, content)).alias("digest")
    )


def salt_columns(id_column: str) -> list[Column]:
    """Return salt columns that distribute a hot join key across tasks, even if row ids are duplicated or null."""
    return [col(id_column), spark_partition_id()]


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small table that has fewer input files than cores, so that no cores sit idle."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        estimated_bytes(docs) <= _CHEAP_TO_SHUFFLE_BYTES
        and 0 < len(docs.inputFiles()) < cores
    )
    return docs.repartition(cores) if should_repartition else docs


def per_text(function: Callable[[bytes], object], result_type: pa.DataType) -> Column:
    """Apply `function` to each value of the `text` column using an Arrow UDF."""

    @arrow_udf(from_arrow_type(result_type))
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], result_type)

    return apply_to_texts(text_bytes())


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the byte or list item count of `column` exceeds `target_size` by less than one row."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        lengths = lengths.fill_null(0).to_numpy()
        offsets = np.cumsum(lengths, dtype=np.int64) - lengths
        split_indices = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
        for start, end in pairwise([*split_indices, len(batch)]):
            yield batch[start:end]
