"""Align the loader's positional input rows to the bar schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count, get, max_by, min_by, when

from barwright.functions.prices import finite_or_null
from barwright.functions.rows import as_json
from barwright.operators.batches import NO_TS, accepted, rejected, with_reject_reason
from barwright.schemas import BAR_KEY, CHANGES, MEASURES

BAD_SHAPE = "bad_shape"

_VALUE_COLUMNS = MEASURES + CHANGES


def align_rows(loader_rows: DataFrame) -> DataFrame:
    """Expand `bar_values` into named columns and deduplicate. Rejected rows get null values and a `reason`.

    The array holds the five measures, optionally followed by the two source-provided changes. Any other
    length rejects all rows of the series; a null timestamp rejects only its row.
    """
    values = col("bar_values")
    is_malformed = values.isNull() | ~array_size(values).isin(
        len(MEASURES), len(_VALUE_COLUMNS)
    )
    fault = when(is_malformed, BAD_SHAPE).when(col("ts").isNull(), NO_TS)
    value_columns = [
        finite_or_null(get(values, index)).alias(name)
        for index, name in enumerate(_VALUE_COLUMNS)
    ]
    expanded = loader_rows.select(
        "seq",
        *BAR_KEY,
        *value_columns,
        fault.alias("fault"),
        is_malformed.alias("spoils_batch"),
    )
    masked_columns = [
        when(col("reason").isNull(), col(name)).alias(name) for name in _VALUE_COLUMNS
    ]
    return with_reject_reason(expanded.distinct()).select(
        "seq", *BAR_KEY, "reason", *masked_columns
    )


def get_rejected_rows(aligned: DataFrame, loader_rows: DataFrame) -> DataFrame:
    """Return the aligned rows that have a reject `reason`, with their original `bar_values` as JSON in `content`."""
    rejected_rows = loader_rows.select("seq", "bar_values").join(
        rejected(aligned), "seq"
    )
    return rejected_rows.select(
        "seq", *BAR_KEY, "reason", as_json("bar_values").alias("content")
    ).distinct()


def collapse_rows_per_bar(aligned: DataFrame) -> DataFrame:
    """Aggregate the accepted rows to one per bar, equivalent to upserting them in `seq` order.

    Changes are set only on insert, so they come from the first row, while the measures come from the last.
    """
    return (
        accepted(aligned)
        .groupBy(*BAR_KEY)
        .agg(
            *[max_by(name, "seq").alias(name) for name in MEASURES],
            *[min_by(name, "seq").alias(name) for name in CHANGES],
            count("*").alias("n_deliveries"),
        )
    )
