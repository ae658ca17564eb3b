"""Jobs that split rows into valid and rejected, and stage both as plain Parquet tables in a new folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barwright.functions.times import month_of
from barwright.operators import batches
from barwright.operators.adapters import Sources
from barwright.operators.captures import validate_points
from barwright.scale.scratch import materialize
from barwright.schemas import BAR_KEY, PRICES
from barwright.sources.tables import write_table
from barwright.sources.versioned import write_partitioned


def stage_deliveries(plan: DataFrame, sources: Sources, folder: str) -> DataFrame:
    """Write the source `deliveries` and the `rejects` with their reasons. Return the accepted rows."""
    validated = batches.with_reject_reason(
        write_table(sources.deliveries(plan), folder, "deliveries")
    )
    write_table(batches.rejected(validated), folder, "rejects")
    return batches.accepted(validated)


def stage_capture_points(
    captures: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the valid `points`, and the `rejects` with their raw text and reject reason."""
    text_cols = ["date_label", "tooltip"]
    validated = materialize(validate_points(captures, *text_cols))
    return (
        write_table(batches.accepted(validated).drop(*text_cols), folder, "points"),
        write_table(batches.rejected(validated).drop("ts", *PRICES), folder, "rejects"),
    )


def write_bars_by_month(bars: DataFrame, folder: str) -> DataFrame:
    """Write and return `bars` partitioned by `bar_month`, with each file sorted by series and time.

    Bars with a null `series_id` or `ts` are written to the `keyless_bars` table instead.
    """
    write_table(
        bars.filter(col("series_id").isNull() | col("ts").isNull()),
        folder,
        "keyless_bars",
    )
    bars_with_month = bars.dropna(subset=BAR_KEY).withColumn(
        "bar_month", month_of("ts")
    )
    path = f"{folder}/bars_by_month"
    write_partitioned(bars_with_month, path, "bar_month", BAR_KEY)
    return bars.sparkSession.read.schema(bars_with_month.schema).parquet(path)
