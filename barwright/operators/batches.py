"""Row- and batch-level rejection: a validation error rejects either one row or its series' whole batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from barwright.scale.joins import lookup_join

BATCH_REJECTED = "batch_rejected"
NO_TS = "no_ts"


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add `reason`, which is null for accepted rows.

    A row with a `fault` is rejected with that reason. If `spoils_batch` is also set, the other rows of its
    series are rejected as `batch_rejected`. Other series are unaffected.
    """
    rejected_series = (
        df.filter("spoils_batch")
        .select("series_id")
        .distinct()
        .withColumn("_spoiled", lit(True))
    )
    reason = when(col("_spoiled") & ~col("spoils_batch"), BATCH_REJECTED).otherwise(
        col("fault")
    )
    flagged = lookup_join(
        df, rejected_series, ["series_id"], "left", spread=["seq", "ts"]
    )
    return flagged.withColumn("reason", reason).drop("_spoiled")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows with no reject `reason`."""
    return validated.filter(col("reason").isNull()).drop(
        "reason", "fault", "spoils_batch"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a reject `reason`."""
    return validated.filter(col("reason").isNotNull()).drop("fault", "spoils_batch")
