"""Load outcomes: effective attempts, their log rows, and the registry's last-success timestamps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
)

from barwright.operators.registry import UNKNOWN_ROUTE
from barwright.scale.hot_keys import task_count
from barwright.scale.joins import lookup_join

SUCCESS = "SUCCESS"
ERROR = "ERROR"
FAILED = "FAILED"
STATUSES = (SUCCESS, ERROR, FAILED)

# Log message templates, and the maximum message length in code points.
_SUCCESS_MESSAGE = "Inserted %s rows"
_ERROR_MESSAGE = "Attempt %s/%s: %s"
_NO_DATA_MESSAGE = "no data to insert"
_MAX_RETRIES_MESSAGE = "Max retries reached"
_UNKNOWN_SOURCE_MESSAGE = "Unknown source '%s'"
_MAX_MESSAGE_LENGTH = 2000

# Sentinel attempt number for the final log row of a failed load.
FINAL_FAILURE_ATTEMPT = 0


def series_ref() -> Column:
    """Return `series_id` as the plain decimal string used in the log."""
    return col("series_id").cast("string").alias("series_ref")


def status_counts() -> list[Column]:
    """Return aggregates that count log rows by status, as `n_success`, `n_error` and `n_failed`."""
    return [
        count_if(col("status") == status).alias(f"n_{status.lower()}")
        for status in STATUSES
    ]


def is_successful_attempt() -> Column:
    """Check whether an attempt loaded rows without an error. An empty result counts as a failure."""
    return col("error_text").isNull() & (coalesce("n_rows", lit(0)) > 0)


def should_attempt_load() -> Column:
    """Check whether a planned series has a known source and allows at least one attempt."""
    return (col("route") != UNKNOWN_ROUTE) & (col("retry_limit") >= 1)


def get_effective_attempts(retry_limits: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the distinct attempts within each series' `retry_limit`, up to and including a load's first success.

    Adds the columns of `retry_limits` and `n_counted`, the attempt's row number within its load. Window
    partition size is bounded by the retry limit.
    """
    attempts_with_limits = lookup_join(
        attempts.distinct(), retry_limits, ["series_id"], spread=["run_id", "attempt"]
    )
    attempt_window = Window.partitionBy("run_id", "series_id").orderBy("attempt")
    preceding_window = attempt_window.rowsBetween(Window.unboundedPreceding, -1)
    window_columns = {
        "_successes": count_if(is_successful_attempt()).over(preceding_window),
        "n_counted": row_number().over(attempt_window),
    }
    ranked = attempts_with_limits.filter(
        col("attempt").between(1, col("retry_limit"))
    ).withColumns(window_columns)
    return ranked.filter("_successes = 0").drop("_successes")


def _get_retry_limits(plan: DataFrame) -> DataFrame:
    return plan.filter(should_attempt_load()).select("series_id", "retry_limit")


def _log_row(attempt: Column, status: str, message: Column) -> Column:
    truncated_message = substring(message, 1, _MAX_MESSAGE_LENGTH)
    return struct(
        attempt.alias("attempt"),
        lit(status).alias("status"),
        truncated_message.alias("message"),
    )


def build_attempt_outcomes(plan: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build log rows: an ERROR per failed attempt, then a SUCCESS, or a FAILED if retries are exhausted."""
    attempt = col("attempt")
    cause = coalesce("error_text", lit(_NO_DATA_MESSAGE))
    success = _log_row(attempt, SUCCESS, format_string(_SUCCESS_MESSAGE, "n_rows"))
    error = _log_row(
        attempt, ERROR, format_string(_ERROR_MESSAGE, attempt, "retry_limit", cause)
    )
    final_failure = _log_row(
        lit(FINAL_FAILURE_ATTEMPT), FAILED, lit(_MAX_RETRIES_MESSAGE)
    )
    log_rows = (
        when(is_successful_attempt(), array(success))
        .when(col("n_counted") == col("retry_limit"), array(error, final_failure))
        .otherwise(array(error))
    )
    return get_effective_attempts(_get_retry_limits(plan), attempts).select(
        "run_id", "series_id", inline(log_rows)
    )


def build_skipped_outcomes(plan: DataFrame) -> DataFrame:
    """Build the FAILED row that every run logs for a series with an unknown source or no attempts allowed."""
    is_unknown = col("route") == UNKNOWN_ROUTE
    message = when(
        is_unknown, format_string(_UNKNOWN_SOURCE_MESSAGE, "source")
    ).otherwise(_MAX_RETRIES_MESSAGE)
    log_row = _log_row(lit(FINAL_FAILURE_ATTEMPT), FAILED, message)
    return plan.filter(~should_attempt_load()).select(
        "series_id", inline(array(log_row))
    )


def build_success_outcomes(load_counts: DataFrame) -> DataFrame:
    """Build SUCCESS log rows for series that loaded `n_rows` outside a run, such as in a streaming micro-batch."""
    log_row = _log_row(lit(1), SUCCESS, format_string(_SUCCESS_MESSAGE, "n_rows"))
    return load_counts.select(
        lit(None).cast("long").alias("run_id"), "series_id", inline(array(log_row))
    )


def _replicate_per_run(outcomes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Replicate `outcomes` for each recorded run with a salted join, copying the run ids to every salt bucket."""
    n_buckets = task_count(attempts.sparkSession)
    runs = attempts.select("run_id").distinct()
    runs = runs.withColumn("_slice", explode(sequence(lit(0), lit(n_buckets - 1))))
    salted_outcomes = outcomes.withColumn(
        "_slice", pmod(F.hash("series_id"), lit(n_buckets))
    )
    return salted_outcomes.join(runs, "_slice").drop("_slice")


def build_log_rows(plan: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build the log rows for every recorded run and planned series."""
    return build_attempt_outcomes(plan, attempts).unionByName(
        _replicate_per_run(build_skipped_outcomes(plan), attempts)
    )


def get_last_successes(plan: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return `succeeded_at`, the time of the latest successful load, for each series that has one."""
    successes = get_effective_attempts(
        _get_retry_limits(plan), attempts.filter(is_successful_attempt())
    )
    return successes.groupBy("series_id").agg(
        F.max("finished_at").alias("succeeded_at")
    )


def update_last_success(series: DataFrame, successes: DataFrame) -> DataFrame:
    """Set the registry's `last_success` to `succeeded_at` where present, making the series' next load incremental."""
    joined = series.join(
        successes.select("series_id", "succeeded_at"), "series_id", "left"
    )
    return joined.withColumn(
        "last_success", coalesce("succeeded_at", "last_success")
    ).drop("succeeded_at")
