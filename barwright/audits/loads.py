"""Load health metrics derived from the run log and the recorded attempts."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    try_divide,
    when,
)

from barwright.functions.times import day_of
from barwright.operators import outcomes
from barwright.operators.outcomes import ERROR, FAILED, STATUSES, SUCCESS
from barwright.operators.registry import retry_limit, route
from barwright.scale.sequences import RunningAggregate, Sequences


def _has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def _sessionise_log(entries: DataFrame, *terminal_statuses: str) -> DataFrame:
    """Add a per-series session number, `stretch`. Each log row with a terminal status ends a session."""
    prior_terminal_count = RunningAggregate(
        "sum", _has_status(*terminal_statuses).cast("long"), include_current=False
    )
    sequences = Sequences.of(
        entries.dropna(subset=["series_ref"]), ["series_ref"], ["log_id"]
    )
    return sequences.running(stretch=prior_terminal_count).rows


def compute_health_rollup(series: DataFrame, run_log: DataFrame) -> DataFrame:
    """Count logged outcomes by day and route, with subtotals and a grand total labelled `all`."""
    entries = run_log.filter(_has_status(*STATUSES) & col("created_at").isNotNull())
    series_counts = entries.groupBy(
        day_of("created_at").alias("log_day"), "series_ref"
    ).agg(*outcomes.status_counts())
    routes = series.select(outcomes.series_ref(), route().alias("route"))
    with_route = series_counts.join(routes, "series_ref", "left").fillna(
        {"route": "unregistered"}
    )
    aggs = [
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_success", "n_error", "n_failed")
        ],
        count_distinct("series_ref").alias("n_series"),
    ]
    # A cube returns no grand total for empty input, so compute that row separately.
    subtotals = with_route.groupingSets(
        [["log_day", "route"], ["log_day"], ["route"]], "log_day", "route"
    ).agg(*aggs)
    totals = subtotals.unionByName(with_route.agg(*aggs), allowMissingColumns=True)
    labels = {
        name: coalesce(col(name).cast("string"), lit("all"))
        for name in ("log_day", "route")
    }
    success_rate = try_divide("n_success", col("n_success") + col("n_failed"))
    return totals.withColumns({**labels, "success_rate": success_rate})


def build_load_episodes(run_log: DataFrame) -> DataFrame:
    """Return one row per load: a series' errors up to its next success or failure. Unfinished loads are `OPEN`."""
    n_inserted = regexp_extract(
        "message", r"\AInserted ([0-9]{1,18}) rows\z", 1
    ).try_cast("long")
    entries = run_log.filter(_has_status(*STATUSES)).withColumn(
        "n_rows", when(_has_status(SUCCESS), n_inserted)
    )
    return (
        _sessionise_log(entries, SUCCESS, FAILED)
        .groupBy("series_ref", "stretch")
        .agg(
            F.min("log_id").alias("first_log_id"),
            when(bool_or(_has_status(SUCCESS)), SUCCESS)
            .when(bool_or(_has_status(FAILED)), FAILED)
            .otherwise("OPEN")
            .alias("outcome"),
            count_if(_has_status(ERROR)).alias("n_errors"),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.max("n_rows").alias("n_rows"),
        )
        .select(
            "first_log_id",
            "series_ref",
            "outcome",
            "n_errors",
            "started_at",
            "ended_at",
            "n_rows",
        )
    )


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find each series' streaks of consecutive failed loads, with the recovery time if a success followed."""
    failed_log_id = when(_has_status(FAILED), col("log_id"))
    return (
        _sessionise_log(run_log.filter(_has_status(SUCCESS, FAILED)), SUCCESS)
        .groupBy("series_ref", "stretch")
        .agg(
            F.min(failed_log_id).alias("first_log_id"),
            count(failed_log_id).alias("n_failed"),
            min_by("created_at", failed_log_id).alias("started_at"),
            F.max(when(_has_status(SUCCESS), col("created_at"))).alias("recovered_at"),
            every(_has_status(FAILED)).alias("ongoing"),
        )
        .filter("n_failed > 0")
        .select(
            "first_log_id",
            "series_ref",
            "n_failed",
            "started_at",
            "recovered_at",
            "ongoing",
        )
    )


def error_signatures(run_log: DataFrame) -> DataFrame:
    """Group logged errors by message, stripping attempt prefixes and normalising ASCII case, digits and whitespace."""
    message = regexp_replace(
        coalesce("message", lit("")), r"\AAttempt [0-9]+/[0-9]+: ", ""
    )
    masked = regexp_replace(
        translate(message, string.ascii_uppercase, string.ascii_lowercase),
        "[0-9]+",
        "#",
    )
    signature = trim(regexp_replace(masked, r"[ \t\r\n]+", " ")).alias("signature")
    return (
        run_log.filter(_has_status(ERROR))
        .groupBy(signature)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("series_ref").alias("n_series"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.min("log_id").alias("example_log_id"),
        )
    )


def compute_retry_costs(
    series: DataFrame, attempts: DataFrame, backoff_base: float = 2.0
) -> DataFrame:
    """Count the loads that succeeded on retry and sum the backoff time in seconds, per run and exchange."""
    retry_limits = series.select(
        "series_id", "exchange", retry_limit().alias("retry_limit")
    )
    attempt = col("attempt")
    succeeded = outcomes.is_successful_attempt()
    wait_seconds = when(
        ~succeeded & (attempt < col("retry_limit")), F.pow(backoff_base, attempt)
    ).otherwise(0.0)
    n_loads = count_if(col("n_counted") == 1)
    return (
        outcomes.get_effective_attempts(retry_limits, attempts)
        .groupBy("run_id", "exchange")
        .agg(
            n_loads.alias("n_loads"),
            count("*").alias("n_attempts"),
            count_if(succeeded & (attempt > 1)).alias("n_saved"),
            (n_loads - count_if(succeeded)).alias("n_unsuccessful"),
            F.sum(wait_seconds).alias("wait_seconds"),
        )
    )
