"""Predict the probability that a series fails its first attempt in a run.

Failures are concentrated in some series and sometimes affect a whole exchange. The model therefore uses the series'
failure history and its exchange's failure rate so far in the run, both from attempts that finished strictly earlier.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from barwright.functions.times import time_literal
from barwright.models.logistic import fit_probability, log_odds
from barwright.operators.outcomes import is_successful_attempt
from barwright.operators.registry import CHART_ROUTE, route
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize
from barwright.scale.sequences import RunningAggregate, Sequences

# Failure rates are smoothed with a prior of this many attempts at the overall failure rate.
_PRIOR_ATTEMPTS = 3


def _with_failure_history(
    examples: DataFrame, history: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Add attempt and failure counts over the `history` rows with the same `keys` that finished strictly earlier."""
    counts_by_time = history.groupBy(*keys, "finished_at").agg(
        F.count("*").alias("tried"), count_if("failed").alias("failed")
    )
    aggregates = {
        f"{prefix}_{count}": RunningAggregate("sum", col(count), include_current=False)
        for count in ("tried", "failed")
    }
    running_counts = (
        Sequences.of(counts_by_time, keys, ["finished_at"], measured_on=history)
        .running(**aggregates)
        .rows
    )
    return lookup_join(
        examples,
        running_counts.drop("tried", "failed"),
        [*keys, "finished_at"],
        spread=["run_id", "series_id"],
    )


def predict_failures(
    series: DataFrame, attempts: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on first attempts before `train_before` and return `p_fail` with the outcome for each held-out one."""
    first_attempts = attempts.filter("attempt = 1").select(
        "run_id", "series_id", "finished_at", (~is_successful_attempt()).alias("failed")
    )
    series_metadata = series.select(
        "series_id", "exchange", (route() == CHART_ROUTE).alias("is_chart")
    )
    enriched_attempts = lookup_join(
        first_attempts.distinct(),
        series_metadata,
        ["series_id"],
        "left",
        spread=["run_id"],
    )
    history = materialize(enriched_attempts.fillna({"exchange": "", "is_chart": False}))
    examples = _with_failure_history(history, history, ["series_id"], "series")
    examples = materialize(
        _with_failure_history(examples, history, ["run_id", "exchange"], "exchange")
    )

    is_training = col("finished_at") < time_literal(train_before)
    n_failed, n_examples = (
        history.filter(is_training).agg(count_if("failed"), F.count("*")).first()
    )
    base_rate = (n_failed + 1) / (n_examples + 2)
    series_log_odds, exchange_log_odds = (
        log_odds(
            col(f"{prefix}_failed"), col(f"{prefix}_tried"), base_rate, _PRIOR_ATTEMPTS
        )
        for prefix in ("series", "exchange")
    )
    features = {
        "series_record": series_log_odds,
        "series_is_failing": greatest(series_log_odds, lit(0.0)),
        "exchange_is_failing": greatest(exchange_log_odds, lit(0.0)),
        "is_chart": col("is_chart"),
    }
    p_fail = fit_probability(examples.filter(is_training), "failed", features)
    return examples.filter(~is_training).select(
        "run_id", "series_id", "failed", p_fail.alias("p_fail")
    )
