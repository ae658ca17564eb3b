"""Append load outcomes to the run log exactly once."""

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from barwright.functions.times import time_literal
from barwright.operators.outcomes import (
    FINAL_FAILURE_ATTEMPT,
    build_log_rows,
    series_ref,
)
from barwright.operators.registry import plan_loads
from barwright.sources.store import Store
from barwright.sources.versioned import VersionedTable

_LOGGER = logging.getLogger(__name__)

_ENTRY_KEY = ["run_id", "series_ref", "attempt"]


def _exclude_logged_entries(entries: DataFrame, existing: DataFrame) -> DataFrame:
    return entries.join(existing.select(*_ENTRY_KEY).dropna(), _ENTRY_KEY, "left_anti")


def _with_log_ids(entries: DataFrame, existing: DataFrame) -> DataFrame:
    """Add `log_id` in event order, above the existing maximum. Allowing gaps lets tasks assign ids independently."""
    sort_cols = [
        "run_id",
        "series_id",
        col("attempt") == FINAL_FAILURE_ATTEMPT,
        "attempt",
    ]
    first_id = existing.select(coalesce(F.max("log_id"), lit(0)) + 1).scalar()
    sorted_entries = entries.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_entries.withColumn("log_id", first_id + monotonically_increasing_id())


def append_outcomes(
    log: VersionedTable,
    outcomes: DataFrame,
    logged_at: datetime,
    label: str | None = None,
) -> bool:
    """Append the outcomes that aren't logged yet, and return whether the append succeeded.

    `label` is an idempotency key for the whole append, which avoids a per-row lookup. The log is only
    informational, so write failures are logged instead of raised.
    """
    try:
        if log.has_written(label):
            return True
        existing = log.read()
        entries = outcomes.select(
            "*", series_ref(), time_literal(logged_at).alias("created_at")
        )
        new_entries = (
            _exclude_logged_entries(entries, existing) if label is None else entries
        )
        log.append(_with_log_ids(new_entries, existing), label)
    except (OSError, Py4JJavaError, PySparkException):
        _LOGGER.exception("Could not append to the run log at %s", log.path)
        return False
    return True


def log_attempts(store: Store, attempts: DataFrame, logged_at: datetime) -> bool:
    """Log the outcomes of the recorded attempts for the store's active series."""
    return append_outcomes(
        store.run_log,
        build_log_rows(plan_loads(store.series.read()), attempts),
        logged_at,
    )
