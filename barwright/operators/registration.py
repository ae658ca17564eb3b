"""Validate series registration requests and assign ids and defaults to the accepted ones."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, when

from barwright.functions.times import time_literal
from barwright.operators import constraints
from barwright.operators.registry import retry_limit
from barwright.scale.sequences import RunningAggregate, Sequences
from barwright.schemas import INSTRUMENT_KEY

ADDED = "added"


def _assign_series_ids(series: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign consecutive ids, in request order, to the first request for each unregistered key."""
    key_columns = constraints.normalized_registry_key()
    all_keys = candidates.select(*key_columns, "request_id").unionByName(
        series.select(*key_columns), allowMissingColumns=True
    )
    accepted_requests = (
        all_keys.groupBy(*INSTRUMENT_KEY)
        .agg(
            F.min("request_id").alias("request_id"),
            every(col("request_id").isNotNull()).alias("free"),
        )
        .filter("free")
        .select("request_id")
    )
    request_sequence = Sequences.of(
        accepted_requests, [], ["request_id"], measured_on=candidates
    )
    numbered_df = request_sequence.running(number=RunningAggregate("sum", lit(1))).rows
    max_series_id = series.select(coalesce(F.max("series_id"), lit(0))).scalar()
    return numbered_df.select(
        "request_id", (max_series_id + col("number")).alias("series_id")
    )


def validate_requests(
    series: DataFrame, requests: DataFrame, created_at: datetime
) -> DataFrame:
    """Return every request with its `outcome`: `missing`, `too_long`, `duplicate` or `added`.

    Added requests also get `series_id`, `created_at` and defaults for omitted fields.
    """
    is_missing = reduce(
        or_,
        constraints.missing_value_checks(constraints.REQUIRED_SERIES_COLUMNS).values(),
    )
    is_too_long = reduce(or_, constraints.max_length_checks().values())
    validation_error = when(is_missing, "missing").when(is_too_long, "too_long")
    is_added = col("series_id").isNotNull()
    return requests.join(
        _assign_series_ids(series, requests.filter(validation_error.isNull())),
        "request_id",
        "left",
    ).withColumns(
        {
            "outcome": coalesce(
                validation_error, when(is_added, ADDED).otherwise("duplicate")
            ),
            "is_active": coalesce("is_active", when(is_added, True)),
            "retry_max": when(is_added, retry_limit()).otherwise(col("retry_max")),
            "created_at": when(is_added, time_literal(created_at)),
        }
    )
