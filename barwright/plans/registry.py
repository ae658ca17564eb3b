"""Jobs that write to the series registry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from barwright.functions.rows import as_json
from barwright.operators.outcomes import get_last_successes, update_last_success
from barwright.operators.registration import ADDED, validate_requests
from barwright.operators.registry import plan_loads
from barwright.scale.scratch import materialize
from barwright.schemas import SERIES_REQUESTS
from barwright.sources.store import Store


def register_series(
    store: Store, requests: DataFrame, created_at: datetime
) -> DataFrame:
    """Add valid requests to the registry, record the rejected ones, and return all with their outcomes.

    A previously added request is returned as a `duplicate`, but isn't recorded as rejected.
    """
    # Identify requests by content hash as well as id, since a later submission may reuse request ids.
    hashed_requests = requests.withColumn(
        "digest", xxhash64(as_json(*SERIES_REQUESTS.names))
    )
    validated = materialize(
        validate_requests(store.series.read(), hashed_requests, created_at)
    )
    added = validated.filter(col("outcome") == ADDED)
    store.added_requests.append(added)
    rejected = validated.join(
        store.added_requests.read(), ["request_id", "digest"], "left_anti"
    )
    store.refused_requests.append_missing(rejected, ["request_id"])
    store.series.append(added)
    return validated.drop("digest")


def record_last_successes(store: Store, attempts: DataFrame) -> DataFrame:
    """Update each series with the time of its last successful attempt. Return those series and timestamps."""
    series = store.series.read()
    successes = materialize(get_last_successes(plan_loads(series), attempts))
    store.series.replace(update_last_success(series, successes))
    return successes
