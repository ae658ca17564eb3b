"""Broadcast and salted joins for lookup tables that may be large and join keys that may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barwright.scale.hot_keys import find_hot_keys

_SALT = "_salt"
_BYTES_PER_FIELD = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. It triggers no job and ignores filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, n_rows: int | None = None) -> bool:
    """Whether a table of plain columns is within `spark.sql.autoBroadcastJoinThreshold`.

    Spark's own estimate is free but ignores filters, so a table that looks too large is measured,
    unless it holds no text and its `n_rows` are known.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    if estimated_bytes(df) <= threshold:
        return True
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    fixed_bytes = _BYTES_PER_FIELD * (len(df.columns) + 1)
    if n_rows is not None and not string_sizes:
        return n_rows * fixed_bytes <= threshold
    return (
        df.agg(F.sum(sum(string_sizes, lit(fixed_bytes)))).first()[0] or 0
    ) <= threshold


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[Column | str],
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join `facts` to `lookup` with skew handling. Supports inner, left, semi and anti joins.

    Broadcast the lookup if it is small enough, and otherwise fall back to `salted_join`.
    The lookup may be evaluated twice, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup, lookup_rows):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, spread=spread)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[Column | str],
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `lookup`, salting hot keys with a hash of the `spread` columns to split them across tasks.

    Only the lookup rows of hot keys are replicated per salt. If `facts` is expensive to read, hot keys can be
    detected from `measured_on`, a narrow table with a similar key distribution.
    """
    on = list(on)
    hot_keys = find_hot_keys(facts if measured_on is None else measured_on, on)
    if not hot_keys:
        return facts.join(lookup, on, how)
    n_salts = when(hot_keys.matches(), hot_keys.n_blocks).otherwise(1).cast("long")
    salted_facts = facts.withColumn(_SALT, pmod(xxhash64(*spread), n_salts))
    replicated_lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)


def join_series(
    bars: DataFrame, series_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join bars to a table with one row per `series_id`, such as the registry."""
    return lookup_join(bars, series_lookup, ["series_id"], how, spread=["ts"])
