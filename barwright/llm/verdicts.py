"""Filter full documents using keep/drop decisions computed on narrow rows.

Only the keys to drop or deduplicate are joined. The join takes a single shuffle, in which the texts stream unsorted
against each task's partition of those keys. Salting distributes heavily duplicated rows across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    spark_partition_id,
    struct,
    xxhash64,
)

from barwright.llm.texts import row_key
from barwright.scale.joins import fits_broadcast, salted_join
from barwright.scale.scratch import materialize

_JOIN_KEY = ["id_hash", "digest"]


def _flatten_key(key: Column) -> list[Column]:
    """Flatten a `row_key` into two non-null numeric columns."""
    return [xxhash64(key["doc_id"]).alias("id_hash"), key["digest"].alias("digest")]


def filter_by_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    content: Sequence[str],
    *,
    once: bool = False,
    expect_few: bool = False
) -> DataFrame:
    """Return the rows of `docs` not rejected by `decisions`, with all their columns.

    `decisions` has one row per document: its `key`, which is the `row_key` of the `content` columns, and a `kept`
    flag. A row is dropped if any decision for its key is false. With `once`, rows are also deduplicated by key,
    keeping an arbitrary one. With `expect_few`, the keys to drop or deduplicate are size-checked and broadcast
    if they fit, to avoid shuffling the texts.
    """
    keyed_decisions = decisions.select(*_flatten_key(col("key")), "kept")
    relevant_decisions = keyed_decisions if once else keyed_decisions.filter("NOT kept")
    key_stats = relevant_decisions.groupBy(*_JOIN_KEY).agg(
        (count_if(~col("kept")) == 0).alias("kept"), count("*").alias("n_rows")
    )
    flagged_keys = materialize(
        key_stats.filter("NOT kept OR n_rows > 1").drop("n_rows")
    )
    keyed_docs = docs.select(
        *_flatten_key(row_key(*content)),
        spark_partition_id().alias("origin"),
        struct("*").alias("row")
    )

    def join_docs(keys_df: DataFrame, how: str) -> DataFrame:
        keys = keys_df.select(*_JOIN_KEY)
        if expect_few and fits_broadcast(keys):
            return keyed_docs.join(broadcast(keys), _JOIN_KEY, how)
        return salted_join(
            keyed_docs,
            keys.hint("shuffle_hash"),
            _JOIN_KEY,
            how,
            spread=["origin"],
            measured_on=keyed_decisions,
        )

    retained_docs = join_docs(flagged_keys, "anti")
    duplicate_keys = flagged_keys.filter("kept")
    if once and not duplicate_keys.isEmpty():
        retained_docs = retained_docs.unionByName(
            join_docs(duplicate_keys, "semi").dropDuplicates(_JOIN_KEY)
        )
    return retained_docs.select("row.*")
