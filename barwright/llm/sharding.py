"""Split a corpus into shuffled shards, stratified by source.

The rows of each source are put in a seeded random order, and the ith of n rows gets a global sort key of about i / n.
Every key range then contains each source in proportion, and shards are contiguous ranges with equal row counts.
Any prefix of a shard is also stratified, so a training run may stop anywhere.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from barwright.llm.texts import row_key
from barwright.scale.hot_keys import task_count
from barwright.scale.joins import salted_join
from barwright.scale.scratch import materialize
from barwright.scale.sequences import RunningAggregate, Sequences

_RANGES_PER_TASK = 8


def _hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def _rank_within_groups(
    df: DataFrame, group_cols: list[str], sort_key: Column, tiebreakers: list[str]
) -> DataFrame:
    """Set a zero-based `rank` ordered by `sort_key` within each group, and the group's row count `n_rows`.

    The key is uniformly distributed from 0 to 1, so equal-width ranges split even the largest group across all tasks.
    Only a group's per-range row counts are gathered in a single partition.
    """
    n_ranges = _RANGES_PER_TASK * task_count(df.sparkSession)
    with_ranges = df.withColumns(
        {"key": sort_key, "range": floor(sort_key * n_ranges)}
    ).drop("rank", "n_rows")
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        with_ranges.groupBy(*group_cols, "range")
        .count()
        .select(
            *group_cols,
            "range",
            (F.sum("count").over(group_window.orderBy("range")) - col("count")).alias(
                "n_before"
            ),
            F.sum("count").over(group_window).alias("n_rows"),
        )
    )
    numbered = with_ranges.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*group_cols, "range").orderBy("key", *tiebreakers)
        ),
    )
    ranked = numbered.join(offsets, [*group_cols, "range"]).withColumn(
        "rank", col("n_before") + col("rank") - 1
    )
    return ranked.drop("key", "range", "n_before")


def _with_copy_numbers(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add `copy`, a zero-based index among rows with the same `keys`. Hot keys are split across tasks."""
    with_row_ids = materialize(df.withColumn("line", monotonically_increasing_id()))
    n_preceding = RunningAggregate("sum", lit(1), include_current=False)
    return (
        Sequences.of(with_row_ids, keys, ["line"])
        .running(copy=n_preceding)
        .rows.drop("line")
    )


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both contiguous from 0, replacing columns with those names.

    Shard row counts differ by at most one; with fewer rows than shards, some shards are empty. The result
    depends only on `doc_id`, `source` and the seed. A null source is a separate stratum. Rows with duplicate or
    null ids are shuffled like any others, but their order among their assigned slots is arbitrary.

    All columns go through three shuffles, so leave texts out, or let `write_shards` join them back afterwards.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    df = docs.select(
        struct("*").alias("row"),
        struct("doc_id").alias("id"),
        struct("source").alias("stratum"),
    )
    df = _with_copy_numbers(df, ["id", "stratum"])
    random_key = _hash_to_unit_interval(lit(seed), "id", nullif("copy", lit(0)))
    shuffled = materialize(
        _rank_within_groups(df, ["stratum"], random_key, ["id", "copy"]).drop(
            "id", "copy"
        )
    )

    # Give each source its own random offset; otherwise all single-row sources would end up in the middle shard.
    position = (col("rank") + _hash_to_unit_interval(lit(seed), "stratum")) / col(
        "n_rows"
    )
    interleaved = _rank_within_groups(shuffled, [], position, ["stratum"])
    sharded = interleaved.withColumn("shard", expr(f"rank * {n_shards:d} div n_rows"))
    slot = col("rank") - expr(f"(shard * n_rows + {n_shards - 1:d}) div {n_shards:d}")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(
        *passthrough_cols, col("shard").cast("int"), slot.alias("slot")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write `doc_id`, `source` and `text` to new Parquet partitions `shard=N`, whose file names sort in slot order.

    A large shard is written by several tasks, and the text join is salted to avoid skew from heavily duplicated rows.
    """
    keyed = docs.select(
        row_key("source", "text").alias("row_key"), "doc_id", "source", "text"
    )
    assignments = materialize(
        assign_shards(keyed.drop("text"), n_shards, seed).select(
            "row_key", "shard", "slot"
        )
    )
    texts = keyed.dropDuplicates(["row_key"])
    sharded = salted_join(
        assignments, texts, ["row_key"], spread=["shard", "slot"]
    ).drop("row_key")
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
