"""Hot-key splitting matches the results of plain windows and joins and distributes the work."""

import random
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from barwright.scale import scratch
from barwright.scale.components import connected_components
from barwright.scale.hot_keys import find_hot_keys
from barwright.scale.joins import fits_broadcast, lookup_join
from barwright.scale.sequences import (
    BLOCK,
    RunningAggregate,
    Sequences,
    latest_n_per_key,
)
from barwright.session import with_settings
from tests.compare import assert_same_rows
from tests.rows import values

DEFAULT_WINDOW_COLUMNS = ["key"], ["at"]


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data: key 0 is dense in a narrow range, key 1 is sparse across it, and the rest have few rows."""
    rng = random.Random(1)
    positions = (
        [(0, 5000 + at) for at in range(600)]
        + [(1, 4900 + at * 9) for at in range(90)]
        + [(0, -(10**12))]
    )
    positions += [(key, at) for key in range(2, 30) for at in range(key % 4)]
    rows = [
        (key, at, rng.choice([None, 1, 1, 1, 2, rng.randrange(1000)]))
        for key, at in positions
    ]
    return spark.createDataFrame(rows, "key long, at long, value long").cache()


def test_neighbours_span_blocks_smaller_than_window_frame(skewed, split):
    def build_window_columns(window):
        return {
            "near": collect_list("at").over(window.rowsBetween(-25, 7)).cast("string")
        }

    sequences = Sequences.of(skewed, *DEFAULT_WINDOW_COLUMNS)
    assert len(sequences.hot.hashes) == 2
    expected_df = skewed.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(
        sequences.neighbours(build_window_columns, before=25, after=7).rows, expected_df
    )


def test_running_aggregates_accumulate_across_blocks(skewed, either_plan):
    value = col("value")
    window = Window.partitionBy("key").orderBy("at")
    running = Sequences.of(skewed, *DEFAULT_WINDOW_COLUMNS).running(
        total=RunningAggregate("sum", value),
        most_before=RunningAggregate("max", value, include_current=False),
        least_after=RunningAggregate("min", value, reverse=True, include_current=False),
    )
    expected_columns = {
        "total": coalesce(F.sum(value).over(window), lit(0)),
        "most_before": F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "least_after": F.min(value).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    assert_same_rows(running.rows, skewed.withColumns(expected_columns))


def test_run_can_span_multiple_blocks(skewed, split):
    runs_df = (
        Sequences.of(skewed.filter("key = 0"), *DEFAULT_WINDOW_COLUMNS)
        .runs(col("at") >= 5500)
        .rows
    )
    assert values(runs_df.groupBy("run_no").count(), "run_no", "count") == [
        (1, 501),
        (2, 100),
    ]


def test_hot_key_is_split_into_balanced_blocks(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(600_000).select(key.alias("key"), (col("id") ** 3).alias("at"))
    max_block_size = (
        Sequences.of(df, *DEFAULT_WINDOW_COLUMNS)
        .blocked.groupBy("key", BLOCK)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size < 50_000
    assert not find_hot_keys(df.filter("key >= 0"), ["key"])


def test_latest_n_per_key_above_spark_top_k_limit(spark, split):
    df = spark.range(3000).select((col("id") % 2).alias("key"), "id")
    summary_df = latest_n_per_key(df, ["key"], "id", 1200).agg(
        F.min("id").alias("oldest"), count("*").alias("n")
    )
    assert values(summary_df, "oldest", "n") == [(600, 2400)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, split, how):
    fact_df = skewed.withColumn("key", nullif("key", lit(1)))
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (77, "e")], "key long, label string"
    )
    assert_same_rows(
        lookup_join(fact_df, lookup_df, ["key"], how, spread=["at"]),
        fact_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, split):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(
            skewed.filter("key = 0"), spark.range(1).toDF("key"), ["key"], spread=["at"]
        )
        assert joined_df.select(spark_partition_id()).distinct().count() > 2


def test_fits_broadcast_depends_on_table_size(spark):
    large_df = spark.range(2_000_000).withColumn("text", col("id").cast("string"))
    assert not fits_broadcast(large_df)
    assert fits_broadcast(large_df.filter("id % 1000 = 0"))


def test_connected_components_of_long_chain_and_star_graphs(spark, either_plan):
    edges = (
        [(node, node + 1) for node in range(250)]
        + [(340, leaf) for leaf in range(300, 340)]
        + [(400, 400)]
    )
    components = dict(
        values(
            connected_components(spark.createDataFrame(edges, "node long, other long")),
            "*",
        )
    )
    assert components == {
        **dict.fromkeys(range(251), 0),
        **dict.fromkeys(range(300, 341), 300),
    }


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("not ours")
    with with_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with with_settings(
            spark, {scratch.CHECKPOINT_DIR_SETTING: str(tmp_path)}
        ), scratch.scratch_scope():
            assert Path(scratch.create_scratch_folder(spark, "test")).parent == tmp_path
            assert scratch.materialize(spark.range(3)).count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["kept.txt"]


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(
        type(session.conf),
        "get",
        lambda _, name, default=None: {"spark.master": "yarn"}.get(name),
    )
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(session, "test")
