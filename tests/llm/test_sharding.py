"""Tests that shards are balanced, contain each row exactly once, and are stratified by source."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from barwright.llm.sharding import assign_shards, write_shards
from barwright.session import with_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.rows import values

SOURCE_SIZES = {"hot": 700, "mid": 243, None: 50, "rare": 10}
ROWS = [
    (i, f"text {i}", None, source)
    for i, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def test_shards_are_stratified_with_contiguous_slots(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    assignments = values(assign_shards(docs, 10), "shard", "slot", "source", "doc_id")
    assert sorted(row[3] for row in assignments) == list(range(1003))
    for shard in range(10):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert len(shard_rows) in (100, 101) and [row[1] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        for prefix in (shard_rows, shard_rows[:50]):
            counts = Counter(row[2] for row in prefix)
            assert all(
                abs(counts[source] - size * len(prefix) / 1003) <= 2
                for source, size in SOURCE_SIZES.items()
            )


def test_shuffle_order_depends_only_on_seed(spark):
    def get_doc_order(docs, seed):
        return [
            row[2]
            for row in values(assign_shards(docs, 3, seed), "shard", "slot", "doc_id")
        ]

    baseline = get_doc_order(documents(spark, ROWS), 1)
    with with_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert get_doc_order(documents(spark, ROWS[::-1]).repartition(3), 1) == baseline
    assert get_doc_order(documents(spark, ROWS), 2) != baseline != sorted(baseline)


def test_single_row_sources_are_distributed_across_shards(spark):
    singleton_rows = [(2000 + i, "", None, f"site {i}") for i in range(200)]
    sharded_df = assign_shards(documents(spark, ROWS + singleton_rows), 4).filter(
        "doc_id >= 2000"
    )
    assert all(
        30 <= count <= 70
        for (count,) in values(sharded_df.groupBy("shard").count(), "count")
    )


def test_handles_edge_case_rows_excess_shards_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs, 40)
    assert values(sharded_df, *docs.columns) == values(docs, "*")
    assert values(sharded_df.groupBy("shard").count(), "count") == [(1,)] * len(
        EDGE_CASE_ROWS
    )
    assert assign_shards(documents(spark, []), 40).count() == 0


def test_written_shards_contain_all_texts_in_slot_order(spark, tmp_path):
    docs = documents(spark, ROWS + EDGE_CASE_ROWS)
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == values(docs, "doc_id", "text")
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(338))


def test_rows_with_duplicate_ids_are_distributed_across_shards(
    spark, either_plan, tmp_path
):
    docs = documents(
        spark,
        [(doc_id, "text", None, "hot") for doc_id in [*range(100), *[7, None] * 100]],
    )
    write_shards(docs, str(tmp_path / "shards"), 4)
    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(75)
    ]
    assert values(sharded_df, "doc_id", "text") == values(docs, "doc_id", "text")
    counts = Counter(values(sharded_df, "doc_id", "shard"))
    assert all(
        10 <= counts[doc_id, shard] <= 40 for doc_id in (7, None) for shard in range(4)
    )
