"""Versioned tables support atomic, partition-level updates and idempotent writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from barwright.operators.changes import upsert_with_changes
from barwright.schemas import BAR_KEY, BARS
from barwright.session import with_settings
from barwright.sources.folders import Folder
from barwright.sources.store import Store
from barwright.sources.versioned import Layout, VersionedTable
from tests.rows import NOW, make_bar, make_series, day, table, values
from tests.work import measured


@pytest.fixture
def bars(spark, tmp_path):
    bars_table = VersionedTable(
        spark, str(tmp_path), BARS, Layout.by_month("ts", BAR_KEY)
    )
    bars_table.replace(
        table(
            spark,
            "bars",
            [
                make_bar(1, day(1), 1.0),
                make_bar(1, day(40), 2.0),
                make_bar(1, None, 3.0),
            ],
        )
    )
    return bars_table


def test_update_rewrites_only_affected_partitions_and_preserves_snapshots(spark, bars):
    snapshot_df, (january_folder, february_folder) = bars.read(), bars.folders(
        ["2024-01-01", "2024-02-01"]
    )
    bars.update(
        table(spark, "bars", [make_bar(1, day(45), 0.0)]),
        lambda df: df.withColumn("close", lit(9.0)),
    )
    assert values(bars.read(), "close") == [(1.0,), (3.0,), (9.0,)]
    assert values(snapshot_df, "close") == [(1.0,), (2.0,), (3.0,)]
    assert january_folder in bars.folders()
    assert bars.unused_folders() == [february_folder]


def test_replace_with_no_rows_clears_partition(bars):
    bars.replace(bars.read(partitions=[]), ["2024-01-01"])
    assert values(bars.read(), "close") == [(2.0,), (3.0,)]


def test_failed_write_leaves_table_unchanged(bars):
    failing_df = bars.read().withColumn(
        "close", when(col("close") < 2, 0.0).otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        bars.replace(failing_df, label="once")
    assert values(bars.read(), "close") == [(1.0,), (2.0,), (3.0,)]
    assert not bars.has_written("once")


def test_labelled_write_is_idempotent_after_compaction(spark, bars):
    for _ in range(2):
        bars.append(table(spark, "bars", [make_bar(2, day(1), 4.0)]), label="batch-7")
        bars.compact()
    assert bars.read().count() == 4
    assert len(bars.folders()) == 3


def test_labels_persist_without_growing_version_files(spark, bars):
    labels = [f"query/{number}:é" for number in range(3)]
    for label in labels:
        bars.append(bars.read(partitions=[]), label)
    assert all(map(bars.has_written, labels)) and not bars.has_written("query")
    assert "query/0" not in max(Path(bars.path, "_versions").glob("*.json")).read_text()


def test_finds_latest_of_multiple_versions(spark, tmp_path):
    for version in range(1, 10):
        VersionedTable(spark, str(tmp_path), BARS).append(
            table(spark, "bars", [make_bar(version, None, 1.0)])
        )
        assert len(VersionedTable(spark, str(tmp_path), BARS).folders()) == version


def test_version_cannot_be_published_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first", "a.draft")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second", "b.draft")
    assert Path(tmp_path, "1.json").read_text() == "first"


def test_import_fails_if_table_exists(spark, tmp_path):
    series_df = table(spark, "series", [make_series(1)])
    store = Store(spark, str(tmp_path)).import_tables(series=series_df)
    with pytest.raises(FileExistsError):
        store.import_tables(series=series_df)


def test_upsert_merges_and_writes_measures_and_changes_in_one_shuffle(
    spark, tmp_path, split
):
    other_bars = [
        make_bar(2, day(1 + number / 200), float(number)) for number in range(3000)
    ]
    existing_df = table(
        spark,
        "bars",
        [*other_bars, make_bar(1, day(1), 1.0), make_bar(None, day(2), 9.0)],
    )
    store = Store(spark, str(tmp_path)).import_tables(bars=existing_df)
    updates_df = table(
        spark, "bars", [make_bar(1, day(2), 3.0), make_bar(1, day(4), None)]
    )
    changes_df = table(
        spark,
        "bars",
        [make_bar(1, day(number), None, close_change=2.0) for number in (2, 3)],
    )
    with measured(spark) as metrics:
        store.bars.update(
            updates_df,
            lambda target_df: upsert_with_changes(
                target_df, updates_df, changes_df, NOW
            ),
        )
    actual = values(
        store.read_bars().filter("coalesce(series_id, 1) = 1"),
        "ts",
        "close",
        "close_change",
    )
    assert actual == [
        (day(1), 1, None),
        (day(2), 3, 2),
        (day(2), 9, None),
        (day(4), None, None),
    ]
    assert 3000 < metrics.rows_shuffled < 3000 + 200


def test_partition_discovery_on_mounted_filesystem_runs_no_tasks(spark, bars):
    bars.replace(
        table(
            spark, "bars", [make_bar(1, day(31 * number), 1.0) for number in range(40)]
        )
    )
    config_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    with with_settings(spark, {config_key: "32"}), measured(spark) as metrics:
        assert len(bars.read().inputFiles()) >= 39
        assert spark.conf.get(config_key) == "32"
    assert metrics.n_tasks == 0
