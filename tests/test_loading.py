"""Tests for upserting loader rows, backfilling gaps, and partitioning and sorting bars."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from barwright.audits.bars import quarantine_faulty_bars
from barwright.plans import queries
from barwright.plans.bars import backfill_gaps, load_rows, refresh_changes
from barwright.plans.staging import write_bars_by_month, stage_capture_points
from barwright.scale import scratch
from barwright.schemas import BAR_KEY, POINT_KEY
from barwright.sources.store import Store
from barwright.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.rows import (
    NOW,
    make_bar,
    make_delivery,
    make_row,
    make_series,
    day,
    table,
    unreadable,
    values,
)


def test_upsert_takes_measures_from_last_row_and_inserted_changes_from_first(
    spark, tmp_path
):
    existing_bar = make_bar(
        1, day(31), 100.0, volume=7.0, close_change=1.0, created_at=day(31)
    )
    store = Store(spark, str(tmp_path)).import_tables(
        bars=table(spark, "bars", [existing_bar])
    )
    rows = [
        make_row(1, 1, day(31), 1, 1, 1, 101, None, 9, 9),
        make_row(3, 1, day(32), 1, 1, 1, 111, 6, 3, 3),
        make_row(2, 1, day(32), 1, 1, 1, 110, 5, 2, 2),
        make_row(4, 1, None, 1, 1, 1, 1, 1),
        make_row(5, 2, day(1), 1, 1, 1, 1, 1),
        make_row(6, 2, day(2), 1, 1, 1, 1, 1, 1),
    ]
    load_rows(store, table(spark, "loader_rows", rows), NOW)
    first_load_df = store.read_bars()
    assert values(
        first_load_df, "ts", "close", "volume", "close_change", "created_at"
    ) == [
        (day(31), 101, None, 1, day(31)),
        (day(32), 111, 6, 2, NOW),
    ]
    assert values(first_load_df, "ts", "bar_id")[0] == (day(31), existing_bar["bar_id"])

    folders = store.bars.folders()
    assert load_rows(store, table(spark, "loader_rows", rows), day(99)) == 0
    load_rows(store, table(spark, "loader_rows", []), day(99))
    assert store.bars.folders() == folders
    assert_same_rows(store.read_bars(), first_load_df)
    assert values(store.rejects.read(), "seq", "reason") == [
        (4, "no_ts"),
        (5, "batch_rejected"),
        (6, "bad_shape"),
    ]
    assert json.loads(values(store.rejects.read(), "seq", "content")[2][1]) == {
        "bar_values": [1] * 6
    }


def test_jobs_clean_up_intermediate_tables(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "store")).import_tables(
        table(spark, "series", [make_series(1)])
    )
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "scratch"))
    load_rows(
        store,
        table(
            spark,
            "loader_rows",
            [make_row(n, 1, day(n), 1, 1, 1, n, 1) for n in (1, 2)],
        ),
        NOW,
    )
    assert refresh_changes(store) == 1
    assert not list((tmp_path / "scratch").iterdir())
    backfill_gaps(store, table(spark, "feed", [make_delivery(1, "S1", day(3), 3)]), NOW)
    assert [path.name for path in (tmp_path / "scratch").glob("*/*")] == [
        "affected.parquet"
    ]


def test_backfill_inserts_bars_and_repairs_changes_without_overwriting_prices(
    spark, tmp_path
):
    bars = [
        make_bar(1, day(day_num), close, close_change=-7.0)
        for day_num, close in ((1, 10.0), (40, 40.0), (41, 41.0))
    ]
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", [make_series(1)]), table(spark, "bars", bars)
    )
    feed = table(
        spark,
        "feed",
        [make_delivery(1, "S1", day(1), 99), make_delivery(2, "S1", day(2), 25)],
    )
    assert values(backfill_gaps(store, feed, NOW), "ts", "action") == [
        (day(2), "inserted"),
        (day(40), "repaired"),
    ]
    assert backfill_gaps(store, feed, day(99)).isEmpty()
    assert values(store.read_bars(), "close", "close_change", "created_at") == [
        (10, -7, None),
        (25, 15, NOW),
        (40, 15, None),
        (41, -7, None),
    ]


def test_backfill_reads_only_partitions_of_gap_and_next_bar(
    spark, either_plan, tmp_path
):
    closes = ((-400, 5.0), (1, 10.0), (100, 40.0), (200, 41.0))
    bars = [
        make_bar(series_id, day(day_num), close)
        for series_id in (1, 2)
        for day_num, close in closes
    ]
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", [make_series(1)]), table(spark, "bars", bars)
    )
    with unreadable(store.bars.folders(["2022-11-01", "2024-01-01", "2024-07-01"])):
        affected = backfill_gaps(
            store, table(spark, "feed", [make_delivery(1, "S1", day(40), 25)]), NOW
        )
    assert values(affected, *BAR_KEY, "action") == [
        (1, day(40), "inserted"),
        (1, day(100), "repaired"),
    ]
    assert values(
        store.read_bars().dropna(subset="close_change"), "close", "close_change"
    ) == [(25, 15), (40, 15)]
    assert store.read_bars().count() == 9


def test_monthly_files_are_sorted_by_key_and_null_key_bars_are_preserved(
    spark, awkward_dir, tmp_path
):
    bars = read_table(spark, awkward_dir, "bars")
    partitioned_df = write_bars_by_month(bars, str(tmp_path)).drop("bar_month")
    assert_same_rows(
        partitioned_df.unionByName(
            spark.read.parquet(f"{tmp_path}/keyless_bars.parquet")
        ),
        bars,
    )
    for file in Path(tmp_path, "bars_by_month").glob("*/*.parquet"):
        keys = [
            tuple(row.values())
            for row in pq.ParquetFile(file).read(BAR_KEY).to_pylist()
        ]
        assert keys == sorted(keys)
        assert {f"bar_month={ts:%Y-%m}-01" for _, ts in keys} == {file.parent.name}


def test_bars_ordered_sorts_by_key(spark, awkward_dir):
    keys = [
        tuple(row)
        for row in queries.bars_ordered(spark, awkward_dir).select(*BAR_KEY).collect()
    ]
    assert keys == sorted(keys)


def test_quarantine_does_not_drop_or_duplicate_rows(spark, awkward_dir, tmp_path):
    bars = read_table(spark, awkward_dir, "bars")
    captures = read_table(spark, awkward_dir, "captures")
    valid_bars, invalid_bars = quarantine_faulty_bars(bars, str(tmp_path))
    assert_same_rows(valid_bars.unionByName(invalid_bars.drop("faults")), bars)
    valid_points, rejects = stage_capture_points(captures, str(tmp_path))
    keys = valid_points.select(*POINT_KEY).union(rejects.select(*POINT_KEY))
    assert_same_rows(keys, captures.select(*POINT_KEY).distinct())
