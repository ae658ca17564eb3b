"""End-to-end ingest tests: load depth, failures, custom sources and restarts. The malformed inputs are synthetic."""

import json
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from barwright.operators.adapters import Sources
from barwright.operators.registry import Depths, plan_loads
from barwright.plans import queries
from barwright.plans.ingest import IngestRun, run_ingest
from barwright.plans.staging import stage_deliveries
from barwright.plans.working_copy import RUN_TIME
from barwright.schemas import MEASURES
from barwright.sources.store import Store
from barwright.sql_statements import load_statement
from barwright.streaming.ingest import FeedIngest
from tests.compare import assert_same_rows, connect
from tests.rows import (
    NOW,
    make_bar,
    make_delivery,
    make_point,
    make_series,
    day,
    history,
    append_stream_file,
    table,
    unreadable,
    values,
    write_tables,
)
from tests.work import measured

SERIES = [
    make_series(1),
    make_series(2, retry_max=1),
    make_series(3, symbol="goods/ore", source="TE"),
    make_series(4, source="XX"),
]
FEED = [make_delivery(day_num, "S1", day(day_num), day_num) for day_num in range(1, 16)]
MALFORMED_FEED = [
    make_delivery(20, "S2", day(1), 1),
    make_delivery(21, "S2", day(2), "n/a"),
]
POINTS = [
    make_point(1, index, day(index), index + 1, drawn=index not in (0, 11))
    for index in range(12)
]


def make_store(spark, store_dir):
    existing_bars = table(spark, "bars", history(1, range(1, 13), start=-40))
    return Store(spark, str(store_dir)).import_tables(
        table(spark, "series", SERIES), existing_bars
    )


def make_ingest_run(store, feed=(*FEED, *MALFORMED_FEED)):
    sources = Sources(
        table(store.spark, "feed", list(feed)), table(store.spark, "captures", POINTS)
    )
    return IngestRun(Store(store.spark, store.root), sources, NOW)


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    store = make_store(spark, tmp_path_factory.mktemp("unbroken"))
    make_ingest_run(store).finish()
    return store


def test_failures_are_isolated_per_series_and_point(unbroken):
    assert values(unbroken.read_log(), "series_ref", "status", "message") == [
        ("1", "SUCCESS", "Inserted 15 rows"),
        ("2", "ERROR", "Attempt 1/1: batch rejected: unreadable row at seq 21"),
        ("2", "FAILED", "Max retries reached"),
        ("3", "SUCCESS", "Inserted 10 rows"),
        ("4", "FAILED", "Unknown source 'XX'"),
    ]
    assert values(unbroken.series.read(), "series_id", "last_success") == [
        (1, NOW),
        (2, None),
        (3, NOW),
        (4, None),
    ]
    assert values(
        unbroken.rejects.read(), "series_id", "seq", "position", "reason"
    ) == [
        (2, 20, None, "batch_rejected"),
        (2, 21, None, "unreadable"),
        (3, 1, 0, "not_drawn"),
        (3, 1, 11, "not_drawn"),
    ]
    rejects = values(unbroken.rejects.read(), "seq", "ts", "content")
    point, _, valid_row, malformed_row = (
        json.loads(content) for *_, content in rejects
    )
    assert (point["tooltip"], valid_row["close"], malformed_row["close"]) == (
        POINTS[0]["tooltip"],
        1,
        "n/a",
    )


def test_only_superseded_folders_are_listed_as_unused(unbroken):
    unused = unbroken.unused_folders()
    assert {Path(folder).relative_to(unbroken.root).parts[0] for folder in unused} == {
        "series",
        "bars",
        "deliveries",
    }
    assert not [
        folder
        for store_table in unbroken.tables
        for folder in store_table.folders()
        if folder.startswith(tuple(unused))
    ]


def test_restart_after_each_write_matches_uninterrupted_run(spark, tmp_path, unbroken):
    store = make_store(spark, tmp_path)
    assert next(make_ingest_run(store).steps()) == "bars"
    assert store.read_log().isEmpty()
    updated_feed = [*FEED, make_delivery(30, "S1", day(16), 16)]
    for n_writes in (2, 3, 4, 4):
        list(islice(make_ingest_run(store, updated_feed).steps(), n_writes))
    for actual, expected in zip(store.tables, unbroken.tables, strict=True):
        assert_same_rows(
            *(
                store_table.read().drop("earlier_changes", "log_id")
                for store_table in (actual, expected)
            )
        )


def test_restart_does_not_reprocess_written_bars(spark, tmp_path):
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", SERIES[:1])
    )
    sources = Sources(
        table(
            spark,
            "feed",
            [make_delivery(seq, "S1", day(1 + seq / 100), 1) for seq in range(1000)],
        )
    )
    next(IngestRun(store, sources, NOW).steps())
    with measured(spark) as metrics:
        IngestRun(store, sources, NOW).finish()
    assert values(store.read_log(), "message") == [("Inserted 1000 rows",)]
    assert 0 < metrics.rows_written < 10


def test_log_write_failure_does_not_fail_run(spark, tmp_path, unbroken, caplog):
    store = make_store(spark, tmp_path)
    Path(store.run_log.path).write_text("a file where the log's folder should be")
    make_ingest_run(store).finish()
    assert "Could not append to the run log" in caplog.text
    assert_same_rows(store.series.read(), unbroken.series.read())


def test_incremental_run_updates_only_latest_bars(spark, tmp_path):
    root = (
        Store(spark, str(tmp_path / "store"))
        .import_tables(table(spark, "series", SERIES[:1]))
        .root
    )
    run_ingest(spark, root, write_tables(tmp_path / "first", feed=FEED), day(20))
    closes = {**{day_num: day_num for day_num in range(1, 18)}, 3: 30, 12: 120}
    deliveries = [
        make_delivery(100 + day_num, "S1", day(day_num), close)
        for day_num, close in closes.items()
    ]
    store = run_ingest(
        spark, root, write_tables(tmp_path / "second", feed=deliveries), day(21)
    )

    bars_by_ts = {
        ts: rest
        for ts, *rest in values(
            store.read_bars(), "ts", "close", "close_change", "created_at"
        )
    }
    assert len(bars_by_ts) == 17
    assert [bars_by_ts[day(day_num)] for day_num in (1, 3, 12, 13, 17)] == [
        [1, None, day(20)],
        [3, 1, day(20)],
        [120, 109, day(20)],
        [13, -107, day(20)],
        [17, 1, day(21)],
    ]
    assert [row[1] for row in values(store.read_log(), "log_id", "message")] == [
        "Inserted 15 rows",
        "Inserted 10 rows",
    ]


def test_incremental_run_rewrites_only_changed_partitions(spark, tmp_path):
    timestamps = [day(15), day(45), day(75), day(105)]
    existing_bars = [
        make_bar(1, ts, 5.0, close_change=0.0, close_change_pct=0.0)
        for ts in timestamps
    ]
    series = table(spark, "series", [make_series(1, last_success=day(105))])
    store = Store(spark, str(tmp_path)).import_tables(
        series, table(spark, "bars", existing_bars)
    )
    folders_before = store.bars.folders()

    deliveries = [
        make_delivery(ts.month, "S1", ts, 6 if ts.month == 3 else 5)
        for ts in timestamps
    ]
    IngestRun(store, Sources(table(spark, "feed", deliveries)), day(106)).finish()
    assert [
        folder for folder in folders_before if folder in store.bars.folders()
    ] == folders_before[:2]
    assert [
        row[1:] for row in values(store.read_bars(), "ts", "close", "close_change")
    ] == [
        (5, 0),
        (5, 0),
        (6, 1),
        (5, -1),
    ]


def test_incremental_run_reads_only_latest_bar_partitions_regardless_of_age(
    spark, tmp_path
):
    zero_changes = {"close_change": 0.0, "close_change_pct": 0.0}
    sparse = [
        make_bar(1, day(day_num), 5.0, **zero_changes)
        for day_num in (-4000, -3000, -2000, -1000)
    ]
    dense = [
        make_bar(2, day(day_num), 5.0, **zero_changes) for day_num in range(1, 60, 5)
    ]
    series = table(
        spark, "series", [make_series(1, last_success=day(1)), make_series(2)]
    )
    store = Store(spark, str(tmp_path)).import_tables(
        series, table(spark, "bars", sparse + dense)
    )

    sources = Sources(table(spark, "feed", [make_delivery(1, "S1", day(70), 8)]))
    with unreadable(
        store.bars.folders([f"{day(-4000):%Y-%m}-01", "2024-01-01", "2024-02-01"])
    ):
        for n_writes in (1, 2, 3, 4):
            list(
                islice(
                    IngestRun(store, sources, NOW, Depths(refresh_bars=2)).steps(),
                    n_writes,
                )
            )
    assert values(
        store.read_bars().filter("close_change != 0"), "series_id", "ts", "close_change"
    ) == [(1, day(70), 3)]


def test_replaying_completed_run_is_noop(spark, tmp_path):
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", SERIES[:1])
    )
    runs = [
        IngestRun(
            store,
            Sources(table(spark, "feed", [make_delivery(n, "S1", NOW, n)])),
            day(n),
        )
        for n in (10, 20)
    ]
    for run in runs:
        run.finish()
    FeedIngest(store).apply(
        table(spark, "feed", [make_delivery(30, "S1", NOW, 30)]), "a batch"
    )
    versions = [store_table.version() for store_table in store.tables]
    runs[0].finish()
    assert [store_table.version() for store_table in store.tables] == versions
    assert values(store.read_bars(), "close") == [(30,)]


@pytest.mark.parametrize(
    ("landed", "loaded"),
    [({"feed": FEED}, [(1,)]), ({"captures": POINTS}, [(3,)]), ({}, [])],
)
def test_missing_source_does_not_fail_run(spark, tmp_path, landed, loaded):
    for name, rows in landed.items():
        append_stream_file(tmp_path, name, rows)
    store = run_ingest(
        spark, make_store(spark, tmp_path / "store").root, str(tmp_path), NOW
    )
    assert (
        values(store.series.read().dropna(subset="last_success"), "series_id") == loaded
    )
    with pytest.raises(FileNotFoundError):
        run_ingest(spark, store.root, str(tmp_path / "mistyped"), NOW)


def test_two_runs_match_reference_sql_applied_twice(spark, awkward_dir, tmp_path):
    source_conn = connect(awkward_dir)
    state = {
        name: source_conn.sql(f"FROM {name}").to_arrow_table()
        for name in ("series", "bars")
    }
    for run_time, comparison in ((queries.EARLIER_RUN_TIME, "<"), (RUN_TIME, ">=")):
        for name, column in (("feed", "landed_at"), ("captures", "captured_at")):
            batch = source_conn.sql(
                f"FROM {name} WHERE {column} {comparison} '{queries.EARLIER_RUN_TIME}'"
            )
            state[name] = batch.to_arrow_table()
        for name, arrow_table in state.items():
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        last_success_sql = f"SELECT series_id, last_success AS stamp FROM ({load_statement('ingest_run_restart')})"
        updated_series_sql = (
            "SELECT series.* REPLACE (coalesce(stamp, last_success) AS last_success) "
            f"FROM series LEFT JOIN ({last_success_sql}) USING (series_id)"
        )
        for name, sql in (
            ("bars", load_statement("ingest_run")),
            ("series", updated_series_sql),
        ):
            state[name] = (
                connect(tmp_path)
                .sql(sql.replace(f"{RUN_TIME:%F}", f"{run_time:%F}"))
                .to_arrow_table()
            )
    assert_same_rows(queries.ingest_two_runs(spark, awkward_dir), state["bars"])


def test_depth_counts_bars_for_feed_and_positions_for_charts(spark, tmp_path):
    series = [
        make_series(1),
        make_series(3, symbol="goods/ore", source="TE", last_success=day(1)),
    ]
    feed = [
        *FEED,
        make_delivery(16, "S1", day(15), 16),
        make_delivery(17, "S1", day(12), "too old to matter"),
    ]
    sources = Sources(table(spark, "feed", feed), table(spark, "captures", POINTS))
    plan = plan_loads(table(spark, "series", series), Depths(initial_bars=3))
    accepted = stage_deliveries(plan, sources, str(tmp_path))
    assert values(accepted.filter("route = 'TV'"), "seq") == [
        (13,),
        (14,),
        (15,),
        (16,),
    ]
    assert values(accepted.filter("route = 'TE'"), "position") == [
        (index,) for index in range(2, 11)
    ]


def test_initial_load_is_limited_to_2000_bars(spark, tmp_path):
    feed = table(
        spark, "feed", [make_delivery(seq, "S1", day(seq), 1) for seq in range(2100)]
    )
    accepted = stage_deliveries(
        plan_loads(table(spark, "series", SERIES)), Sources(feed), str(tmp_path)
    )
    assert values(accepted, "seq") == [(seq,) for seq in range(100, 2100)]


def from_bars(plan, landed):
    return landed.select("series_id", lit(1).cast("long").alias("seq"), "ts", *MEASURES)


def test_custom_source_loads_only_its_own_series(spark, tmp_path):
    source_df = table(
        spark, "bars", history(4, [5.0, float("nan")]) + history(1, [77.0])
    )
    sources = Sources(table(spark, "feed", FEED[:1])).register(
        "XX", from_bars, source_df
    )
    plan = plan_loads(table(spark, "series", SERIES), routes=sources.routes)
    accepted = stage_deliveries(plan, sources, str(tmp_path))
    assert values(accepted, "series_id", "route", "close") == [
        (1, "TV", 1.0),
        (4, "XX", None),
        (4, "XX", 5.0),
    ]


def test_source_requires_unique_key_and_common_schema(spark):
    source_df = table(spark, "bars", [])
    with pytest.raises(ValueError, match="taken"):
        Sources().register("TV", from_bars, source_df)
    sources = Sources().register(
        "XX", from_bars, source_df.withColumn("close", lit("text"))
    )
    with pytest.raises(ValueError, match="close:double"):
        sources.deliveries(
            plan_loads(table(spark, "series", SERIES), routes=sources.routes)
        )
