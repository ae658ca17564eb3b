"""Tests for the market report view and its materialized table."""

import re

from barwright.operators.changes import rebuild_changes
from barwright.operators.report import build_report, create_report_view
from barwright.plans.bars import load_rows
from barwright.plans.report_table import ReportTable, build_store_report
from barwright.session import with_settings
from barwright.sources.store import Store
from tests.compare import assert_same_rows
from tests.rows import (
    NOW,
    make_bar,
    make_row,
    make_series,
    day,
    table,
    unreadable,
    values,
)

SERIES = [
    make_series(1),
    make_series(2),
    make_series(3),
    make_series(4, is_active=False),
    make_series(5, currency="EUR"),
]
BARS = [
    make_bar(1, day(31.25), 35.0),
    make_bar(1, day(32.25), 35.5),
    make_bar(2, day(31.25), 35.2),
    make_bar(3, day(31), 100.0),
    make_bar(3, day(32), 110.0),
    make_bar(3, day(34), 99.0),
    make_bar(5, day(32.5), 50.0),
    make_bar(99, day(32), 1.0),
]


def test_prices_are_converted_at_same_day_fx_rate(spark):
    create_report_view(
        table(spark, "series", SERIES),
        rebuild_changes(table(spark, "bars", BARS)),
        "prices",
    )
    select_list = (
        "ID, DateTime, month(YM1), CloseChange, `1USD_THB`, Close_THB, CloseChange_THB"
    )
    assert values(spark.sql(f"SELECT {select_list} FROM prices"), "*") == [
        (1, day(31.25), 1, None, None, None, None),
        (1, day(32.25), 2, 0.5, None, None, None),
        (2, day(31.25), 1, None, None, None, None),
        (3, day(31), 1, None, 35.0, 3500.0, None),
        (3, day(32), 2, 10.0, 35.5, 3905.0, 355.0),
        (3, day(34), 2, -11.0, None, None, None),
        (4, None, None, None, None, None, None),
        (5, day(32.5), 2, None, 35.5, 1775.0, None),
    ]


def test_multiple_fx_rates_per_day_fan_out_rows(spark):
    bars = table(spark, "bars", [*BARS, make_bar(1, day(32.75), None)])
    assert build_report(table(spark, "series", SERIES), bars).count() == 11


def test_refresh_rewrites_only_partitions_affected_by_load(spark, tmp_path):
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", SERIES), table(spark, "bars", BARS)
    )
    report = ReportTable(store)
    report.rebuild()
    january_files = report.table.read(["2024-01-01"]).inputFiles()
    revised_rate = {
        "seq": 1,
        "series_id": 1,
        "ts": day(32.25),
        "bar_values": [36.0] * 5,
    }
    first_bar = {"seq": 2, "series_id": 4, "ts": day(70), "bar_values": [2.0] * 5}
    folders = []
    for _ in range(2):
        load_rows(store, table(spark, "loader_rows", [revised_rate, first_bar]), NOW)
        report.refresh()
        folders.append(store.bars.folders() + report.table.folders())
        assert_same_rows(
            report.table.read(), build_report(store.series.read(), store.read_bars())
        )
    assert folders[0] == folders[1]
    assert report.table.read(["2024-01-01"]).inputFiles() == january_files
    assert values(report.table.read().filter("ID > 3"), "ID", "Close_THB") == [
        (4, None),
        (5, 1800.0),
    ]

    store.series.append(table(spark, "series", [make_series(99), make_series(100)]))
    report.refresh()
    assert_same_rows(
        report.table.read(), build_report(store.series.read(), store.read_bars())
    )


def test_month_filter_on_view_prunes_partitions(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", SERIES), table(spark, "bars", BARS)
    )
    store.bars.append(
        table(spark, "bars", [make_bar(3, None, 1.0), make_bar(3, day(70), 1.0)])
    )
    load_rows(
        store,
        table(spark, "loader_rows", [make_row(1, 1, day(32.25), *[36.0] * 5)]),
        NOW,
    )
    assert_same_rows(
        build_store_report(store), build_report(store.series.read(), store.read_bars())
    )

    pruned_folders = store.bars.folders(["none", "2024-01-01", "2024-03-01"])
    with unreadable(pruned_folders), with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    ):
        february_df = build_store_report(store).filter("YM1 = '2024-02-01'")
        assert values(february_df, "ID", "Close_THB") == [
            (1, None),
            (3, None),
            (3, 3960),
            (5, 1800),
        ]
        february_df.explain("formatted")
    assert (
        len(re.findall(r"PartitionFilters: \[.*2024-02-01", capsys.readouterr().out))
        == 2
    )


def test_date_range_prunes_partitions(spark, tmp_path):
    bars = table(
        spark,
        "bars",
        [
            *BARS,
            make_bar(3, None, 1.0),
            *(make_bar(3, day(day_num), 1.0) for day_num in (-5, 30, 70)),
        ],
    )
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", SERIES), bars
    )
    with unreadable(store.bars.folders(["none", "2023-12-01", "2024-03-01"])):
        report = build_store_report(store, since=day(31).date(), until=day(32).date())
        assert values(report.filter("ID > 2"), "ID", "Close_THB") == [
            (3, 3500),
            (3, 3905),
            (5, 1775),
        ]
