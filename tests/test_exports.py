"""Tests for CSV export, import and round trips."""

import gzip
import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from barwright.plans import exports
from barwright.plans.csv_import import import_csv
from barwright.session import with_settings
from barwright.sources.csv_export import read_export
from barwright.sources.folders import Folder
from barwright.sources.store import Store
from tests.rows import (
    NOW,
    make_bar,
    make_point,
    make_series,
    day,
    history,
    table,
    values,
)
from tests.work import measured

HEADER = "DateTime,Open,High,Low,Close,Volume"


def read_data_lines(folder):
    lines_per_file = [
        file.read_text(encoding="utf-8").splitlines()
        for file in sorted(Path(folder).glob("*.csv"))
    ]
    assert all(lines[0] == HEADER for lines in lines_per_file)
    return [line for lines in lines_per_file for line in lines[1:]]


def test_latest_capture_is_exported_in_point_index_order(spark, tmp_path):
    points = [
        make_point(2, 1, day(4), 7.25),
        make_point(2, 0, day(5), 8),
        make_point(1, 0, day(1), 1),
    ]
    captures = table(
        spark, "captures", [*points, make_point(3, 0, day(1), 1, interval_code="1w")]
    )
    export = exports.export_captures(captures, str(tmp_path), "goods/ore", "Day")
    assert export.n_rows == 2
    assert read_data_lines(f"{export.folder}/file_name=goods_ore/interval_code=1d") == [
        "2024-01-05T00:00:00,1.0,2.0,0.5,8.0,",
        "2024-01-04T00:00:00,1.0,2.0,0.5,7.25,",
    ]
    assert exports.export_captures(captures, str(tmp_path), "no/such-chart").n_rows == 0
    for weekly_code in ("Week", "1w"):
        assert (
            exports.export_captures(
                captures, str(tmp_path), interval_code=weekly_code
            ).n_rows
            == 1
        )
    with pytest.raises(ValueError, match="no interval"):
        exports.export_captures(captures, str(tmp_path), interval_code="Month")


def test_bars_are_exported_in_time_order_with_fractional_seconds_only_when_nonzero(
    spark, tmp_path
):
    bars = [
        make_bar(1, datetime(2024, 1, 2, 0, 0, 0, 500), 0.1 + 0.2),
        make_bar(1, day(1), None),
        make_bar(1, None, 1.0),
    ]
    export = exports.export_bars(
        table(spark, "series", [make_series(1)]),
        table(spark, "bars", bars),
        str(tmp_path),
    )
    assert read_data_lines(f"{export.folder}/file_name=S1/interval_code=Day") == [
        "2024-01-01T00:00:00,,,,,",
        "2024-01-02T00:00:00.000500,,,,0.30000000000000004,",
    ]


def test_partition_values_preserve_special_characters(spark, tmp_path):
    symbols = [
        "",
        " ",
        "007",
        "a=b%20",
        "é🙃 ",
        '"*?[x]"\\',
        "_hidden",
        ".",
        "__HIVE_DEFAULT_PARTITION__",
        "a\nb",
    ]
    series = [
        make_series(series_id, symbol=symbol, interval_code="01")
        for series_id, symbol in enumerate(symbols)
    ]
    bars = [make_bar(series_id, day(1), 1.0) for series_id in range(len(symbols))]
    exports.export_bars(
        table(spark, "series", series), table(spark, "bars", bars), str(tmp_path)
    )
    actual = values(read_export(spark, str(tmp_path)), "file_name", "interval_code")
    assert actual == [(symbol, "01") for symbol in sorted(symbols)]


def test_read_task_count_stays_bounded_with_many_partition_directories(spark, tmp_path):
    series = table(
        spark, "series", [make_series(series_id) for series_id in range(1500)]
    )
    bars = table(
        spark, "bars", [make_bar(series_id, day(1), 1.0) for series_id in range(1500)]
    )
    assert exports.export_bars(series, bars, str(tmp_path)).n_rows == 1500
    assert len(list(tmp_path.glob("current/*/*/*"))) == 1500
    with measured(spark) as metrics:
        assert values(read_export(spark, str(tmp_path)), "close") == [(1.0,)] * 1500
    assert metrics.n_tasks < 20


def test_export_is_identical_on_mounted_and_remote_file_systems(
    spark, tmp_path, monkeypatch
):
    symbols = [
        "",
        "é🙃 +",
        "%41",
        "".join(map(chr, range(1, 47))),
        "".join(map(chr, range(48, 128))),
    ]
    closes = [None, 5e-324, float("inf"), -1e21, 0.1 + 0.2]
    series = table(
        spark,
        "series",
        [
            make_series(n, symbol=symbol, interval_code="1/2")
            for n, symbol in enumerate(symbols)
        ],
    )
    bars = table(
        spark,
        "bars",
        [
            make_bar(n, datetime(2023, 3, 12, 2, 30), close)
            for n, close in enumerate(closes)
        ],
    )
    roots, results = [tmp_path / "mounted", tmp_path / "remote"], []
    exports.export_bars(series, bars, str(roots[0]))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mounted_path", lambda _: None)
        assert exports.export_bars(series, bars, str(roots[1])).n_rows == 5
        results += [values(read_export(spark, str(root)), "*") for root in roots]
    results += [values(read_export(spark, str(root)), "*") for root in roots]
    assert all(rows == results[0] for rows in results)
    assert {row[0]: row[6] for row in results[0]} == dict(
        zip(symbols, closes, strict=True)
    )
    mounted, remote = (
        {f.parent.relative_to(root): f.read_bytes() for f in root.rglob("*.csv")}
        for root in roots
    )
    assert mounted == remote


def test_reads_external_csv_files_and_raises_on_malformed_row(spark, tmp_path):
    folder = tmp_path / "current" / "file_name=A" / "interval_code=1d"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_bytes(
        f'\ufeff{HEADER}\r\n\r\n2024-01-01T00:00:00,,,,"1.5",7\r\n'.encode()
    )
    (folder / "b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n2024-01-02T00:00:00,,,,2.5,".encode())
    )
    (folder / "_notes").write_text("no\nbars")
    assert values(read_export(spark, str(tmp_path)), "ts", "close", "volume") == [
        (day(1), 1.5, 7),
        (day(2), 2.5, None),
    ]
    # This malformed row is synthetic test data.
    (folder / "c.csv").write_text(f"{HEADER}\nyesterday,,,,3.5,\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_export(spark, str(tmp_path)).collect()


def test_previous_export_is_replaced_only_on_success(spark, tmp_path):
    series = table(spark, "series", [make_series(1), make_series(2)])
    root = str(tmp_path)
    (tmp_path / "notes.txt").write_text("a user's own file")
    exports.export_bars(series, table(spark, "bars", history(1, [1.0])), root)
    new_bars = table(spark, "bars", history(2, [2.0]))
    exports.export_bars(series, new_bars, root)
    with pytest.raises(PySparkException):
        exports.export_bars(
            series,
            new_bars.withColumn("close", raise_error("lost").cast("double")),
            root,
        )
    assert values(read_export(spark, root), "file_name", "close") == [("S2", 2.0)]
    assert [file.relative_to(root).parts[:2] for file in tmp_path.rglob("*.csv")] == [
        ("current", "file_name=S2")
    ]
    assert (tmp_path / "notes.txt").read_text() == "a user's own file"


def test_external_export_is_backed_up_instead_of_deleted(spark, tmp_path):
    (tmp_path / "current").mkdir()
    (tmp_path / "current" / "earlier.csv").write_text(HEADER)
    exports.export_bars(
        table(spark, "series", [make_series(1)]),
        table(spark, "bars", history(1, [1.0])),
        str(tmp_path),
    )
    assert values(read_export(spark, str(tmp_path)), "close") == [(1.0,)]
    assert [file.name for file in tmp_path.glob("_replaced-*/*")] == ["earlier.csv"]


def test_import_upserts_idempotently_and_rejects_conflicts(spark, tmp_path):
    closes = [(1, 1.0), (2, 2.0), (3, 4.0), (3, 4.0), (4, 5.0), (4, 6.0)]
    points = [
        make_point(1, index, day(day_no), close)
        for index, (day_no, close) in enumerate(closes)
    ]
    root = str(tmp_path / "csv")
    exports.export_captures(
        table(
            spark, "captures", [*points, make_point(2, 0, day(1), 9, symbol="other")]
        ),
        root,
    )
    series = table(
        spark,
        "series",
        [make_series(1, symbol="goods/ore", source="TE", is_active=False)],
    )
    existing_bars = [
        make_bar(1, day(day_no), 1.0, open=1.0, high=2.0, low=0.5) for day_no in (1, 2)
    ]
    store = Store(spark, str(tmp_path / "store")).import_tables(
        series, table(spark, "bars", existing_bars)
    )

    actions = [
        row[1:]
        for row in values(import_csv(store, [root], NOW), "ts", "action", "n_rows")
    ]
    assert actions == [
        ("unchanged", 1),
        ("updated", 1),
        ("inserted", 2),
        ("conflict", 2),
    ]
    assert values(store.read_bars(), "close", "close_change") == [
        (1, None),
        (2, 1),
        (4, 2),
    ]
    folders = store.bars.folders()
    import_csv(store, [root], day(99))
    assert store.bars.folders() == folders
    rejects = [
        (reason, json.loads(content)["close"])
        for reason, content in values(store.rejects.read(), "reason", "content")
    ]
    assert rejects == [("conflict", 5), ("conflict", 6), ("no_series", 9)]


def test_import_shuffles_unrelated_bars_only_on_write(spark, tmp_path):
    root = str(tmp_path / "csv")
    exports.export_captures(
        table(spark, "captures", [make_point(1, 0, day(1), 1.0)]), root
    )
    series = table(spark, "series", [make_series(1, symbol="goods/ore", source="TE")])
    unrelated_bars = table(
        spark, "bars", [make_bar(2, day(1 + i / 200), float(i)) for i in range(5000)]
    )
    store = Store(spark, str(tmp_path / "store")).import_tables(series, unrelated_bars)
    with with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), measured(spark) as metrics:
        assert values(import_csv(store, [root], NOW), "action") == [("inserted",)]
    assert store.read_bars().count() == 5001
    assert 5000 < metrics.rows_shuffled < 5000 + 300
