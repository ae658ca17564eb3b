"""End-to-end CLI tests, from an empty store to a report."""

import json

import pytest

from barwright.catalog import get_named_queries
from barwright.cli import main
from barwright.sources.store import Store
from barwright.sources.tables import read_table
from tests.rows import (
    make_delivery,
    make_series,
    make_attempt,
    day,
    history,
    append_stream_file,
    values,
    write_tables,
)


def test_register_ingest_report_and_export(spark, tmp_path, capsys):
    requests = [
        {
            "request_id": request_id,
            "name": symbol,
            "symbol": symbol,
            "exchange": "X",
            "interval_code": code,
        }
        for request_id, (symbol, code) in enumerate(
            [("RATE", "Day"), ("RATE", "Week"), ("ORE", "Day")]
        )
    ]
    feed = [
        make_delivery(0, "RATE", day(3), 35),
        *[make_delivery(n, "ORE", day(n), n) for n in (1, 2, 3)],
    ]
    store_dir = str(tmp_path / "store")
    data_dir = write_tables(tmp_path / "data", series_requests=requests, feed=feed)

    main(["register", store_dir, data_dir], spark)
    main(
        ["ingest", store_dir, data_dir, "--at", "2024-01-04", "--initial-bars", "2"],
        spark,
    )
    statement = (
        "SELECT Close, CloseChange, Close_THB FROM market_report WHERE Symbol = 'ORE'"
    )
    main(
        ["report", store_dir, "--sql", statement, "--out", str(tmp_path / "report")],
        spark,
    )
    assert values(spark.read.parquet(str(tmp_path / "report")), "*") == [
        (2, None, None),
        (3, 1, 105),
    ]
    main(
        [
            "report",
            store_dir,
            "--since",
            "2020-01-01",
            "--until",
            "2020-12-31",
            "--out",
            str(tmp_path / "past"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "past")).isEmpty()

    main(["export-bars", store_dir, str(tmp_path / "csv")], spark)
    assert "Exported 3 bars" in capsys.readouterr().out


def test_load_backfill_refresh_stream_and_record(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        series=[make_series(1)],
        bars=history(1, [1.0]),
        loader_rows=[{"seq": 1, "series_id": 1, "ts": day(2), "bar_values": [2.0] * 5}],
        feed=[make_delivery(1, "S1", day(3), 4)],
        attempts=[make_attempt(9, 1, 1, 10)],
    )
    append_stream_file(tmp_path, "feed", [make_delivery(2, "S1", day(4), 8)])
    store_dir = str(tmp_path / "store")
    for command in ("import", "load-rows", "backfill"):
        main([command, store_dir, data_dir], spark)
    main(["refresh", store_dir], spark)
    assert values(Store(spark, store_dir).read_bars(), "close", "close_change") == [
        (1, None),
        (2, 1),
        (4, 2),
    ]

    main(["stream", store_dir, str(tmp_path)], spark)
    main(["record-attempts", store_dir, data_dir], spark)
    main(["status", store_dir, "--out", str(tmp_path / "status")], spark)
    status = spark.read.parquet(str(tmp_path / "status"))
    assert values(status, "series_id", "n_success", "n_bars", "n_with_change") == [
        (1, 2, 4, 3)
    ]


def test_missing_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no store"):
        main(["report", str(tmp_path / "nowhere")], spark)


def test_list_prints_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)
