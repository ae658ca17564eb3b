"""Streaming jobs resume after a stop, recover from a crash between writes, and handle late-arriving data."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barwright.schemas import BAR_KEY
from barwright.sources.landing import stream_landing, write_landing
from barwright.sources.store import Store
from barwright.sources.tables import read_tables
from barwright.sources.versioned import VersionedTable
from barwright.streaming.bursts import ErrorBursts
from barwright.streaming.candles import HourlyCandles
from barwright.streaming.captures import CaptureIngest
from barwright.streaming.conversion import BahtConversion
from barwright.streaming.dedup import read_versions, start_dedup
from barwright.streaming.feed_files import FeedFileLoad
from barwright.streaming.ingest import FeedIngest
from barwright.streaming.quotes import LatestQuotes
from barwright.streaming.replay import replay_table, stream_table
from tests.compare import assert_same_rows, run_reference_query
from tests.rows import (
    NOW,
    make_bar,
    make_delivery,
    make_point,
    make_series,
    day,
    append_stream_file,
    make_log_rows,
    table,
    unreadable,
    values,
)
from tests.work import measured


def crash_after_next_write(monkeypatch):
    original_commit = VersionedTable._commit

    def commit_and_crash(*args):
        original_commit(*args)
        monkeypatch.undo()
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(VersionedTable, "_commit", commit_and_crash)


def split_table_rows(data_dir, table_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return rows[::2], rows[1::2]


# Query name -> (source table, job factory that takes a store, result reader).
JOBS = {
    "ingest_stream": (
        "feed",
        lambda store: FeedIngest(store, clock=lambda: day(32)),
        lambda job: job.store.read_bars().dropna(subset=BAR_KEY),
    ),
    "capture_stream": (
        "captures",
        lambda store: CaptureIngest(store.series.read(), f"{store.root}/job"),
        lambda job: job.bars.read(),
    ),
    "stream_hourly_candles": (
        "feed",
        lambda store: HourlyCandles(store.spark, f"{store.root}/job"),
        lambda job: job.candles.read(),
    ),
    "stream_latest_quote": (
        "feed",
        lambda store: LatestQuotes(store.spark, f"{store.root}/job"),
        LatestQuotes.quotes,
    ),
    "stream_fx_convert": (
        "feed",
        lambda store: BahtConversion(store.series.read(), f"{store.root}/job"),
        BahtConversion.converted,
    ),
    "stream_error_bursts": (
        "run_log",
        lambda store: ErrorBursts(store.series.read(), f"{store.root}/job"),
        ErrorBursts.bursts,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes_after_stop_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source, create_job, read_result = JOBS[name]
    store = Store(spark, str(tmp_path / "store")).import_tables(
        *read_tables(spark, awkward_dir, "series", "bars")
    )
    first_batch, second_batch = split_table_rows(awkward_dir, source)
    append_stream_file(tmp_path, source, first_batch)
    create_job(store).catch_up(stream_table(spark, str(tmp_path), source))

    append_stream_file(tmp_path, source, second_batch)
    crash_after_next_write(monkeypatch)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        create_job(store).catch_up(stream_table(spark, str(tmp_path), source))

    job = create_job(store)
    job.catch_up(stream_table(spark, str(tmp_path), source))
    assert_same_rows(read_result(job), run_reference_query(name, awkward_dir))
    if isinstance(job, CaptureIngest):
        assert_same_rows(
            job.quarantine.read(), run_reference_query("capture_rejects", awkward_dir)
        )


def test_dedup_appends_each_version_once_across_restart(spark, awkward_dir, tmp_path):
    files = set()
    for rows in split_table_rows(awkward_dir, "feed"):
        append_stream_file(tmp_path, "feed", rows)
        start_dedup(
            stream_table(spark, str(tmp_path), "feed"), str(tmp_path)
        ).awaitTermination()
        previous_files = files
        files = set(read_versions(spark, str(tmp_path)).inputFiles())
        assert previous_files < files
    assert_same_rows(
        read_versions(spark, str(tmp_path)),
        run_reference_query("stream_feed_dedup", awkward_dir),
    )


def test_single_file_table_is_replayed_in_multiple_batches(
    spark, awkward_dir, tmp_path
):
    writer = (
        replay_table(spark, awkward_dir, "run_log")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path))
    query.awaitTermination()
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [
        166,
        167,
        167,
    ]


def test_ingest_ignores_stale_deliveries_and_restores_original_change_when_undefined(
    spark, tmp_path
):
    bars_df = table(
        spark,
        "bars",
        [make_bar(1, day(1), 5.0), make_bar(1, day(40), 20.0, close_change=-7.0)],
    )
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", [make_series(1), make_series(2)]), bars_df
    )
    job = FeedIngest(store, clock=lambda: NOW)

    def apply_and_get_changes(label, *rows):
        job.apply(table(spark, "feed", list(rows)), label)
        return [change for _, change in values(store.read_bars(), "ts", "close_change")]

    first_batch = (
        make_delivery(1, "S1", day(2), 6),
        make_delivery(3, "S1", day(3), 8),
        make_delivery(4, "S1", None, 1),
    )
    assert apply_and_get_changes("first", *first_batch) == [None, 1, 2, 12]
    assert apply_and_get_changes("outdated", make_delivery(2, "S1", day(3), 99)) == [
        None,
        1,
        2,
        12,
    ]
    assert apply_and_get_changes("emptied", make_delivery(5, "S1", day(3), None)) == [
        None,
        1,
        None,
        -7,
    ]
    assert apply_and_get_changes("first", *first_batch) == [None, 1, None, -7]
    assert values(store.read_log(), "message") == [
        ("Inserted 1 rows",),
        ("Inserted 1 rows",),
        ("Inserted 2 rows",),
    ]
    assert values(store.rejects.read(), "seq", "reason") == [(4, "no_ts")]
    assert (
        json.loads(store.rejects.read().first().content).items()
        >= {"symbol": "S1", "close": "1"}.items()
    )
    assert values(store.series.read(), "series_id", "last_success") == [
        (1, NOW),
        (2, None),
    ]


def test_batch_reads_only_partitions_of_its_bars_and_their_successors(spark, tmp_path):
    bars_df = table(
        spark,
        "bars",
        [make_bar(1, day(number), 10.0) for number in (-900, -500, 15, 45, 75)],
    )
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", [make_series(1)]), bars_df
    )
    job = FeedIngest(store)
    job.apply(table(spark, "feed", [make_delivery(1, "S1", day(76), 11)]), "first")
    for seq, (ts, close, required_months) in enumerate(
        [(day(105), 15, []), (day(-200), 4, ["2024-01-01"])], start=2
    ):
        with unreadable(
            set(store.bars.folders()) - set(store.bars.folders(required_months))
        ):
            job.apply(
                table(spark, "feed", [make_delivery(seq, "S1", ts, close)]), str(seq)
            )
    assert [
        change for _, change in values(store.read_bars(), "ts", "close_change")
    ] == [None, 0, -6, 6, 0, 0, 1, 4]


def test_batch_shuffles_and_writes_each_stored_bar_once(spark, tmp_path, split):
    bars_df = table(
        spark,
        "bars",
        [
            make_bar(1, day(1 + number / 100), float(number + 1))
            for number in range(5000)
        ],
    )
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", [make_series(1)]), bars_df
    )
    with measured(spark) as metrics:
        FeedIngest(store).apply(
            table(spark, "feed", [make_delivery(1, "S1", day(55), 5001)]), "first"
        )
    assert values(store.read_bars(), "close_change") == [(None,)] + [(1.0,)] * 5000
    assert 5000 < metrics.rows_shuffled < 5000 + 200
    assert 5000 < metrics.rows_written < 5000 + 200


def test_new_month_ending_in_null_close_restores_original_change_of_next_bar(
    spark, tmp_path
):
    bars_df = table(
        spark,
        "bars",
        [make_bar(1, day(1), 5.0), make_bar(1, day(61), 20.0, close_change=-7.0)],
    )
    store = Store(spark, str(tmp_path)).import_tables(
        table(spark, "series", [make_series(1)]), bars_df
    )
    for seq, (ts, close, expected_change) in enumerate(
        [(day(2), 6, 14), (day(32), None, -7), (day(33), 2, 18)]
    ):
        FeedIngest(store).apply(
            table(spark, "feed", [make_delivery(seq, "S1", ts, close)]), str(seq)
        )
        assert values(store.read_bars(), "ts", "close_change")[-1] == (
            day(61),
            expected_change,
        )


def test_fx_rate_rewrites_only_its_day_partition(spark, tmp_path):
    series_df = table(spark, "series", [make_series(1)])
    deliveries = [
        make_delivery(seq, "A", day(number), 2)
        for seq, number in enumerate((-40, -39, 5, 6))
    ]
    BahtConversion(series_df, str(tmp_path), started=day(1)).apply(
        table(spark, "feed", deliveries), "1"
    )
    job = BahtConversion(series_df, str(tmp_path))
    unaffected_folders = job.closes.folders(["2023-11-01", "2024-01-05"])
    with unreadable(unaffected_folders):
        job.apply(table(spark, "feed", [make_delivery(5, "S1", day(6.5), 30)]), "2")
    assert (
        job.closes.folders(["2023-11-01", "2024-01-05"]) == unaffected_folders
        and len(unaffected_folders) == 2
    )
    job.apply(table(spark, "feed", [make_delivery(6, "S1", day(-39), 40)]), "3")
    assert [
        close_thb for _, close_thb in values(job.converted(), "ts", "close_thb")
    ] == [None, 80, None, 60]


def test_duplicate_and_stale_points_do_not_rewrite_partitions(spark, tmp_path):
    job = CaptureIngest(
        table(spark, "series", [make_series(1, symbol="goods/ore", source="TE")]),
        str(tmp_path),
    )
    points = [
        make_point(5, 0, day(1), 1),
        make_point(5, 1, day(40), 2),
        make_point(5, 2, day(41), 3, drawn=False),
    ]
    job.apply(table(spark, "captures", points), "1")
    january_folders = job.bars.folders(["2024-01-01"])
    job.apply(
        table(
            spark,
            "captures",
            [*points, make_point(4, 9, day(1), 7), make_point(6, 0, day(40), 8)],
        ),
        "2",
    )
    assert job.bars.folders(["2024-01-01"]) == january_folders
    assert (values(job.bars.read(), "close"), job.quarantine.read().count()) == (
        [(1,), (8,)],
        1,
    )


def test_new_errors_extend_burst_past_midnight_without_reading_older_partitions(
    spark, tmp_path
):
    job = ErrorBursts(table(spark, "series", [make_series(1)]), str(tmp_path))
    timestamps = [day(1)] * 3 + [
        day(10) - timedelta(minutes=minutes) for minutes in (6, 2)
    ]
    job.apply(
        table(
            spark, "run_log", make_log_rows(*(("1", "ERROR", ts) for ts in timestamps))
        ),
        "1",
    )
    with unreadable(
        job.slots.folders(["2024-01-01"]) + job.all_bursts.folders(["2024-01-01"])
    ):
        job.apply(
            table(
                spark,
                "run_log",
                make_log_rows(("1", "ERROR", day(10) + timedelta(minutes=3))),
            ),
            "2",
        )
    assert values(job.all_bursts.read(), "burst_start", "n_errors") == [
        (day(1), 3),
        (timestamps[3], 3),
    ]


def test_only_changed_quotes_are_published(spark, tmp_path):
    job = LatestQuotes(spark, str(tmp_path))
    first_batch = [
        make_delivery(1, "A", day(5), 10),
        make_delivery(2, "A", day(6), 11),
        make_delivery(3, "B", day(6), 7),
    ]
    job.apply(table(spark, "feed", first_batch), "1")
    job.apply(
        table(
            spark,
            "feed",
            [make_delivery(4, "A", day(1), 99), make_delivery(5, "B", day(1), 5)],
        ),
        "2",
    )
    published = values(job.published.read(), "batch", "symbol", "close", "close_change")
    assert published == [("1", "A", 11, 1), ("1", "B", 7, None), ("2", "B", 7, 2)]


def test_late_error_merges_two_bursts_and_preserves_older_bursts(spark, tmp_path):
    job = ErrorBursts(
        table(spark, "series", [make_series(1), make_series(2)]), str(tmp_path)
    )

    def apply_and_get_burst_counts(series_ref, *minutes):
        timestamps = [NOW + timedelta(minutes=minute) for minute in minutes]
        rows = [
            {"series_ref": series_ref, "status": "ERROR", "created_at": ts}
            for ts in timestamps
        ]
        job.apply(table(spark, "run_log", rows), series_ref)
        return [
            counts
            for _, *counts in values(
                job.bursts(), "burst_start", "n_errors", "n_series"
            )
        ]

    assert apply_and_get_burst_counts("1", -60, -60, -60, 0, 5, 10, 20, 21) == [
        [3, 1],
        [3, 1],
    ]
    assert apply_and_get_burst_counts("2", 15) == [[3, 1], [6, 2]]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_arbitrary_strings_round_trip_through_landing_files(
    spark, tmp_path, file_format
):
    # Synthetic unparseable strings, which are quarantined verbatim.
    raw_strings = ["", " ", "a,b", '"', '""', "a\nb", "a\r\nb", "a\rb", "\r"]
    raw_strings += ["\\", '\\"', "\\N", "#x ", "\ufeffé🙃", "\x00", "null"]
    feed = [
        make_delivery(seq, text, day(1.000001), text, volume=text)
        for seq, text in enumerate(raw_strings)
    ]
    write_landing(table(spark, "feed", feed), str(tmp_path), file_format)
    job = FeedFileLoad(spark, str(tmp_path / "job"))
    job.catch_up(stream_landing(spark, str(tmp_path)))
    assert values(
        job.quarantine.read(),
        "seq",
        "symbol",
        "ts",
        "texts.open",
        "texts.close",
        "texts.volume",
    ) == [
        (seq, text, day(1.000001), None, text, text)
        for seq, text in enumerate(raw_strings)
    ]


def test_files_load_once_and_every_line_is_counted(spark, tmp_path):
    def load_and_get_counts():
        job = FeedFileLoad(spark, str(tmp_path / "job"))
        job.catch_up(stream_landing(spark, str(tmp_path)))
        return values(
            job.account(),
            "file_format",
            "n_read",
            "n_repeats",
            "n_quarantined",
            "n_loaded",
        )

    rows = [
        make_delivery(1, "A", day(1), 1),
        make_delivery(1, "A", day(1), 1),
        make_delivery(2, "A", None, 1),
    ]
    write_landing(table(spark, "feed", rows), str(tmp_path), "csv")
    assert load_and_get_counts() == load_and_get_counts() == [("csv", 3, 1, 1, 1)]

    write_landing(
        table(spark, "feed", [*rows[1:], make_delivery(3, "A", day(2), 2)]),
        str(tmp_path),
        "json",
    )
    # Two synthetic malformed records.
    malformed_file = tmp_path / "json" / f"landing_day={NOW:%F}" / "cut-off.json"
    malformed_file.write_text('{"seq": 4, "sym\n{"seq": 5, "ts": "soon"}\n')
    assert load_and_get_counts() == [("csv", 3, 1, 1, 1), ("json", 5, 2, 2, 1)]
