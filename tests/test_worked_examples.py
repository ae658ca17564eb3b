"""Edge-case tests for audits and reports, using small tables with hand-calculated expected results.

The log messages and unparseable strings are synthetic.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark import inheritable_thread_target

from barwright.catalog import get_named_queries
from tests.rows import (
    make_bar,
    make_delivery,
    make_point,
    make_row,
    make_series,
    make_attempt,
    day,
    history,
    make_log_rows,
    values,
    write_tables,
)

# 1 January 2024 is a Monday.
JAN = {number: date(2024, 1, number) for number in range(1, 32)}
CONSTANT_PRICES = [1.0] * 5
EXAMPLES = {}


def example(name, expected, **tables):
    EXAMPLES[name] = tables, expected


def up_to_rounding(value):
    return pytest.approx(value, abs=1e-12) if type(value) in (int, float) else value


def minute(offset):
    return day(1) + timedelta(minutes=offset)


def make_daily_bars(series_id, closes_by_day):
    return [
        make_bar(series_id, day(number), close)
        for number, close in closes_by_day.items()
    ]


example(
    "load_counts",
    [(1, False, 3, 1, 1, 2), (2, True, 0, 0, 0, 1), (3, False, 0, 0, 0, 0)],
    series=[
        make_series(1),
        make_series(2),
        make_series(3),
        make_series(4, is_active=None),
    ],
    bars=history(1, [1.0, 1.0]) + history(2, [1.0, 2.0]),
    loader_rows=[
        *[make_row(1, 1, day(2), *CONSTANT_PRICES)] * 2,
        *[make_row(seq, 1, day(3), *CONSTANT_PRICES) for seq in (2, 3)],
        make_row(4, 1, None, *CONSTANT_PRICES),
        make_row(5, 2, day(3), *CONSTANT_PRICES),
        make_row(6, 2, None, 1.0),
        make_row(7, 4, day(1), *CONSTANT_PRICES),
    ],
)
example(
    "key_violations",
    [
        ("bars", "not_null", "ts", 2),
        ("bars", "unique", "1|2024-01-01 00:00:00.000000", 3),
        ("series", "length", "source", 1),
        ("series", "not_null", "exchange", 2),
        ("series", "unique", "s1|x|day", 2),
    ],
    series=[make_series(1)],
    series_requests=[
        make_series(
            1, request_id=1, symbol="s1  ", interval_code="DAY", name="🙃" * 128
        ),
        make_series(1, request_id=2, symbol=" S1", source="s" * 33),
        *[
            make_series(1, request_id=request_id, exchange=None)
            for request_id in (3, 4)
        ],
    ],
    bars=[make_bar(1, day(1), 1.0), make_bar(1, None, 1.0)],
    loader_rows=[
        *[make_row(1, 1, day(1), *CONSTANT_PRICES)] * 2,
        make_row(2, 1, None, *CONSTANT_PRICES),
    ],
)
example(
    "bar_gaps",
    [
        (1, day(8), day(16), "Day", 5),
        (2, day(8), day(22), "1w", 1),
        (3, day(32), day(92), "Month", 1),
        (4, minute(45), minute(136), "45", 2),
    ],
    series=[
        make_series(1, interval_code="week"),
        make_series(2, source="TE", interval_code="Month"),
        make_series(3, interval_code="Month"),
        make_series(4, interval_code="45"),
        make_series(5, is_active=False),
    ],
    bars=[
        *make_daily_bars(1, dict.fromkeys((5, 8, 16))),
        *make_daily_bars(2, dict.fromkeys((7, 8, 22))),
        *make_daily_bars(3, dict.fromkeys((1, 32, 92))),
        *[make_bar(4, minute(offset), None) for offset in (0, 45, 136, 3000)],
        *make_daily_bars(5, dict.fromkeys((1, 20))),
    ],
)
example(
    "price_spikes",
    [(1, day(7), 12.5, 2, 1)],
    bars=[
        *history(1, [1.0, 1.0, None, 1.0, 1.0, 2.0, 12.5, 2.0, 2.0, 3.0, 3.0, 3.0]),
        *history(2, [1.0, 1.0, 1.0, 1.0, 2.0, 12.0, 2.0, 2.0, 3.0, 3.0, 3.0]),
        *history(3, [*CONSTANT_PRICES, 99.0, *CONSTANT_PRICES]),
        *history(4, [1.0, 1.0, 1.0, 2.0, 99.0, 2.0, 2.0, 3.0, 3.0, 3.0]),
    ],
)
example(
    "frozen_price_runs",
    [(1, day(1), day(5), 5, 1, False), (2, day(2), day(99), 5, 0, True)],
    bars=[
        *history(1, [*CONSTANT_PRICES, None, *CONSTANT_PRICES[:4]]),
        *history(2, [3.0, 0.0, 0.0, 0.0, 0.0]),
        make_bar(2, day(99), 0.0),
    ],
)
example(
    "change_drift_audit",
    [(1, 2, 1, 0, 0, 0, None), (9, 5, 1, 1, 1, 1, day(4))],
    series=[make_series(1)],
    bars=[
        *history(1, [1.0, 2.0]),
        make_bar(9, day(1), 1.0, close_change_pct=5.0),
        make_bar(9, day(2), 2.0, close_change=1 + 1e-10, close_change_pct=100.0),
        make_bar(9, day(3), 4.0, close_change=2.0),
        make_bar(9, day(4), 0.0, close_change=-4.0, close_change_pct=-99.0),
        make_bar(9, day(5), 1.0),
    ],
)
example(
    "feed_store_reconcile",
    [(1, 1, 1, 1, 1, day(4)), (2, 0, 0, 0, 0, None)],
    series=[make_series(1), make_series(2), make_series(3, source="TE")],
    bars=history(1, [1.0, 2.0, 3.0, 4.0]),
    feed=[
        make_delivery(seq, "S1", ts, close)
        for seq, (ts, close) in enumerate(
            [(day(2), 9), (day(2), " 2e0"), (day(2), "?"), (day(4), None), (day(5), 5)]
        )
    ],
)
example(
    "weekly_daily_reconcile",
    [
        (1, day(3), 2, 4, 9, None, 2, "agrees"),
        (1, day(8), 1, None, None, None, 5, "differs"),
        (1, day(15), 0, None, None, None, None, "no_days"),
    ],
    series=[
        make_series(1, interval_code="Week"),
        make_series(2, symbol="S1"),
        make_series(3, interval_code="Week"),
    ],
    bars=[
        make_bar(1, day(3), 2.0, open=4.0, high=9.0),
        *make_daily_bars(1, {8: None, 15: None}),
        make_bar(2, day(1), 2.0, high=9.0),
        make_bar(2, day(7.9), None, open=4.0, high=8.0),
        make_bar(2, day(8), 5.0),
        make_bar(3, day(1), 1.0),
    ],
)
example(
    "cross_source_reconcile",
    [(1, 2, 3, 1, 1, 2, 2, JAN[2]), (1, 3, 0, 4, 0, 0, None, None)],
    series=[
        make_series(n, name="Ore", source=source)
        for n, source in enumerate(["", "TE", "TE", "te"], start=1)
    ],
    bars=make_daily_bars(1, {1: 9.0, 1.5: 1.0, 1.9: None, 2: 4.0, 3: 1.0, 4: 1.0})
    + history(2, [1.0, 2.0, 3.0, None, 5.0]),
)
example(
    "series_freshness",
    [
        (7, 2, day(1), day(2), 23, None, "last"),
        (8, 0, None, None, 0, None, None),
        (9, 0, *[None] * 5),
    ],
    series=[
        make_series(7, last_success=minute(1)),
        make_series(8, last_success=day(2)),
        make_series(9),
        make_series(10, last_success=day(9), is_active=False),
    ],
    bars=[*history(7, [1.0, None]), make_bar(7, None, 1.0)],
    run_log=make_log_rows(
        ("7", "SUCCESS", day(9), "first"),
        ("7", None, day(1), "last"),
        ("07", "ERROR"),
        ("8.0", "ERROR"),
    ),
)
example(
    "orphan_audit",
    [
        ("attempts", "8", 1),
        ("bars", "(null)", 1),
        ("captures", "goods/ore", 1),
        ("feed", "s7|X", 1),
        ("loader_rows", "8", 2),
        ("run_log", "07", 1),
    ],
    series=[make_series(7, is_active=False)],
    bars=[make_bar(7, None, 1.0), make_bar(None, day(1), 1.0)],
    loader_rows=[make_row(1, 8, day(1))] * 2,
    attempts=[make_attempt(1, 8, 1)],
    run_log=make_log_rows(("7",), ("07",)),
    feed=[
        make_delivery(1, "S7", None, 1, interval_code="1"),
        make_delivery(2, "s7", day(1), 1),
    ],
    captures=[make_point(1, 0, day(1), 1), make_point(2, 0, day(1), 1, symbol="S7")],
)
example(
    "fx_rate_coverage",
    [
        (JAN[1], 2, 1, 2, 1, 4, "repeated"),
        (JAN[2], 1, 0, 2, 0, 2, "missing"),
        (JAN[3], 1, 0, 1, 1, 1, "ok"),
        (JAN[4], 1, 0, 0, 0, 1, "missing"),
    ],
    series=[make_series(2), make_series(3, currency=" usd "), make_series(4)],
    bars=[
        *make_daily_bars(1, {1: 30.0, 1.5: None, 2: None, 2.5: None, 3: 30.0}),
        *history(3, [1.0] * 4),
        *[make_bar(series_id, day(1), 1.0) for series_id in (2, 4, 99)],
    ],
)
example(
    "load_health_rollup",
    [
        ("2024-01-01", "TV", 1, 0, 1, 1, 0.5),
        ("2024-01-01", "all", 1, 1, 1, 1, 0.5),
        ("2024-01-01", "unregistered", 0, 1, 0, 0, None),
        ("all", "TV", 1, 0, 1, 1, 0.5),
        ("all", "all", 1, 1, 1, 1, 0.5),
        ("all", "unregistered", 0, 1, 0, 0, None),
    ],
    series=[make_series(1)],
    run_log=make_log_rows(
        ("1", "SUCCESS", day(1)),
        ("1", "FAILED", day(1.5)),
        (None, "ERROR", day(1)),
        ("1", "ERROR", None),
    ),
)
example(
    "load_health_rollup of nothing",
    [("all", "all", 0, 0, 0, 0, None)],
    run_log=make_log_rows(("1", "success", day(1))),
)
example(
    "log_load_episodes",
    [
        (1, "7", "SUCCESS", 2, day(1), day(3), 12),
        (5, "7", "SUCCESS", 0, *[None] * 3),
        (6, "7", "OPEN", 1, *[None] * 3),
    ],
    run_log=make_log_rows(
        ("7", "ERROR", day(3)),
        ("7", "NOTE", day(9)),
        ("7", "ERROR"),
        ("7", "SUCCESS", day(1), "Inserted 012 rows"),
        ("7", "SUCCESS", None, "Inserted 12 rows\n"),
        ("7", "ERROR"),
        (None, "FAILED"),
    ),
)
example(
    "failure_streaks",
    [(1, "7", 2, day(5), day(2), False), (6, "7", 1, None, None, True)],
    run_log=make_log_rows(
        ("7", "FAILED", day(5)),
        ("7", "ERROR"),
        ("7", "FAILED", day(1)),
        ("7", "SUCCESS", day(2)),
        ("7", "SUCCESS", day(3)),
        ("7", "FAILED"),
        (" 7", "SUCCESS"),
    ),
)
example(
    "error_signatures",
    [("", 1, 0, None, None, 3), ("http # É attempt #/#:", 2, 1, day(2), day(2), 1)],
    run_log=make_log_rows(
        ("7", "ERROR", None, "Attempt 1/30: HTTP\t\r\n503 É Attempt 2/3: "),
        ("7", "ERROR", day(2), " http 4 É attempt 1/1:"),
        (None, "ERROR"),
        ("7", "FAILED", day(1), "gone"),
    ),
)
example(
    "retry_wait_cost",
    [(1, "X", 2, 4, 1, 1, 4)],
    series=[
        make_series(1, retry_max=None),
        make_series(2, retry_max=2, is_active=False),
        make_series(3, retry_max=0),
    ],
    attempts=[
        *[make_attempt(1, 1, 1, 5, error_text="half done")] * 2,
        make_attempt(1, 1, 2, 5),
        make_attempt(1, 1, 3),
        *[
            make_attempt(1, 2, attempt, n_rows)
            for attempt, n_rows in ((1, 0), (2, None), (3, 5))
        ],
        *[make_attempt(1, series_id, 1) for series_id in (3, 99)],
    ],
)
example(
    "feed_heavy_hitters",
    [("A", "X", "Day", 2996, 3000), ("a", "X", "Day", 3, 3000)],
    feed=[make_delivery(1, "A", None, "?")] * 2996
    + [make_delivery(2, "a", day(1), 1)] * 3
    + [make_delivery(3, "B", day(1), 1)],
)
example(
    "report_asof_fx",
    [
        (3, day(1), *[None] * 7),
        (3, day(2), JAN[2], 30, 0, None, None, None, 60),
        (3, day(9), JAN[2], 30, 7, 120, None, None, None),
    ],
    series=[make_series(2), make_series(3)],
    bars=[
        *make_daily_bars(1, {2.1: 20.0, 2.5: 30.0, 2.9: None, 5: None}),
        *history(3, [1.0, 2.0]),
        make_bar(3, day(9), None, open=4.0),
        make_bar(2, day(3), 1.0),
    ],
)
example(
    "report_monthly",
    [
        (1, JAN[1], 2, 15, 20, None, None, None),
        (3, JAN[1], 3, 3, 4, 7, 40, None),
        (3, date(2024, 2, 1), 1, 5, 5, None, None, 25),
        (3, date(2024, 4, 1), 1, 6, 6, None, None, None),
    ],
    series=[make_series(1), make_series(3)],
    bars=[
        *make_daily_bars(1, {1: 10.0, 1.5: 20.0}),
        *make_daily_bars(3, {1: 2.0, 2: 4.0, 32: 5.0, 92: 6.0}),
        make_bar(3, day(3), None, volume=7.0),
    ],
)
example(
    "fx_sensitivity",
    [(3, 20, math.log(2), -2, 1)],
    series=[make_series(series_id) for series_id in (1, 2, 3, 4, 5)],
    bars=[
        *[
            bar
            for series_id in (1, 2)
            for bar in history(series_id, [1.0, 2.0] * 10 + [1.0])
        ],
        *history(3, [2.0**number / 4 ** (number % 2) for number in range(21)]),
        *history(4, [1.0, 3.0] * 10),
        *history(5, [7.0] * 21),
    ],
)
example(
    "daily_resample",
    [
        (1, JAN[1], 4, 7, 9, None, 4, 8, 3),
        (1, JAN[2], 1, None, None, None, 1, None, None),
    ],
    series=[
        make_series(1, interval_code="1"),
        make_series(2),
        make_series(3, interval_code="1", source="TE"),
    ],
    bars=[
        make_bar(1, minute(0), 1.0, volume=1.0, high=9.0),
        make_bar(1, minute(1), 50.0, volume=-1.0, open=7.0),
        make_bar(1, minute(2), 4.0, volume=2.0, open=8.0, high=3.0),
        make_bar(1, minute(3), None, volume=6.0),
        *[make_bar(series_id, day(2), 1.0) for series_id in (1, 2, 3)],
    ],
)
example(
    "calendar_fill",
    [(1, JAN[2], 0, 0), (1, JAN[3], 0, 1), (1, JAN[4], 0, 2), (1, JAN[5], -1, 0)],
    series=[make_series(1), make_series(2, interval_code="day")],
    bars=make_daily_bars(1, {1: None, 2: 5.0, 2.5: 0.0, 3: None, 5: -1.0, 6: None})
    + history(2, [1.0]),
)
example(
    "quote_board",
    [
        (1, "Series 1", "S1", day(400), 6, 50, None, 200),
        (2, "Series 2", "S2", *[None] * 5),
    ],
    series=[make_series(1), make_series(2), make_series(3, is_active=False)],
    bars=make_daily_bars(
        1, {1: 2.0, 35.5: 9.0, 370: 0.0, 393: 4.0, 393.5: 5.0, 400: 6.0, 401: None}
    )
    + history(2, [None]),
)
example(
    "top_movers",
    [
        (JAN[2], "gainer", 1, 12, 3, 200),
        *[
            (JAN[2], "gainer", series_id + 1, series_id, 2, 100)
            for series_id in range(1, 10)
        ],
        (JAN[9], "loser", 1, 13, 511, -0.195312),
    ],
    series=[make_series(series_id) for series_id in range(1, 14)],
    bars=[
        *[bar for series_id in range(1, 12) for bar in history(series_id, [1.0, 2.0])],
        *history(12, [1.0, 3.0, 3.0]),
        *make_daily_bars(13, {1: 512.0, 2: 0.0, 9: 511.0, 9.5: -4.0}),
    ],
)
example(
    "exchange_index",
    [("X", JAN[2], 2, 1, 1, 1.25, 125), ("X", JAN[4], 2, 1, 0, 2, 250)],
    series=[make_series(1), make_series(2), make_series(3, exchange="x")],
    bars=history(1, [1.0, 2.0, 0.0, 6.0])
    + history(2, [4.0, 2.0, None, 2.0])
    + history(3, [1.0]),
)
example(
    "rolling_stats",
    [
        *[(1, day(number), 1, None, None, None) for number in range(1, 20)],
        (1, day(20), 1, 1, None, None),
        *[(1, day(number), 1, 1, None, 0) for number in range(21, 50)],
        (1, day(51), 101, 6, 3, math.log(101) / math.sqrt(20)),
    ],
    bars=history(1, [1.0] * 49 + [0.0, 101.0]),
)
example(
    "year_high_low",
    [
        (1, day(1), 0, None, None, False, False),
        (1, day(366), 1, 9, 5, False, True),
        (1, day(366.5), 1, 9, 4, True, False),
    ],
    bars=[
        make_bar(1, day(1), None, high=9.0, low=5.0),
        make_bar(1, day(366), None, high=9.0, low=4.0),
        make_bar(1, day(366.5), None, high=10.0),
    ],
)
example(
    "max_drawdown",
    [
        (1, 0.5, day(2), day(5), day(6)),
        (2, 0, None, None, None),
        (3, 0.25, day(1), day(2), None),
    ],
    bars=history(1, [2.0, 4.0, 4.0, -1.0, 2.0, 4.0, 8.0, 4.0])
    + history(2, [1.0, 1.0, 2.0])
    + history(3, [4.0, 3.0]),
)
example(
    "continuous_history",
    [
        (1, day(1), 1, 1, False, None, None, None, 8, None, None, None),
        *[
            (1, day(n), 2, 2, False, 1, n, 1, 4, None, -4 * (n == 2), -50 * (n == 2))
            for n in range(2, 7)
        ],
        (1, day(7), 2, 2, True, None, None, None, 0, None, -4, -100),
        (1, day(8), 2, 1, False, None, None, None, 3, None, None, None),
    ],
    bars=[
        *[
            make_bar(series_id, day(n), 4.0, open=1.0, high=n, low=1.0)
            for series_id in (1, 2)
            for n in range(2, 7)
        ],
        *make_daily_bars(1, {1: 8.0, 7: 5.0, 9: None}),
        *make_daily_bars(2, {7: 0.0, 8: 3.0}),
    ],
)
example(
    "breakout_backtest",
    [
        (1, 1, day(22), 100, day(26), 300, 4, 3),
        (1, 2, day(27), 200, None, None, 1, 0.5),
    ],
    bars=history(
        1, [1.0] * 20 + [2.0, 100.0, 200.0, 190.0, 189.0, 300.0, 200.0, 0.0, 100.0]
    )
    + history(2, [1.0] * 19 + [2.0, 2.0, 3.0]),
)
example(
    "baht_value_at_risk",
    [
        ("X", JAN[22], 1, 0.75, 20, 0.5, 0.5, True),
        ("X", JAN[23], 1, 0.5, 21, 0.5, 0.625, False),
    ],
    series=[make_series(1), make_series(3)],
    bars=make_daily_bars(1, {1: 32.0, 22: 8.0})
    + history(3, [8.0] + [4.0] * 21 + [2.0]),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since small jobs spend most of their time waiting for the scheduler."""

    @inheritable_thread_target(spark)
    def run_example(name, data_dir):
        return values(
            get_named_queries()[name.split()[0]](
                spark, write_tables(data_dir, **EXAMPLES[name][0])
            ),
            "*",
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp("example"))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == [
        tuple(map(up_to_rounding, row)) for row in EXAMPLES[name][1]
    ]
