"""Generate a small dataset with many edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists, so nulls, ties, duplicates and collisions are common. Timestamps span both
daylight saving transitions in the test session's time zone, as well as the Unix epoch.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from barwright.schemas import MEASURES, PRICES
from tests.rows import make_series, write_tables

_START = datetime(2023, 2, 20, 2, 30)
_EDGE_CASE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2022, 3, 12, 2, 30),
    datetime(2023, 3, 12, 2, 30, 0, 250),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 10),
]
_LAST_SUCCESS_TIME = datetime(2024, 1, 20, 3, 15)

_SERIES = [
    make_series(1, symbol="RATE", last_success=_LAST_SUCCESS_TIME, currency="THB"),
    make_series(2, symbol="RATE", interval_code="Week", source=""),
    make_series(3, symbol="FAST", interval_code="1", source="TV", currency=" usd "),
    make_series(
        4,
        name="Twice",
        last_success=_LAST_SUCCESS_TIME - timedelta(minutes=119),
        retry_max=None,
        currency="USD",
    ),
    make_series(5, symbol="S4", interval_code="day", retry_max=1),
    make_series(6, symbol="S4", interval_code="Week", is_active=None),
    make_series(7, name="Twice", symbol="goods/café 50%=x", source="TE", retry_max=2),
    make_series(
        8,
        name="Twice",
        symbol="goods/café 50%=x",
        exchange="",
        source="TE",
        last_success=_LAST_SUCCESS_TIME,
    ),
    make_series(
        9, symbol="goods_café 50%=x", interval_code="Week ", source="TE", retry_max=1
    ),
    make_series(10, source="tv"),
    make_series(11, name="Twice", retry_max=0),
    make_series(12, symbol="", is_active=False, note='a "note", with ☃ '),
    make_series(13, symbol="S13", interval_code="Month", retry_max=-1, source="TE "),
    make_series(14, symbol="FAST", interval_code="2H", last_success=_LAST_SUCCESS_TIME),
    make_series(15, interval_code="Month"),
    make_series(2**33, symbol="BIG", retry_max=5),
]
_UNREGISTERED_SERIES_ID = 99
_SERIES_IDS = [series["series_id"] for series in _SERIES] + [_UNREGISTERED_SERIES_ID]
_EMPTY_SERIES_ID = 13


def _generate_timestamps(rng: random.Random, series_id: int) -> list[datetime]:
    step = (
        timedelta(minutes=1)
        if series_id == 3
        else timedelta(hours=5 if series_id == 14 else 24)
    )
    start = datetime(2023, 3, 12, 1) if series_id == 3 else _START
    regular_times = [
        start + step * index
        for index in range(400 if series_id == 3 else 75)
        if rng.random() < 0.9
    ]
    return sorted({*regular_times, *rng.sample(_EDGE_CASE_TIMES, 3)})


def _generate_bars(rng: random.Random) -> list[dict]:
    bars = []
    for series_id in [*_SERIES_IDS, None]:
        price, stale_bars_left = 100.0, 0
        for ts in (
            []
            if series_id == _EMPTY_SERIES_ID
            else [*_generate_timestamps(rng, series_id), None]
        ):
            stale_bars_left = (
                stale_bars_left - 1
                if stale_bars_left
                else rng.choice([0] * 25 + [3, 4, 7])
            )
            price = (
                price
                if stale_bars_left
                else round(price * math.exp(rng.gauss(0, 0.01)), 1)
            )
            valid_bar = {
                "open": price - 0.5,
                "high": price + 1,
                "low": price - 1,
                "close": price,
                "volume": 10.0,
            }
            bar = {
                name: rng.choice([value] * 70 + [None, 0.0, -value, value * 10])
                for name, value in valid_bar.items()
            }
            changes = {
                name: rng.choice([None, None, 0.0, 1.5])
                for name in ("close_change", "close_change_pct")
            }
            bars.append(
                {
                    "bar_id": f"bar-{len(bars)}",
                    "series_id": series_id,
                    "ts": ts,
                    **bar,
                    **changes,
                }
            )
    bars_by_key = {(bar["series_id"], bar["ts"]): bar for bar in bars}
    for source_id, target_id, start_day, end_day in (
        (4, 7, 0, 30),
        (7, 8, 35, 50),
        (10, _UNREGISTERED_SERIES_ID, 0, 4),
    ):
        for ts in (
            _START + timedelta(days=index) for index in range(start_day, end_day)
        ):
            if (source_id, ts) in bars_by_key and (target_id, ts) in bars_by_key:
                bars_by_key[target_id, ts].update(
                    {name: bars_by_key[source_id, ts][name] for name in PRICES}
                )
    return bars


def _generate_landing_time(rng: random.Random) -> datetime:
    return datetime(2024, 1, 26) + timedelta(hours=rng.randrange(0, 96, 12))


def _generate_feed(rng: random.Random) -> list[dict]:
    parseable = [
        "101.5",
        "101.50",
        " 99\t",
        "+7.",
        ".5",
        "1e2",
        "-3",
        "0",
        "-0.0",
        "\u00a042\u2003",
        None,
        "NaN",
        "1e999",
    ]
    malformed = [
        "",
        "n/a",
        "1,5",
        "1d",
        "0x1A",
        "1_0",
        "๓",
        "1;2",
        'say "hi"\r\nthen\\',
        " ",
        "1 2",
        "\\N",
        "-",
    ]
    instruments = [
        ("RATE", "Day"),
        ("RATE", "Week"),
        ("FAST", "1"),
        ("FAST", "2H"),
        ("S4", "Day"),
        ("s4", "Day"),
    ]
    instruments += [
        ("S11", "Day"),
        ("BIG", "Day"),
        ("S15", "Month"),
        (" FAST", "15"),
        ("", "Day"),
    ]
    rows = []
    for seq in range(1, 900):
        symbol, interval_code = rng.choice(instruments)
        step = (
            timedelta(minutes=7) if interval_code in ("1", "15") else timedelta(days=3)
        )
        ts = rng.choice(
            [datetime(2023, 3, 12, 2, 30) + step * rng.randrange(-9, 25)] * 30
            + [None, *_EDGE_CASE_TIMES]
        )
        measures = {
            name: rng.choice(
                parseable if name == "close" else parseable[:2] * 9 + parseable
            )
            for name in MEASURES
        }
        if symbol in ("BIG", "S4", "s4") and rng.random() < (
            0.02 if symbol == "S4" else 0.3
        ):
            measures[rng.choice(MEASURES)] = rng.choice(malformed)
        instrument_key = {
            "symbol": symbol,
            "exchange": "X",
            "interval_code": interval_code,
        }
        rows.append(
            {
                "seq": seq * 3 - 100,
                "landed_at": _generate_landing_time(rng),
                **instrument_key,
                "ts": ts,
                **measures,
            }
        )
    return rows


def _generate_captures(rng: random.Random) -> list[dict]:
    edge_case_labels = [
        None,
        "",
        "Feb 30 2023",
        "Mar 1 0000",
        "March 5 2023",
        "Mar 05, 2023",
        "Xyz 05 2023",
        "Mar 0 2023",
    ]
    edge_case_tooltips = [
        None,
        "High: 2 Open: 1 Low: 1 Close: 2",
        "Open: .5 Open:\u00a0+1,200 x High: 1e3 Low: -3. Close:\n7,,1.25.5",
        f"Open: {'9' * 400} High: 2 Low: 1 Close: 2",
        "open: 1 high: 2 low: 1 close: 2",
    ]
    change_labels = [
        "+1,234.50",
        "(-0.45%)",
        "1,5",
        "1e+3",
        "\u00a07 .",
        "nan",
        "1d",
        "--1",
        "",
        None,
        "1e999",
        "๓",
    ]
    charts = [
        ("goods/café 50%=x", "1d"),
        ("goods_café 50%=x", "1w"),
        ("goods_café 50%=x", "1d"),
        ("other/x", "1w"),
    ]
    rows = []
    for capture_id in range(1, 13):
        (symbol, interval_code), captured_at = charts[
            capture_id % 4
        ], _generate_landing_time(rng)
        for point_idx in rng.sample(range(24), 18):
            date = _START + timedelta(
                days=capture_id + point_idx - rng.choice([0, 0, 0, 1])
            )
            label = rng.choice(
                [f"{date:%b %d %Y}"] * 3
                + [f"\n{date:%b}\u00a0 {date.day}\t{date.year} ".upper()]
            )
            tooltip = f"Open: 1,001.5\nHigh: 1,100\nLow: 990.25\nClose: {rng.choice([0, 1000, 1001, 1020.5])}"
            rows.append(
                {
                    "capture_id": capture_id,
                    "captured_at": captured_at,
                    "symbol": symbol,
                    "interval_code": interval_code,
                    "point_idx": point_idx,
                    "drawn": rng.random() < 0.9,
                    "date_label": rng.choice([label] * 50 + edge_case_labels),
                    "tooltip": rng.choice([tooltip] * 30 + edge_case_tooltips),
                    "move_label": rng.choice(change_labels),
                    "pct_label": rng.choice(change_labels),
                }
            )
    return rows


def _generate_loader_rows(rng: random.Random) -> list[dict]:
    numbers = [100.0, 101.5, 99.0, 0.0, -2.0, None, math.nan, math.inf]
    rows = []
    for seq in range(1, 260):
        series_id = rng.choice(_SERIES_IDS)
        length = rng.choice(
            [5, 7] * 3 + ([0, 6, 8, None] if series_id in (5, 9) else [])
        )
        ts = rng.choice(
            [_START + timedelta(days=rng.randrange(68, 82))] * 12
            + [None, _EDGE_CASE_TIMES[2]]
        )
        bar_values = None if length is None else rng.choices(numbers, k=length)
        rows.append(
            {"seq": seq, "series_id": series_id, "ts": ts, "bar_values": bar_values}
        )
    return rows


def _generate_attempts(rng: random.Random) -> list[dict]:
    errors = [None] * 5 + ["", "Timeout after 30 s", "🙃\n" * 1500]
    return [
        {
            "run_id": run_id,
            "series_id": series_id,
            "attempt": attempt,
            "n_rows": rng.choice([None, 0, -1, 9, 10]),
            "error_text": rng.choice(errors),
            "finished_at": datetime(2024, 1, 26 + run_id, 0, rng.randrange(3)),
        }
        for run_id in range(6)
        for series_id in _SERIES_IDS
        for attempt in range(6)
        if rng.random() < 0.8
    ]


def _generate_run_log(rng: random.Random) -> list[dict]:
    messages = [
        None,
        "",
        "Inserted 9 rows",
        "Inserted 9 rows\n",
        f"Inserted {'9' * 19} rows",
        "Max retries reached",
    ]
    messages += [
        "Attempt 1/3: HTTP 503  from\tÉdge 7",
        "Attempt 2/3: http 404 from Édge 12 ",
        "Attempt 1/3: ",
    ]
    return [
        {
            "log_id": log_id * 2,
            "series_ref": rng.choice(
                ["3"] * 8
                + ["4", "7", "8", "10", "12", str(2**33), " 7", "07", "(null)", None]
            ),
            "status": rng.choice(
                ["ERROR"] * 4
                + ["FAILED", "FAILED", "SUCCESS", "SUCCESS", "error", None]
            ),
            "message": rng.choice(messages),
            "created_at": rng.choice(
                [datetime(2023, 3, 11, 20) + timedelta(minutes=rng.randrange(600))] * 9
                + [None]
            ),
        }
        for log_id in range(500)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    choices = {
        "name": ["New", "New", "New", "", None, "🙃" * 128, "n" * 129],
        "symbol": [
            "rate",
            "RATE  ",
            " RATE",
            "NÉW",
            "néw",
            "NEW",
            "new\t",
            "s" * 64,
            "s" * 65,
            None,
        ],
        "exchange": ["X", "x ", "X", ""],
        "interval_code": ["Day", "DAY", "Month", "Day", None],
        "is_active": [None, True, False],
        "retry_max": [None, 0, 5],
        "source": [None, "TE", "TV", "TV", "s" * 33],
    }
    return [
        {
            "request_id": 3 * n,
            **{name: rng.choice(options) for name, options in choices.items()},
        }
        for n in range(150)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write all tables in random row order, adding duplicate rows to the landing tables."""
    rng = random.Random(seed)
    tables = {
        "series": list(_SERIES),
        "series_requests": _generate_requests(rng),
        "bars": _generate_bars(rng),
        "run_log": _generate_run_log(rng),
    }
    landing_generators = {
        "feed": _generate_feed,
        "captures": _generate_captures,
        "loader_rows": _generate_loader_rows,
        "attempts": _generate_attempts,
    }
    for name, generate_rows in landing_generators.items():
        rows = generate_rows(rng)
        tables[name] = rows + rng.choices(rows, k=len(rows) // 5)
    for rows in tables.values():
        rng.shuffle(rows)
    write_tables(data_dir, **tables)
