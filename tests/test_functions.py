"""Tests for text parsing and date/time functions. The malformed inputs are synthetic."""

import math
import re
from datetime import date, datetime, timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barwright.functions import prices, text, times
from barwright.operators.captures import with_prices, with_timestamps
from barwright.operators.feed import normalize_feed
from barwright.schemas import PRICES
from tests.rows import make_delivery, day, table, values


def evaluate_expression(spark, data_type, inputs, expression):
    df = spark.createDataFrame(list(enumerate(inputs)), f"n int, value {data_type}")
    return [
        result
        for _, result in values(
            df.withColumn("result", expression(col("value"))), "n", "result"
        )
    ]


def test_parses_formatted_numbers(spark):
    valid_cases = {
        "+1,234.50": 1234.5,
        "(0.45%)": 0.45,
        "(-0.45%)": -0.45,
        "1,5": 15.0,
        "1\u00a0000\n": 1000.0,
        ".5": 0.5,
    }
    cases = {
        **valid_cases,
        **dict.fromkeys(
            ["n/a", "1d", "", None, "nan", "inf", "1_0", "๓", "1e999", "-"]
        ),
    }
    assert evaluate_expression(spark, "string", cases, text.displayed_number) == list(
        cases.values()
    )


def test_parses_date_labels(spark):
    valid = ["Jan 05 2024", "Jan 5 2024", "JAN 05 2024", "\n jan\u00a0 5\t2024 "]
    invalid = [
        "Feb 30 2024",
        "January 5 2024",
        "Jan 05 2024 10:00",
        "Jan 05, 2024",
        "Jan 05 24",
        "Jan 1 0000",
        "",
        None,
    ]
    points = table(
        spark, "captures", [{"date_label": label} for label in valid + invalid]
    )
    assert dict(values(with_timestamps(points), "date_label", "ts")) == {
        **dict.fromkeys(valid, day(5)),
        **dict.fromkeys(invalid),
    }


def test_extracts_ohlc_from_tooltips(spark):
    cases = {
        "Open: 12.340\nHigh: 13.700\nLow: 11.900\nClose: 13.010": [
            12.34,
            13.7,
            11.9,
            13.01,
        ],
        "Open: 1,200 High: +1,250.5 Low: -3 Close: 1e3": [1200, 1250.5, -3, 1],
        "Open: ? Open: 2 Close: 9 High: 3 Low: 1 Close: 4 Close: 5": [2, 3, 1, 4],
        "High: 2 Open: 1 Low: 1 Close: 2": [None] * 4,
        "Open: .5 High: 2 Low: 1 Close: 2": [None] * 4,
        f"Open: 1 High: {'9' * 400} Low: 1 Close: 2": [None] * 4,
    }
    points = table(spark, "captures", [{"tooltip": tooltip} for tooltip in cases])
    assert {
        tooltip: parsed
        for tooltip, *parsed in values(with_prices(points), "tooltip", *PRICES)
    } == cases


def test_long_tooltips_are_fully_parsed_without_backtracking(spark):
    long_tooltip = "Open: 1 High: 2 Low: 3 " * 20_000
    points = table(
        spark,
        "captures",
        [{"tooltip": long_tooltip}, {"tooltip": long_tooltip + "Close: 4"}],
    )
    assert values(with_prices(points), "close") == [(None,), (4.0,)]


def parse_measure(raw):
    stripped = raw.strip(" \t\n\u00a0\u2003")
    try:
        value = (
            float(stripped)
            if re.fullmatch(r"[0-9a-zA-Z+.-]*", stripped)
            else float("unreadable")
        )
    except ValueError:
        return None, False
    return value if math.isfinite(value) else None, True


NUMERIC_FRAGMENTS = [*"1.eE+-df_; \n\u00a0\u2003", "07", "999", "0x", "nan", "INF"]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_feed_measure_parsing_matches_python_float(spark, rng):
    raw_values = [
        "".join(rng.choices(NUMERIC_FRAGMENTS, k=rng.randrange(6))) for _ in range(3000)
    ]
    feed = table(
        spark,
        "feed",
        [
            make_delivery(seq, "A", day(1), raw, open="2")
            for seq, raw in enumerate(raw_values)
        ],
    )
    assert values(normalize_feed(feed), "seq", "open", "close", "readable") == [
        (seq, 2.0, *parse_measure(raw)) for seq, raw in enumerate(raw_values)
    ]


def test_change_rounding_matches_numpy(spark):
    near_ties = ((np.arange(-1000, 1000) + 0.5) / 1e6 + 3).tolist()
    assert (
        evaluate_expression(spark, "double", near_ties, prices.round_change)
        == np.round(near_ties, 6).tolist()
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30, 0, 250),
        datetime(1969, 12, 31, 23, 59, 59),
    ]

    def evaluate(expression):
        return evaluate_expression(spark, "timestamp_ntz", timestamps, expression)

    assert evaluate(times.iso_text) == [ts.isoformat() for ts in timestamps]
    assert evaluate(times.hour_of) == [
        datetime(2023, 3, 12, 2),
        datetime(1969, 12, 31, 23),
    ]
    assert evaluate(times.epoch_micros) == [1_678_588_200_000_250, -1_000_000]


def test_counts_weekdays_across_epoch(spark):
    days = [date(1969, 12, 15) + timedelta(days=offset) for offset in range(40)]
    counts = evaluate_expression(spark, "date", days, times.weekdays_before)
    assert [count - counts[0] for count in counts] == np.busday_count(
        days[0], days
    ).tolist()
