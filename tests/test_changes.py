"""Tests for computing, incrementally refreshing and persisting close price changes."""

from barwright.operators.changes import compute_planned_changes
from barwright.operators.registry import plan_loads
from barwright.plans.bars import rebuild_all_changes, refresh_changes
from barwright.sources.store import Store
from tests.rows import make_bar, make_series, day, history, table, values


def compute_changes(spark, closes_by_series, **series_overrides):
    series = table(
        spark,
        "series",
        [make_series(series_id, **series_overrides) for series_id in closes_by_series],
    )
    bars = table(
        spark,
        "bars",
        [
            bar
            for series_id, closes in closes_by_series.items()
            for bar in history(series_id, closes)
        ],
    )
    return compute_planned_changes(bars, plan_loads(series))


def test_changes_require_non_null_closes_and_nonzero_previous_close(spark, either_plan):
    closes_by_series = {
        1: [100, 110, 99],
        2: [512, 513],
        3: [100, None, 120],
        4: [0, 0],
        5: [10, 0, 5],
    }
    assert values(
        compute_changes(spark, closes_by_series),
        "series_id",
        "ts",
        "close_change",
        "close_change_pct",
    ) == [
        (1, day(2), 10, 10),
        (1, day(3), -11, -10),
        (2, day(2), 1, 0.195312),
        (5, day(2), -10, -100),
    ]


def test_previously_loaded_series_refreshes_latest_ten_bars(spark):
    changes = compute_changes(
        spark,
        {n_bars: range(1, n_bars + 1) for n_bars in (1, 4, 11, 15)},
        last_success=day(1),
    )
    expected_days = {4: range(2, 5), 11: range(2, 12), 15: range(6, 16)}
    assert values(changes, "series_id", "ts") == [
        (n, day(day_no)) for n in expected_days for day_no in expected_days[n]
    ]


def test_stored_changes_are_preserved_when_undefined_or_outside_refresh_window(
    spark, tmp_path
):
    closes = [1.0, 2.0, None, 4.0, 8.0]
    bars = [
        make_bar(1, day(day_no), close, close_change=-7.0)
        for day_no, close in enumerate(closes)
    ]
    series = table(spark, "series", [make_series(1, last_success=day(1))])
    store = Store(spark, str(tmp_path)).import_tables(
        series, table(spark, "bars", bars)
    )

    def read_stored_changes():
        return [change for _, change in values(store.read_bars(), "ts", "close_change")]

    for n_updated in (1, 0):
        assert refresh_changes(store, refresh_bars=3) == n_updated
        assert read_stored_changes() == [-7, -7, -7, -7, 4]
        assert len(store.bars.unused_folders()) == 1
    rebuild_all_changes(store)
    assert read_stored_changes() == [-7, 1, -7, -7, 4]
