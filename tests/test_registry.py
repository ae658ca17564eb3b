"""Tests for load planning and series registration."""

import pytest

from barwright.operators.registry import Depths, plan_loads
from barwright.plans.registry import register_series
from barwright.sources.store import Store
from tests.rows import NOW, make_series, day, table, values


def test_load_plan_resolves_source_interval_and_depth(spark):
    series = [
        make_series(1, interval_code="4H"),
        make_series(2, source="", interval_code="week", last_success=day(1)),
        make_series(3, source="TE"),
        make_series(4, source="TE", interval_code="Month", last_success=day(1)),
        make_series(5, source="tv"),
        make_series(6, is_active=None),
    ]
    plan = plan_loads(table(spark, "series", series))
    assert values(plan, "series_id", "route", "resolved_interval", "depth") == [
        (1, "TV", "4H", 2000),
        (2, "TV", "Day", 10),
        (3, "TE", "1d", None),
        (4, "TE", "1w", 10),
        (5, "unknown", None, None),
    ]


def test_depths_must_be_positive():
    with pytest.raises(ValueError):
        Depths(recent_bars=0)


def test_registration_is_idempotent_applies_defaults_and_records_rejections(
    spark, tmp_path
):
    base_request = {"name": "Rate", "symbol": "RATE", "exchange": "X"}
    requests = [
        {**base_request, "request_id": 1, "symbol": "rate ", "interval_code": "DAY"},
        {**base_request, "request_id": 2, "interval_code": "Month", "name": None},
        {**base_request, "request_id": 3, "interval_code": "Month "},
        {**base_request, "request_id": 4, "interval_code": "month"},
        {
            **base_request,
            "request_id": 5,
            "interval_code": "Week",
            "is_active": False,
            "retry_max": 0,
        },
        {**base_request, "request_id": 6, "interval_code": "1", "note": "n" * 257},
    ]
    existing = table(
        spark, "series", [make_series(7, symbol="RATE", last_success=day(1))]
    )
    store = Store(spark, str(tmp_path)).import_tables(series=existing)
    outcomes = register_series(store, table(spark, "series_requests", requests), NOW)
    expected_rejections = [
        (1, "duplicate"),
        (2, "missing"),
        (4, "duplicate"),
        (6, "too_long"),
    ]
    assert values(outcomes, "request_id", "outcome") == sorted(
        [*expected_rejections, (3, "added"), (5, "added")]
    )
    assert (
        values(store.refused_requests.read(), "request_id", "outcome")
        == expected_rejections
    )

    register_series(store, table(spark, "series_requests", requests), day(99))
    columns = [
        "series_id",
        "interval_code",
        "is_active",
        "retry_max",
        "last_success",
        "created_at",
    ]
    assert values(store.series.read(), *columns) == [
        (7, "Day", True, 3, day(1), None),
        (8, "Month ", True, 3, None, NOW),
        (9, "Week", False, 0, None, NOW),
    ]
    assert (
        values(store.refused_requests.read(), "request_id", "outcome")
        == expected_rejections
    )
