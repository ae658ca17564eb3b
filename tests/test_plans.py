"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from barwright.catalog import get_named_queries


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        get_named_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_avoids_shuffling_bars_when_registry_and_rates_are_small(plan_of):
    plan = plan_of("market_report")
    assert "SortMergeJoin" not in plan
    assert "EqualTo(series_id,1)" in plan


def test_no_broadcast_when_registry_is_too_large(plan_of, split):
    assert "Broadcast" not in plan_of("refreshed_report")


@pytest.mark.parametrize(
    "name", ["refreshed_report", "bar_ordinal", "rolling_stats", "frozen_price_runs"]
)
def test_long_series_are_windowed_by_block(plan_of, split, name):
    assert re.search(r"hashpartitioning\(series_id#\d+L, _block#", plan_of(name))


def test_block_boundary_scan_pushes_down_hot_series_filter(plan_of, split):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(series_id,3\)", plan_of("prev_close")
    )


@pytest.mark.parametrize("name", ["latest_bars", "change_incremental"])
def test_latest_bars_are_selected_before_shuffle(plan_of, split, name):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(name), re.MULTILINE)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_scans_prune_columns_and_push_down_filters(plan_of):
    plan = plan_of("rolling_stats")
    assert "ReadSchema: struct<series_id:bigint,ts:timestamp_ntz,close:double>" in plan
    assert "GreaterThan(close,0.0)" in plan


@pytest.mark.parametrize(
    "name",
    ["feed_normalize", "ohlc_text_extract", "attempt_outcomes", "report_asof_fx"],
)
def test_plans_use_only_equi_joins_and_built_in_functions(plan_of, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_of(name))
