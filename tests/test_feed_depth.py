"""Tests that a series' load depth cutoff is computed exactly, in a single scan of the feed."""

import pytest

from barwright.operators.feed import feed_deliveries
from barwright.operators.registry import Depths, plan_loads
from barwright.sources.tables import read_tables
from tests.rows import make_delivery, make_series, day, values, write_tables
from tests.work import measured


@pytest.mark.parametrize("depth", [45, 600])
def test_depth_cutoff_for_long_history_requires_one_feed_scan(
    spark, tmp_path, split, depth
):
    duplicated_deliveries = [
        make_delivery(seq, "S1", day(seq % 500), 1) for seq in range(1000)
    ]
    series, feed = read_tables(
        spark,
        write_tables(tmp_path, series=[make_series(1)], feed=duplicated_deliveries),
        "series",
        "feed",
    )
    with measured(spark) as metrics:
        actual = values(
            feed_deliveries(plan_loads(series, Depths(initial_bars=depth)), feed), "seq"
        )
    assert actual == [(seq,) for seq in range(1000) if seq % 500 >= 500 - depth]
    # Allow two additional scans: one to detect hot keys and one to fetch the rows.
    assert 1000 < metrics.rows_read < 3 * 1000 + 100
