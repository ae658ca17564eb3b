"""Jobs that export bars to CSV directories for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barwright.operators.batches import accepted
from barwright.operators.captures import (
    validate_points,
    latest_captures,
    with_null_volume,
)
from barwright.operators.registry import CHART_INTERVALS
from barwright.scale.joins import join_series
from barwright.schemas import BAR_KEY, CHART_KEY
from barwright.sources.csv_export import ExportResult, write_export


def export_bars(series: DataFrame, bars: DataFrame, root: str) -> ExportResult:
    """Export the stored bars of all registered series, in time order."""
    joined_df = join_series(
        bars.dropna(subset=BAR_KEY), series.select("series_id", *CHART_KEY)
    )
    return write_export(joined_df, root, order=["ts", "series_id"])


def export_captures(
    captures: DataFrame,
    root: str,
    symbol: str | None = None,
    interval_code: str | None = None,
) -> ExportResult:
    """Export the valid points of each chart's latest capture, ordered left to right. No store is required.

    `symbol` and `interval_code` (`Day` or `1d`, `Week` or `1w`) filter the export to matching charts.
    """
    if interval_code is not None and interval_code not in CHART_INTERVALS:
        raise ValueError(
            f"Charts have no interval '{interval_code}'; choose from {', '.join(CHART_INTERVALS)}"
        )
    for name, filter_value in zip(
        CHART_KEY, (symbol, CHART_INTERVALS.get(interval_code)), strict=True
    ):
        if filter_value is not None:
            captures = captures.filter(col(name) == filter_value)
    points = accepted(validate_points(latest_captures(captures)))
    return write_export(with_null_volume(points), root, order=["symbol", "point_idx"])
