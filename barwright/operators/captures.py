"""Parse the text captured from web charts into typed bars."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from barwright.functions import text
from barwright.functions.rows import as_json
from barwright.operators.registry import CHART_ROUTE, get_series_for_source
from barwright.scale.joins import lookup_join
from barwright.scale.sequences import RunningAggregate, Sequences
from barwright.schemas import CHART_KEY, MEASURES, POINT_KEY, PRICES


def with_moves(points: DataFrame) -> DataFrame:
    """Add `move` and `move_pct`, the open-to-close change displayed by the chart."""
    label_columns = {"move": "move_label", "move_pct": "pct_label"}
    return points.withColumns(
        {
            name: text.displayed_number(col(label))
            for name, label in label_columns.items()
        }
    )


def with_timestamps(points: DataFrame) -> DataFrame:
    """Add `ts`: midnight on the label's date, or null if the label can't be parsed."""
    extracted = points.withColumn("_parts", text.extract_label_parts(col("date_label")))
    return extracted.withColumn("ts", text.parse_label_time(col("_parts"))).drop(
        "_parts"
    )


def with_prices(points: DataFrame) -> DataFrame:
    """Add open, high, low and close from the tooltip. All four are null if any can't be parsed."""
    extracted = points.withColumn("_parts", text.extract_tooltip_parts(col("tooltip")))
    parsed = extracted.withColumns(
        {
            name: text.parse_tooltip_price(col("_parts")[i])
            for i, name in enumerate(PRICES)
        }
    )
    has_all_prices = reduce(and_, (col(name).isNotNull() for name in PRICES))
    return parsed.withColumns(
        {name: when(has_all_prices, col(name)) for name in PRICES}
    ).drop("_parts")


def validate_points(captures: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return distinct points with their chart key, timestamp, prices, `extra_columns` and a `reason` if invalid."""
    reason = (
        when(~col("drawn"), "not_drawn")
        .when(col("ts").isNull(), "bad_date")
        .when(col("close").isNull(), "incomplete_ohlc")
    )
    parsed = with_prices(with_timestamps(captures)).withColumn("reason", reason)
    points = parsed.select(
        *POINT_KEY, *CHART_KEY, "ts", *PRICES, "reason", *extra_columns
    )
    # Deduplicate after parsing, so long tooltips are shuffled only if `extra_columns` includes them.
    return points.distinct()


def filter_to_depth(
    plan: DataFrame, points: DataFrame, measured_on: DataFrame | None = None
) -> DataFrame:
    """For each chart series, keep the rightmost `depth` of each capture's distinct points, valid or not."""
    by_position = Sequences.of(
        points, [*CHART_KEY, "capture_id"], ["point_idx"], measured_on
    )
    ranked = by_position.running(
        from_right=RunningAggregate("sum", lit(1), reverse=True)
    ).rows
    chart_series = get_series_for_source(plan, CHART_ROUTE).select(
        "series_id", *CHART_KEY, "depth"
    )
    matched = lookup_join(ranked, chart_series, CHART_KEY, spread=POINT_KEY)
    return matched.filter(
        col("depth").isNull() | (col("from_right") <= col("depth"))
    ).drop("depth")


def with_null_volume(points: DataFrame) -> DataFrame:
    """Add a null `volume` so that points have all five bar measures. Charts don't show volume."""
    return points.withColumn("volume", lit(None).cast("double"))


def capture_deliveries(plan: DataFrame, captures: DataFrame) -> DataFrame:
    """Convert the points within each chart series' depth to deliveries. Invalid points are rejected individually."""
    content = when(
        col("reason").isNotNull(), as_json(*CHART_KEY, "date_label", "tooltip")
    ).alias("content")
    return with_null_volume(
        filter_to_depth(plan, validate_points(captures, content), measured_on=captures)
    ).select(
        "series_id",
        col("capture_id").alias("seq"),
        col("point_idx").alias("position"),
        "ts",
        *MEASURES,
        col("reason").alias("fault"),
        "content",
    )


def latest_captures(captures: DataFrame) -> DataFrame:
    """Return the rows of each chart's most recent capture."""
    latest_ids = captures.groupBy(*CHART_KEY).agg(
        F.max("capture_id").alias("capture_id")
    )
    return lookup_join(
        captures,
        latest_ids,
        [*CHART_KEY, "capture_id"],
        "left_semi",
        spread=["point_idx"],
    )
