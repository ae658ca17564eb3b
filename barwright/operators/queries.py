"""Named, read-only queries that each apply one operator to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import (
    captures,
    changes,
    constraints,
    counts,
    feed,
    loader,
    ordering,
    outcomes,
    registry,
    report,
)
from barwright.schemas import (
    BAR_KEY,
    CHANGES,
    CHART_KEY,
    FEED_BAR_KEY,
    INSTRUMENT_KEY,
    MEASURES,
    POINT_KEY,
    PRICES,
)
from barwright.sources.tables import read_table, read_tables

_CLOSE_PAIR_COLUMNS = ["bar_id", *BAR_KEY, "close", "prev_close"]
_REFRESH_COLUMNS = ["bar_id", *BAR_KEY, "load_mode", "close", "prev_close", *CHANGES]


def active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active series with the registry columns needed for a run."""
    active_df = registry.filter_active_series(read_table(spark, data_dir, "series"))
    return active_df.select(
        "series_id", *INSTRUMENT_KEY, "last_success", "retry_max", "source"
    )


def source_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source route of each series, including inactive ones."""
    return registry.with_routes(read_table(spark, data_dir, "series")).select(
        "series_id", "source", "route"
    )


def interval_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each series' registered interval code to the interval its source would deliver."""
    routed_df = registry.with_routes(read_table(spark, data_dir, "series"))
    return routed_df.select("series_id", "route", "interval_code", "resolved_interval")


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load plan for each active series: route, resolved interval, load mode and depth."""
    return registry.plan_loads(read_table(spark, data_dir, "series")).drop("source")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the constraint violations that appending unvalidated requests and loader rows would cause."""
    tables = read_tables(
        spark, data_dir, "series", "series_requests", "bars", "loader_rows"
    )
    return constraints.find_constraint_violations(*tables)


def feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct feed rows with numeric measures and a flag for whether all five were parsed."""
    normalized_df = feed.normalize_feed(read_table(spark, data_dir, "feed"))
    return normalized_df.select("seq", *FEED_BAR_KEY, *MEASURES, "readable").distinct()


def bar_shape_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated loader rows in the bar schema, each marked as accepted or with its reject reason."""
    aligned_df = loader.align_rows(read_table(spark, data_dir, "loader_rows"))
    return aligned_df.fillna({"reason": "accepted"}).withColumnRenamed(
        "reason", "outcome"
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loader rows submitted, bars inserted and updated, and changes written per active series."""
    series, bars, loader_rows = read_tables(
        spark, data_dir, "series", "bars", "loader_rows"
    )
    return counts.compute_load_counts(
        registry.plan_loads(series), bars, loader.align_rows(loader_rows)
    )


def numeric_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each chart point's displayed move and percent move as numbers."""
    points = captures.with_moves(read_table(spark, data_dir, "captures"))
    return points.select(*POINT_KEY, "move", "move_pct").distinct()


def label_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each chart point's date label as a timestamp."""
    return (
        captures.with_timestamps(read_table(spark, data_dir, "captures"))
        .select(*POINT_KEY, "ts")
        .distinct()
    )


def ohlc_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the OHLC prices from each chart point's tooltip, either all four or none."""
    return (
        captures.with_prices(read_table(spark, data_dir, "captures"))
        .select(*POINT_KEY, *PRICES)
        .distinct()
    )


def capture_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points to load per chart series: all on an initial load, otherwise each capture's rightmost ten."""
    series, captures_df = read_tables(spark, data_dir, "series", "captures")
    display_columns = ["drawn", "date_label", "tooltip"]
    points = captures_df.select(*CHART_KEY, *POINT_KEY, *display_columns).distinct()
    tail_df = captures.filter_to_depth(
        registry.plan_loads(series), points, measured_on=captures_df
    )
    return tail_df.select("series_id", *POINT_KEY, "from_right", *display_columns)


def bars_for_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes of all active series, which are the input to a change refresh."""
    series, bars = read_tables(spark, data_dir, "series", "bars")
    return changes.filter_bars_by_series(
        bars, registry.filter_active_series(series)
    ).select("bar_id", *BAR_KEY, "close")


def bar_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's row number within its series, in ascending and descending time order."""
    numbered_df = ordering.with_row_numbers(read_table(spark, data_dir, "bars"))
    return numbered_df.select("bar_id", *BAR_KEY, "ordinal", "recency")


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten bars of each series."""
    latest_df = ordering.get_latest_bars(
        read_table(spark, data_dir, "bars"), registry.DEFAULT_DEPTHS.recent_bars
    )
    return latest_df.select("series_id", "recency", "bar_id", "ts", *MEASURES)


def prev_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and the previous bar's close."""
    return changes.with_previous_close(read_table(spark, data_dir, "bars")).select(
        *_CLOSE_PAIR_COLUMNS
    )


def close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's change from the previous close, to six decimals; null where undefined."""
    return changes.compute_changes(read_table(spark, data_dir, "bars")).select(
        *_CLOSE_PAIR_COLUMNS, "close_change"
    )


def close_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percent change from the previous close, to six decimals; null where undefined."""
    changes_df = changes.compute_changes(read_table(spark, data_dir, "bars"))
    return changes_df.select(*_CLOSE_PAIR_COLUMNS, "close_change_pct")


def change_defined_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close changes and keep only the bars where they are defined."""
    changes_df = changes.compute_changes(read_table(spark, data_dir, "bars"))
    return changes.filter_defined_changes(changes_df).select(
        "bar_id", *BAR_KEY, *CHANGES
    )


def change_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changes a run would write for initial loads, covering each series' full history."""
    series, bars = read_tables(spark, data_dir, "series", "bars")
    return changes.compute_full_changes(bars, registry.plan_loads(series)).select(
        *_REFRESH_COLUMNS
    )


def change_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changes a run would write for incremental loads, covering each series' latest ten bars."""
    series, bars = read_tables(spark, data_dir, "series", "bars")
    return changes.compute_incremental_changes(
        bars, registry.plan_loads(series)
    ).select(*_REFRESH_COLUMNS)


def change_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all changes a run would write, without storing them."""
    series, bars = read_tables(spark, data_dir, "series", "bars")
    return changes.compute_planned_changes(bars, registry.plan_loads(series)).select(
        *_REFRESH_COLUMNS
    )


def attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build run log rows from the recorded load attempts."""
    series, attempts = read_tables(spark, data_dir, "series", "attempts")
    return outcomes.build_log_rows(registry.plan_loads(series), attempts)


def series_bars_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join series to bars. A series without bars keeps one row, and orphaned bars are dropped."""
    joined_df = report.left_join_series_to_bars(
        *read_tables(spark, data_dir, "series", "bars")
    )
    return joined_df.select(
        "series_id", "name", *INSTRUMENT_KEY, "bar_id", "ts", *MEASURES
    )


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's calendar day and the first day of its month."""
    keyed_df = report.with_calendar_keys(read_table(spark, data_dir, "bars"))
    return keyed_df.select("bar_id", *BAR_KEY, "bar_day", "bar_month")


def fx_same_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to every USD/THB rate on the same calendar day."""
    bars = read_table(spark, data_dir, "bars")
    return report.with_same_day_rate(bars, bars).select(
        "bar_id", *BAR_KEY, "close", "rate"
    )


def fx_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each bar's prices and stored change to THB at every rate on the same calendar day."""
    bars = read_table(spark, data_dir, "bars")
    converted_df = report.with_baht_prices(report.with_same_day_rate(bars, bars))
    return converted_df.select(
        "bar_id",
        *BAR_KEY,
        "rate",
        *[f"{name}_thb" for name in report.CONVERTED_COLUMNS],
    )


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every series with its stored bars and THB prices, and create the `market_report` view."""
    return report.create_report_view(*read_tables(spark, data_dir, "series", "bars"))


def refreshed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market report with changes recomputed over each series' full history."""
    series, bars = read_tables(spark, data_dir, "series", "bars")
    return report.build_report(series, changes.rebuild_changes(bars), raw_bars=bars)
