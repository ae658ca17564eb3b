"""Data quality checks on the stored bars: invalid values, gaps, spikes, stale prices and outdated close changes."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    lit,
    month,
    when,
    year,
)

from barwright.functions import times
from barwright.functions.prices import compute_close_changes, row_median
from barwright.functions.rows import block_filter_pushdown
from barwright.operators import registry
from barwright.scale.joins import join_series
from barwright.scale.sequences import build_series_sequences
from barwright.schemas import BAR_KEY, CHANGES
from barwright.sources.tables import write_table

# Fault names and their SQL predicates, in reporting order.
_FAULT_CONDITIONS = {
    "null_key": "series_id IS NULL OR ts IS NULL",
    "null_price": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL",
    "high_below_low": "high < low",
    "outside_range": "open > high OR open < low OR close > high OR close < low",
    "zero_close": "close = 0",
    "negative_volume": "volume < 0",
}

_CHANGE_STATES = ("right", "missing", "wrong", "unfounded")
_CHANGE_TOLERANCE = 1e-9


def with_faults(bars: DataFrame) -> DataFrame:
    """Add `faults`, a comma-separated list of failed checks. It is empty for a valid bar."""
    return bars.withColumn(
        "faults",
        concat_ws(
            ",",
            *[
                when(expr(condition), name)
                for name, condition in _FAULT_CONDITIONS.items()
            ],
        ),
    )


def quarantine_faulty_bars(
    bars: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid bars to `sound_bars` and all others to `quarantine`, and return both tables."""
    checked = with_faults(bars)
    return (
        write_table(
            checked.filter("faults = ''").drop("faults"), output_dir, "sound_bars"
        ),
        write_table(checked.filter("faults != ''"), output_dir, "quarantine"),
    )


def _count_expected_bars(start: Column, end: Column, interval: Column) -> Column:
    """Count the bars expected strictly between two timestamps. Ignores overnight gaps and has no holiday calendar."""
    start_day = times.day_of(start)
    end_day = times.day_of(end)
    weekdays = times.weekdays_before(end_day) - times.weekdays_before(
        date_add(start_day, 1)
    )
    weeks = datediff(times.week_of(end), times.week_of(start)) / 7 - 1
    months = (
        (year(end_day) - year(start_day)) * 12 + month(end_day) - month(start_day) - 1
    )
    minutes = create_map(
        *[lit(part) for entry in registry.INTRADAY_MINUTES.items() for part in entry]
    )
    intraday_bars = (
        ceil(
            times.micros_between(start, end)
            / times.MICROS_PER_MINUTE
            / minutes[interval]
        )
        - 1
    )
    return (
        when(interval.isin(registry.DAY, registry.CHART_DAY), weekdays)
        .when(interval.isin(registry.WEEK, registry.CHART_WEEK), weeks.cast("long"))
        .when(interval == registry.MONTH, months)
        .when(start_day == end_day, intraday_bars)
    )


def find_gaps(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Find gaps between consecutive bars of each loaded series, with the number of missing bars in `n_missing`."""
    intervals = (
        registry.plan_loads(series).select("series_id", "resolved_interval").dropna()
    )
    with_interval = join_series(bars.select(*BAR_KEY).dropna(), intervals)
    pairs = (
        build_series_sequences(with_interval, measured_on=bars)
        .previous(gap_start="ts")
        .rows
    )
    n_missing = _count_expected_bars(
        col("gap_start"), col("ts"), col("resolved_interval")
    ).alias("n_missing")
    gaps = pairs.select(
        "series_id",
        "gap_start",
        col("ts").alias("gap_end"),
        "resolved_interval",
        n_missing,
    )
    return gaps.filter("n_missing > 0")


def find_spikes(bars: DataFrame, radius: int = 5, threshold: float = 10.0) -> DataFrame:
    """Find closes more than `threshold` median absolute deviations from the rolling median (`radius` bars each side)."""
    offsets = {
        f"close_{radius + offset}": offset for offset in range(-radius, radius + 1)
    }

    def get_window_closes(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead("close", offset).over(window) for name, offset in offsets.items()
        }

    rows = (
        build_series_sequences(bars.select(*BAR_KEY, "close").dropna())
        .neighbours(get_window_closes, radius, radius)
        .rows
    )
    with_median = rows.dropna().withColumn(
        "median_close", row_median([col(name) for name in offsets])
    )
    mad = row_median([F.abs(col(name) - col("median_close")) for name in offsets])
    is_spike = (col("mad") > 0) & (
        F.abs(col("close") - col("median_close")) > threshold * col("mad")
    )
    return block_filter_pushdown(
        with_median.select(*BAR_KEY, "close", "median_close", mad.alias("mad"))
    ).filter(is_spike)


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` equal closes. `ongoing` flags a run that ends at the series' latest bar."""
    runs = (
        build_series_sequences(bars.select(*BAR_KEY, "close"))
        .runs(col("close"), next_ts="ts")
        .rows
    )
    summaries = (
        runs.dropna(subset=["close"])
        .groupBy("series_id", "run_no")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_bars"),
            F.max("close").alias("close"),
            bool_or(col("next_ts").isNull()).alias("ongoing"),
        )
    )
    return summaries.filter(col("n_bars") >= min_bars).drop("run_no")


def audit_close_changes(
    series: DataFrame,
    bars: DataFrame,
    refresh_bars: int = registry.DEFAULT_DEPTHS.refresh_bars,
) -> DataFrame:
    """Count each series' stored changes that would still be missing, wrong or unexpectedly non-null after a refresh."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        is_recent = lead("ts", refresh_bars).over(window).isNull()
        return {"prev_close": lag("close").over(window), "is_recent": is_recent}

    modes = registry.plan_loads(series).select("series_id", "load_mode")
    with_mode = join_series(
        bars.select(*BAR_KEY, "close", *CHANGES).dropna(subset=BAR_KEY), modes, "left"
    )
    rows = (
        build_series_sequences(with_mode, measured_on=bars)
        .neighbours(build_columns, before=1, after=refresh_bars)
        .rows
    )

    change, pct = (col(name) for name in CHANGES)
    expected_change, expected_pct = compute_close_changes(
        col("close"), col("prev_close")
    ).values()
    mode = col("load_mode")
    state = (
        when(
            expected_change.isNull(),
            when(change.isNotNull() | pct.isNotNull(), "unfounded"),
        )
        .when(
            (mode == registry.INITIAL) | (mode.isNotNull() & col("is_recent")), "right"
        )
        .when(change.isNull() | pct.isNull(), "missing")
        .when(
            greatest(F.abs(change - expected_change), F.abs(pct - expected_pct))
            <= _CHANGE_TOLERANCE,
            "right",
        )
        .otherwise("wrong")
    )
    counts = [
        count_if(col("state") == name).alias(f"n_{name}") for name in _CHANGE_STATES
    ]
    last_bad_ts = F.max(when(col("state") != "right", col("ts"))).alias("last_bad_ts")
    return (
        rows.withColumn("state", state)
        .groupBy("series_id")
        .agg(count("*").alias("n_bars"), *counts, last_bad_ts)
    )
