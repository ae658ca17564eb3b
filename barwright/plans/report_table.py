"""A store's market report, as a view and as an incrementally refreshed table partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from barwright.functions.rows import as_json
from barwright.operators.report import (
    USD_THB,
    REPORT_HEADERS,
    RateSeries,
    build_report,
    select_series_attributes,
)
from barwright.scale.scratch import materialize, scratch_scope
from barwright.schemas import BAR_KEY
from barwright.sources.store import Store
from barwright.sources.versioned import NO_PARTITION, Layout, VersionedTable


def build_store_report(
    store: Store,
    rates: RateSeries = USD_THB,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Build the report from the current bars, optionally limited to the dates `since` to `until`, inclusive.

    Either bound, or a filter on `YM1`, prunes the month partitions of both bars and rates.
    """
    n_rate_bars = (
        store.bars.outlines()
        .filter(rates.is_daily_rate())
        .agg(F.sum("n_bars"))
        .first()[0]
        or 0
    )
    report = build_report(
        store.series.read(), store.read_bars_by_month(), rates, n_rate_bars=n_rate_bars
    )
    day = col(REPORT_HEADERS["bar_day"])
    month = col(REPORT_HEADERS["bar_month"])
    if since:
        report = report.filter((month >= since.replace(day=1)) & (day >= since))
    if until:
        report = report.filter((month <= until) & (day <= until))
    return report


class ReportTable:
    """A store's materialized report. Rows with a null timestamp are kept in a separate partition.

    Each write is labelled with the registry checksum and bars version it was built from, so a refresh can
    detect changes regardless of which jobs ran or were interrupted in between.
    """

    def __init__(self, store: Store, rates: RateSeries = USD_THB):
        self.store = store
        self.rates = rates
        schema = build_report(
            store.series.read(), store.bars.read(partitions=[]), rates
        ).schema
        layout = Layout.by_month(
            REPORT_HEADERS["ts"], [REPORT_HEADERS[name] for name in BAR_KEY]
        )
        self.table = VersionedTable(
            store.spark, f"{store.root}/report", schema.toNullable(), layout
        )

    def rebuild(self) -> None:
        """Recompute and overwrite the full report."""
        self.table.replace(
            build_store_report(self.store, self.rates), label=self._next_label()
        )

    @scratch_scope()
    def refresh(self) -> None:
        """Recompute the months whose bars were rewritten, or rebuild the report if the registry checksum changed.

        A rate applies only to its own day, so each month depends only on that month's bars. The null-timestamp
        partition is also recomputed, to drop the placeholder row of any series that received its first bar.
        """
        store = self.store
        _, registry_checksum, bars_version = (self.table.last_label() or "  ").split(
            " "
        )
        if registry_checksum != self._registry_checksum():
            self.rebuild()
            return
        partitions = store.bars.changed_since(int(bars_version))
        if not partitions:
            return
        bars = store.bars.read(partitions | {NO_PARTITION})
        # Exclude series whose bars are all in other months, or they would be reported as having no bars.
        excluded_ids = (
            store.bars.outlines()
            .select("series_id")
            .subtract(bars.select("series_id").distinct())
        )
        series = materialize(
            store.series.read().join(excluded_ids, "series_id", "left_anti")
        )
        self.table.replace(
            build_report(series, bars, self.rates),
            partitions | {NO_PARTITION},
            self._next_label(),
        )

    def _registry_checksum(self) -> str:
        """Hash the registry columns used in the report, which exclude the timestamps that every run updates."""
        attributes = select_series_attributes(self.store.series.read())
        return str(
            attributes.agg(bit_xor(xxhash64(as_json(*attributes.columns)))).first()[0]
        )

    def _next_label(self) -> str:
        return f"{self.table.version()} {self._registry_checksum()} {self.store.bars.version()}"
