"""Union the raw rows of all sources into one table of deliveries, then deduplicate it to one row per bar.

An adapter is a function `(plan, raw_df) -> DataFrame`. It receives the planned series for its source, each
with the `depth` to load, and returns one row per delivery (a received version of a bar):

* `series_id`, `ts` and the five measures;
* `seq`, and optionally `position` within it, which order the deliveries of one bar;
* optionally `fault`, a reason to reject the row, and `spoils_batch`, to reject its whole series;
* optionally `content`, the raw text of an invalid row.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from barwright.functions.prices import finite_or_null
from barwright.functions.rows import as_json
from barwright.operators.batches import NO_TS, rejected
from barwright.operators.captures import capture_deliveries
from barwright.operators.feed import feed_deliveries
from barwright.operators.registry import (
    BUILT_IN_ROUTES,
    CHART_ROUTE,
    FEED_ROUTE,
    UNKNOWN_ROUTE,
)
from barwright.scale.jobs import run_concurrently
from barwright.scale.joins import join_series
from barwright.scale.sequences import latest_per_key
from barwright.schemas import (
    BAR_KEY,
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    MEASURES,
    TEXT,
    TIME,
    schema_of,
)

Adapter = Callable[[DataFrame, DataFrame], DataFrame]

_REQUIRED_SCHEMA = schema_of(
    series_id=LONG, seq=LONG, ts=TIME, **dict.fromkeys(MEASURES, DOUBLE)
)
_OPTIONAL_SCHEMA = schema_of(
    position=INT, fault=TEXT, spoils_batch=BOOLEAN, content=TEXT
)
DELIVERY_SCHEMA = schema_of(_REQUIRED_SCHEMA, _OPTIONAL_SCHEMA, route=TEXT)


def _conform_to_schema(route: str, df: DataFrame) -> DataFrame:
    """Validate an adapter's schema, add missing optional columns, flag null timestamps and null non-finite measures."""
    missing_columns = {
        f.name: lit(None).cast(f.dataType)
        for f in _OPTIONAL_SCHEMA
        if f.name not in df.columns
    }
    df = df.withColumns({**missing_columns, "route": lit(route)})
    actual_types = {f.name: f.dataType for f in df.schema}
    mismatched_fields = [
        f.simpleString()
        for f in DELIVERY_SCHEMA
        if actual_types.get(f.name) != f.dataType
    ]
    if mismatched_fields:
        raise ValueError(
            f"Source '{route}' must deliver {', '.join(mismatched_fields)}"
        )
    fault = coalesce("fault", when(col("ts").isNull(), NO_TS))
    rejects_batch = col("fault").isNotNull() & coalesce("spoils_batch", lit(False))
    measures = {name: finite_or_null(col(name)) for name in MEASURES}
    return df.withColumns(
        {**measures, "fault": fault, "spoils_batch": rejects_batch}
    ).select(*DELIVERY_SCHEMA.names)


class Sources:
    """The sources of one run, mapping each registry source key to an adapter and its raw rows."""

    def __init__(
        self, feed: DataFrame | None = None, captures: DataFrame | None = None
    ):
        built_in = {
            FEED_ROUTE: (feed_deliveries, feed),
            CHART_ROUTE: (capture_deliveries, captures),
        }
        self._sources = {
            route: source for route, source in built_in.items() if source[1] is not None
        }

    @property
    def routes(self) -> list[str]:
        """The known source keys. A series with any other key fails as an unknown source."""
        return sorted({*BUILT_IN_ROUTES, *self._sources})

    def register(self, route: str, adapter: Adapter, raw_df: DataFrame) -> "Sources":
        """Register a source under a new key. Its output is restricted to the series that use this key."""
        if route in ("", UNKNOWN_ROUTE, *self.routes):
            raise ValueError(f"The source key '{route}' is taken")

        def scoped_adapter(plan: DataFrame, df: DataFrame) -> DataFrame:
            return join_series(
                _conform_to_schema(route, adapter(plan, df)),
                plan.select("series_id"),
                "left_semi",
            )

        self._sources[route] = (scoped_adapter, raw_df)
        return self

    def deliveries(self, plan: DataFrame) -> DataFrame:
        """Return the deliveries from all sources for the series in `plan`, tagged with their `route`."""
        source_dfs = run_concurrently(
            plan.sparkSession,
            *(partial(self._deliveries_of, route, plan) for route in self._sources),
        )
        empty_df = plan.limit(0).select(
            *[lit(None).cast(f.dataType).alias(f.name) for f in DELIVERY_SCHEMA]
        )
        return reduce(DataFrame.unionByName, source_dfs, empty_df)

    def _deliveries_of(self, route: str, plan: DataFrame) -> DataFrame:
        adapter, raw_df = self._sources[route]
        return _conform_to_schema(
            route, adapter(plan.filter(col("route") == route), raw_df)
        )


def get_rejected_deliveries(validated: DataFrame) -> DataFrame:
    """Return the deliveries with a reject `reason`. For parseable rows, `content` holds their measures as JSON."""
    return rejected(validated).withColumn(
        "content", coalesce("content", as_json(*MEASURES))
    )


def deduplicate_deliveries(accepted_deliveries: DataFrame) -> DataFrame:
    """Return one row per bar, with the measures of its latest delivery and an `n_deliveries` count."""
    delivery_count = count("*").alias("n_deliveries")
    latest = latest_per_key(
        accepted_deliveries, [*BAR_KEY, "route"], ["seq", "position"], delivery_count
    )
    return latest.select(*BAR_KEY, "route", "n_deliveries", *MEASURES)
