"""Schemas for the stored and landing tables, and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

PRICES = ["open", "high", "low", "close"]
MEASURES = [*PRICES, "volume"]
CHANGES = ["close_change", "close_change_pct"]

BAR_KEY = ["series_id", "ts"]
INSTRUMENT_KEY = ["symbol", "exchange", "interval_code"]
FEED_BAR_KEY = [*INSTRUMENT_KEY, "ts"]
CHART_KEY = ["symbol", "interval_code"]
POINT_KEY = ["capture_id", "point_idx"]


def schema_of(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `schemas`, followed by `columns`."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SERIES = schema_of(
    series_id=LONG,
    name=TEXT,
    **dict.fromkeys(INSTRUMENT_KEY, TEXT),
    is_active=BOOLEAN,
    last_success=TIME,
    retry_max=INT,
    created_at=TIME,
    currency=TEXT,
    unit=TEXT,
    note=TEXT,
    source=TEXT,
)

SERIES_REQUESTS = schema_of(
    request_id=LONG,
    name=TEXT,
    **dict.fromkeys(INSTRUMENT_KEY, TEXT),
    is_active=BOOLEAN,
    retry_max=INT,
    currency=TEXT,
    unit=TEXT,
    note=TEXT,
    source=TEXT,
)

BARS = schema_of(
    bar_id=TEXT,
    series_id=LONG,
    ts=TIME,
    **dict.fromkeys(MEASURES + CHANGES, DOUBLE),
    created_at=TIME,
)

RUN_LOG = schema_of(
    log_id=LONG, series_ref=TEXT, status=TEXT, message=TEXT, created_at=TIME
)

FEED = schema_of(
    seq=LONG,
    landed_at=TIME,
    **dict.fromkeys(INSTRUMENT_KEY, TEXT),
    ts=TIME,
    **dict.fromkeys(MEASURES, TEXT),
)

CAPTURES = schema_of(
    capture_id=LONG,
    captured_at=TIME,
    symbol=TEXT,
    interval_code=TEXT,
    point_idx=INT,
    drawn=BOOLEAN,
    date_label=TEXT,
    tooltip=TEXT,
    move_label=TEXT,
    pct_label=TEXT,
)

LOADER_ROWS = schema_of(seq=LONG, series_id=LONG, ts=TIME, bar_values=ArrayType(DOUBLE))

ATTEMPTS = schema_of(
    run_id=LONG,
    series_id=LONG,
    attempt=INT,
    n_rows=LONG,
    error_text=TEXT,
    finished_at=TIME,
)

TABLE_SCHEMAS = {
    "series": SERIES,
    "series_requests": SERIES_REQUESTS,
    "bars": BARS,
    "run_log": RUN_LOG,
    "feed": FEED,
    "captures": CAPTURES,
    "loader_rows": LOADER_ROWS,
    "attempts": ATTEMPTS,
}
