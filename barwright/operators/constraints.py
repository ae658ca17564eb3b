"""The store's key, not-null and length constraints. Parquet doesn't enforce them, so jobs check them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    length,
    lit,
    lower,
    rtrim,
    struct,
    when,
)

from barwright.functions.times import format_timestamp_micros
from barwright.schemas import BAR_KEY, INSTRUMENT_KEY

REQUIRED_SERIES_COLUMNS = ["name", *INSTRUMENT_KEY]

# Maximum length of each registry string column, in code points.
SERIES_LENGTH_LIMITS = {
    "name": 128,
    "symbol": 64,
    "exchange": 64,
    "interval_code": 16,
    "currency": 100,
    "unit": 100,
    "note": 256,
    "source": 32,
}


def normalized_registry_key() -> list[Column]:
    """Return symbol, exchange and interval normalized for comparison: lowercased, with trailing spaces trimmed."""
    return [rtrim(lower(name)).alias(name) for name in INSTRUMENT_KEY]


def missing_value_checks(columns: list[str]) -> dict[str, Column]:
    """Map each column to a predicate that is true when its value is null."""
    return {name: col(name).isNull() for name in columns}


def max_length_checks() -> dict[str, Column]:
    """Map each length-limited registry column to a predicate that is true when its value is too long."""
    return {name: length(name) > limit for name, limit in SERIES_LENGTH_LIMITS.items()}


def _find_duplicate_keys(keys: DataFrame, rule: str, subject: Column) -> DataFrame:
    duplicates = (
        keys.dropna()
        .groupBy(*keys.columns)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return duplicates.select(
        lit(rule).alias("rule"), subject.cast("string").alias("subject"), "n_rows"
    )


def _count_column_violations(df: DataFrame, **rules: dict[str, Column]) -> DataFrame:
    """Count the violating rows per rule and column in a single scan."""
    checks = [
        when(is_violated, struct(lit(rule).alias("rule"), lit(name).alias("subject")))
        for rule, column_checks in rules.items()
        for name, is_violated in column_checks.items()
    ]
    violations = df.select(inline(array(*checks))).dropna()
    return violations.groupBy("rule", "subject").agg(count("*").alias("n_rows"))


def find_constraint_violations(
    series: DataFrame, new_series: DataFrame, bars: DataFrame, new_bars: DataFrame
) -> DataFrame:
    """Return the constraints that would be violated if the staged rows were appended as is, with row counts."""
    string_columns = list(SERIES_LENGTH_LIMITS)
    all_series = series.select(*string_columns).unionByName(
        new_series.select(*string_columns)
    )
    all_bars = bars.select(*BAR_KEY).unionByName(new_bars.select(*BAR_KEY))
    violations = {
        "series": [
            _find_duplicate_keys(
                series.select("series_id"), "primary_key", col("series_id")
            ),
            _find_duplicate_keys(
                all_series.select(*normalized_registry_key()),
                "unique",
                concat_ws("|", *INSTRUMENT_KEY),
            ),
            _count_column_violations(
                all_series,
                not_null=missing_value_checks(REQUIRED_SERIES_COLUMNS),
                length=max_length_checks(),
            ),
        ],
        "bars": [
            _find_duplicate_keys(bars.select("bar_id"), "primary_key", col("bar_id")),
            _find_duplicate_keys(
                all_bars,
                "unique",
                concat_ws("|", "series_id", format_timestamp_micros("ts")),
            ),
            _count_column_violations(all_bars, not_null=missing_value_checks(BAR_KEY)),
        ],
    }
    tagged_dfs = [
        df.select(lit(table).alias("table_name"), "*")
        for table in violations
        for df in violations[table]
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
