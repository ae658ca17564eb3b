"""Tests for deriving run log rows and last-success timestamps from load attempts."""

from pyspark.sql.functions import count, count_distinct

from barwright.operators.outcomes import build_log_rows
from barwright.operators.registry import plan_loads
from barwright.plans import queries
from barwright.plans.registry import record_last_successes
from barwright.plans.run_log import log_attempts
from barwright.plans.working_copy import working_copy
from barwright.sources.store import Store
from barwright.sources.tables import read_table
from barwright.sql_statements import load_statement
from tests.compare import assert_same_rows, connect
from tests.rows import NOW, make_series, make_attempt, table, values

SERIES = [
    make_series(1),
    make_series(2),
    make_series(3, retry_max=2),
    make_series(4, source="XX"),
    make_series(5, retry_max=0),
]
ATTEMPTS = [
    make_attempt(1, 1, 1, 10),
    make_attempt(1, 1, 2, error_text="after the success"),
    make_attempt(1, 2, 1, 4, error_text="boom"),
    make_attempt(1, 2, 2, 10),
    *[make_attempt(1, 3, attempt, 0) for attempt in (1, 2)],
    make_attempt(1, 3, 3, 10),
]
LOG_ENTRIES = [
    (1, "SUCCESS", "Inserted 10 rows"),
    (2, "ERROR", "Attempt 1/3: boom"),
    (2, "SUCCESS", "Inserted 10 rows"),
    (3, "ERROR", "Attempt 1/2: no data to insert"),
    (3, "ERROR", "Attempt 2/2: no data to insert"),
    (3, "FAILED", "Max retries reached"),
    (4, "FAILED", "Unknown source 'XX'"),
    (5, "FAILED", "Max retries reached"),
]


def test_builds_log_rows_from_attempts(spark):
    log_df = build_log_rows(
        plan_loads(table(spark, "series", SERIES)), table(spark, "attempts", ATTEMPTS)
    )
    assert values(log_df, "series_id", "status", "message") == LOG_ENTRIES


def test_log_append_is_idempotent_and_preserves_event_order(spark, tmp_path):
    store = Store(spark, str(tmp_path)).import_tables(
        series=table(spark, "series", SERIES)
    )
    for attempts in (ATTEMPTS, ATTEMPTS, [*ATTEMPTS, make_attempt(2, 1, 1, 10)]):
        assert log_attempts(store, table(spark, "attempts", attempts), NOW)
    log_rows = values(store.read_log(), "log_id", "series_ref", "status", "message")
    assert [(int(ref), *rest) for _, ref, *rest in log_rows] == [
        *LOG_ENTRIES,
        LOG_ENTRIES[0],
        *LOG_ENTRIES[-2:],
    ]


def test_log_append_preserves_existing_rows_and_adds_all_outcomes(
    spark, awkward_dir, either_plan
):
    existing_log = read_table(spark, awkward_dir, "run_log")
    updated_log = queries.run_log_append(spark, awkward_dir)
    assert_same_rows(
        updated_log.join(existing_log, "log_id", "left_semi"), existing_log
    )
    expected_new_rows = connect(awkward_dir).sql(
        "SELECT series_id::VARCHAR AS series_ref, status, message, TIMESTAMP '2024-02-01' AS created_at "
        f"FROM ({load_statement('attempt_outcomes')})"
    )
    assert_same_rows(
        updated_log.join(existing_log, "log_id", "left_anti").drop("log_id"),
        expected_new_rows.to_arrow_table(),
    )
    assert updated_log.agg(count_distinct("log_id") == count("*")).first()[0]


def test_recording_last_success_leaves_other_columns_unchanged(spark, awkward_dir):
    store = working_copy(spark, awkward_dir, "series")
    series_before = store.series.read()
    assert not record_last_successes(
        store, read_table(spark, awkward_dir, "attempts")
    ).isEmpty()
    assert_same_rows(
        store.series.read().drop("last_success"), series_before.drop("last_success")
    )
