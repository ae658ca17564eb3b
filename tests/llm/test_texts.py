"""Tests that document keys and salts do not require unique IDs."""

from barwright.llm.texts import salt_columns
from barwright.scale.joins import lookup_join
from barwright.session import with_settings
from tests.rows import values


def test_skewed_join_key_with_null_ids_is_salted_across_tasks(spark, split):
    facts = spark.range(400, numPartitions=16).selectExpr(
        "CAST(NULL AS long) AS doc_id", "id div 399 AS key"
    )
    lookup = spark.range(2).selectExpr("id AS key", "id + 10 AS value")
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = lookup_join(facts, lookup, ["key"], spread=salt_columns("doc_id"))
        actual = values(joined.selectExpr("value", "spark_partition_id() AS task"), "*")
    assert [value for value, _ in actual] == [10] * 399 + [11]
    assert len({task for value, task in actual if value == 10}) > 1
