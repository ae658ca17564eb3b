"""Tests that filter decisions apply only to matching documents and use the cheapest join strategy."""

import pytest
from pyspark.sql.functions import col, lit

from barwright.llm.texts import row_key
from barwright.llm.verdicts import filter_by_decisions
from barwright.scale.scratch import materialize
from tests.llm.corpus import documents, with_conflicting_columns
from tests.rows import values

CONTENT_COLUMNS = ["text", "lang"]
NUMBERED_DOCS = [(i, "good" if i % 3 else "bad") for i in range(30)]


def filter_good_docs(docs, **options):
    decisions = docs.select(
        row_key(*CONTENT_COLUMNS).alias("key"),
        col("text").eqNullSafe("good").alias("kept"),
    )
    return filter_by_decisions(docs, decisions, CONTENT_COLUMNS, **options)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(("once", "n_copies"), [(False, 40), (True, 1)])
def test_handles_duplicate_rows_and_null_or_reused_ids(
    spark, either_plan, once, n_copies
):
    duplicate_rows = [(1, "good"), (None, "good"), (None, "bad")] * 40
    reused_id_rows = [(1, "bad"), (2, "good", None), (2, None, "good"), (3, "")]
    docs = with_conflicting_columns(documents(spark, duplicate_rows + reused_id_rows))
    docs = docs.withColumns(
        dict.fromkeys(["id_hash", "digest", "origin"], lit("extra"))
    )
    filtered_df = filter_good_docs(docs, once=once, expect_few=not once)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id", "text") == [(None, "good")] * n_copies + [
        (1, "good")
    ] * n_copies + [(2, "good")]


def test_small_decision_table_is_broadcast_without_shuffling_text(spark, capsys):
    plan = get_query_plan(
        filter_good_docs(materialize(documents(spark, NUMBERED_DOCS)), expect_few=True),
        capsys,
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_decision_table_that_scales_with_corpus_is_never_broadcast(spark, capsys):
    plan = get_query_plan(
        filter_good_docs(materialize(documents(spark, NUMBERED_DOCS)), once=True),
        capsys,
    )
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_large_decision_table_uses_salted_hash_join_without_sorting(
    spark, split, capsys
):
    plan = get_query_plan(
        filter_good_docs(
            materialize(documents(spark, NUMBERED_DOCS + NUMBERED_DOCS[:1] * 15)),
            once=True,
        ),
        capsys,
    )
    assert (
        plan.count("ShuffledHashJoin") == 1 and "_salt" in plan and "Sort" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_good_docs(documents(spark, []), once=True).count() == 0
