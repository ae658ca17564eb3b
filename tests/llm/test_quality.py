"""Test that the quality ranker learns from labels or preferences and that filtering drops the expected fraction."""

import pytest

from barwright.llm.quality import Ranker, filter_by_quality, rate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import values


def make_mixed_quality_docs(doc_ids, junk_interval):
    return [
        (
            i,
            (
                generate_low_quality_text(i)
                if i % junk_interval == 0
                else generate_prose(i, 30 + i % 90)
            ),
        )
        for i in doc_ids
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def ranker(spark):
    label_rows = [(i, int(i % 4 != 0)) for i in range(200)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (777, 1),
        (9001, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_mixed_quality_docs(range(200), 4) + EDGE_CASE_ROWS)
    )
    return Ranker.from_labels(docs_df, labels(spark, label_rows), max_labelled=150)


@pytest.mark.parametrize(
    "every", [2, 10, 10_000], ids=["half_junk", "little_junk", "no_junk"]
)
def test_drop_fraction_adapts_to_unseen_corpus(spark, ranker, every):
    docs_df = with_conflicting_columns(
        documents(spark, make_mixed_quality_docs(range(1000, 1060), every))
    )
    clean_ids = [(i,) for i in range(1000, 1060) if i % every]
    assert values(rate(docs_df, ranker).filter("kept"), "doc_id") == clean_ids
    filtered_df = filter_by_quality(docs_df, ranker)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs_df.columns,
        clean_ids,
    )


@pytest.mark.parametrize("share", [0.0, 0.6, 1.0])
def test_explicit_drop_fraction_sets_quantile_threshold(spark, ranker, share):
    scored_rows = values(
        rate(
            documents(spark, make_mixed_quality_docs(range(100), 10)),
            ranker,
            share,
            0.3,
        ),
        "strength",
        "score",
        "kept",
    )
    keep_flags = [is_kept for *_, is_kept in scored_rows]
    assert (
        keep_flags
        == sorted(keep_flags)
        == [score >= 0.3 for _, score, _ in scored_rows]
    )
    assert 100 * share - 5 <= keep_flags.count(False) <= 100 * share


def test_ranker_trained_on_preferences_ranks_unseen_texts(spark):
    pairs = [(i + 1, i) for i in range(0, 100, 4)] + [
        (1, 0),
        (None, 0),
        (1, 555),
        (9001, 0),
    ]
    preferences_df = spark.createDataFrame(pairs, "better_id long, worse_id long")
    ranker = Ranker.from_preferences(
        documents(spark, make_mixed_quality_docs(range(100), 4) + EDGE_CASE_ROWS),
        preferences_df,
    )
    dropped_df = rate(
        documents(spark, make_mixed_quality_docs(range(500, 550), 5)),
        ranker,
        drop_share=0.2,
    ).filter("NOT kept")
    assert values(dropped_df, "doc_id") == [(i,) for i in range(500, 550, 5)]


def test_scores_all_edge_case_rows(spark, ranker):
    scored_df = rate(documents(spark, EDGE_CASE_ROWS), ranker)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    blank_text_rows = values(
        scored_df.filter("strength IS NULL"), "doc_id", "score", "kept"
    )
    assert blank_text_rows == [
        (doc_id, 0, False) for doc_id in (None, 9000, 9001, 9002)
    ]
    assert rate(documents(spark, []), ranker).count() == 0


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]], ids=["no_labels", "one_kind"])
def test_keeps_all_documents_without_training_pairs(spark, marks):
    docs_df = documents(spark, make_mixed_quality_docs(range(10), 2))
    assert (
        rate(docs_df, Ranker.from_labels(docs_df, labels(spark, marks)), 0.5, 0.3)
        .filter("kept")
        .count()
        == 10
    )
