"""Test that each corpus pipeline stage drops the expected documents and handles edge cases."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import values

CLEAN_DOCS = [
    (i, generate_prose(i, 60 + i, language), language, f"s{i % 3}")
    for i, language in enumerate(["en", "de", "fr"] * 20)
]
JUNK_DOCS = [(i, generate_low_quality_text(i), "en", "s0") for i in range(100, 120)]
UNKNOWN_LANGUAGE_DOC = (
    200,
    generate_prose(7).translate(str.maketrans("theringwlyaTEIWL", "kzoxuqjbdvcKOUBD")),
    None,
    "s1",
)
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "en", "s2"),
    (301, CLEAN_DOCS[3][1].replace(" ", "  ", 1), "en", None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(
        spark, [*CLEAN_DOCS, *JUNK_DOCS, UNKNOWN_LANGUAGE_DOC, *DUPLICATE_DOCS]
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    label_rows = [
        (row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS[:50] + JUNK_DOCS[:15]
    ]
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_packs_only_clean_documents_without_splitting(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert values(packed_df, "doc_id", "length") == [
        (i, len(text.split()) + 1) for i, text, *_ in CLEAN_DOCS
    ]


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, data_dir, name, stage
):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *CLEAN_DOCS,
                JUNK_DOCS[0],
                UNKNOWN_LANGUAGE_DOC,
                DUPLICATE_DOCS[0],
                *EDGE_CASE_ROWS,
            ],
        )
    )
    result_df = stage(spark, docs_df, data_dir)
    retained_ids = {doc_id for (doc_id,) in values(result_df, "doc_id")}
    expected_dropped_ids = {
        "quality": {100, 9001},
        "language": {200, 9001},
        "near_duplicates": {300, 9001},
        "packing": set(),
    }
    assert {*range(60), 100, 200, 300, 9001} - retained_ids == expected_dropped_ids[
        name
    ]
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), data_dir).count() == 0
