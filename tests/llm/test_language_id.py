"""Test language identification, where markup, host and domain suffix resolve ambiguous text. All hosts are fictional."""

import numpy as np
import pytest

from barwright.llm.language_id import (
    TextModel,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_prose,
    collect_records,
    with_conflicting_columns,
)
from tests.rows import values

LANGUAGES = sorted(SYLLABLES)
THAI = "ข้อความนี้แต่งขึ้นเพื่อการทดสอบเท่านั้น"


def evidence(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, declared string, host string"
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (i, generate_prose(i, 200, LANGUAGES[i % 3]), LANGUAGES[i % 3].upper() + "-x")
        for i in range(30)
    ]
    return TextModel.fit(
        with_conflicting_columns(
            documents(spark, [*labelled_rows, *EDGE_CASE_ROWS, (99, "text", "?")])
        )
    )


def test_unseen_text_overrides_incorrect_tags_and_hosts(spark, model):
    rows = [
        (i, generate_prose(i, 12, LANGUAGES[i % 3]), "en", "one.example")
        for i in range(100, 160)
    ]
    result_df = identify_languages(
        with_conflicting_columns(
            evidence(spark, [*rows, (200, THAI, "en", "one.example")])
        ),
        model,
    )
    assert values(result_df, "doc_id", "lang") == [
        *((i, LANGUAGES[i % 3]) for i in range(100, 160)),
        (200, "und"),
    ]


def test_falls_back_to_metadata_and_priors_for_ambiguous_text(
    spark, model, either_plan
):
    hosts = {"de": "news.alpha.test", "fr": "fr.beta.example", "en": "en.beta.example"}
    unambiguous_rows = [
        (i, generate_prose(i, 30, language), None, hosts[language])
        for i, language in enumerate(["en", *LANGUAGES] * 20)
    ]
    expected_by_metadata = {
        (None, "FR.beta.example."): "fr",
        (None, "new.fr.beta.example"): "fr",
        (None, "new.alpha.test"): "de",
        (None, "never.seen.test"): "de",
        ("fr-CA", None): "fr",
        (None, None): "en",
        ("th", ""): "und",
    }
    rows = [
        *unambiguous_rows,
        *(
            (100 + i, "404", *metadata)
            for i, metadata in enumerate(expected_by_metadata)
        ),
    ]
    result_df = identify_languages(evidence(spark, rows), model).filter("doc_id >= 100")
    assert [lang for _, lang in values(result_df, "doc_id", "lang")] == list(
        expected_by_metadata.values()
    )


def test_prior_is_smoothed_hierarchically_and_excludes_current_document(spark, model):
    rows = [(i, generate_prose(i, 60, "de"), None, "a.test") for i in range(5)] + [
        (5, "", None, "a.test")
    ]
    prior = 1 / 4
    for _ in ("corpus", "suffix", "host"):
        prior = (5 + 5 * prior) / (5 + 5)
    assert values(
        identify_languages(evidence(spark, rows), model), "doc_id", "confidence"
    )[5][1] == pytest.approx(prior)

    single_doc_df = evidence(spark, [(1, "er", None, "a.b.c.test")])
    text_likelihoods = np.array(single_doc_df.select(model.likelihoods()).first()[0])
    assert identify_languages(single_doc_df, model).first().confidence == pytest.approx(
        text_likelihoods.max()
    )


def test_extracts_text_declared_language_and_host(spark):
    page = '<HTML class=a lang=de-AT><script>var t="</p>"</script><nav>menu</nav><!-- note --><p>eins&amp;<b>zwei'
    rows = [
        (1, "https://user@Sub.site.test:8080/de?x=1", page),
        (2, "site.test/a", "<p>text<style>"),
        (3, None, None),
    ]
    records = collect_records(
        extract_page_evidence(
            spark.createDataFrame(rows, "page_id long, url string, html string")
        )
    )
    assert [
        ((row["text"] or "").split(), row["declared"], row["host"]) for row in records
    ] == [
        (["eins", "zwei"], "de-AT", "Sub.site.test"),
        (["text"], "", "site.test"),
        ([], None, None),
    ]


def test_handles_edge_cases_empty_input_and_no_labels(spark, model):
    evidence_df = evidence(spark, [(*row, None, None) for row in EDGE_CASE_ROWS])
    assert identify_languages(evidence_df, model).filter(
        "lang IS NOT NULL AND confidence BETWEEN 0.25 AND 1"
    ).count() == len(EDGE_CASE_ROWS)
    assert identify_languages(evidence_df.limit(0), model).count() == 0
    assert values(
        identify_languages(evidence(spark, [(1, None, None, None)]), model),
        "lang",
        "confidence",
    ) == [("und", 0.25)]
    assert values(
        identify_languages(evidence_df, TextModel.fit(documents(spark, []))), "lang"
    ) == [("und",)] * len(EDGE_CASE_ROWS)


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    rows = [
        (1, generate_prose(1), "de"),
        (1, generate_prose(2, 80, "de")),
        (None, generate_prose(3)),
        (None, THAI),
        (4, "12 34", "en"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_language(docs_df, model, ["en"])
    assert (filtered_df.columns, values(filtered_df, "doc_id", "text")) == (
        docs_df.columns,
        [(None, generate_prose(3)), (1, generate_prose(1))],
    )


def test_classifies_long_document_using_full_text(spark, model):
    parts = [
        generate_prose(1, 4000, "en"),
        generate_prose(2, 30_000, "de"),
        generate_prose(3, 4000, "fr"),
    ]
    assert values(
        identify_languages(evidence(spark, [(1, " ".join(parts), None, None)]), model),
        "text_lang",
    ) == [("de",)]
