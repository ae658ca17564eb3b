"""Test that the license scan matches an exact shingle search and runs without Python UDFs."""

import random
import re
from itertools import pairwise

import pytest

from barwright.llm.license_templates import TEMPLATES, Template
from barwright.llm.licenses import ScanSettings, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import values


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_detects_each_template_at_any_offset_without_false_positives(spark):
    cases = [
        (template, word_offset)
        for template in TEMPLATES
        for word_offset in (0, 1, 2, 30)
    ]
    rows = [
        (i, f"{generate_prose(i, n)}\n{template.text.upper()}\n{generate_prose(-i, n)}")
        for i, (template, n) in enumerate(cases)
    ]
    matches_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (i, t.license, t.form, 1.0, n, n + len(words(t.text)))
        for i, (t, n) in enumerate(cases)
    ]
    assert values(matches_df, "*") == expected
    assert not re.search(
        "Python|Arrow(Eval|Map)|Pandas|Cartesian|NestedLoop",
        matches_df._jdf.queryExecution().toString(),
    )


def test_matches_edited_passages_by_exact_containment(spark):
    template = next(
        template for template in TEMPLATES if template[:2] == ("MIT", "text")
    )
    shingles = list(pairwise(words(template.text)))
    rng = random.Random(0)
    rows = []
    for i in range(150):
        edited = [
            word if rng.random() > 0.1 else "changed" for word in words(template.text)
        ]
        edited.insert(rng.randrange(len(edited)), "inserted")
        rows.append(
            (i, f"{generate_prose(i, i % 20)} {' '.join(edited)} {generate_prose(i)}")
        )
    containments = [
        (i, sum(s in set(pairwise(words(text))) for s in shingles) / len(shingles))
        for i, text in rows
    ]
    expected = [
        (i, containment) for i, containment in containments if containment >= 0.8
    ]
    assert 30 < len(expected) < 120
    assert (
        values(
            scan_licenses(documents(spark, rows), [template]), "doc_id", "containment"
        )
        == expected
    )


def test_handles_edge_cases_scattered_words_and_multiple_licenses(spark):
    multi_license_text = (
        "All rights reserved. Parts are under the MIT license. All rights reserved."
    )
    scattered_text = f"All rights {generate_prose(1)} rights reserved"
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} All rights reserved"),
        (2, scattered_text),
        (None, multi_license_text),
        (None, multi_license_text),
    ]
    assert values(
        scan_licenses(documents(spark, rows)), "doc_id", "license", "first_word"
    ) == [
        (None, "LicenseRef-Proprietary", 0),
        (None, "MIT", 5),
        (1, "LicenseRef-Proprietary", 120_000),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_lsh_bands_bound_false_negative_rate_for_any_template_length():
    settings = ScanSettings()
    for n_shingles in range(1, 300):
        band_match_probability = (
            settings.least_similarity(n_shingles) ** settings.rows_per_band
        )
        assert (1 - band_match_probability) ** settings.n_bands(
            [n_shingles]
        ) <= settings.miss_chance


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="one shingle"):
        scan_licenses(documents(spark, []), [Template("X", "name", "word")])
