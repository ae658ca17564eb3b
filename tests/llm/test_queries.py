"""Tests for the named corpus queries against the sample tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barwright.llm import queries
from barwright.sql_statements import load_statement
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_records


@pytest.fixture(scope="module")
def texts(sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"]))


@pytest.fixture
def per_document(spark, sample_dir, texts):
    def run_query(query):
        rows = collect_records(query(spark, sample_dir))
        assert sorted(row["doc_id"] for row in rows) == sorted(texts)
        return rows

    return run_query


def assign_fold(row, n_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds


def test_inner_product_neighbours_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.register("embeddings", pq.read_table(f"{sample_dir}/embeddings.parquet"))
    expected = connection.sql(
        load_statement("inner_product_neighbours")
    ).to_arrow_table()
    assert_same_rows(queries.inner_product_neighbours(spark, sample_dir), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(per_document):
    rows = per_document(queries.language_model_scores)
    assert all(row["held_out"] == (assign_fold(row, 7) == 2) for row in rows)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_quality_classifier_predicts_held_out_labels(per_document, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = per_document(queries.quality_scores)
    assert all(
        (row["held_out"], row["predicted"])
        == (assign_fold(row, 5) == 0, row["score"] >= 0.3)
        for row in rows
    )
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_shards_are_balanced_with_correct_sizes_and_checksums(per_document, texts):
    rows = per_document(queries.stratified_shards)
    counts = Counter(row["shard"] for row in rows)
    assert (
        sorted(counts) == list(range(40))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    for row in rows:
        text = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))


def test_detected_page_languages_mostly_match_declared_languages(spark, sample_dir):
    rows = collect_records(queries.page_languages(spark, sample_dir))
    assert len(rows) == pq.read_table(f"{sample_dir}/pages.parquet").num_rows
    assert sum(
        row["lang"] == row["text_lang"] == row["declared"] for row in rows
    ) >= 0.98 * len(rows)


def test_packed_sequences_preserve_token_count_with_low_padding(
    spark, sample_dir, texts
):
    rows = collect_records(queries.packed_sequences(spark, sample_dir))
    n_tokens = sum(len(text.encode().split()) + 1 for text in texts.values())
    assert (
        sum(row["length"] for row in rows)
        == n_tokens
        >= 0.98 * 2048 * len({row["bin_id"] for row in rows})
    )


def test_license_matches_agree_with_reference_regex(spark, sample_dir, texts):
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)licens|rights reserved", text)
    }
    assert (
        expected
        and {
            row["doc_id"]
            for row in collect_records(queries.license_matches(spark, sample_dir))
        }
        == expected
    )


def test_token_digests_match_reference_tokenizer(per_document, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    for row in per_document(queries.token_digests):
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        assert list(row.values())[1:] == [
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
        ]


def test_every_embedding_is_assigned_to_a_group(spark, sample_dir):
    rows = collect_records(queries.embedding_groups(spark, sample_dir))
    assert len(rows) == pq.read_table(f"{sample_dir}/embeddings.parquet").num_rows
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)


def test_duplicate_texts_share_fingerprint_and_group(per_document, texts):
    rows = per_document(queries.simhash_groups)
    assert all(re.fullmatch("[0-9a-f]{16}", row["fingerprint"]) for row in rows)
    distinct_assignments = {
        (texts[row["doc_id"]], row["fingerprint"], row["component_id"]) for row in rows
    }
    assert len(distinct_assignments) == len(set(texts.values())) < len(texts)
