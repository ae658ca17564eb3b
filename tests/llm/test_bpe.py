"""Test BPE encoding and decoding against the tokenizers library for both vocabulary types."""

import json
import os
from array import array
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barwright.llm.bpe import Vocabulary, decode, encode, merge_symbols
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    collect_records,
    with_conflicting_columns,
)
from tests.rows import values

# Synthetic edge cases for pre-tokenization, case conversion and Unicode composition.
FRAGMENTS = [
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "ΟΔΟΣ",
    "İ",
    "2024",
]
FRAGMENTS += [
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING ACUTE ACCENT}",
    "aaaaaaa",
    "</w>",
    "\N{EM SPACE}",
    "한국어",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def both(path):
    vocabulary = Vocabulary(Path(path).read_text(encoding="utf-8"))
    reference = Tokenizer.from_file(path)
    return lambda text: (
        list(array("i", vocabulary.encode(text.encode()))),
        reference.encode(text, add_special_tokens=False).ids,
    )


def test_merges_lowest_rank_first_and_skips_stale_entries():
    merges = {(2, 3): 0, (1, 2): 1, (1, 10): 2, (1, 1): 3}, [10, 11, 12, 13]
    assert merge_symbols([1, 2, 3], *merges) == [12]
    assert merge_symbols([1, 1, 1], *merges) == [13, 1]
    assert merge_symbols([1, 1, 2, 3, 1, 2], *merges) == [1, 12, 11]
    assert merge_symbols([], *merges) == []


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join))
def test_encoding_matches_reference_for_arbitrary_text(both, text):
    actual, expected = both(text)
    assert actual == expected


def test_encoding_matches_reference_for_first_4096_code_points(both):
    actual, expected = both(
        " ".join(
            f"a{chr(code_point)}B !{chr(code_point)}1" for code_point in range(0x1000)
        )
    )
    assert actual == expected


def test_document_encoding_and_decoding_match_reference(spark, path):
    rows = [*EDGE_CASE_ROWS, (1, generate_prose(1, 300, "fr")), (2, "".join(FRAGMENTS))]
    reference = Tokenizer.from_file(path)
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    texts = reference.decode_batch(ids, skip_special_tokens=False)
    tokens_df = encode(
        with_conflicting_columns(documents(spark, rows)), path, with_decoded=True
    )
    assert [tuple(row.values()) for row in collect_records(tokens_df)] == [
        (row[0], *rest) for row, *rest in zip(rows, ids, texts)
    ]
    assert [row["decoded"] for row in collect_records(decode(tokens_df, path))] == texts
    if reference.decoder:
        assert texts == [text or "" for _, text in rows]
    assert decode(encode(documents(spark, []), path), path).count() == 0


def test_decode_skips_null_and_unknown_ids(spark, path):
    tokens_df = spark.createDataFrame(
        [(1, None), (2, [-1, 70, None, 999_999, 71])], "doc_id long, ids array<int>"
    )
    assert values(decode(tokens_df, path), "decoded") == [
        ("",),
        (Tokenizer.from_file(path).decode([70, 71]),),
    ]


def test_rejects_unsupported_tokenizer(spark, path, tmp_path):
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps({**spec, "normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="supported"):
        encode(documents(spark, []), str(tmp_path / "other.json"))
