"""Encode and decode text with the byte-pair encoding (BPE) vocabulary in a `tokenizer.json` file.

The symbols of a word form a doubly linked list, and a priority queue holds candidate merges of adjacent symbols,
ordered by rank. Each merge leaves stale entries in the queue, which are skipped when popped. Encoding a word of n
bytes therefore takes O(n log n) time, and each worker caches the results to avoid re-encoding repeated words.
See Sennrich, Haddow and Birch, "Neural machine translation of rare words with subword units", ACL 2016.

Both kinds of byte-level vocabulary are supported: those that use an end-of-word suffix and drop whitespace, and
those that keep a word's leading space. BPE itself requires no shuffle.
"""

import json
import re
import string
from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from barwright.llm.texts import split_batches, spread, text_bytes

# Pre-tokenisation pattern for byte-level vocabularies, used unless the tokenizer file overrides it.
_DEFAULT_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-to-Unicode mapping: printable bytes map to themselves, and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), start=0x100))
_FIRST_COMBINING_MARK = chr(0x300)

_MAX_CACHE_ENTRIES = 650_000
_MAX_CACHE_KEY_BYTES = 32
_BATCH_SIZE = 1 << 20


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Apply BPE merges, replacing each ranked pair of ids with `merged_ids[rank]`: lowest rank first, then leftmost."""
    get_rank = ranks.get
    queue = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(queue)
    # A single sentinel terminates both ends of the list, since index -1 also points to it.
    symbols = [*symbols, None]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    while queue:
        rank, pos = heappop(queue)
        second_pos = next_pos[pos]
        if get_rank((symbols[pos], symbols[second_pos])) != rank:
            continue
        left = prev_pos[pos]
        right = next_pos[second_pos]
        merged_id = merged_ids[rank]
        symbols[pos], symbols[second_pos] = merged_id, None
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank((symbols[left], merged_id))) is not None:
            heappush(queue, (rank, left))
        if (rank := get_rank((merged_id, symbols[right]))) is not None:
            heappush(queue, (rank, pos))
    return [symbol for symbol in symbols if symbol is not None]


class _BoundedCache(dict):
    """A cache that memoises a function's results for short keys, using at most about 100 MB.

    When full, it evicts the newest quarter of its entries, since frequent keys tend to be inserted early.
    """

    def __init__(self, function: Callable[[bytes], bytes]):
        self.function = function

    def __missing__(self, key: bytes) -> bytes:
        result = self.function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            for _ in range(_MAX_CACHE_ENTRIES // 4):
                self.popitem()
        if len(key) <= _MAX_CACHE_KEY_BYTES:
            self[key] = result
        return result


def _get_steps_by_type(stage: dict | None, steps_key: str) -> dict[str, dict]:
    """Return the steps of a normaliser or pre-tokeniser, keyed by type."""
    return (
        {step["type"]: step for step in stage.get(steps_key, [stage])} if stage else {}
    )


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token string to its raw bytes."""
    return token.translate(_UNPRINTABLE).encode("latin-1")


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizers = _get_steps_by_type(spec["pre_tokenizer"], "pretokenizers")
    has_unsupported = (
        any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        or set(_get_steps_by_type(spec["normalizer"], "normalizers"))
        - {"NFC", "Replace", "Lowercase"}
        or set(pre_tokenizers) - {"Split", "ByteLevel"}
        or (
            not model.get("end_of_word_suffix")
            and (spec["normalizer"] or "Split" in pre_tokenizers)
        )
    )
    if (
        "merges" not in model
        or pre_tokenizers.get("ByteLevel", {}).get("add_prefix_space", True)
        or has_unsupported
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")


class Vocabulary:
    """A BPE encoder and decoder built from a tokenizer file, for use in a Python worker."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self._merged_ids = [vocab[a + b] for a, b in merges]
        alphabet = sorted(map(chr, [*_PRINTABLE, *_UNPRINTABLE]), key=_token_to_bytes)
        self._inner_ids = [vocab[c] for c in alphabet]
        self._final_ids = [vocab[c + suffix] for c in alphabet]

        self._added = {
            token.encode(): array("i", [token_id]).tobytes()
            for token, token_id in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        ).split
        # Split at whitespace into chunks ("runs"). No word spans two chunks, so each is encoded and cached separately.
        self._runs = bytes.split if suffix else re.compile(rb"(?<=[!-~])(?= )").split
        self._of_run, self._of_word = _BoundedCache(self._encode_run), _BoundedCache(
            self._encode_word
        )

        split = _get_steps_by_type(spec["pre_tokenizer"], "pretokenizers").get("Split")
        self._find_words = regex.compile(
            split["pattern"]["Regex"] if split else _DEFAULT_SPLIT_PATTERN
        ).findall
        self._keeps_letters_together = self._find_words(string.ascii_letters) == [
            string.ascii_letters
        ]
        self._lowers = "Lowercase" in _get_steps_by_type(
            spec["normalizer"], "normalizers"
        )
        tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        self._separator = b"" if spec["decoder"] else b" "
        id_to_bytes = {
            token_id: _token_to_bytes(token) if spec["decoder"] else token.encode()
            for token, token_id in vocab.items()
        }
        id_to_bytes.update(
            {token_id: token.encode() for token, token_id in added_tokens.items()}
        )
        self._strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text into token ids, packed as 32-bit integers."""
        parts = self._around_added(text)
        parts[::2] = [
            b"".join(map(self._of_run.__getitem__, self._runs(part)))
            for part in parts[::2]
        ]
        parts[1::2] = [self._added[token] for token in parts[1::2]]
        return b"".join(parts)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into a list of token ids."""
        encoded = [self.encode(text) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids by joining the corresponding token strings."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._strings))
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        offsets = np.r_[0, np.cumsum(is_known)][np.r_[0, end_offsets]]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._strings.take(ids[is_known])
        )
        joined = pc.binary_join(token_lists, pa.scalar(self._separator))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_run(self, chunk: bytes) -> bytes:
        if chunk.isalpha() and self._keeps_letters_together:
            return self._of_word[chunk.lower() if self._lowers else chunk]
        text = chunk.decode(errors="replace")
        if chunk.isascii() or max(text) < _FIRST_COMBINING_MARK:
            words = map(
                str.encode, self._find_words(text.lower() if self._lowers else text)
            )
        else:
            # Outside the Latin range, casing and character classes vary by Unicode version, so defer to `tokenizers`.
            text = self._normalizer.normalize_str(text) if self._normalizer else text
            words = (
                _token_to_bytes(word)
                for word, _ in self._pre_tokenizer.pre_tokenize_str(text)
            )
        return b"".join(map(self._of_word.__getitem__, words))

    def _encode_word(self, word: bytes) -> bytes:
        symbols = [
            *map(self._inner_ids.__getitem__, word[:-1]),
            self._final_ids[word[-1]],
        ]
        return array(
            "i", merge_symbols(symbols, self._ranks, self._merged_ids)
        ).tobytes()


def _map_with_vocabulary(
    df: DataFrame,
    path: str,
    convert: Callable[[Vocabulary, pa.Array], dict],
    schema: str,
) -> DataFrame:
    """Apply `convert` to the second column of `df` in Arrow batches, returning `doc_id` and the resulting columns."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    _check_supported(json.loads(tokenizer_json))
    input_col = df.columns[1]
    # Workers reuse broadcast values across tasks, so the vocabulary and word cache stored in this one are reused too.
    broadcast_state = df.sparkSession.sparkContext.broadcast({"file": tokenizer_json})

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        for batch in split_batches(batches, input_col, _BATCH_SIZE):
            vocabulary = state["vocabulary"] = state.get("vocabulary") or Vocabulary(
                state["file"]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **convert(vocabulary, batch[input_col])}
            )

    return df.mapInArrow(convert_batches, f"doc_id {df.dtypes[0][1]}, {schema}")


def encode(
    docs: DataFrame, tokenizer_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenise each row's text, returning `doc_id`, token `ids` and, optionally, the round-tripped `decoded` text.

    Special tokens are encoded where they appear in the text, but never added. There is no truncation or padding.
    Null or empty text produces no tokens. Duplicate rows and rows with a null `doc_id` are preserved.
    The tokenizer file is read on the driver and broadcast; its size doesn't depend on the data.
    """

    def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> dict:
        ids = vocabulary.encode_all(texts)
        return (
            {"ids": ids, "decoded": vocabulary.decode_all(ids)}
            if with_decoded
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return _map_with_vocabulary(
        spread(docs.select("doc_id", text_bytes())),
        tokenizer_path,
        encode_batch,
        schema,
    )


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and the `decoded` text, including special tokens.

    If the tokenizer file defines a decoder, token bytes are concatenated; otherwise tokens are joined with spaces.
    A null list decodes to an empty string, and null or unknown ids are skipped.
    """
    df = tokens.select("doc_id", "ids")
    return _map_with_vocabulary(
        df,
        tokenizer_path,
        lambda vocab, ids: {"decoded": vocab.decode_all(ids)},
        "decoded string",
    )
