"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the BPE encoding of
its own bytes, so the encoder never needs to apply merges. An Aho-Corasick automaton finds the
longest token at each position of a word. The encoder accepts it if it is compatible with the
previous token, otherwise tries successively shorter ones, and backtracks when none is compatible.
A position it has backtracked from is never revisited, so encoding runs in linear time.

The vocabulary is a ``tokenizers`` JSON file for a byte-level BPE model that uses an end-of-word
suffix and drops whitespace. Null texts encode to empty lists; null id lists decode to empty
strings. Each value is processed independently of row ids, duplicate rows and other columns.
"""

import itertools
import json
import re
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from tokenizers import Tokenizer

from tallylake.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from tallylake.llm.corpus import make_arrow_udf, sanitise_text

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 0x100)
)
# Added to the last byte of a word to give it a distinct end-of-word symbol.
_WORD_END = 0x100

_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Text below this code point is already in NFC and behaves the same in all Unicode versions.
_FIRST_COMBINING_MARK = chr(0x300)

_ROUND_TRIP_FIELDS = ["ids", "decoded"]
_CHUNK_SIZE = 1024 * 1024
_MAX_CACHE_ENTRIES = 300_000


class BpeCodec:
    """BPE column functions for one vocabulary, which is broadcast once to each executor."""

    def __init__(self, spark: SparkSession, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        _check_supported(json.loads(config_json))
        self._file = spark.sparkContext.broadcast(config_json)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as token ids. Special tokens in the text map to their own ids."""
        config_bc = self._file
        encode_udf = make_arrow_udf(
            lambda: make_text_encoder(json.loads(config_bc.value)),
            "array<int>",
            _CHUNK_SIZE,
        )
        return encode_udf.asNondeterministic()(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to their vocabulary strings, joined by spaces. Unknown ids are skipped."""
        config_bc = self._file
        decode_udf = make_arrow_udf(
            lambda: make_offset_decoder(json.loads(config_bc.value)), "binary"
        )
        return decode_udf(coalesce(ids, F.array().cast("array<int>"))).cast("string")

    def round_trip(self, text: Column | str = "text") -> Column:
        """Return a struct of ``ids`` and ``decoded`` text, using one Python worker for both."""
        config_bc = self._file

        def make_round_trip() -> Callable[[pa.Array], pa.Array]:
            config = json.loads(config_bc.value)
            encode = make_text_encoder(config)
            decode = make_offset_decoder(config)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pc.make_struct(
                    ids, decode(ids).cast(pa.string()), field_names=_ROUND_TRIP_FIELDS
                )

            return encode_and_decode

        round_trip_udf = make_arrow_udf(
            make_round_trip, "ids array<int>, decoded string", _CHUNK_SIZE
        )
        return round_trip_udf.asNondeterministic()(sanitise_text(text))


class WordEncoder:
    """Backtracking BPE encoder for a single word.

    ``vocab`` holds the symbol string of each token id, and ``merges`` holds (left, right, merged)
    ids in priority order. Merged ids must be strictly increasing in that order.
    """

    def __init__(self, vocab: Sequence[str], merges: Sequence[tuple[int, int, int]]):
        self._lengths = [len(symbols) for symbols in vocab]
        self._left = list(range(len(vocab)))
        self._right = list(range(len(vocab)))
        self._merged: list[dict[int, int]] = [{} for _ in vocab]
        reachable = {
            symbols: token for token, symbols in enumerate(vocab) if len(symbols) == 1
        }
        for left, right, token in merges:
            # Skip merges whose two tokens can never be adjacent.
            if vocab[left] in reachable and vocab[right] in reachable:
                if self.compatible(left, right):
                    self._left[token], self._right[token] = left, right
                    self._merged[left][right] = reachable[vocab[token]] = token

        self._automaton = ahocorasick.Automaton()
        self._shorter = [-1] * len(vocab)
        for symbols, token in reachable.items():
            self._automaton.add_word(symbols, (len(symbols) - 1, token))
            while (symbols := symbols[:-1]) and symbols not in reachable:
                pass
            self._shorter[token] = reachable.get(symbols, -1)
        self._automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether this token pair is a valid BPE encoding of its own bytes.

        Undoes the merges of both tokens in reverse order. The pair is incompatible if, at any
        step, the sub-tokens at the boundary have a merge that would have applied earlier.
        """
        merged, limit = self._merged, len(self._merged)
        while merged[left].get(right, limit) >= limit:
            if left > right:
                limit, left = left, self._right[left]
                if left == limit:
                    return True
            else:
                limit, right = right + 1, self._left[right]
                if right + 1 == limit:
                    return True
        return False

    def __call__(self, symbols: str) -> list[int]:
        lengths = self._lengths
        next_prefix = self._shorter
        compatible = self.compatible
        longest_match = [-1] * len(symbols)
        for last_index, (offset, token) in self._automaton.iter(symbols):
            longest_match[last_index - offset] = token
        longest_match.append(0)

        tokens: list[int] = []
        position = 0
        token = longest_match[0]
        size = len(symbols)
        while position < size:
            if token < 0:
                # Backtrack, marking this position so that no later token can end here.
                longest_match[position] = -1
                token = tokens.pop()
                position -= lengths[token]
            elif longest_match[end := position + lengths[token]] >= 0 and (
                not tokens or compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
                continue
            token = next_prefix[token]
        return tokens


def make_text_encoder(config: dict) -> Callable[[pa.Array], pa.Array]:
    """Build a text-to-ids encoder that encodes each distinct whitespace-delimited segment once."""
    cache = _BoundedCache(_make_segment_encoder(config))

    def encode(texts: pa.Array) -> pa.Array:
        segments = pc.ascii_split_whitespace(texts)
        dict_array = segments.flatten().dictionary_encode()
        encoded = map(
            cache.__getitem__, dict_array.dictionary.to_numpy(zero_copy_only=False)
        )
        packed, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        row_offsets = (offsets[segments.offsets.to_numpy()] // 4).astype(np.int32)
        return pa.ListArray.from_arrays(row_offsets, packed.view(np.int32))

    return encode


def _make_segment_encoder(config: dict) -> Callable[[str], bytes]:
    """Build an encoder from a whitespace-delimited segment to packed special-token and word ids."""
    special_ids = {
        added["content"]: array("i", [added["id"]]).tobytes()
        for added in config["added_tokens"]
    }
    special_pattern = "|".join(
        map(re.escape, sorted(special_ids, key=len, reverse=True))
    )
    split_on_special_tokens = re.compile(f"({special_pattern or '(?!)'})").split
    split_config = config["pre_tokenizer"]["pretokenizers"][0]
    find_words = regex.compile(split_config["pattern"]["Regex"]).findall
    overrides = {
        "model": config["model"] | {"vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(
        json.dumps(config | overrides | {"pre_tokenizer": split_config})
    )
    encode_word = _BoundedCache(_make_word_encoder(config["model"])).__getitem__

    def encode_words(segment: str) -> bytes:
        if segment.isascii() or max(segment) < _FIRST_COMBINING_MARK:
            return b"".join(map(encode_word, find_words(segment.lower())))
        words = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(segment)
        )
        return b"".join(encode_word(word) for word, _ in words)

    def encode(segment: str) -> bytes:
        if len(parts := split_on_special_tokens(segment)) == 1:
            return encode_words(segment)
        return b"".join(special_ids.get(part) or encode_words(part) for part in parts)

    return encode


def _make_word_encoder(model: dict) -> Callable[[str], bytes]:
    vocab = [""] * (max(model["vocab"].values()) + 1)
    merges = _parse_merges(model)
    for token, token_id in model["vocab"].items():
        if len(token.removesuffix(model["end_of_word_suffix"])) == 1:
            byte = ord(token[0].translate(_CODE_POINT_TO_BYTE))
            vocab[token_id] = chr(byte + _WORD_END * (len(token) > 1))
    for left, right, token_id in merges:
        vocab[token_id] = vocab[left] + vocab[right]
    encoder = WordEncoder(vocab, merges)

    def encode(word: str) -> bytes:
        data = word.encode()
        return array(
            "i", encoder(data[:-1].decode("latin-1") + chr(data[-1] + _WORD_END))
        ).tobytes()

    return encode


class _BoundedCache(dict):
    """Memoises a function's results for short keys, clearing all entries when full."""

    def __init__(self, function: Callable[[str], bytes]):
        self._function = function

    def __missing__(self, key: str) -> bytes:
        value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= 32:
            self[key] = value
        return value


def make_offset_decoder(config: dict) -> Callable[[pa.Array], pa.Array]:
    """Build a decoder from lists of token ids to UTF-8 texts.

    The lookup table is one buffer of all tokens, each followed by a space, with an offset per id.
    """
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {added["id"]: added["content"] for added in config["added_tokens"]}
    unk_id = max(id_to_token) + 1
    entries = [
        f"{id_to_token[i]} ".encode() if i in id_to_token else b""
        for i in range(unk_id + 1)
    ]
    table = pa.array(entries, pa.large_binary())

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = flatten_bytes(
            table.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        row_offsets = offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        return pc.binary_slice(to_binary_array(data, row_offsets), 0, -1)

    return decode


def _parse_merges(model: dict) -> list[tuple[int, int, int]]:
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ids = model["vocab"]
    return [(ids[left], ids[right], ids[left + right]) for left, right in pairs]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        model.get("end_of_word_suffix")
        and (config["normalizer"] or {}).get("normalizers") == _NORMALISERS
        and [pre_tokenizer["type"] for pre_tokenizer in pre_tokenizers]
        == ["Split", "ByteLevel"]
        and config["decoder"] is None
    ):
        raise ValueError(
            "expected lower-casing byte-level BPE with word ends and no decoder"
        )
    if any(
        prev[2] >= curr[2] for prev, curr in itertools.pairwise(_parse_merges(model))
    ):
        raise ValueError(
            "the ids of merged tokens must ascend in the order of the merges"
        )
