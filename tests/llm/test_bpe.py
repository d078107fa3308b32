"""Test the backtracking BPE encoder against merge-based BPE and the tokenizers library."""

import itertools
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallylake.llm.bpe import (
    BpeCodec,
    WordEncoder,
    make_offset_decoder,
    make_text_encoder,
)
from tallylake.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import documents

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def file():
    return json.loads((TOKENIZER_DIR / VOCABULARY_FILE).read_text())


@pytest.fixture(scope="module")
def check(file):
    tokenizer = Tokenizer.from_str(json.dumps(file))
    encode = make_text_encoder(file)
    decode = make_offset_decoder(file)

    def assert_matches_library(texts):
        expected = [
            enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        ids = encode(pa.array(texts))
        assert [
            text for text, a, b in zip(texts, ids.to_pylist(), expected) if a != b
        ] == []
        assert decode(ids).cast(pa.string()).to_pylist() == tokenizer.decode_batch(
            expected, False
        )

    return assert_matches_library


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left = rng.randrange(len(vocab))
        right = rng.randrange(len(vocab))
        if len(merged := vocab[left] + vocab[right]) < 7 and merged not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)
    encode = WordEncoder(vocab, merges)
    pair_to_id = {merge[:2]: merge[2] for merge in merges}
    for letters in itertools.product("ab", repeat=9):
        tokens = list(map(vocab.index, letters))
        while candidates := [
            (pair_to_id[p], i)
            for i, p in enumerate(itertools.pairwise(tokens))
            if p in pair_to_id
        ]:
            token, i = min(candidates)
            tokens[i : i + 2] = [token]
        assert encode("".join(letters)) == tokens


def test_matches_library_on_all_low_and_sampled_high_code_points(check):
    code_points = [*range(0x3100), *range(0xE000, 0x20000, 37)]
    check([f"A{chr(code_point)}b {chr(code_point)}.'s" for code_point in code_points])


def test_matches_library_on_mixed_fragments_and_special_tokens(check):
    fragments = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        *"e ́ Σ 'll ' 12 the ing . İ 😀".split(),
        " ",
        "\n",
    ]
    rng = random.Random(1)
    check(["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)])


def test_matches_library_on_very_long_words(check):
    check(["a" * 100_001, "".join(random.Random(1).choices("etaoin", k=100_000)), ""])


def test_decoder_skips_unknown_ids(file):
    ids = pa.array([[64, None, -1, 10**6, 320], []], pa.list_(pa.int32()))
    assert make_offset_decoder(file)(ids).to_pylist() == [b"a a</w>", b""]


def test_encode_then_decode_matches_round_trip(spark):
    codec = BpeCodec(spark, TOKENIZER_DIR / VOCABULARY_FILE)
    df = documents(spark, ["A cat's hat", "", None]).withColumn("ids", codec.encode())
    for ids, decoded, round_trip in df.select(
        "ids", codec.decode("ids"), codec.round_trip()
    ).collect():
        assert (ids, decoded) == round_trip and decoded in (
            "a</w> cat</w> 's</w> hat</w>",
            "",
        )


def test_rejects_unsupported_vocabulary(spark):
    with pytest.raises(ValueError, match="word ends"):
        BpeCodec(spark, TOKENIZER_DIR / "byte_bpe_50k.json")
