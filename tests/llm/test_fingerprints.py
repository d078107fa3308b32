"""Tests for similarity digests."""

import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import fingerprints
from tallylake.llm.fingerprints import (
    Rarity,
    compare_digests,
    compute_entropy_levels,
    digest_similarity,
)
from tests.llm.corpora import documents, generate_text

TEXT = generate_text(1, 20_000)
MIDDLE = len(TEXT) // 2


@pytest.fixture(scope="module")
def rarity(spark):
    return Rarity.of_corpus(documents(spark, [TEXT, None, "short"]))


@pytest.fixture
def digests(spark, rarity):
    def compute_digests(*texts):
        rows = (
            documents(spark, texts)
            .coalesce(2)
            .withColumn("text", rarity.digest())
            .collect()
        )
        return [digest for _, digest in sorted(rows)]

    return compute_digests


def test_rolling_entropy_matches_brute_force():
    data = (generate_text(2, 60) + "a" * 90).encode() + bytes(range(100))
    expected = [
        -sum(n / 64 * math.log2(n / 64) for n in Counter(data[i : i + 64]).values())
        / 6
        * 1000
        for i in range(len(data) - 63)
    ]
    np.testing.assert_allclose(
        compute_entropy_levels(np.frombuffer(data, np.uint8)), expected, atol=1.001
    )


def test_selects_features_that_meet_vote_threshold(rarity):
    ranks = np.array([*rarity.ranks, 1001])
    expected = []
    data, offsets = fingerprints._pad_short_texts(
        pa.array([generate_text(2, 300), "", generate_text(3, 14), "ab" * 200])
    )
    for start, end in zip(offsets, offsets[1:]):
        windows = [
            (rank, start + i)
            for i, rank in enumerate(ranks[compute_entropy_levels(data[start:end])])
        ]
        votes = Counter(
            min(windows[max(i, 0) : i + 64])[1] for i in range(-63, len(windows))
        )
        expected += sorted(pos for pos, count in votes.items() if count >= 16)
    assert fingerprints._select_features(data, offsets, ranks).tolist() == expected


def test_similarity_reflects_shared_content_regardless_of_position(digests):
    baseline, *others = digests(
        TEXT,
        TEXT,
        TEXT[MIDDLE:] + TEXT[:MIDDLE],
        generate_text(2, 10_000) + TEXT[:MIDDLE],
        generate_text(3, 20_000),
    )
    scores = [compare_digests(baseline, other) for other in others]
    assert scores == [1, pytest.approx(1, abs=0.15), pytest.approx(0.5, abs=0.1), 0]
    assert scores == pytest.approx(
        [compare_digests(other, baseline) for other in others]
    )
    assert len(base64.b64decode(baseline)) > 10 * fingerprints.FILTER_BITS // 8


def test_short_texts_require_exact_match_and_null_text_matches_empty(spark, digests):
    null, empty, short, other = digests(None, "", "short", "shirt")
    pairs = [
        (null, empty),
        (short, short),
        (short, other),
        (empty, short),
        (short, None),
    ]
    scores_df = spark.createDataFrame(pairs, "a string, b string").select(
        digest_similarity("a", "b")
    )
    assert [score for (score,) in scores_df.collect()] == [1, 1, 0, 0, None]
