"""Test the run-length index and window-to-shard routing against brute-force references."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallylake.llm.arrays import flatten_bytes
from tallylake.llm.repeats import RoutingConfig, remove_repeats
from tallylake.llm.run_length_index import RunLengthIndex
from tests.llm import plain
from tests.llm.corpora import documents, generate_text

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=90).map(bytes),
    min_size=1,
    max_size=6,
)


def build_index(strings):
    return RunLengthIndex(*flatten_bytes(pa.array(strings, pa.binary())))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(strings=STRINGS, copies=st.integers(1, 3))
def test_matching_statistics_agree_with_naive_suffix_sort(strings, copies):
    index = build_index(strings := strings * copies)
    suffixes = sorted(
        (text[i:], start + i)
        for text, start in zip(strings, index.starts)
        for i in range(len(text))
    )
    expected = {}
    for (prev_suffix, match_pos), (suffix, pos) in zip([(b"", 0), *suffixes], suffixes):
        length = len(os.path.commonprefix([prev_suffix, suffix]))
        expected[pos] = (length, match_pos if length else None)
    stats = [row for batch in index.matching_statistics() for row in zip(*batch)]
    actual = {
        pos: (length, match_pos if length else None) for pos, length, match_pos in stats
    }
    assert actual == expected


def test_duplicate_texts_add_few_runs():
    text = generate_text(1, 200).encode()
    duplicated_index = build_index([text] * 100)
    assert duplicated_index.runs <= build_index([text]).runs + 100
    assert np.flatnonzero(duplicated_index.repeated(50)).min() == len(text) + 1


@pytest.mark.parametrize(
    "length, routing",
    [(5, RoutingConfig(few=2, many=12)), (40, RoutingConfig(4, 8, 5000))],
)
def test_hot_passages_split_across_shards_match_reference(spark, length, routing):
    rng = random.Random(length)
    passage = generate_text(1, 40)
    texts = ["ab" * 900, "x" * length, "x" * (length + 1), "y" * (length - 1), None]
    for seed in range(80):
        pos = rng.randrange(len(passage))
        texts.append(
            generate_text(seed, 3)
            + passage[:pos]
            + rng.choice(["", "!", "é"])
            + passage[pos:]
        )
    docs_df = documents(spark, texts).withColumn("kept", lit("replaced")).repartition(3)
    rows = remove_repeats(docs_df, length, routing).sort("doc_id").collect()
    actual = [(list(map(tuple, row.removed)), row.kept) for row in rows]
    assert actual == plain.repeats(texts, length)
