"""Test that the SimHash grid join connects all near-duplicates, even with skewed cells."""

import itertools
import random

import pytest

from tallylake.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    embedding,
    choose_grid_masks,
    find_spanning_edges,
)
from tests.llm import plain
from tests.llm.corpora import sort_rows, generate_text


def flip_bits(bits, positions):
    unsigned = bits % 2**64 ^ sum(1 << pos for pos in positions)
    return unsigned - 2**64 * (unsigned >> 63)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("width", [2, 8])
def test_embedding_distance_equals_manhattan_distance_of_bit_counts(spark, width):
    rng = random.Random(1)
    df = spark.createDataFrame(
        [(rng.randrange(-(2**63), 2**63),) for _ in range(30)], "bits long"
    )
    points = dict(df.withColumn("point", embedding("bits", width)).collect())
    segments = {
        bits: [(bits >> i) % 2**width for i in range(0, 64, width)] for bits in points
    }
    for left, right in itertools.combinations(points, 2):
        manhattan = sum(
            abs(a.bit_count() - b.bit_count())
            for a, b in zip(segments[left], segments[right])
        )
        assert (
            distance(points[left], points[right]) == manhattan <= distance(left, right)
        )


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**10])
def test_any_four_axes_are_masked_out_by_at_least_one_grid(fingerprints):
    masks = choose_grid_masks(fingerprints, SimHashConfig())
    for axes in itertools.combinations(range(0, 64, 2), 4):
        changed_bits = sum(3 << axis for axis in axes)
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    "settings",
    [SimHashConfig(tile_rows=8), SimHashConfig(max_distance=2, segment_bits=8)],
)
def test_spanning_edge_components_match_brute_force(spark, settings):
    rng, max_distance, fingerprints = random.Random(1), settings.max_distance, set()
    for _ in range(60):
        bits = rng.randrange(-(2**63), 2**63)
        for _ in range(6):
            fingerprints.add(
                bits := flip_bits(
                    bits, rng.sample(range(64), max_distance + rng.randrange(2))
                )
            )
    fingerprints |= {
        flip_bits(0, rng.sample(range(20), rng.randrange(7))) for _ in range(300)
    }
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint long")
    edges = {frozenset(edge) for edge in find_spanning_edges(df, settings).collect()}
    actual = plain.find_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    )
    assert actual == plain.find_connected_components(
        fingerprints, lambda *pair: distance(*pair) <= max_distance
    )


def test_keeps_one_row_per_component_even_with_exact_duplicates(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (None, text),
        (None, other_text),
        (8, None),
        (9, " "),
    ]
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert sort_rows(deduped_df) == sort_rows(
        [(3, text + " end"), (None, other_text), (8, None)]
    )
