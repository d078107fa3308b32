"""Test that M-tree search is exact and that its bounds prune candidates on clustered data."""

import numpy as np
import pytest

from tallylake.llm.mtree import Search, build_tree
from tallylake.llm.queries import top_inner_products
from tallylake.llm.vector_search import build_index, search_top_k
from tests.llm import plain
from tests.llm.corpora import sort_rows


def run_search(vectors, queries, k, capacity):
    ids = np.arange(len(vectors))
    pages, sphere = build_tree(ids, vectors, capacity)
    assert max(len(page.targets) for page in pages) <= capacity
    search = Search(queries, None, k, sphere).run(pages)
    expected = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :k]
    np.testing.assert_array_equal(search.ids, expected)
    return search


@pytest.mark.parametrize("spread", [0, 1, 100, 2**29])
@pytest.mark.parametrize("capacity", [2, 16])
def test_search_is_exact_with_ties_zeros_and_large_components(spread, capacity):
    vectors = np.random.default_rng(1).integers(-spread, spread + 1, (400, 3))
    vectors[100:250] = vectors[0]
    run_search(vectors, np.vstack([vectors[:60], [[0, 0, 0]]]), 7, capacity)


def test_stored_distances_prune_most_inner_products_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-200, 200, (50, 32)), 100, axis=0) + rng.integers(
        -2, 3, (5000, 32)
    )
    vectors = np.rint(
        1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(int)
    assert run_search(vectors, vectors[::50], 5, 64).products < 0.1 * 100 * 5000


def test_ranking_matches_reference_across_shards_and_query_blocks(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-4, 5, (300, 4)).tolist()))
    vectors_df = spark.createDataFrame(rows, "id long, vector array<long>")
    index = build_index(vectors_df, shard_rows=25, page_entries=4)
    top_k_df = search_top_k(
        index, vectors_df.filter("id % 10 = 0"), 3, skip_own=True, block_rows=8
    )
    assert sort_rows(top_k_df) == sort_rows(
        plain.top_k_inner_products(rows, rows[::10], 3)
    )


def collect_top_inner_products(spark, corpus_dir, rows, k):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(corpus_dir / "embeddings.parquet"))
    return sort_rows(top_inner_products(spark, str(corpus_dir), k))


def test_supports_large_norm_vectors_as_queries_and_candidates(spark, tmp_path):
    # The inner products of vector 50 with itself and vector 3 overflow, but are not in the result.
    rows = [(0, [1.0, 0.5]), (1, [0.5, 1.0]), (2, [0.25, 2.0**24])]
    rows += [(50, [2.0**30, 0.0]), (3, [-(2.0**30), 0.0])]
    vectors = [(vec_id, [int(256 * x) for x in vector]) for vec_id, vector in rows]
    expected = plain.top_k_inner_products(vectors, [vectors[0], vectors[3]], 2)
    assert collect_top_inner_products(spark, tmp_path, rows, 2) == sort_rows(expected)


@pytest.mark.parametrize("other", [2.0**30, -(2.0**30), 1e30])
def test_raises_when_result_overflows_int64(spark, tmp_path, other):
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        collect_top_inner_products(spark, tmp_path, [(0, [2.0**30]), (1, [other])], 1)


def test_deep_tree_search_is_exact_with_large_norm_vector():
    ids = np.arange(400)
    vectors = np.random.default_rng(3).integers(-99, 100, (400, 3))
    vectors[0] = [3**25, -(3**24), 7]
    pages, sphere = build_tree(ids, vectors, 4)
    search = Search(vectors[:20], ids[:20], 5, sphere).run(pages)
    rows = list(enumerate(vectors.tolist()))
    expected = [hit[2:] for hit in plain.top_k_inner_products(rows, rows[:20], 5)]
    assert list(zip(search.ids.flat, search.scores.flat)) == expected
