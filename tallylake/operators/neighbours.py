"""Approximate nearest neighbours by cosine similarity for sparse positive vectors.

Each pass of the search has three steps:

1. Sort the vectors by their highest-weight features in several orders, new ones in each pass, and
   compare them within consecutive windows using matrix multiplication.
2. Compare each vector with its neighbours' neighbours, following edges in both directions. Vectors
   with too few neighbours are also compared with the top-weighted vectors of each of their features.
3. Measure recall against the exact neighbours of a sample: the vectors with the lowest ID hashes,
   each compared with all vectors. This ground truth never leaks into the result, so the sample
   stays representative.

Passes repeat until the recall target is met. The window size doubles each pass, so in the worst
case all pairs are compared and the result is exact. Block size is bounded at any window size.

Blocks are assigned by hash or by rank in a total order, so results are independent of partitioning.
"""

import itertools
import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallylake.errors import NotConvergedError
from tallylake.operators.ranking import with_row_index, top_per_group
from tallylake.operators.tasks import repartition_across_cores, register_pickle_by_value
from tallylake.schemas import DOUBLE, STRING, make_schema
from tallylake.scratch import materialize

log = logging.getLogger(__name__)

BLOCK_VECTORS = 512

_RECALL_SAMPLE_SIZE = 1024
_TOLERANCE = 0.05
# Five standard errors of the sample estimate above the 90% recall required across all vectors.
_MIN_RECALL = 0.95

# Each sort key starts with a set of up to this many top features. The first sort for each set size
# uses the actual weights; all later sorts apply hash-based jitter.
_LEADING_FEATURES = 3
_FOLLOWING_FEATURES = 3
_SORTS_PER_PASS = 6
# Windows larger than this multiple of the initial window size are compared in tiles.
_TILE_GROWTH = 4
_BLOCK_FEATURES = 1024
_DIGITS = 12
_MATCH_SCHEMA = make_schema(id=STRING, peer=STRING, similarity=DOUBLE)


def nearest_by_cosine(
    entries: DataFrame, k: int, block: int = BLOCK_VECTORS
) -> DataFrame:
    """Return each vector's nearest neighbours as (id, rank, peer, similarity) rows.

    ``entries`` must hold distinct (string id, integer feature, weight) rows. Each vector gets ``k``
    neighbours, or all vectors that share a feature with it if there are fewer. Every similarity
    is the exact cosine. At least 95% of the sampled vectors' ranks are within 0.05 of the true
    similarity at that rank. ``block`` is the window size of the first pass.
    """
    register_pickle_by_value()
    vectors = materialize(_unit_vectors(entries.toDF("id", "feature", "weight")))
    num_vectors = max(vectors.count(), 1)
    tile_size = _TILE_GROWTH * block

    def find_top_k(members: DataFrame, *known_matches: DataFrame) -> DataFrame:
        matches = _search_blocks(members, vectors, k)
        for df in known_matches:
            matches = matches.union(df.select(_MATCH_SCHEMA.names))
        return materialize(_rank_matches(matches, k))

    ground_truth = find_top_k(_ground_truth_blocks(vectors, num_vectors, tile_size))
    neighbours = ground_truth.limit(0)
    for pass_index in itertools.count():
        window_size = block * 2**pass_index
        neighbours = find_top_k(
            _run_blocks(
                _sort_positions(vectors, pass_index),
                num_vectors,
                window_size,
                tile_size,
            ),
            neighbours,
        )
        fallback_matches = _with_cosine_similarity(
            _shared_feature_pairs(vectors, neighbours, k), vectors
        )
        neighbours = find_top_k(
            _neighbour_blocks(neighbours, pass_index, max(tile_size // (k + 2), 1)),
            neighbours,
            fallback_matches,
        )
        num_hits, num_ranks = _measure_recall(neighbours, ground_truth)
        log.info(
            "pass %d: %d of %d audited ranks are close",
            pass_index + 1,
            num_hits,
            num_ranks,
        )
        if num_hits >= _MIN_RECALL * num_ranks:
            return neighbours
        if window_size >= num_vectors:
            raise NotConvergedError(
                f"all pairs were compared, yet {num_ranks - num_hits} ranks are off"
            )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    similarity = F.round(least(F.max("similarity"), lit(1.0)), _DIGITS).alias(
        "similarity"
    )
    pairs = matches.groupBy("id", "peer").agg(similarity).filter(col("similarity") > 0)
    top_matches = top_per_group(pairs, ["id"], [desc("similarity"), "peer"], k, "rank")
    return top_matches.select("id", "rank", "peer", "similarity")


def _unit_vectors(entries: DataFrame) -> DataFrame:
    entry = struct("feature", col("weight").cast("double").alias("weight"))
    vectors = entries.groupBy("id").agg(sort_array(collect_list(entry)).alias("all"))
    weights = aggregate(
        "all.weight",
        lit(0.0),
        lambda acc, weight: acc + weight * weight,
        lambda squared_norm: transform(
            "all.weight", lambda weight: weight / sqrt(squared_norm)
        ),
    )
    return vectors.select(
        "id", col("all.feature").alias("features"), weights.alias("weights")
    )


def _ground_truth_blocks(
    vectors: DataFrame, num_vectors: int, tile_size: int
) -> DataFrame:
    """Build blocks that compare the recall sample with all vectors."""
    num_blocks = -(-num_vectors // tile_size)
    sample = vectors.select("id").sort(xxhash64("id"), "id").limit(_RECALL_SAMPLE_SIZE)
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    return _block_members(
        repartition_across_cores(sample, "id").select("id", block_ids),
        vectors.select("id", pmod(xxhash64("id"), lit(num_blocks))),
    )


def _measure_recall(neighbours: DataFrame, ground_truth: DataFrame) -> tuple[int, int]:
    """Return (ranks matched within tolerance, total ground-truth ranks). Absent ranks are misses."""
    joined = ground_truth.withColumnRenamed("similarity", "best").join(
        neighbours, ["id", "rank"], "left"
    )
    is_close = col("similarity") >= col("best") - _TOLERANCE
    return tuple(joined.agg(count_if(is_close), count("*")).first())


def _sort_positions(vectors: DataFrame, pass_index: int) -> DataFrame:
    """Return each vector's position in every sort order of a pass, with the orders concatenated."""
    sort_id = col("way")
    jitter_scale = (sort_id >= _LEADING_FEATURES).cast("double")

    def build_jittered_key(feature: Column, weight: Column) -> Column:
        factor = exp(jitter_scale * xxhash64(sort_id, feature) / 2.0**63)
        return struct((-weight * factor).alias("lightness"), feature.alias("feature"))

    sort_ids = range(pass_index * _SORTS_PER_PASS, (pass_index + 1) * _SORTS_PER_PASS)
    replicated = vectors.withColumn("way", explode(lit(list(sort_ids))))
    feature_order = sort_array(zip_with("features", "weights", build_jittered_key))
    num_leading = sort_id % _LEADING_FEATURES + 1
    features = col("order.feature")
    sort_keys = {
        "heaviest": sort_array(F.slice(features, 1, num_leading)),
        "following": F.slice(features, num_leading + 1, _FOLLOWING_FEATURES),
        "lightness": col("order.lightness")[0],
    }
    keyed = (
        replicated.withColumn("order", feature_order)
        .withColumns(sort_keys)
        .select("way", *sort_keys, "id")
    )
    return with_row_index(keyed, keyed.columns, "place")


def _run_blocks(
    positions: DataFrame, num_vectors: int, window_size: int, tile_size: int
) -> DataFrame:
    """Build blocks that compare all vectors within a window, one block per pair of tiles."""
    tile_size = min(tile_size, window_size)
    tiles = positions.select(
        "id", "way", floor(col("place") % num_vectors / tile_size).alias("own")
    )
    first_tile = col("own") - col("own") % (window_size // tile_size)
    last_tile = least(
        first_tile + window_size // tile_size - 1, lit((num_vectors - 1) // tile_size)
    )
    tile_pairs = tiles.withColumn("other", explode(sequence(first_tile, last_tile)))
    return _block_members(
        tile_pairs.select("id", xxhash64("way", "own", "other")),
        tile_pairs.select("id", xxhash64("way", "other", "own")),
    )


def _neighbour_blocks(
    neighbours: DataFrame, pass_index: int, edges_per_block: int
) -> DataFrame:
    """Build blocks that group each vector with its neighbours and reverse neighbours.

    A hub's incoming edges span many blocks, so the hub and its neighbours are replicated to each.
    """
    outgoing_edges = neighbours.select(col("id").alias("via"), "peer")
    self_loops = neighbours.filter(col("rank") == 1).select(
        "id", col("id").alias("via")
    )
    edges = self_loops.union(neighbours.select("id", "peer"))
    indexed_edges = with_row_index(
        edges, ["via", xxhash64(lit(pass_index), "id"), "id"], "place"
    )
    block_edges = indexed_edges.withColumn(
        "block", floor(col("place") / edges_per_block)
    )
    pivots = block_edges.select("via", "block").distinct()
    pivot_neighbours = pivots.join(outgoing_edges, "via").select("peer", "block")
    members = (
        block_edges.select("id", "block")
        .union(pivots)
        .union(pivot_neighbours)
        .distinct()
    )
    return members.withColumns({"asks": lit(True), "offered": lit(True)})


def _block_members(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge two (id, block) DataFrames, flagging each member as a query, a candidate or both."""
    queries = queries.toDF("id", "block").withColumn("asks", lit(True))
    roles = queries.union(candidates.withColumn("asks", lit(False))).groupBy(
        "id", "block"
    )
    return roles.agg(F.max("asks").alias("asks"), (~F.min("asks")).alias("offered"))


def _search_blocks(members: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    blocks = repartition_across_cores(members.join(vectors, "id"), "block").groupBy(
        "block"
    )
    return blocks.applyInArrow(
        lambda table: _best_matches(table.sort_by("id"), k), _MATCH_SCHEMA
    )


def _shared_feature_pairs(
    vectors: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    entries = vectors.select("id", inline(arrays_zip("features", "weights")))
    top_by_feature = top_per_group(
        entries, ["features"], [desc("weights"), "id"], k + 1, "rank"
    )
    underfilled = vectors.join(neighbours.filter(col("rank") == k), "id", "anti")
    query_features = underfilled.select("id", explode("features").alias("features"))
    pairs = query_features.join(
        top_by_feature.withColumnRenamed("id", "peer"), "features"
    ).select("id", "peer")
    return pairs.filter(col("id") != col("peer")).distinct()


def _with_cosine_similarity(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    sparse = vectors.select("id", map_from_arrays("features", "weights"))
    joined = pairs.join(sparse.toDF("peer", "theirs"), "peer").join(
        sparse.toDF("id", "own"), "id"
    )
    products = map_zip_with(
        "own", "theirs", lambda _, left, right: zeroifnull(left * right)
    )
    cosine = aggregate(map_values(products), lit(0.0), lambda acc, x: acc + x)
    return joined.select("id", "peer", cosine.alias("similarity"))


def _best_matches(block: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar candidates for each query in a block, excluding self-matches."""
    queries, candidates = (
        np.flatnonzero(block[role].to_numpy()) for role in ("asks", "offered")
    )
    feature_lists = block["features"].combine_chunks()
    row_indices, features = (
        pc.list_parent_indices(feature_lists).to_numpy(),
        feature_lists.flatten().to_numpy(),
    )
    weights = pc.list_flatten(block["weights"]).to_numpy()
    unique_features, counts = np.unique(features, return_counts=True)
    shared_features = unique_features[counts > 1]
    cosines = np.zeros((len(queries), len(candidates)))
    for start in range(0, len(shared_features), _BLOCK_FEATURES):
        columns = shared_features[start : start + _BLOCK_FEATURES]
        mask = np.isin(features, columns)
        matrix = np.zeros((block.num_rows, len(columns)))
        matrix[row_indices[mask], np.searchsorted(columns, features[mask])] = weights[
            mask
        ]
        cosines += matrix[queries] @ matrix[candidates].T

    cosines[queries[:, None] == candidates] = 0
    cosines.round(_DIGITS, out=cosines)
    query_indices = np.arange(len(queries))
    shape = (min(k, len(candidates)), len(queries))
    top_indices = np.zeros(shape, int)
    top_scores = np.zeros(shape)
    for rank in range(len(top_indices)):
        top_indices[rank] = cosines.argmax(axis=1)
        top_scores[rank] = cosines[query_indices, top_indices[rank]]
        cosines[query_indices, top_indices[rank]] = 0
    ranks, row_indices = np.nonzero(top_scores)
    ids = [
        block["id"].take(indices)
        for indices in (
            queries[row_indices],
            candidates[top_indices[ranks, row_indices]],
        )
    ]
    return pa.table([*ids, top_scores[ranks, row_indices]], names=_MATCH_SCHEMA.names)
