"""SimHash near-duplicate detection using a similarity join on a segment-popcount embedding.

A fingerprint is split into segments, and each segment is replaced by its popcount. The Manhattan
distance between two such vectors is a lower bound on the Hamming distance. The axes are assigned
round-robin to g groups; vectors within distance d differ in at most d groups, so they share a unit
cell in at least one grid over g - d groups. Candidate pairs in a cell are filtered by the Manhattan
bound and then verified by Hamming distance. More groups mean more grids but sparser cells, so g is
chosen from the number of fingerprints. The matches are the same for any g.

Fingerprints are deduplicated before the join. Skewed cells are split into tiles, and each pair of
tiles is compared in its own bucket. Tasks return a spanning forest of their matches, never all pairs.

Null texts are treated as empty. Texts without words have fingerprint 0, which matches like any
other. Every input row produces one output row. A component's id is null only if all of its doc_ids
are null.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tallylake.llm.arrays import changes, find_roots
from tallylake.llm.corpus import (
    DOC_KEY,
    make_arrow_udf,
    join_decisions,
    join_narrow,
    key_columns,
)
from tallylake.operators.components import connected_components
from tallylake.operators.tasks import (
    repartition_across_cores,
    register_pickle_by_value,
    task_count,
)
from tallylake.scratch import materialize

_BITS = 64
_SHINGLE_BATCH_SIZE = 65_535
_ROWS_PER_CALL = 100_000
# Shuffling a row costs about as much as comparing this many pairs.
_PAIRS_PER_ROW = 100


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate settings. ``segment_bits`` and ``tile_rows`` affect performance only."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    segment_bits: int = 2
    tile_rows: int = 512


def fingerprint(
    text: Column | str = "text", config: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    than the shingle size is treated as a single shingle.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        width = min(config.shingle_words, len(words))
        shingles = map(b" ".join, zip(*[words[shift:] for shift in range(width)]))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(config.seed)), "<u8"
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(np.frombuffer(b"".join(map(hash_text, contents)), "<i8"))

    return make_arrow_udf(lambda: hash_batch, "long")(text)


def cluster_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return one row per document with its doc_id, ``DOC_KEY``, fingerprint and component_id.

    The component_id is the smallest doc_id in the connected component. ``is_first`` marks the
    component's canonical document, along with any exact duplicates of that row.
    """
    hashed_docs = materialize(
        docs.select(
            "doc_id", *key_columns(), fingerprint("text", config).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *DOC_KEY)
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_spanning_edges(fingerprints.select("fingerprint"), config)
    components = connected_components(materialize(edges)).toDF("fingerprint", "centre")
    members = materialize(
        components.union(components.select("centre", "centre").distinct())
    )

    clustered = join_narrow(fingerprints, members, ["fingerprint"], "left")
    canonical_docs = (
        clustered.dropna(subset=["centre"])
        .groupBy("centre")
        .agg(F.min("first").alias("least"))
    )
    canonical_lookup = join_narrow(
        members, materialize(canonical_docs), ["centre"]
    ).select("fingerprint", "least")
    assignments = join_narrow(
        fingerprints, materialize(canonical_lookup), ["fingerprint"], "left"
    )
    assignments = materialize(
        assignments.select("fingerprint", coalesce("least", "first").alias("first"))
    )
    return join_narrow(hashed_docs, assignments, ["fingerprint"]).select(
        *hashed_docs.columns,
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each component, preserving all its columns."""
    canonical_keys = materialize(
        cluster_near_duplicates(docs, config)
        .filter("is_first")
        .groupBy(DOC_KEY)
        .count()
    )
    canonical_docs = join_decisions(docs, canonical_keys)
    if canonical_keys.filter(col("count") > 1).isEmpty():
        return canonical_docs.select("doc.*")
    row_num = row_number().over(
        Window.partitionBy(DOC_KEY).orderBy(xxhash64(to_json("doc")))
    )
    deduplicated = (
        canonical_docs.filter(col("count") > 1)
        .withColumn("turn", row_num)
        .filter(col("turn") == 1)
    )
    return (
        canonical_docs.filter(col("count") == 1)
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )


def embedding(column: str, segment_bits: int) -> Column:
    """Replace each segment with its popcount, encoded in unary.

    The Manhattan distance between two embeddings is then the popcount of their XOR.
    """
    mask = 2**segment_bits - 1
    segment_exprs = (
        f"shiftleft(shiftleft(1L, bit_count(({column} >>> {offset}) & {mask})) - 1, {offset})"
        for offset in range(0, _BITS, segment_bits)
    )
    return expr(" | ".join(segment_exprs))


def choose_grid_masks(num_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Return a bitmask of each grid's axes, using the group count with the lowest expected cost."""
    width = config.segment_bits
    distance = config.max_distance
    if width not in (2, 4, 8) or not 0 <= distance < _BITS // width:
        raise ValueError(
            "segments have 2, 4 or 8 bits, and must outnumber the greatest distance"
        )
    axes = [(2**width - 1) << offset for offset in range(0, _BITS, width)]
    collision_prob = math.comb(2 * width, width) / 4**width

    def estimate_cost(num_groups: int) -> float:
        neighbours = num_fingerprints * collision_prob ** (
            len(axes) * (num_groups - distance) / num_groups
        )
        return math.comb(num_groups, distance) * (_PAIRS_PER_ROW + neighbours / 2)

    best_num_groups = min(range(distance + 1, len(axes) + 1), key=estimate_cost)
    group_masks = [sum(axes[i::best_num_groups]) for i in range(best_num_groups)]
    masks = [
        sum(subset)
        for subset in itertools.combinations(group_masks, best_num_groups - distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges that transitively connect all distinct fingerprints within ``max_distance``."""
    num_fingerprints = fingerprints.count()
    masks = choose_grid_masks(num_fingerprints, config)
    points = fingerprints.withColumn(
        "point", embedding("fingerprint", config.segment_bits)
    )
    cell = xxhash64("mask", col("point").bitwiseAND(col("mask"))).alias("cell")
    cell_points = points.withColumn("mask", explode(lit(masks))).select(
        *points.columns, cell
    )

    tile_counts = cell_points.groupBy("cell").agg(
        ceil(count("*") / config.tile_rows).alias("tiles")
    )
    cell_points = join_narrow(
        cell_points, materialize(tile_counts.filter(col("tiles") > 2)), ["cell"], "left"
    )
    tile_id = pmod(xxhash64("fingerprint"), "tiles")
    other_tiles = array_remove(sequence(lit(0), col("tiles") - 1), tile_id)
    cell_points = cell_points.withColumn("other", explode_outer(other_tiles))
    bucket_key = xxhash64(
        "cell", least(tile_id, "other"), greatest(tile_id, "other")
    ).alias("meeting")

    num_udf_calls = max(
        num_fingerprints * len(masks) // _ROWS_PER_CALL,
        4 * task_count(fingerprints.sparkSession),
    )
    bucketed = cell_points.select("fingerprint", "point", bucket_key).withColumn(
        "call", pmod("meeting", lit(num_udf_calls))
    )
    register_pickle_by_value()
    return (
        repartition_across_cores(bucketed, "call")
        .groupBy("call")
        .applyInArrow(
            lambda table: _link_bucket_rows(table, config.max_distance),
            "one long, other long",
        )
    )


def _link_bucket_rows(table: pa.Table, max_distance: int) -> pa.Table:
    """Compare all pairs in each bucket (``meeting``) and return a spanning forest of the matches.

    Each iteration compares every row with the row ``step`` positions later in the same bucket.
    """
    table = table.sort_by("meeting")
    fingerprints, points = (
        table[name].to_numpy().view(np.uint64) for name in ("fingerprint", "point")
    )
    is_bucket_end = np.append(changes(table["meeting"].to_numpy())[1:], True)
    nodes, row_to_node = np.unique(fingerprints.view(np.int64), return_inverse=True)
    parents = np.arange(len(nodes))
    rows, step = np.flatnonzero(~is_bucket_end), 1
    while len(rows):
        matches = rows[
            np.bitwise_count(points[rows] ^ points[step:][rows]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + step])
            <= max_distance
        ]
        parents = _union_components(
            parents, row_to_node[matches], row_to_node[matches + step]
        )
        rows = rows[~is_bucket_end[step:][rows]]
        step = step + 1
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.table({"one": nodes[non_roots], "other": nodes[parents[non_roots]]})


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees of each pair. Every node points to its root on input and output."""
    while (roots_differ := parents[left] != parents[right]).any():
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        parents = find_roots(parents)
    return parents
