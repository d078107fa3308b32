"""Exact top-k inner-product search over a forest of M-trees, stored as a table of pages.

Vectors are hash-partitioned by row id into shards of bounded size, so duplicate vectors do not
cause skew, and one tree is built per shard. Each block of queries is searched against each tree in
a task, and the per-tree results are merged into a global top k for each query.

Rows with a null id or vector are ignored. Shorter vectors are zero-padded. Duplicate rows are
treated as separate candidates and separate queries. Ties are broken by the smaller id. Vectors are
never dropped because of their norm: the search fails if a result score does not fit in 64 bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallylake.llm.mtree import SCORE_LIMIT, Page, Search, build_tree
from tallylake.operators.ranking import top_per_group
from tallylake.operators.tasks import repartition_across_cores, register_pickle_by_value
from tallylake.scratch import materialize

_PAGE_SCHEMA = """shard int, sphere double, page int, is_leaf boolean, targets array<long>,
    vectors array<long>, radii array<double>, parent_distances array<double>"""
_HIT_SCHEMA = pa.schema(dict.fromkeys(["row", "query_id", "id", "score"], pa.int64()))
_QUERY_BATCH_SIZE = 2048


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise a vector by applying ``floor(scale * x)`` to each component.

    Returns null if any component is null or non-finite. Otherwise, raises an error if a component
    does not fit in 64 bits.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = raise_error(
            format_string("component %s does not fit in 64 bits", scaled)
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow_error)

    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(is_finite, transform(vector, quantise_component))


def build_index(
    vectors: DataFrame, shard_rows: int = 32_768, page_entries: int = 64
) -> DataFrame:
    """Build and materialize the index pages for rows of (id, vector) with integer vectors."""
    if page_entries < 2:
        raise ValueError("a page must hold at least two entries")

    def build_shard(shard_key: tuple, rows: pa.Table) -> pa.Table:
        pages, sphere = build_tree(
            rows["id"].to_numpy(), _to_matrix(rows["vector"]), page_entries
        )
        columns = dict(zip(Page._fields, map(list, zip(*pages))))
        columns["vectors"] = [matrix.ravel() for matrix in columns["vectors"]]
        page_ids = np.arange(len(pages), dtype=np.int32)
        shard_columns = {
            "shard": pa.repeat(shard_key[0], len(pages)),
            "sphere": [sphere] * len(pages),
        }
        return pa.table({**shard_columns, "page": page_ids, **columns})

    register_pickle_by_value()
    df = _assign_row_ids(vectors)
    num_shards = max(
        -(-df.count() // shard_rows), df.sparkSession.sparkContext.defaultParallelism
    )
    sharded_df = repartition_across_cores(
        df.withColumn("shard", _hash_bucket(num_shards)), "shard"
    )
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(build_shard, _PAGE_SCHEMA)
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` matches for each (id, vector) query as (query_id, rank, id, score).

    If ``skip_own`` is set, rows with the same id as the query are excluded from its results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = _search_tree(pages, query_block, k, skip_own) if pages.num_rows else []
        return pa.Table.from_batches(hits, _HIT_SCHEMA)

    register_pickle_by_value()
    query_rows = _assign_row_ids(queries)
    num_blocks = max(-(-query_rows.count() // block_rows), 1)
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    trees = index.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    query_rows = query_rows.withColumn("block", _hash_bucket(num_blocks))
    query_rows = query_rows.withColumn(
        "shard", explode(sequence(lit(0), lit(max_shard)))
    )
    trees, query_rows = (
        repartition_across_cores(df, "shard", "block").groupBy("shard", "block")
        for df in (trees, query_rows)
    )
    hits_df = trees.cogroup(query_rows).applyInArrow(
        search_shard, "row long, query_id long, id long, score long"
    )
    top_k_df = top_per_group(hits_df, ["row"], [desc("score"), "id"], k, "rank")
    error_msg = format_string(
        "the product of %d and %d does not fit in 64 bits", "query_id", "id"
    )
    score = when(F.abs("score") < SCORE_LIMIT, col("score")).otherwise(
        raise_error(error_msg)
    )
    return top_k_df.select("query_id", "rank", "id", score.alias("score"))


def _search_tree(
    table: pa.Table, query_block: pa.Table, k: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    table = table.sort_by("page")
    pages = [
        Page(*values)
        for values in zip(*[table[name].to_numpy() for name in Page._fields])
    ]
    dim = len(pages[0].vectors) // len(pages[0].targets)
    pages = [p._replace(vectors=p.vectors.reshape(len(p.targets), dim)) for p in pages]
    for start in range(0, query_block.num_rows, _QUERY_BATCH_SIZE):
        batch = query_block.slice(start, _QUERY_BATCH_SIZE)
        row_ids = batch["row"].to_numpy()
        query_ids = batch["id"].to_numpy()
        search = Search(
            _to_matrix(batch["vector"]),
            query_ids if skip_own else None,
            k,
            table["sphere"][0].as_py(),
        )
        hit_mask = search.run(pages).found
        query_idx = np.nonzero(hit_mask)[0]
        columns = [
            row_ids[query_idx],
            query_ids[query_idx],
            search.ids[hit_mask],
            search.scores[hit_mask],
        ]
        yield pa.record_batch(columns, schema=_HIT_SCHEMA)


def _assign_row_ids(vectors: DataFrame) -> DataFrame:
    """Materialize the rows without nulls, adding a unique row id to distinguish duplicates."""
    typed_df = vectors.select(
        monotonically_increasing_id().alias("row"),
        col("id").cast("long"),
        col("vector").cast("array<long>"),
    )
    return materialize(
        typed_df.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("row"), lit(num_buckets)).cast("int")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
