"""Mix sources to target weights using dependent rounding (pivotal sampling).

If a source's target is 1.4 times its word count, every document is included once, plus a second
time with probability 0.4. With independent draws, the error would grow with the size of the source.
Instead, documents with fractional probabilities are paired, and expected word count is randomly
transferred within each pair until one probability is 0 or 1. This preserves each document's
inclusion probability and the pair's total expected word count. Pairing repeats, first within blocks
of a source and then up a tree of blocks, until at most one fractional probability per source
remains, which is rounded to the nearest integer. Each source therefore ends up within half a
document of its target.

Null text has a word count of 0, and a null source is treated like any other source. Rows with the
same doc_id, source and text are sampled as one document of their combined size and get the same
number of copies. All randomness comes from seeded row hashes, so results are deterministic
regardless of partitioning.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    nvl,
    pmod,
    regexp_count,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallylake.llm.arrays import changes, mix64
from tallylake.llm.corpus import DOC_KEY, join_narrow, key_columns
from tallylake.operators.joins import null_safe_join
from tallylake.operators.ranking import with_row_index
from tallylake.operators.tasks import register_pickle_by_value
from tallylake.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_KEY = [*DOC_KEY, "source_hash"]


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, ordering sources by code point with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight_index = (col("place") % len(weight_cycle)).cast("int")
    return sources.select(
        "source", lit([float(w) for w in weight_cycle])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    block_rows: int = 2048,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The word budget, ``share`` of the total word count, is allocated according to ``weights``
    (source, weight). Each source is capped at ``max_epochs`` times its size, and sources without
    a weight contribute nothing. Each plan row represents ``rows`` identical documents and contains
    their doc_id, source and size, along with the source_size and target of their source.
    """
    if block_rows < 2:
        raise ValueError("a block must hold at least two rows")
    doc_sizes = docs.select(
        "doc_id", "source", *_sampling_key_columns(), word_count().alias("size")
    )
    sampling_units = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("rows"))
    )
    targets = compute_source_targets(sampling_units, weights, share, max_epochs)
    max_source_units, total_units = targets.agg(F.max("units"), F.sum("units")).first()

    epochs = nvl(try_divide("target", "source_size"), lit(0.0))
    row_hash = xxhash64(lit(seed), *_SAMPLING_KEY)
    candidates = join_narrow(
        sampling_units, materialize(targets), ["source_hash"]
    ).withColumns(
        {
            "whole": floor(epochs),
            "chance": epochs - floor(epochs),
            "lot": row_hash,
            "block": pmod(row_hash, ceil(col("units") / block_rows)),
        }
    )
    rounded = _round_hierarchically(
        candidates, max_source_units or 0, total_units or 0, block_rows
    )
    copies = (col("whole") + rint("chance")).cast("int").alias("copies")
    return rounded.select(*sampling_units.columns, "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the planned number of copies of each document, preserving all columns."""
    copy_counts = materialize(
        plan.filter(col("copies") > 0).select(*_SAMPLING_KEY, "copies")
    )
    sampled = join_narrow(
        docs.select(struct("*").alias("doc"), *_sampling_key_columns()),
        copy_counts,
        _SAMPLING_KEY,
    )
    return sampled.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")


def compute_source_targets(
    sampling_units: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count, redistributing the excess from capped sources."""
    source_sizes = sampling_units.groupBy("source", "source_hash").agg(
        F.sum(col("size") * col("rows")).alias("source_size"), count("*").alias("units")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        null_safe_join(source_sizes, weights, ["source"]).fillna(0.0, ["weight"])
    )
    cap = col("source_size") * max_epochs

    # The set of capped sources can only grow, so the loop terminates.
    allocation, prev_capped_count = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        capped_count, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        allocation = (
            float(total_words * share - capped_words) * col("weight") / uncapped_weight
        )
        prev_capped_count = capped_count
    target = least(allocation, cap.cast("double")).alias("target")
    return sources.select("source_hash", "source_size", "units", target)


def _sampling_key_columns() -> list[Column]:
    return [*key_columns(), xxhash64("source").alias("source_hash")]


def _round_hierarchically(
    df: DataFrame, max_source_units: int, total_units: int, fan_in: int
) -> DataFrame:
    """Round each block and pass any remaining fractional row up to its parent block."""
    register_pickle_by_value()
    # Bucket small sources together to avoid one UDF call per source.
    bucket = pmod(
        xxhash64("source_hash", "block"), lit(4 * (total_units // fan_in + 1))
    )
    is_fractional = (col("chance") > 0) & (col("chance") < 1) & (col("size") > 0)
    rounded_dfs = []
    num_blocks = math.ceil(max_source_units / fan_in)
    while True:
        df = df.withColumn("group", bucket)
        df = materialize(
            df.groupBy("group").applyInArrow(settle_blocks, df.schema.toNullable())
        )
        if num_blocks <= 1:
            return reduce(DataFrame.union, rounded_dfs, df)
        rounded_dfs.append(df.filter(~is_fractional))
        df = df.filter(is_fractional).withColumn("block", floor(col("block") / fan_in))
        num_blocks = math.ceil(num_blocks / fan_in)


def settle_blocks(table: pa.Table) -> pa.Table:
    """Apply pairwise pivotal rounding until each block has at most one fractional probability."""
    source_hash, block, row_hash = (
        table[name].to_numpy() for name in ("source_hash", "block", "lot")
    )
    word_counts = (table["size"].to_numpy() * table["rows"].to_numpy()).astype(float)
    probabilities = table["chance"].to_numpy().copy()
    mass = probabilities * word_counts
    pending = np.lexsort((row_hash, block, source_hash))
    while True:
        pending = pending[(mass[pending] > 0) & (mass[pending] < word_counts[pending])]
        positions = np.arange(len(pending))
        is_block_start = changes(source_hash[pending], block[pending])
        offset_in_block = positions - np.maximum.accumulate(positions * is_block_start)
        pair_starts = np.flatnonzero(
            (offset_in_block[:-1] % 2 == 0) & ~is_block_start[1:]
        )
        if not len(pair_starts):
            break
        left = pending[pair_starts]
        right = pending[pair_starts + 1]
        max_increase = np.minimum(word_counts[left] - mass[left], mass[right])
        max_decrease = np.minimum(mass[left], word_counts[right] - mass[right])
        uniform_draw = (
            mix64(mix64(row_hash[left]) ^ row_hash[right].view(np.uint64)) / 2.0**64
        )
        left_increases = uniform_draw * (max_increase + max_decrease) < max_decrease
        receiver = np.where(left_increases, left, right)
        donor = np.where(left_increases, right, left)
        pair_mass = mass[left] + mass[right]
        mass[receiver] = np.minimum(word_counts[receiver], pair_mass)
        mass[donor] = pair_mass - mass[receiver]
    np.divide(mass, word_counts, out=probabilities, where=word_counts > 0)
    return table.set_column(
        table.column_names.index("chance"), "chance", pa.array(probabilities)
    )
