"""Test that pivotal sampling preserves inclusion probabilities and the total word count."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, repeat, when

from tallylake.llm.mixing import apply_mix, plan_mix, settle_blocks
from tests.llm.corpora import sort_rows


def test_preserves_block_word_count_and_inclusion_probabilities():
    sizes = np.array([1, 5, 20, 3, 9])
    probs = np.array([0.2, 0.9, 0.5, 0.35, 0.1])
    num_blocks = 8000
    columns = {
        "source_hash": np.zeros(5 * num_blocks, int),
        "block": np.repeat(np.arange(num_blocks), 5),
        "lot": np.random.default_rng(1).integers(-(2**63), 2**63, 5 * num_blocks),
        "size": np.tile(sizes, num_blocks),
        "rows": np.ones(5 * num_blocks, int),
        "chance": np.tile(probs, num_blocks),
    }
    rounded = (
        settle_blocks(pa.table(columns))["chance"].to_numpy().reshape(num_blocks, 5)
    )
    np.testing.assert_allclose(rounded @ sizes, probs @ sizes)
    np.testing.assert_allclose(rounded.mean(0), probs, atol=0.02)
    assert ((rounded > 0) & (rounded < 1)).sum(1).max() == 1


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    source = (
        when(col("id") < 10, "tiny").when(col("id") < 30, "unweighed").otherwise("hot")
    )
    text = repeat(lit("w "), (col("id") % 10 + 1).cast("int"))
    docs_df = spark.range(400).select(
        col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )
    weights_df = spark.createDataFrame(
        [("tiny", 1), ("hot", 1), ("absent", 5)], ["source", "weight"]
    )
    plan_df = plan_mix(docs_df, weights_df, block_rows=8)
    assert sort_rows(plan_df) == sort_rows(
        plan_mix(docs_df.repartition(7), weights_df, block_rows=8)
    )

    # Of the 2,200-word budget, "tiny" is capped at 3 epochs of 55 words; "hot" supplies the rest.
    mixed_df = apply_mix(docs_df, plan_df)
    word_counts = dict(
        mixed_df.groupBy("source").agg(F.sum(length("text") / 2)).collect()
    )
    assert mixed_df.columns == docs_df.columns and set(word_counts) == {"tiny", "hot"}
    assert word_counts["tiny"] == 165 and abs(word_counts["hot"] - 2035) <= 5
