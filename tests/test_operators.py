"""Test generic operators against brute-force results on random data with nulls and duplicates."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, least, lit, when

from tallylake.errors import JobError, NotConvergedError
from tallylake.operators.components import connected_components
from tallylake.operators.conform import (
    conform_to_schema,
    nest_columns,
    nested_schema,
    union_by_name,
)
from tallylake.operators.dedup import keep_latest
from tallylake.operators.factors import fit_factors
from tallylake.operators.itemsets import frequent_itemsets
from tallylake.operators.joins import null_safe_join, lookup_join, salted_join
from tallylake.operators.neighbours import nearest_by_cosine
from tallylake.operators.ranking import (
    with_row_index,
    running_totals,
    stratified_sample,
    top_per_group,
)
from tallylake.schemas import DATE, INT, STRING, make_schema
from tallylake.session import collect_bounded
from tests.builders import has_same_rows, values

NULLABLE_SMALL_INTS = st.none() | st.integers(0, 2)
TRIPLES = st.lists(
    st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS),
    max_size=30,
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True)


@few_examples
@given(rows=TRIPLES, partitions=st.integers(1, 4))
def test_keep_latest_selects_max_row_regardless_of_partitioning(
    spark, rows, partitions
):
    sorted_rows = sorted(
        rows, key=lambda row: [-1 if val is None else val for val in row[::-1]]
    )
    expected = {row[0]: row for row in sorted_rows}
    df = spark.createDataFrame(rows, "key int, other int, time int").repartition(
        partitions
    )
    assert values(keep_latest(df, ["key"], ["time"])) == sorted(
        expected.values(), key=repr
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_and_broadcast_joins_match_standard_join(spark, configure, how):
    key = when(F.col("id") % 9 > 0, least(F.col("id") % 7, lit(3)))
    facts = spark.range(60).withColumn("key", key)
    dim = spark.sql(
        "FROM VALUES (3L, 'a'), (3, 'b'), (1, 'c'), (null, 'd') t(key, name)"
    )
    expected_df = facts.join(dim, "key", how)
    joined_dfs = [lookup_join(facts, dim, ["key"], how)]
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_dfs += [
        lookup_join(facts, dim, ["key"], how),
        salted_join(facts, dim, ["key"], how, 1),
    ]
    assert all(has_same_rows(df, expected_df.select(df.columns)) for df in joined_dfs)


@pytest.mark.parametrize("options", [{"how": "full"}, {"spread": 0}, {"on": []}])
def test_salted_join_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), **{"on": ["id"], **options})


def test_null_safe_join_matches_null_keys(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "key int")
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert values(joined_df) == [(1, 1), (None, 2), (None, 2)]


def test_conform_to_schema_selects_by_name_and_nulls_missing_or_invalid_values(spark):
    df = spark.createDataFrame([("x", "12.0", "never")], ["extra", "PRICE", "day"])
    assert values(
        conform_to_schema(df, make_schema(price=INT, brand=STRING, day=DATE))
    ) == [(12, None, None)]


def test_union_by_name_fills_missing_columns_with_nulls(spark):
    combined_df = union_by_name(
        spark.sql("SELECT 1 a, 2 b"), spark.sql("SELECT 3 c, 4 a")
    )
    assert values(combined_df) == [(1, 2, None), (4, None, 3)]


def test_nest_columns_builds_non_null_structs_from_null_fields(spark):
    df = spark.sql("SELECT int(null) a")
    layout = {"top": "a", "inner": {"b": "a", "c": None}}
    nested_df = nest_columns(df, layout)
    assert values(nested_df) == [(None, (None, None))]
    assert (
        nested_df.schema.simpleString()
        == nested_schema(df.schema, layout).simpleString()
    )


@pytest.mark.parametrize("count", [3, 1_200])
def test_top_per_group(spark, count):
    df = spark.range(4_000).withColumn("group", F.col("id") < 2)
    top_df = top_per_group(df, ["group"], [desc("id")], count, "rank")
    expected = {(1, 1), (0, 2)} | {(4_000 - rank, rank) for rank in range(1, count + 1)}
    assert set(values(top_df, "id", "rank")) == expected


def test_running_totals_are_exact_across_buckets_ties_and_beyond_int64(spark):
    amounts = [2**63 - 1, 2**63 - 2, *random.Random(1).choices(range(1, 300), k=400)]
    ranked = sorted(enumerate(amounts), key=lambda item: -item[1])
    sums = itertools.accumulate(amount for _, amount in ranked)
    expected = {
        (name, running, sum(amounts)) for (name, _), running in zip(ranked, sums)
    }
    rows = [(None, *item) for item in enumerate(amounts)] + [("other", -1, 7)]
    df = spark.createDataFrame(rows, "group string, name int, amount long")
    result_df = running_totals(df, ["group"], "amount", ["name"])
    assert set(values(result_df, "name", "running", "overall")) == expected | {
        (-1, 7, 7)
    }


def test_stratified_sample_depends_on_seed_not_row_order(spark):
    df = spark.range(300).withColumn("stratum", when(F.col("id") >= 3, 1))

    def collect_sample(input_df, seed):
        return values(stratified_sample(input_df, ["stratum"], ["id"], 10, seed))

    sample = collect_sample(df, 1)
    assert Counter(row[1:] for row in sample) == {(1, 297, 29.7): 10, (None, 3, 1.0): 3}
    assert collect_sample(df.orderBy(desc("id")), 1) == sample != collect_sample(df, 2)


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *[(500, leaf) for leaf in range(200, 260)],
        (900, 900),
    ]
    result = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert result == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(1)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 7))) for _ in range(60)]
    baskets += [list(range(25))] + [[1, 2, 3]] * 30
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 5)
        for subset in itertools.combinations(basket, size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = frequent_itemsets(
        spark.createDataFrame(rows, "basket int, item long"), 4, 4
    )
    expected = {subset: count for subset, count in subset_counts.items() if count >= 4}
    assert {tuple(items): count for items, count in result_df.collect()} == expected


def test_dense_baskets_are_counted_exactly(spark):
    baskets = [
        [item for item in range(16) if item != excluded] for excluded in range(16)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = frequent_itemsets(
        spark.createDataFrame(rows, "basket int, item long"), 3, 4
    )
    sets = [
        subset
        for size in range(1, 5)
        for subset in itertools.combinations(range(16), size)
    ]
    assert {tuple(items): n for items, n in result_df.collect()} == {
        s: 16 - len(s) for s in sets
    }


def test_row_index_is_ordered_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_df = with_row_index(spark.range(100).repartition(3), [desc("id")], "place")
    assert dict(indexed_df.collect()) == {row_id: 99 - row_id for row_id in range(100)}


def test_nearest_neighbours_are_accurate_and_independent_of_partitioning(
    spark, configure
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 50, (150, 20)) * (rng.random((150, 20)) < 0.15)
    vectors[:, 0] += vectors.sum(axis=1) == 0
    vectors[:50] = vectors[0]
    entries = [
        (str(row), int(col), int(vectors[row, col]))
        for row, col in zip(*vectors.nonzero())
    ]
    entries += [("alone", 99, 1), ("twin", 98, 1), ("other twin", 98, 5)]
    df = spark.createDataFrame(entries, "id string, feature long, weight long")
    result = nearest_by_cosine(df, 3, block=16).collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(
        nearest_by_cosine(df.repartition(5), 3, block=16).collect()
    ) == sorted(result)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T * (1 - np.eye(150))
    top_cosines = -np.sort(-cosines)[:, :3]
    scored = [row for row in result if row.id.isdigit()]
    assert {row.id for row in result if not row.id.isdigit()} == {"twin", "other twin"}
    assert (
        len({(row.id, row.peer) for row in scored})
        == len(scored)
        == (top_cosines > 0).sum()
    )
    for row in scored:
        assert row.similarity == pytest.approx(cosines[int(row.id), int(row.peer)])
    is_close = [
        row.similarity >= top_cosines[int(row.id), row.rank - 1] - 0.05
        for row in scored
    ]
    assert np.mean(is_close) >= 0.95


def test_nearest_neighbours_are_accurate_for_many_evenly_weighted_high_dimensional_vectors(
    spark,
):
    # Use more vectors than the audit samples, and far more than a first-pass block compares.
    rng, num_vectors = np.random.default_rng(1), 2_000
    nonzero_mask = rng.random((num_vectors, 258)).argsort(axis=1) < 35
    vectors = np.rint(100 * rng.lognormal(0, 0.3, nonzero_mask.shape)) * nonzero_mask
    entries = [
        (str(row), int(col), int(vectors[row, col]))
        for row, col in zip(*vectors.nonzero())
    ]
    df = spark.createDataFrame(entries, "id string, feature long, weight long")
    result = (
        nearest_by_cosine(df, 5, block=3).toPandas().astype({"id": int, "peer": int})
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T * (1 - np.eye(num_vectors))
    top_cosines = -np.sort(-cosines)[:, :5]
    assert len(set(zip(result.id, result.peer))) == len(result) == top_cosines.size
    np.testing.assert_allclose(result.similarity, cosines[result.id, result.peer])
    assert (
        np.mean(result.similarity >= top_cosines[result.id, result["rank"] - 1] - 0.05)
        >= 0.9
    )


def test_fit_factors_matches_marginal_totals_or_raises_not_converged(spark):
    rng = random.Random(1)
    cells = [
        (group, item, rng.randint(1, 9), rng.randint(1, 500))
        for group in range(30)
        for item in rng.sample(range(8), 2)
    ]
    df = spark.createDataFrame(
        [*cells, (99, 99, 1, 5)], "g int, i int, days long, units long"
    )
    result = fit_factors(df).toPandas()
    result["expected"] = result.exposure * result.group_factor * result.item_factor
    for group_col in ("group", "item"):
        totals = result.groupby(group_col).sum()
        np.testing.assert_allclose(totals.expected, totals.observed, rtol=0.004)
    with pytest.raises(NotConvergedError):
        fit_factors(df, max_sweeps=1)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(JobError):
        collect_bounded(spark.range(4), 3, "things")


def test_factors_are_unchanged_when_large_groups_span_tasks(spark):
    group_sizes = {"hot": 40, None: 12, "small": 5, "tiny": 2}
    rows = [
        (group, item, 1.0 + item % 3, 1.0 + item * size % 7)
        for group, size in group_sizes.items()
        for item in range(size)
    ]
    df = spark.createDataFrame(
        rows, "group string, item long, exposure double, observed double"
    )

    def collect_factors(task_cells):
        fitted = fit_factors(df, task_cells=task_cells).sort("group", "item").collect()
        return [
            factor for row in fitted for factor in (row.group_factor, row.item_factor)
        ]

    distributed_factors = collect_factors(10)
    assert len(distributed_factors) == 2 * len(rows)
    assert distributed_factors == pytest.approx(collect_factors(100))
