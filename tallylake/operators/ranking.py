"""Top-N per group, row indexing, running totals and stratified sampling."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallylake.functions.hashing import row_hash
from tallylake.operators.joins import null_safe_join
from tallylake.scratch import materialize

_BUCKETS_PER_GROUP = 256
_BANDS_PER_DOUBLING = 32


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Each task keeps only its local top rows before the shuffle, so skewed groups add no cost.
    Spark disables this optimization for large ``n``; groups are then pre-filtered per hash bucket.
    """

    def take_top_n(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_column, row_number).filter(
            col(rank_column) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df, *group_by, pmod(xxhash64(*df.columns), lit(_BUCKETS_PER_GROUP))
        )
    return take_top_n(df, *group_by)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Add a zero-based row index in a total order, without moving all rows to one partition.

    The sorted rows are materialized. Only each range partition's first ID and size are collected.
    """
    id_columns = {
        "_range": spark_partition_id(),
        index_column: monotonically_increasing_id(),
    }
    sorted_df = materialize(df.sort(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(index_column), count("*")).collect()
    )
    starts = itertools.accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = {
        partition: start - first_id
        for (partition, first_id, _), start in zip(partition_stats, starts)
    }
    offset_array = lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )
    return sorted_df.withColumn(
        index_column, col(index_column) + offset_array[col("_range")]
    ).drop("_range")


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add exact per-group ``running`` and ``overall`` sums of a positive integer, largest first.

    Each group is split into bands of similar values, each with its own window partition. Only the
    band totals, about two thousand at most, are processed in a single task.
    """
    decimal_value = col(value_column).cast("decimal(20, 0)")
    band_keys = [*group_by, "_band"]
    banded = df.withColumn("_band", floor(log2(value_column) * _BANDS_PER_DOUBLING))
    group_window = Window.partitionBy(*group_by)
    cumulative_band_total = F.sum("_total").over(group_window.orderBy(desc("_band")))
    band_totals = (
        banded.groupBy(band_keys)
        .agg(F.sum(decimal_value).alias("_total"))
        .withColumn("_before", cumulative_band_total - col("_total"))
        .withColumn("overall", F.sum("_total").over(group_window))
    )
    running_in_band = F.sum(decimal_value).over(
        Window.partitionBy(band_keys).orderBy(desc(value_column), *tiebreakers)
    )
    running = (col("_before") + running_in_band).alias("running")
    return null_safe_join(banded, band_totals, band_keys).select(
        *df.columns, running, "overall"
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum, adding ``stratum_rows`` and ``weight``.

    Rows are selected by a seeded hash of their unique ``key``, so sampling is uniform within a
    stratum and the same seed selects the same rows regardless of input order.
    """
    hashed = df.withColumn("_lot", row_hash(key, seed))
    sampled = top_per_group(
        hashed, strata, ["_lot", *key], sample_size, "_draw"
    ).select(df.columns)
    stratum_counts = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return null_safe_join(sampled, stratum_counts, strata).withColumn("weight", weight)
