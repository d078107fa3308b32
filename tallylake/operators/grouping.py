"""Aggregation over high-cardinality keys, most of which have only one or two rows.

Partial aggregation does not shrink the shuffle for such keys, and makes each task buffer its entire
input. Rows are therefore shuffled unaggregated, and only the few skewed keys are pre-aggregated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallylake.operators.layout import fits_in_one_task, estimate_task_count

_HASH_BUCKETS = 16_384


def split_skewed_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those whose keys fit in one task and skewed rows (``None`` if absent).

    Rows are counted in a fixed number of hash buckets. All rows of a key end up on the same side.
    """
    bucket = pmod(xxhash64(*key), lit(_HASH_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    baseline = 2 * sum(bucket_sizes.values()) // _HASH_BUCKETS
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if not fits_in_one_task(size - baseline)
    ]
    if not skewed_buckets:
        return df, None
    return df.filter(~bucket.isin(skewed_buckets)), df.filter(
        bucket.isin(skewed_buckets)
    )


def reduce_in_bounded_partitions(
    df: DataFrame, key: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to ``df``, keeping per-task memory bounded regardless of row count.

    ``reduce_fn`` must group by ``key``, and may group by additional columns.
    """
    row_count = df.count()
    if fits_in_one_task(row_count):
        return reduce_fn(df)
    regular, skewed = split_skewed_keys(df, key)
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    reduced = reduce_fn(regular.repartition(num_tasks, *key))
    return (
        reduced
        if skewed is None
        else reduced.union(reduce_fn(skewed)).repartition(num_tasks, *key)
    )
