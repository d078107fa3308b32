"""Deduplication to one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from tallylake.operators.grouping import split_skewed_keys
from tallylake.operators.layout import (
    DateSizes,
    fits_in_one_task,
    count_rows_per_date,
    assign_tasks,
)


def keep_latest(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that ranks highest by ``order_by`` (nulls lowest).

    Key comparison is null-safe. The remaining columns break ties, so the result is deterministic
    regardless of input order and partitioning. ``aggregates`` are computed over all rows of each
    key in the same pass and added as columns.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles only one row
    per task.
    """
    # Spark sorts by the grouping columns here. Codes share long prefixes, so leading with a
    # hash lets it resolve nearly every comparison on the eight-byte sort prefix.
    grouped = rows.groupBy(xxhash64(*key).alias("_key_hash"), *key)
    return _latest(grouped, rows.columns, key, order_by, aggregates)


def keep_latest_by_date(
    rows: DataFrame,
    date_sizes: DateSizes,
    key: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate report lines like ``keep_latest``, given approximate row counts per date.

    ``key`` must include the date. A single shuffle produces partitions small enough to sort in
    memory and leaves the result ordered by date and store, ready to write. Skewed date and store
    pairs that exceed one task's capacity are partially aggregated before their shuffle instead.
    """
    partition_key = ["date_reported", *(["store_code"] if "store_code" in key else key)]
    is_small = fits_in_one_task(sum(date_sizes.values()))
    regular, skewed = (
        (rows, None) if is_small else split_skewed_keys(rows, partition_key)
    )
    assigned, num_tasks = assign_tasks(regular, date_sizes, partition_key)
    group_columns = dict.fromkeys([*partition_key, *key, "_task"])
    grouped = assigned.repartitionById(num_tasks, "_task").groupBy(*group_columns)
    latest = _latest(grouped, rows.columns, key, order_by, aggregates)
    if skewed is None:
        return latest
    return latest.union(keep_latest(skewed, key, order_by, **aggregates))


def keep_latest_lines(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate report lines, partitioning by date unless they all fit in one task."""
    if fits_in_one_task(rows.count()):
        return keep_latest(rows, key, order_by, **aggregates)
    return keep_latest_by_date(
        rows, count_rows_per_date(rows), key, order_by, **aggregates
    )


def _latest(
    grouped: GroupedData,
    columns: Sequence[str],
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *columns]) if name not in key
    ]
    latest = grouped.agg(
        F.max(struct(*sort_columns)).alias("_latest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return latest.select(*key, "_latest.*", *aggregates).select(*columns, *aggregates)
