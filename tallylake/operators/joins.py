"""Join helpers that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

DEFAULT_SALT_BUCKETS = 10

# Join types that evaluate each left row independently, so the right side can be replicated.
_SALTABLE_JOIN_TYPES = ("left", "inner", "semi", "anti")
_FILTER_BITS = 1 << 24


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size comes from the plan's statistics, so no job runs. An unknown size counts as too large.
    Statistics do not see rows that an explode adds, so store such a table before asking.
    """
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` in bytes from the optimized plan's statistics."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits within the broadcast threshold."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join skewed rows to a much smaller table, broadcasting if it fits and salting otherwise.

    Null keys never match.
    """
    if fits_broadcast(table):
        return _left_columns_first(rows.join(broadcast(table), list(on), how), rows)
    return salted_join(rows, table, on, how, spread)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join with each key's rows distributed across ``spread`` salt buckets.

    ``table`` is replicated once per bucket, so it should be the smaller side. The salt is a hash of
    the row and its partition ID, so duplicate rows are distributed too and task retries are
    deterministic. Adaptive query execution (AQE) splits any partition that is still too large.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"a salted join is one of {_SALTABLE_JOIN_TYPES}, not {how!r}")
    if spread < 1 or not on:
        raise ValueError("a salted join needs a key and a spread of at least 1")
    salt_hash = xxhash64(spark_partition_id(), *rows.columns)
    salted = rows.withColumn("_salt", pmod(salt_hash, lit(spread)).cast("int"))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), lit(spread - 1))))
    return _left_columns_first(
        salted.join(replicated, [*on, "_salt"], how).drop("_salt"), rows
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on shared column names, treating null keys as equal, as ``groupBy`` does.

    Also use this to join a per-group aggregate back to its source rows. A plain join would reuse
    the aggregate's partitioning, and AQE splits a skewed partition only when both sides come
    directly from a shuffle. Null-safe keys force a separate shuffle of the aggregate.
    """
    key_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``other``, which must be unique on ``on``."""
    flagged = null_safe_join(rows, other.select(*on, lit(True).alias(flag_column)), on)
    return flagged.withColumn(flag_column, col(flag_column).isNotNull())


def split_by_match(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``other`` and definite non-matches (null-safe).

    The keys of ``other`` are broadcast as a fixed-size Bloom filter to avoid shuffling ``rows``.
    """
    bit_index = pmod(xxhash64(*on), lit(_FILTER_BITS)).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    keys = other.select([col(name).cast(rows.schema[name].dataType) for name in on])
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.filter(may_match).select(rows.columns), joined.filter(
        ~may_match
    ).select(rows.columns)


@dataclass(frozen=True)
class Dimension:
    """A dimension table, joined to a fact table on the shared ``key`` columns."""

    name: str
    rows: DataFrame
    key: tuple[str, ...]


def star_join(facts: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Left-join each dimension. Null keys never match, and duplicate keys fan out rows.

    A dimension too large to broadcast has high key cardinality, so it is not salted: AQE splits
    the few skewed partitions. It uses a shuffle hash join to avoid sorting the fact table.
    """
    for dimension in dimensions:
        join_hint = "broadcast" if fits_broadcast(dimension.rows) else "shuffle_hash"
        joined = facts.join(dimension.rows.hint(join_hint), list(dimension.key), "left")
        facts = _left_columns_first(joined, facts)
    return facts


def _left_columns_first(joined: DataFrame, left: DataFrame) -> DataFrame:
    return joined.select(*dict.fromkeys([*left.columns, *joined.columns]))
