"""Deterministic hashes for digests, sampling and fold assignment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, xxhash64


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash of the given columns.

    Spark's hash functions skip nulls, so (null, 'a') and ('a', null) would collide.
    Hashing a null indicator with each column distinguishes them.
    """
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return xxhash64(lit(seed), *hash_inputs)
