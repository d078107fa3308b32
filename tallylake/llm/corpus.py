"""Shared helpers for reading text and joining operator decisions back to documents.

Operators compute decisions on narrow rows to avoid shuffling the text. The join key is
``DOC_KEY``, the hashes of doc_id and text, so null and duplicate ids need no special handling.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallylake.llm.arrays import iter_chunk_slices
from tallylake.operators.joins import fits_broadcast, estimate_size_bytes
from tallylake.operators.tasks import register_pickle_by_value
from tallylake.sources.snapshot import table_path

DOC_KEY = ["id_hash", "text_hash"]

_CHUNK_SIZE = 1024 * 1024


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the table ``<name>.parquet`` in a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file to avoid a one-task job."""
    docs = read_corpus_table(spark, folder, "documents")
    if (
        len(docs.inputFiles()) == 1
        and estimate_size_bytes(docs) <= spark._jconf.filesMaxPartitionBytes()
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions for a documents table."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def join_narrow(
    df: DataFrame, narrow_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a materialised narrow table, unique on ``on``, without sorting the wide rows.

    ``narrow_df`` is broadcast if it is small enough. Otherwise a shuffle hash join is used, and
    adaptive query execution splits any skewed partitions of ``df``.
    """
    strategy = "broadcast" if fits_broadcast(narrow_df) else "shuffle_hash"
    return df.join(narrow_df.hint(strategy), on, how)


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Pack each document into a ``doc`` struct and join materialised decisions on ``DOC_KEY``."""
    return join_narrow(
        docs.select(struct("*").alias("doc"), *key_columns()), decisions, DOC_KEY, how
    )


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``doc`` struct, replacing its text and updating n_chars if present."""
    docs = df.select(col("doc").withField("text", text).alias("doc")).select("doc.*")
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


def make_arrow_udf(
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    chunk_size: int = _CHUNK_SIZE,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that processes each batch in chunks.

    Each task calls ``factory`` once and applies the returned function to about ``chunk_size``
    bytes of whole texts at a time, so working memory is independent of Spark's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = factory()
        for batch in batches:
            for chunk in iter_chunk_slices(batch, chunk_size):
                yield transform(batch[chunk])
            pa.default_memory_pool().release_unused()

    register_pickle_by_value()
    return arrow_udf(process_batches, return_type)
