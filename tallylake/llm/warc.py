"""Read WARC archives, and write web pages to WARC files with payload deduplication.

A null html becomes an empty payload, and a null url omits the target URI. Among pages with the same
payload, the one with the largest page_id becomes the response record and the rest become revisit
records. A null page_id sorts lowest, and ties are broken by the greatest url. Every input row
produces a record. Exact duplicate rows produce identical records with the same record id.
"""

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    nvl,
    regexp_replace,
    sha1,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
)

from tallylake.llm.corpus import join_narrow
from tallylake.llm.spans import bind
from tallylake.llm.warc_source import RECORD_SCHEMA, WarcDataSource
from tallylake.operators.tasks import register_pickle_by_value
from tallylake.scratch import materialize
from tallylake.sources.filesystem import HadoopPath

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The base32 alphabets used by ``conv`` and by RFC 4648, respectively.
_PLAIN_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | str = "true",
) -> DataFrame:
    """Read records from a WARC file or directory. See ``warc_source`` for the columns.

    Only ``where`` is pushed down to the source; later filters are not. Spark 4.1 caches the last
    filters pushed down to a loaded Python source, and would apply them to other queries too.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").schema(schema)
    records = reader.options(
        partition_bytes=spark._jconf.filesMaxPartitionBytes(),
        min_partitions=spark.sparkContext.defaultParallelism,
    ).load(HadoopPath(spark, path).qualified())
    # Pushdown barrier: the optimiser never moves a filter past one it considers non-deterministic.
    return records.filter(where).filter(spark_partition_id() >= 0)


def write_warc(records: DataFrame, output_dir: str, file_bytes: int = 10**9) -> None:
    """Append records to a directory as gzipped WARC files of up to roughly ``file_bytes`` each."""
    _register_data_source(records.sparkSession)
    writer = (
        records.write.format("warc").mode("append").option("file_bytes", file_bytes)
    )
    writer.save(HadoopPath(records.sparkSession, output_dir).qualified())


def build_page_records(
    pages: DataFrame, captured_at: dt.datetime, revisit_from_bytes: int = 0
) -> DataFrame:
    """Build one WARC record per row of (page_id, url, html).

    Payloads smaller than ``revisit_from_bytes`` are not deduplicated.
    """
    payload = nvl("html", lit("")).cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    originals_df = (
        df.filter(length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
    )
    originals_df = materialize(originals_df.filter(col("pages") > 1).drop("pages"))
    df = join_narrow(df, originals_df, ["content"], "left")

    page = struct("page_id", "url")
    original = col("original")
    is_revisit = nvl(original != page, lit(False))
    date = lit(captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page, date).alias("record_id"),
        date.alias("date"),
        col("url").alias("target_uri"),
        "page_id",
        concat(lit("sha1:"), payload_digest("payload")).alias("payload_digest"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        when(is_revisit, _record_id(original, date)).alias("refers_to"),
        when(is_revisit, original["url"]).alias("refers_to_target_uri"),
        when(is_revisit, date).alias("refers_to_date"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEAD), length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest of a payload as uppercase base32."""

    def hex_to_base32(digest: Column) -> Column:
        groups = [
            lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
            for pos in (1, 11, 21, 31)
        ]
        return translate(concat(*groups), _PLAIN_DIGITS, _BASE32_DIGITS)

    return bind(sha1(payload), hex_to_base32)


def _record_id(page: Column, date: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    digest = md5(concat(to_json(page), date, F.hex("content")))
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _register_data_source(spark: SparkSession) -> None:
    register_pickle_by_value()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
