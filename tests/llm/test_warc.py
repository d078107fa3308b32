"""Tests for the WARC data source on its own output and on third-party archives."""

import datetime as dt
import gzip
import io

import pytest
from pyspark import TaskContext
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from tallylake.llm.warc import build_page_records, read_warc, write_warc
from tallylake.llm.warc_format import pack_record, read_records
from tallylake.llm.warc_source import WarcReader
from tests.llm.corpora import sort_rows, generate_text

WARC_SCHEMA = "page_id long, record_type string, target_uri string, payload binary"
ROWS = [
    (
        n,
        ("response", "request", "metadata")[n % 3],
        f"http://example.org/{n}" if n % 7 else None,
        b"%d" % n * 99,
    )
    for n in range(60)
]


def foreign(block, *fields):
    return b"\r\n".join(
        [b"WARC/1.0", *fields, b"content-length: %d" % len(block), b"", block, b"", b""]
    )


def read_partitions_locally(path, schema, *filters, **options):
    reader = WarcReader({"path": str(path), **options}, StructType.fromDDL(schema))
    assert not reader.pushFilters(list(filters))
    partitions = [
        [r for batch in reader.read(partition) for r in batch.to_pylist()]
        for partition in reader.partitions()
    ]
    return [[tuple(row.values()) for row in partition] for partition in partitions]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    write_warc(
        spark.createDataFrame(ROWS, WARC_SCHEMA).coalesce(1),
        str(folder),
        file_bytes=3000,
    )
    return folder


@pytest.mark.parametrize("size", [10, 700, 10**9])
def test_each_record_belongs_to_exactly_one_partition(archive, size):
    partitions = read_partitions_locally(archive, WARC_SCHEMA, partition_bytes=size)
    assert len(list(archive.glob("*.warc.gz"))) == 3
    assert sort_rows(sum(partitions, [])) == sort_rows(ROWS) and (
        len(partitions) > 3
    ) == (size < 3000)


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('request', 'metadata') AND page_id >= 50",
        "target_uri NOT LIKE '%1' AND page_id NOT IN (3, 4)",
        "target_uri IS NULL AND (length(payload) > 99 OR page_id = 0)",
    ],
)
def test_filter_pushdown_matches_sql_semantics(spark, archive, condition):
    expected_df = spark.createDataFrame(ROWS, WARC_SCHEMA).filter(condition)
    assert sort_rows(
        read_warc(spark, str(archive), WARC_SCHEMA, condition)
    ) == sort_rows(expected_df)


def test_pushed_filters_do_not_leak_between_queries(spark, archive):
    records_df = read_warc(spark, str(archive), WARC_SCHEMA, "page_id < 30")
    union_df = records_df.filter("page_id < 10").union(
        records_df.filter("page_id >= 10")
    )
    assert sort_rows(union_df) == sort_rows(records_df) == sort_rows(ROWS[:30])


def test_filtered_or_pruned_payload_is_not_decompressed(spark, tmp_path):
    # The first record's block is deliberately corrupted for the test.
    corrupted = pack_record({"WARC-Type": "request"}, generate_text(1, 9000).encode())
    corrupted = corrupted[:9000] + bytes(100) + corrupted[9100:]
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + pack_record({"WARC-Type": "response"}, b"ok")
    )
    schema = "record_type string, payload binary"
    responses_df = read_warc(spark, str(tmp_path), schema, "record_type = 'response'")
    assert sort_rows(responses_df) == [("response", b"ok")]
    assert read_partitions_locally(tmp_path, "record_type string") == [
        [("request",), ("response",)]
    ]
    with pytest.raises(OSError, match="a.warc.gz is damaged"):
        read_partitions_locally(tmp_path, schema)


@pytest.mark.parametrize("packing", ["plain", "members", "whole"])
def test_reads_third_party_archives(spark, tmp_path, packing):
    body = gzip.compress(b"<p>hi</p>")
    chunks = b"4;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (body[:4], len(body) - 4, body[4:])
    headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    records = [
        foreign(generate_text(1, 9000).encode(), b"WARC-Type: warcinfo"),
        foreign(
            headers + chunks,
            b"warc-type:\r\n response",
            b"Content-Type: application/http",
        ),
        foreign(b"", b"WARC-Type: resource", b"WARC-Page-ID: not a number"),
    ]
    members = {"plain": [], "members": records, "whole": [b"".join(records)]}[packing]
    path = tmp_path / ("a.warc.gz" if members else "a.warc")
    path.write_bytes(b"".join(map(gzip.compress, members) if members else records))
    actual = read_partitions_locally(
        path, WARC_SCHEMA, ds.Not(ds.EqualTo(("record_type",), "warcinfo"))
    )
    assert actual == [
        [(None, "response", None, b"<p>hi</p>"), (None, "resource", None, b"")]
    ]


@pytest.mark.parametrize("pack", [foreign, lambda block: pack_record({}, block)])
def test_detects_truncated_file_when_skipping_payloads(pack):
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(pack(generate_text(1, 9000).encode())[:-100])))


def test_writes_response_and_revisit_records_as_standard_gzip(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "same"), (2, "b", "same")], ["page_id", "url", "html"]
    )
    write_warc(
        build_page_records(pages_df, dt.datetime(2026, 1, 1, tzinfo=dt.UTC)),
        str(tmp_path),
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC/1.1\r\n")
        == content.count(b"WARC-Date: 2026-01-01T00:00:00Z")
        == 2
    )
    assert (
        content.count(b"same")
        == content.count(b"WARC-Refers-To-Target-URI: b\r\n")
        == 1
    )
    response, revisit = read_warc(spark, str(tmp_path)).sort("record_type").collect()
    assert revisit.refers_to == response.record_id == response.headers["warc-record-id"]


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    df = spark.createDataFrame(ROWS, WARC_SCHEMA).coalesce(2)
    write_warc(df.mapInArrow(fail_once, WARC_SCHEMA), str(tmp_path), file_bytes=500)
    assert sort_rows(
        sum(read_partitions_locally(tmp_path, WARC_SCHEMA), [])
    ) == sort_rows(ROWS)
