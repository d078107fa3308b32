"""Test data and helpers for small corpus tables."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

LONG, TEXT = pa.int64(), pa.string()
TABLE_SCHEMAS = {
    "documents": {"doc_id": LONG, "text": TEXT, "source": TEXT},
    "labels": {"doc_id": LONG, "toxic": pa.int32()},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
}
# Column names the operators use internally. Added to every table to expose name collisions.
CONFLICTING_COLUMN_NAMES = """doc id_hash text_hash row rows score size lot spans fingerprint count start content
    copies kept id ids vector payload part evidence source_hash toxic _salt odd.name""".split()


def generate_text(seed, num_words):
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo en an or th st é".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def write_corpus(folder, **tables):
    for table_name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(table_name, [])
        arrays = {
            name: pa.array(["extra"] * len(rows), TEXT)
            for name in CONFLICTING_COLUMN_NAMES
        }
        for i, (column, dtype) in enumerate(schema.items()):
            arrays[column] = pa.array([row[i] for row in rows], dtype)
        pq.write_table(pa.table(arrays), folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(folder, name):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(TABLE_SCHEMAS[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def sort_rows(rows):
    """Return the rows as tuples in a null-safe sort order for comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


# All addresses, numbers and credentials here are synthetic test data.
_PII_TEXT = (
    "😀 é ann@example.org+bo@example.org 10.0.0.255.7 1.2.3.256 "
    "4111-1111 1111 1111 x +1 (555) 010-99"
)
_SECRET_TEXT = "😀 API_KEY': 'abcdef0123456789ab' toKen=abcdefghijklm é AKIAABCDEFGHIJKLMN0 passwd=short"
_LONG_TEXT = generate_text(1, 30_000)

EDGE_CASE_TABLES = {
    "documents": [
        (0, None, "a"),
        (1, "", None),
        (2, " \t\n", "b"),
        (3, "One", "b"),
        (4, _PII_TEXT, "é"),
        (5, _SECRET_TEXT, "Z"),
        (6, _LONG_TEXT, "a"),
        (7, _LONG_TEXT[50_000:] + " tail", "a"),
        (8, generate_text(2, 200), None),
        (8, generate_text(2, 200), None),
        (9, generate_text(3, 80), "b"),
        (9, generate_text(4, 80), "b"),
        (None, generate_text(3, 80), "b"),
        (None, None, None),
        (10, "a" * 5_000 + " " + "1 " * 5_000 + "a@" + "b." * 5_000, "a"),
        (
            -11,
            "ΟΔΟΣ İ é x\xa0y\x1cz\0 it's <|endoftext|>A<|startoftext|> 12½ 日本語",
            "Z",
        ),
        (2**40, generate_text(2, 200).upper(), ""),
    ],
    "labels": [(0, 1), (3, 0), (3, 1), (4, None), (None, 1), (8, 0), (9, 0), (404, 1)],
    "embeddings": [
        *[(vec_id, [0.5, -0.25]) for vec_id in (0, 7, 5, 3, 3, 9, 11, 200, 200)],
        (50, [0.0, 0.0]),
        (100, None),
        (150, [1.0, None]),
        (250, [math.nan, 1.0]),
        (12, [math.inf, 1.0]),
        (13, []),
        (14, [2.0]),
        (-50, [-0.001, 3e5, 7.0]),
        (None, [9.0, 9.0]),
    ],
    "pages": [
        (1, "http://example.org/a", "<p>é</p>"),
        (5, "http://example.org/b\r\nWARC-Type: forged", "<p>é</p>"),
        (None, None, "<p>é</p>"),
        (2, None, None),
        (3, "http://example.org/c", ""),
        (4, "http://example.org/d", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"),
        (6, "http://example.org/e", _LONG_TEXT),
        (6, "http://example.org/e", _LONG_TEXT),
        (0, "http://example.org/f", _LONG_TEXT),
    ],
}
