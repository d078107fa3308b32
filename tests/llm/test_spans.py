"""Test span redaction against a reference implementation based on string slicing."""

import random

from pyspark.sql.functions import col

from tallylake.llm.spans import redact

_SPANS_SCHEMA = "number int, text binary, spans array<struct<start: int, end: int>>"


def redact_with_spark(spark, cases):
    df = spark.createDataFrame(
        [(i, *case) for i, case in enumerate(cases)], _SPANS_SCHEMA
    )
    redacted_col = redact(col("text").cast("string"), col("spans"), "#")
    return [text for _, text in sorted(df.select("number", redacted_col).collect())]


def redact_with_slicing(text, spans):
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], "#"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def test_redacts_overlapping_spans_by_code_point(spark):
    rng, cases = random.Random(1), []
    for num_spans in [0, 1, 2, 5, 12] * 20:
        text = "".join(rng.choices("a \0\u00e9\u4e2d\ufeff\ufffe\U0001f600", k=40))
        starts = rng.choices(range(40), k=num_spans)
        cases.append(
            (text, [(start, min(start + rng.randint(1, 8), 40)) for start in starts])
        )
    actual = redact_with_spark(spark, [(text.encode(), spans) for text, spans in cases])
    assert actual == [redact_with_slicing(*case) for case in cases]


def test_texts_without_spans_are_unchanged(spark):
    assert redact_with_spark(spark, [(None, []), (b"", []), (b"plain", None)]) == [
        None,
        "",
        "plain",
    ]


def test_invalid_utf8_does_not_shift_span_offsets(spark):
    # Deliberately invalid UTF-8: a lead byte without its three continuation bytes.
    assert redact_with_spark(spark, [(b"\xf0 a hidden b", [(4, 10)])]) == [
        "\ufffd a # b"
    ]


def test_redacts_long_text_with_many_spans(spark):
    text = "\u00e9t\u00e9 hidden " * 100_000
    spans = [(offset + 4, offset + 10) for offset in range(0, len(text), 11)]
    assert redact_with_spark(spark, [(text.encode(), spans)]) == [
        text.replace("hidden", "#")
    ]
