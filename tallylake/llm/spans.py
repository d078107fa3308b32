"""Spans of a text, found and replaced with built-in functions only.

A span has a ``kind``, and a ``start`` and an exclusive ``end`` in code points from 0. It is
``learned`` if a model found it, and not a fixed rule.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean>>"

_CONTEXT_CHARS = 48
_UTF32_BYTES = 4


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body names it."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of an array of numbers from 0 up.

    The reach doubles in each step. Appending to an accumulator would take quadratic time.
    """

    def step(sofar: Column, level: Column) -> Column:
        reach = F.pow(lit(2), level).cast("int")
        return transform(
            sofar, lambda x, i: combine(x, nvl(get(sofar, i - reach), lit(0)))
        )

    def scan(numbers: Column) -> Column:
        levels = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(levels, numbers.cast("array<int>"), step)

    return bind(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match nothing.

    Each has its start, end and value, and some text ``before`` and ``after`` it, up to the
    neighbouring matches. Positions follow from the lengths of the matches and of the gaps.
    """

    def place(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            running(steps, lambda left, right: left + right),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def placed(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return bind(gaps, lambda between: place(values, between))

    return bind(regexp_extract_all(text, lit(pattern), 0), placed)


def span(kind: Column, place: Column, learned: bool) -> Column:
    """A span with the start and end of ``place``."""
    return struct(
        kind.alias("kind"),
        place["start"].alias("start"),
        place["end"].alias("end"),
        lit(learned).alias("learned"),
    )


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """The text with a placeholder for each run of overlapping spans; unchanged if there is none.

    Broken UTF-8 in a redacted text becomes U+FFFD, which is how its spans were counted. The gaps
    are cut from a UTF-32 copy, since each cut from UTF-8 would walk the text from its start.
    """

    def replace(wide: Column, ordered: Column, reached: Column) -> Column:
        def up_to(current: Column, i: Column) -> Column:
            begin = nvl(get(reached, i - 1), lit(0))
            gap = _slice_utf32(wide, begin, current["start"])
            return when(current["start"] >= begin, concat(gap, lit(placeholder)))

        rest = _slice_utf32(
            wide, array_max(reached), (length(wide) / _UTF32_BYTES).cast("int")
        )
        return concat_ws("", transform(ordered, up_to), rest)

    def replaced(ordered: Column) -> Column:
        wide = encode(make_valid_utf8(text), "UTF-32")
        ends = running(ordered["end"], greatest)
        return bind(
            wide,
            lambda copy: bind(ends, lambda reached: replace(copy, ordered, reached)),
        )

    places = transform(
        spans, lambda s: struct(s["start"].alias("start"), s["end"].alias("end"))
    )
    return when(size(spans) > 0, bind(sort_array(places), replaced)).otherwise(text)


def _slice_utf32(wide: Column, start: Column, end: Column) -> Column:
    """Code points of a UTF-32 text. Decoding drops one leading byte-order mark, so it gets one."""
    part = substring(wide, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES)
    return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")
