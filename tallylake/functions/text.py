"""CSV record parsing and text cleaning for reported values."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

from tallylake.functions import ColumnLike, as_column

# Matches a comma and the following field, either quoted per RFC 4180 or unquoted.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf",({_QUOTED}(?=,|\z)|[^,]*+)"

_SPACES = r"[ \t\n\r\u00a0]+"
# The other control characters, zero-width space, byte-order mark and the replacement character.
_INVISIBLE = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F\u200b\ufeff\ufffd]"


def csv_fields(line: ColumnLike) -> Column:
    """Split a single-line CSV record into fields, unquoted but otherwise unchanged.

    Unlike ``from_csv``, this preserves the field count, which header validation needs.
    """

    def unquote(field: Column) -> Column:
        inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED}\z"), inner).otherwise(field)

    line = as_column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean_text(text: ColumnLike) -> Column:
    """Remove invisible characters and normalise whitespace; null if the result is empty."""
    return _clean_unless_matching(
        text, r"\A[!-~]++(?: [!-~]++)*+\z", _normalise_text(text)
    )


def clean_code(text: ColumnLike) -> Column:
    """Clean a code and uppercase its ASCII letters. Non-ASCII letters are unchanged."""
    cleaned = translate(
        _normalise_text(text), string.ascii_lowercase, string.ascii_uppercase
    )
    return _clean_unless_matching(text, r"\A[A-Z0-9]+\z", cleaned)


def _normalise_text(text: ColumnLike) -> Column:
    return trim(regexp_replace(regexp_replace(text, _INVISIBLE, ""), _SPACES, " "))


def _clean_unless_matching(
    text: ColumnLike, clean_pattern: str, cleaned: Column
) -> Column:
    """Skip values that are already clean. Most are, and one match is cheaper than replacing."""
    text = as_column(text)
    return empty_to_null(when(text.rlike(clean_pattern), text).otherwise(cleaned))
