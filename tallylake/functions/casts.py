"""Lenient string-to-integer casts for reported values."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, when
from pyspark.sql.types import DataType

from tallylake.functions import ColumnLike, as_column

_PLAIN_NUMBER = r"\A *[+-]?[0-9]+(\.[0-9]*)? *\z"
_NONZERO_FRACTION = r"\.0*[1-9]"


def parse_integer(text: ColumnLike, data_type: DataType) -> Column:
    """Parse the integer part of a plain decimal string; null for other text or on overflow.

    Avoids an intermediate floating-point cast, which would lose precision on some barcodes.
    """
    integer_part = substring_index(trim(text), ".", 1)
    return when(as_column(text).rlike(_PLAIN_NUMBER), integer_part.try_cast(data_type))


def classify_cast_loss(text: ColumnLike, data_type: DataType) -> Column:
    """Classify data loss in ``parse_integer``: 'not_number', 'overflow', 'fraction' or null."""
    text = as_column(text)
    return (
        when(~text.rlike(_PLAIN_NUMBER), "not_number")
        .when(text.isNotNull() & parse_integer(text, data_type).isNull(), "overflow")
        .when(text.rlike(_NONZERO_FRACTION), "fraction")
    )
