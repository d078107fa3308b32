"""The code hierarchy: market VLD, distributor VLDDST01, retailer VLDDST01RET02, and store
VLDDST01RET02ST03."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract, substring, when

from tallylake.functions import ColumnLike, as_column

_DISTRIBUTOR_CODE = r"\A[A-Z]{3}DST[0-9]{2,}\z"
_STORE_CODE = r"\A([A-Z]{3})DST([0-9]{2,9})RET([0-9]{2,9})ST([0-9]{2,9})\z"


def market_of(code: ColumnLike) -> Column:
    """Return the three-character market prefix of a code."""
    return substring(code, 1, 3)


def is_distributor_code(code: ColumnLike) -> Column:
    """Check if the entire string is a well-formed distributor code."""
    return as_column(code).rlike(_DISTRIBUTOR_CODE)


def parse_store_code(code: ColumnLike) -> dict[str, Column]:
    """Parse a store code into its market and three numeric parts; all null if it is malformed."""
    valid_code = when(as_column(code).rlike(_STORE_CODE), as_column(code))
    return {
        "market": market_of(valid_code),
        "distributor_num": regexp_extract(valid_code, _STORE_CODE, 2).cast("int"),
        "retailer_num": regexp_extract(valid_code, _STORE_CODE, 3).cast("int"),
        "store_num": regexp_extract(valid_code, _STORE_CODE, 4).cast("int"),
    }


def build_child_code(parent: ColumnLike, level: str, number: ColumnLike) -> Column:
    """Build a child code, e.g. ``build_child_code(market, "DST", number)``. Nulls propagate."""
    digits = as_column(number).cast("string")
    padding = when(length(digits) < 2, "0").otherwise("")
    return concat(parent, lit(level), padding, digits)
