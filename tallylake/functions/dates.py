"""Helpers for report dates, date dimension keys and load timestamps."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_format,
    dayofmonth,
    lit,
    month,
    substring_index,
    trunc,
    try_to_date,
    unix_micros,
    when,
    year,
)

from tallylake.functions import ColumnLike, as_column
from tallylake.schemas import TIMESTAMP_NTZ

_EPOCH = dt.datetime(1970, 1, 1)


def extract_date_string(file_name: ColumnLike) -> Column:
    """Extract the report date string between a file name's last underscore and the next dot."""
    return substring_index(substring_index(file_name, "_", -1), ".", 1)


def report_date_of(file_name: ColumnLike) -> Column:
    """Parse the yyyyMMdd date in a file name; null if it is missing or invalid."""
    date_str = extract_date_string(file_name)
    return when(
        date_str.rlike(r"\A(?!0000)[0-9]{8}\z"), try_to_date(date_str, "yyyyMMdd")
    )


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a date in strict yyyy-MM-dd format; null for any other text."""
    is_iso_format = as_column(text).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return when(is_iso_format, try_to_date(text, "yyyy-MM-dd"))


def date_key(date: ColumnLike) -> Column:
    """Format a date as a yyyyMMdd string."""
    # Casting an integer to a string is much cheaper than date_format.
    fast_path = when(year(date).between(1_000, 9_999), date_code(date).cast("string"))
    return fast_path.otherwise(date_format(date, "yyyyMMdd"))


def date_code(date: ColumnLike) -> Column:
    """Convert a date to a yyyyMMdd integer, the key of the date dimension."""
    return year(date).cast("long") * 10_000 + month(date) * 100 + dayofmonth(date)


def week_start(date: ColumnLike) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def month_start(date: ColumnLike) -> Column:
    """Return the first day of a date's month."""
    return trunc(date, "month")


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(dt.UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def to_utc_ntz(instant: ColumnLike) -> Column:
    """Convert a zoned timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return timestamp_literal(_EPOCH) + unix_micros(instant) * lit(
        dt.timedelta(microseconds=1)
    )


def query_start_time() -> Column:
    """Return the UTC start time of the query or streaming micro-batch."""
    return to_utc_ntz(current_timestamp())


def epoch_micros(timestamp: ColumnLike) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    elapsed = as_column(timestamp) - timestamp_literal(_EPOCH)
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("long")


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)
