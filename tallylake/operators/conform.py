"""Schema conformance helpers: casting, union by name and column nesting."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallylake.functions.casts import parse_integer
from tallylake.functions.dates import to_utc_ntz
from tallylake.schemas import TIMESTAMP_NTZ

# Output name -> source column, None for a null string placeholder, or a nested layout for a struct.
Layout = Mapping[str, "str | None | Layout"]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by case-insensitive name and cast them to the target types.

    Missing columns and values that cannot be cast become null.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_field(target: StructField) -> Column:
        source = source_fields.get(target.name.lower())
        if source is None:
            return lit(None).cast(target.dataType)
        if source.dataType == target.dataType:
            return col(source.name)
        if isinstance(source.dataType, StringType) and isinstance(
            target.dataType, IntegralType
        ):
            return parse_integer(source.name, target.dataType)
        if (
            isinstance(source.dataType, TimestampType)
            and target.dataType == TIMESTAMP_NTZ
        ):
            return to_utc_ntz(source.name)
        return col(source.name).try_cast(target.dataType)

    return df.select(*[conform_field(field).alias(field.name) for field in schema])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def nest_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Rename flat columns and nest them into structs. The structs themselves are never null."""

    def build_columns(struct_layout: Layout) -> list[Column]:
        return [
            build_column(source).alias(name) for name, source in struct_layout.items()
        ]

    def build_column(source: str | None | Layout) -> Column:
        if source is None:
            return lit(None).cast("string")
        return (
            col(source) if isinstance(source, str) else struct(*build_columns(source))
        )

    return df.select(*build_columns(layout))


def nested_schema(flat_schema: StructType, layout: Layout) -> StructType:
    """Return the schema that ``nest_columns`` produces for an input with ``flat_schema``."""
    nested = StructType()
    for name, source in layout.items():
        if source is None:
            nested.add(name, StringType())
        elif isinstance(source, str):
            nested.add(name, flat_schema[source].dataType)
        else:
            nested.add(name, nested_schema(flat_schema, source))
    return nested


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
