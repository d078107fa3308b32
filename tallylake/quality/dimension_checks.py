"""Key uniqueness and referential integrity checks for dimensions and facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from tallylake.functions.measures import total
from tallylake.operators.components import connected_components
from tallylake.operators.conform import union_by_name, filter_not_null
from tallylake.operators.joins import Dimension, null_safe_join
from tallylake.plans.dimensions import with_date_code
from tallylake.schemas import LONG, STRING
from tallylake.scratch import checkpoint

_KEY_COLUMNS = ["dimension", "key_text", "key_number"]
_PRODUCT_COLUMNS = ["brand", "model", "ean_code"]


def find_invalid_keys(
    dimensions: Sequence[Dimension], silver_df: DataFrame
) -> DataFrame:
    """Return dimension keys that are duplicated or contain nulls, with matching silver row counts.

    ``variants`` is greater than 1 when rows with the same key have conflicting attributes.
    """
    variants_df = union_by_name(
        *[
            dim.rows.groupBy(dim.rows.columns)
            .count()
            .select(
                *_key_columns(dim), _is_key_non_null(dim).alias("complete"), "count"
            )
            for dim in dimensions
        ]
    )
    invalid_keys_df = (
        variants_df.groupBy(*_KEY_COLUMNS, "complete")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .filter((col("row_count") > 1) | ~col("complete"))
    )
    fact_counts_df = _aggregate_by_dimension_key(
        silver_df, dimensions, facts=count("*")
    )
    fact_rows = coalesce(when(col("complete"), col("facts")), lit(0))
    return null_safe_join(invalid_keys_df, fact_counts_df, _KEY_COLUMNS).select(
        *_KEY_COLUMNS, "row_count", "variants", fact_rows.alias("fact_rows")
    )


def find_unmatched_keys(
    silver_df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return silver keys missing from the dimensions, with row count, units sold and date range."""
    dimension_keys_df = union_by_name(
        *[
            filter_not_null(dim.rows, *dim.key).select(_key_columns(dim))
            for dim in dimensions
        ]
    )
    fact_keys_df = _aggregate_by_dimension_key(
        silver_df,
        dimensions,
        row_count=count("*"),
        units_sold=total("sale_units"),
        first_date=F.min("date_reported"),
        last_date=F.max("date_reported"),
    )
    return null_safe_join(fact_keys_df, dimension_keys_df, _KEY_COLUMNS, "anti")


def product_identity_groups(
    catalogue_df: DataFrame, *layer_dfs: DataFrame
) -> DataFrame:
    """Group (brand, model, barcode) entries into connected components by shared barcode or name.

    A group with multiple entries or barcodes indicates ambiguous product master data. Only
    barcodes are graph nodes: each is linked to the minimum barcode of its (brand, model), so even
    a name with many barcodes adds just one edge per barcode.
    """
    combined_df = union_by_name(
        catalogue_df.select(*_PRODUCT_COLUMNS, lit(True).alias("in_catalogue")),
        *[
            df.select(*_PRODUCT_COLUMNS, lit(False).alias("in_catalogue"))
            for df in layer_dfs
        ],
    )
    products_df = checkpoint(
        filter_not_null(combined_df, *_PRODUCT_COLUMNS)
        .groupBy(_PRODUCT_COLUMNS)
        .agg(F.max("in_catalogue").alias("in_catalogue"))
    )
    min_ean_df = products_df.groupBy("brand", "model").agg(
        F.min("ean_code").alias("least_ean")
    )
    edges_df = null_safe_join(products_df, min_ean_df, ["brand", "model"]).select(
        "ean_code", "least_ean"
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "ean_code")
    grouped_df = null_safe_join(products_df, components_df, ["ean_code"]).withColumn(
        "group_ean", coalesce("component", "ean_code")
    )
    group_sizes_df = grouped_df.groupBy("group_ean").agg(
        count("*").alias("group_entries"),
        count_distinct("ean_code").alias("group_barcodes"),
    )
    return null_safe_join(grouped_df, group_sizes_df, ["group_ean"]).select(
        *_PRODUCT_COLUMNS, *group_sizes_df.columns, "in_catalogue"
    )


def _key_columns(dimension: Dimension) -> list[Column]:
    """Project a dimension key to a common schema with at most one string and one numeric part."""
    columns_by_type = {
        dimension.rows.schema[name].dataType: col(name) for name in dimension.key
    }
    return [
        lit(dimension.name).alias("dimension"),
        columns_by_type.get(STRING, lit(None).cast(STRING)).alias("key_text"),
        columns_by_type.get(LONG, lit(None).cast(LONG)).alias("key_number"),
    ]


def _is_key_non_null(dimension: Dimension) -> Column:
    return ~array_contains(array(*map(isnull, dimension.key)), True)


def _aggregate_by_dimension_key(
    silver_df: DataFrame, dimensions: Sequence[Dimension], **measures: Column
) -> DataFrame:
    """Aggregate silver by each dimension's key and union the results.

    One column-pruned scan per dimension is cheaper than exploding every row across all dimensions.
    """
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]

    def aggregate_by_key(dimension: Dimension) -> DataFrame:
        aggregated_df = (
            with_date_code(silver_df).groupBy(*dimension.key).agg(*agg_exprs)
        )
        return aggregated_df.select(*_key_columns(dimension), *measures)

    return union_by_name(*map(aggregate_by_key, dimensions))
