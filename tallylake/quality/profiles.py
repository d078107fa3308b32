"""Data profiling: load audit counts, column statistics, hot keys, code checks and outliers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    greatest,
    grouping,
    inline,
    isnull,
    lit,
    percentile,
    spark_partition_id,
    struct,
    transform,
    unix_date,
    when,
)

from tallylake.functions.codes import build_child_code, parse_store_code
from tallylake.functions.measures import total
from tallylake.operators.conform import filter_not_null
from tallylake.operators.joins import lookup_join
from tallylake.schemas import BUSINESS_KEY, DATE, LONG, STRING
from tallylake.scratch import materialize

_SKETCH_MERGE_BUCKETS = 256


def audit_counts(bronze: DataFrame) -> DataFrame:
    """Count rows, files, loads and report dates per run date, by brand folder and in total."""
    file_loads = (
        bronze.groupBy("brand_folder", "file_name", "load_timestamp", "date_reported")
        .agg(count("*").alias("rows"))
        .withColumn("run_date", col("load_timestamp").cast("date"))
        .withColumn("folder", col("brand_folder"))
    )
    grouping_sets = [["run_date", "brand_folder"], ["run_date"]]
    return file_loads.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (grouping("brand_folder") == 1).alias("is_total"),
        F.sum("rows").alias("row_count"),
        count_distinct("folder", "file_name").alias("file_count"),
        count_distinct("folder", "load_timestamp").alias("load_count"),
        count_distinct("date_reported").alias("date_count"),
    )


def column_profile(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute null and distinct counts, min, max and mode of string, integer and date columns.

    All columns are profiled in a single scan. Each value is encoded as a string or a long, so it
    keeps its native sort order and only the few output values need formatting.
    """
    dtypes = {name: df.schema[name].dataType for name in columns}

    def encode_value(name: str) -> Column:
        number = unix_date(name) if dtypes[name] == DATE else col(name)
        text, number = (
            (col(name), lit(None)) if dtypes[name] == STRING else (lit(None), number)
        )
        return struct(
            lit(name).alias("column_name"),
            text.cast(STRING).alias("text"),
            number.cast(LONG).alias("number"),
        )

    def format_value(value: Column) -> Column:
        is_date = col("column_name").isin(
            [name for name in columns if dtypes[name] == DATE]
        )
        as_date = when(is_date, date_from_unix_date(value["number"].try_cast("int")))
        return coalesce(
            value["text"], as_date.cast(STRING), value["number"].cast(STRING)
        )

    unpivoted = df.select(group_col, inline(array(*map(encode_value, columns))))
    value_counts = unpivoted.groupBy(unpivoted.columns).agg(count("*").alias("rows"))
    is_not_null = col("text").isNotNull() | col("number").isNotNull()
    value = when(is_not_null, struct("text", "number"))
    most_frequent = F.min(when(is_not_null, struct(-col("rows"), "text", "number")))
    return value_counts.groupBy(group_col, "column_name").agg(
        total("rows").alias("row_count"),
        total("rows", ~is_not_null).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        format_value(F.min(value)).alias("min_value"),
        format_value(F.max(value)).alias("max_value"),
        format_value(most_frequent).alias("top_value"),
        F.max(when(is_not_null, col("rows")).otherwise(0)).alias("top_count"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find values (including null) that make up at least ``share`` of a column; estimate counts.

    There are no false negatives, and no value below half that share is returned. A single scan
    builds a frequent-items sketch per column, with an error under a fifth of the share. Only
    sketches are shuffled, and a two-stage merge keeps any one task from receiving all of them.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)

    def build_sketch(name: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", col(name), lit(max_items_tracked)
        )

    def estimate_top_k(name: str) -> Column:
        merged = call_function(
            "approx_top_k_combine", col(name), lit(max_items_tracked)
        )
        return transform(
            call_function("approx_top_k_estimate", merged, lit(top_k)),
            lambda entry: struct(
                lit(name).alias("column_name"),
                entry["item"].alias("key_value"),
                entry["count"].alias("row_estimate"),
            ),
        )

    string_values = df.select(
        *[col(name).cast(STRING) for name in columns],
        (spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("merger"),
    )
    partial_sketches = string_values.groupBy("merger").agg(
        count("*").alias("rows"), *[build_sketch(name).alias(name) for name in columns]
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        concat(*map(estimate_top_k, columns)).alias("found"),
        F.sum("rows").alias("total_rows"),
    )
    candidates = merged.select(inline("found"), "total_rows")
    return candidates.filter(col("row_estimate") >= col("total_rows") * (0.75 * share))


def code_hierarchy(silver: DataFrame) -> DataFrame:
    """Parse each store code and validate it against the row's distributor and retailer codes."""
    codes = silver.groupBy("distributor_code", "retailer_code", "store_code").count()
    is_match = (col("distributor_code") == col("expected_distributor")) & (
        col("retailer_code") == col("expected_retailer")
    )
    status = (
        when(isnull("market"), "malformed").when(is_match, "ok").otherwise("mismatch")
    )
    return (
        codes.withColumns(parse_store_code("store_code"))
        .withColumn(
            "expected_distributor", build_child_code("market", "DST", "distributor_num")
        )
        .withColumn(
            "expected_retailer",
            build_child_code("expected_distributor", "RET", "retailer_num"),
        )
        .withColumns({"status": status, "row_count": col("count")})
        .drop("count")
    )


def sales_outliers(
    silver: DataFrame, threshold: float = 6, min_rows: int = 14
) -> DataFrame:
    """Return rows with sales over ``threshold`` median absolute deviations from the series median.

    The medians are exact. They are computed from each store and product's distinct values,
    weighted by frequency, so the window stays small however many rows the series has.
    """
    value_key = ["store_code", "ean_code", "sale_units"]
    sales = filter_not_null(silver, *value_key).select(
        *BUSINESS_KEY, "sale_units", "file_name"
    )
    series_window = Window.partitionBy("store_code", "ean_code")
    deviation = col("sale_units") - col("median_units")
    scored = (
        sales.groupBy(value_key)
        .count()
        .withColumn("series_rows", F.sum("count").over(series_window))
        .withColumn(
            "median_units",
            percentile("sale_units", 0.5, col("count")).over(series_window),
        )
        .filter(col("series_rows") >= min_rows)
        .withColumn(
            "median_deviation",
            percentile(F.abs(deviation), 0.5, col("count")).over(series_window),
        )
        .withColumn("score", deviation / greatest("median_deviation", lit(1.0)))
    )
    outliers = materialize(scored.filter(F.abs("score") > threshold))
    return lookup_join(sales, outliers, value_key, "inner").select(
        *sales.columns, "median_units", "median_deviation", "score"
    )
