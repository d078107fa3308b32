"""Assortment models: frequent itemsets, demand factors and product recommendations."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    product,
    row_number,
    sequence,
    size,
    when,
    zeroifnull,
)

from tallylake.functions.hashing import row_hash
from tallylake.operators.conform import union_by_name, filter_not_null
from tallylake.operators.factors import fit_factors
from tallylake.operators.itemsets import frequent_itemsets
from tallylake.operators.joins import null_safe_join, flag_matches, lookup_join
from tallylake.operators.ranking import with_row_index, top_per_group
from tallylake.scratch import checkpoint, materialize
from tallylake.stock.series import SERIES_KEYS

_PRODUCT_KEY = ["brand", "ean_code"]
# Smoothing prior: at this many products, a store's brand mix weighs as much as the global mix.
_BRAND_PRIOR = 3.0


def find_frequent_itemsets(
    silver: DataFrame, min_stores: int = 3, min_support: float = 0.01, max_size: int = 4
) -> DataFrame:
    """Find sets of two or more barcodes that are frequently stocked by the same stores.

    ``lift`` is the ratio of observed support to the support expected under independence.
    """
    in_stock = filter_not_null(silver, *SERIES_KEYS).filter(col("stock_units") > 0)
    assortments = checkpoint(in_stock.select(SERIES_KEYS).distinct())
    store_count = assortments.select("store_code").distinct().count()
    min_count = max(min_stores, math.ceil(Fraction(str(min_support)) * store_count))
    itemsets = frequent_itemsets(assortments, min_count, max_size).withColumn(
        "support", col("baskets") / max(store_count, 1)
    )
    item_support = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("ean_code"), col("support").alias("single_support")
    )
    members = itemsets.filter(size("items") > 1).withColumn(
        "ean_code", explode("items")
    )
    return (
        members.join(item_support, "ean_code")
        .groupBy(
            col("items").alias("ean_codes"),
            size("items").alias("set_size"),
            col("baskets").alias("store_count"),
            "support",
        )
        .agg((col("support") / product("single_support")).alias("lift"))
    )


def fit_demand_factors(silver: DataFrame) -> DataFrame:
    """Fit multiplicative store and product factors, and compute expected units for each pair.

    Expected units sum to the observed totals for every store and product, so a pair that sells far
    below expectation is not explained by a weak store or an unpopular product.
    """
    pairs = (
        filter_not_null(silver, *SERIES_KEYS)
        .filter(col("sale_units") >= 0)
        .groupBy(SERIES_KEYS)
        .agg(F.count("*").alias("row_count"), F.sum("sale_units").alias("units_sold"))
        .filter(col("units_sold") > 0)
    )
    fitted = fit_factors(pairs).toDF(*pairs.columns, "store_factor", "product_factor")
    expected = col("row_count") * col("store_factor") * col("product_factor")
    return fitted.withColumn("expected_units", expected)


def recommend_products(
    silver: DataFrame, catalogue: DataFrame, count: int = 5
) -> DataFrame:
    """Recommend the top ``count`` catalogue products that each store has never carried.

    ``fit`` estimates P(product | store): the store's brand affinity, smoothed towards the global
    brand share, times the product's share of that brand's store-product pairs with sales.
    ``expected_daily_units`` is the product's typical sales rate, scaled by the store's relative
    performance on the products it already sells.
    """
    return _recommend(
        materialize(_get_carried_products(silver)), catalogue, count, _BRAND_PRIOR
    )


def backtest_recommendations(
    silver: DataFrame, catalogue: DataFrame, count: int = 5, seed: int = 1
) -> DataFrame:
    """Compute the recommendation hit rate with one product held out per store.

    Returns one row for the model and one for a best-seller baseline.
    """
    carried = materialize(_get_carried_products(silver))
    sold = lookup_join(carried.filter("sells"), catalogue, _PRODUCT_KEY, "semi")
    sampled = top_per_group(
        sold, ["store_code"], [row_hash(SERIES_KEYS, seed), "brand"], 2, "draw"
    )
    holdout = materialize(sampled.filter(col("draw") == 2).select(SERIES_KEYS))
    training = materialize(carried.join(holdout, SERIES_KEYS, "anti"))

    def evaluate(method: str, brand_prior: float) -> DataFrame:
        recommended = (
            _recommend(training, catalogue, count, brand_prior)
            .select(SERIES_KEYS)
            .distinct()
        )
        results = flag_matches(holdout, recommended, SERIES_KEYS, "hit").withColumn(
            "method", lit(method)
        )
        return results.groupBy("method").agg(
            F.count("*").alias("stores"),
            count_if("hit").alias("hits"),
            avg(col("hit").cast("int")).alias("hit_rate"),
        )

    return union_by_name(
        evaluate("brand_taste", _BRAND_PRIOR), evaluate("best_sellers", 1e9)
    )


def _get_carried_products(silver: DataFrame) -> DataFrame:
    """Return the products each store has stocked or sold, with a sales flag and mean log sales."""
    sales = greatest("sale_units", lit(0))
    return (
        filter_not_null(silver, *SERIES_KEYS)
        .filter((col("stock_units") > 0) | (col("sale_units") > 0))
        .groupBy("store_code", *_PRODUCT_KEY)
        .agg((F.max(sales) > 0).alias("sells"), avg(log1p(sales)).alias("level"))
    )


def _recommend(
    carried: DataFrame, catalogue: DataFrame, count: int, prior: float
) -> DataFrame:
    sold = lookup_join(
        carried.filter("sells"),
        catalogue.select(*_PRODUCT_KEY, "model"),
        _PRODUCT_KEY,
        "inner",
    )
    brand_window = Window.partitionBy("brand")
    products = (
        sold.groupBy(*_PRODUCT_KEY, "model")
        .agg(F.count("*").alias("stores"), avg("level").alias("usual_level"))
        .withColumn("brand_stores", F.sum("stores").over(brand_window))
        .withColumn(
            "place",
            row_number().over(brand_window.orderBy(desc("stores"), "ean_code")) - 1,
        )
    )
    products = with_row_index(
        products, [desc("stores"), *_PRODUCT_KEY], "overall_place"
    )
    total_pairs = products.agg(F.sum("stores")).first()[0] or 1

    is_comparable = col("sells") & col("usual_level").isNotNull()
    residual = when(is_comparable, col("level") - col("usual_level"))
    stores = (
        lookup_join(carried, products, _PRODUCT_KEY)
        .groupBy("store_code")
        .agg(
            count_if(is_comparable).alias("selling"),
            (zeroifnull(F.sum(residual)) / (count_if(is_comparable) + 1)).alias(
                "strength"
            ),
        )
    )
    store_brands = sold.groupBy("store_code", "brand").count()
    excluded = lookup_join(
        carried.select(SERIES_KEYS),
        products.select(_PRODUCT_KEY),
        ["ean_code"],
        "inner",
    )

    def get_top_products(groups: DataFrame, rank_column: str) -> DataFrame:
        """Return each group's top ``count`` products, plus one per product already carried."""
        excluded_counts = null_safe_join(
            groups, excluded.groupBy(groups.columns).count(), groups.columns
        )
        ranks = explode(sequence(lit(0), zeroifnull("count") + count - 1))
        group_ranks = excluded_counts.select(*groups.columns, ranks.alias(rank_column))
        return group_ranks.join(products, group_ranks.columns[1:]).select(
            "store_code", *products.columns
        )

    # A shortlist is enough: product order is store-independent both within a brand and across
    # the brands a store does not sell.
    shortlist = get_top_products(store_brands.drop("count"), "place")
    shortlist = shortlist.union(
        get_top_products(stores.select("store_code"), "overall_place")
    ).distinct()
    global_share = col("brand_stores") / total_pairs
    brand_affinity = (zeroifnull("count") + prior * global_share) / (
        col("selling") + prior
    )
    candidates = (
        shortlist.join(carried, SERIES_KEYS, "anti")
        .join(stores, "store_code")
        .join(store_brands, ["store_code", "brand"], "left")
        .withColumn("fit", brand_affinity * col("stores") / col("brand_stores"))
    )
    expected = greatest(expm1(col("usual_level") + col("strength")), lit(0.0))
    ranked = top_per_group(
        candidates, ["store_code"], [desc("fit"), *_PRODUCT_KEY], count, "rank"
    )
    return ranked.select(
        "store_code",
        "rank",
        *_PRODUCT_KEY,
        "model",
        "fit",
        expected.alias("expected_daily_units")
    )
