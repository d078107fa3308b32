"""Store similarity models: nearest neighbours by product sales and segmentation by brand mix."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tallylake.functions.measures import total
from tallylake.operators.conform import filter_not_null
from tallylake.operators.joins import lookup_join
from tallylake.operators.neighbours import nearest_by_cosine
from tallylake.operators.ranking import with_row_index
from tallylake.scratch import checkpoint
from tallylake.session import run_concurrently

log = logging.getLogger(__name__)

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def find_similar_stores(silver: DataFrame, count: int = 5) -> DataFrame:
    """Find each store's nearest peers in any market by cosine similarity of sales per barcode."""
    profiles = (
        filter_not_null(silver, "store_code", "ean_code")
        .filter(col("sale_units") > 0)
        .groupBy("store_code", "ean_code")
        .agg(F.sum("sale_units"))
    )
    peers = nearest_by_cosine(profiles, count)
    return peers.toDF("store_code", "peer_rank", "peer_code", "similarity")


def segment_stores(
    silver: DataFrame, catalogue: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster stores with k-means on each catalogue brand's share of their units sold.

    ``distance`` is the Euclidean distance from a store's brand mix to its segment's centroid. Each
    segment's centroid and size are logged.
    """
    brands = with_row_index(catalogue.select("brand").distinct(), ["brand"], "place")
    sales = filter_not_null(silver, "store_code").filter(col("sale_units") > 0)
    brand_sales = sales.groupBy("store_code", "brand").agg(
        total("sale_units").alias("units")
    )
    units_by_index = map_from_entries(collect_list(struct("place", "units"))).alias(
        "by_place"
    )
    brand_indices = sequence(lit(0).cast("long"), lit(brands.count() - 1))
    brand_mix = transform(
        brand_indices, lambda i: zeroifnull(col("by_place")[i]) / col("units_sold")
    )
    stores = checkpoint(
        lookup_join(brand_sales, brands, ["brand"], "inner")
        .groupBy("store_code")
        .agg(total("units").alias("units_sold"), units_by_index)
        .select("store_code", "units_sold", brand_mix.alias("mix"))
    )
    clustered = _fit_best_kmeans(stores, num_segments)

    centroid = vector_to_array(Summarizer.mean(array_to_vector("mix")))
    centroids: list[list[float]] = [[0.0]] * num_segments
    for segment, size, mean in sorted(
        clustered.groupBy("segment").agg(F.count("*"), centroid).collect()
    ):
        log.info("segment %d: %d stores around %s, by brand name", segment, size, mean)
        centroids[segment] = mean
    assigned_centroid = lit(centroids).cast("array<array<double>>")[col("segment")]
    squared_diffs = zip_with(
        "mix", assigned_centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.select(
        "store_code", "units_sold", "segment", distance.alias("distance")
    )


def _fit_best_kmeans(stores: DataFrame, num_segments: int) -> DataFrame:
    if num_segments == 1 or stores.isEmpty():
        return stores.withColumn("segment", lit(0))
    features = stores.withColumn("features", array_to_vector("mix"))
    params = {"k": num_segments, "maxIter": 100, "predictionCol": "segment"}
    estimators = [KMeans(seed=seed, **params) for seed in _SEEDS]
    models = run_concurrently(
        stores.sparkSession, *[partial(kmeans.fit, features) for kmeans in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)
