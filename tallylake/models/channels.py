"""Predict a store's sales channel from its weekly seasonality and sales level.

The classifier uses linear discriminant analysis (LDA). It needs only counts, sums and
cross-products per channel, so a single aggregation is enough to train every fold.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    expr,
    lit,
    log1p,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallylake.operators.conform import filter_not_null
from tallylake.scratch import checkpoint
from tallylake.session import collect_bounded

log = logging.getLogger(__name__)

_NUM_FOLDS = 10
_MAX_CHANNELS = 1_000
# Seven weekday features plus the overall sales level.
_NUM_FEATURES = 8
# Keeps the covariance matrix invertible, since the weekday features sum to zero.
_RIDGE_PENALTY = 1e-3
_DISCRIMINANT_SCHEMA = pa.schema(
    dict(
        fold=pa.int64(),
        channel=pa.string(),
        weights=pa.list_(pa.float64()),
        bias=pa.float64(),
    )
)


def predict_channels(
    silver: DataFrame, customers: DataFrame, min_days: int = 14
) -> DataFrame:
    """Return the known and predicted channel of each store with at least ``min_days`` report dates.

    Uses k-fold cross-validation: each store is scored by a model trained on the other folds. This
    prevents label leakage, so the accuracy logged per channel is a held-out estimate.
    """
    labels = (
        filter_not_null(customers, "store_code", "channel_mode")
        .groupBy("store_code")
        .agg(
            F.min("channel_mode").alias("known_channel"),
            F.max("channel_mode").alias("other"),
        )
        .filter(col("known_channel") == col("other"))
    )
    stores = checkpoint(
        _build_sales_features(silver, min_days)
        .join(labels.drop("other"), "store_code", "left")
        .withColumn("fold", pmod(xxhash64("store_code"), lit(_NUM_FOLDS)))
    )
    moments = collect_bounded(
        _compute_moments(stores), _NUM_FOLDS * _MAX_CHANNELS, "folds of sales channels"
    )
    discriminants = [
        params
        for fold in range(_NUM_FOLDS)
        for params in _fit_discriminants(moments, fold)
    ]
    discriminants = silver.sparkSession.createDataFrame(
        pa.Table.from_pylist(discriminants, _DISCRIMINANT_SCHEMA)
    )

    terms = zip_with("traits", "weights", lambda feature, weight: feature * weight)
    score = aggregate(terms, col("bias"), lambda acc, x: acc + x)
    predictions = checkpoint(
        stores.join(broadcast(discriminants), "fold", "left")
        .groupBy("store_code", "known_channel")
        .agg(F.max(struct(score, "channel"))["channel"].alias("predicted_channel"))
    )
    for row in collect_bounded(
        compute_channel_accuracy(predictions), len(moments), "sales channels"
    ):
        log.info("channel %s: %d stores, held-out accuracy %.3f", *row)
    return predictions


def compute_channel_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the store count and prediction accuracy for each known channel."""
    is_correct = col("known_channel").eqNullSafe(col("predicted_channel")).cast("int")
    return (
        filter_not_null(predictions, "known_channel")
        .groupBy("known_channel")
        .agg(F.count("*").alias("stores"), avg(is_correct).alias("accuracy"))
    )


def _build_sales_features(silver: DataFrame, min_days: int) -> DataFrame:
    """Build per-store features: each weekday's offset from mean log sales, and that mean.

    The log transform keeps a data entry error from dominating a weekday's mean.
    """
    log_sales = when(col("sale_units") >= 0, log1p("sale_units"))
    daily = (
        filter_not_null(silver, "store_code", "date_reported")
        .groupBy("store_code", "date_reported")
        .agg(avg(log_sales).alias("level"))
    )
    mean_level = avg("level")
    weekday_offsets = [
        avg(when(F.weekday("date_reported") == weekday, col("level"))) - mean_level
        for weekday in range(7)
    ]
    features = array(*map(zeroifnull, [*weekday_offsets, mean_level]))
    return (
        daily.groupBy("store_code")
        .agg(F.count("*").alias("days"), features.alias("traits"))
        .filter(col("days") >= min_days)
        .drop("days")
    )


def _compute_moments(stores: DataFrame) -> DataFrame:
    """Aggregate store counts, feature sums and cross-products per fold and known channel."""
    features = [f"traits[{index}]" for index in range(_NUM_FEATURES)]
    sums = ", ".join(f"sum({feature})" for feature in features)
    cross_products = ", ".join(
        f"sum({left} * {right})" for left in features for right in features
    )
    return (
        filter_not_null(stores, "known_channel")
        .groupBy("fold", "known_channel")
        .agg(
            F.count("*").alias("stores"),
            expr(f"array({sums})").alias("sums"),
            expr(f"array({cross_products})").alias("products"),
        )
    )


def _fit_discriminants(moments: Sequence[Row], fold: int) -> Iterator[dict]:
    """Yield each channel's LDA weights and bias for ``fold``, trained on all other folds."""
    training = [row for row in moments if row.fold != fold]
    if not training:
        return
    channels = sorted({row.known_channel for row in training})
    class_mask = np.array(
        [[row.known_channel == channel for row in training] for channel in channels]
    )
    counts = class_mask @ np.array([row.stores for row in training])
    means = class_mask @ np.array([row.sums for row in training]) / counts[:, None]
    cross_products = np.sum([row.products for row in training], axis=0).reshape(
        _NUM_FEATURES, _NUM_FEATURES
    )
    covariance = (
        cross_products - means.T * counts @ means
    ) / counts.sum() + _RIDGE_PENALTY * np.eye(_NUM_FEATURES)
    for channel, count, mean in zip(channels, counts, means):
        weights = np.linalg.solve(covariance, mean)
        bias = np.log(count) - weights @ mean / 2
        yield {"fold": fold, "channel": channel, "weights": weights, "bias": bias}
