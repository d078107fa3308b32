"""Demand models: sales forecasting, stock-out risk and price elasticity."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    get,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    unix_date,
    when,
    zeroifnull,
)

from tallylake.functions.measures import safe_ratio, total
from tallylake.operators.conform import filter_not_null
from tallylake.operators.joins import null_safe_join
from tallylake.scratch import cached, checkpoint, materialize
from tallylake.session import collect_bounded
from tallylake.stock.series import SERIES_KEYS, aggregate_daily_stock_and_sales

log = logging.getLogger(__name__)

_HORIZON_DAYS = range(1, 8)
_HALF_LIFE_DAYS = 21
# Sales above this multiple of a series' geometric mean are capped as likely data entry errors.
_OUTLIER_MULTIPLE = 5
# Smoothing prior: a store's weekday factor stays near 1 until about this many units are observed.
_WEEKDAY_PRIOR_UNITS = 20
_MAX_PLAUSIBLE_UNITS = 1_000

_SALES_RATE_DAYS = 28
# Days of cover are bucketed by log(1 + days); the last bucket holds about a month or more.
_COVER_CLASSES_PER_LOG = 4
_LAST_COVER_CLASS = 14


def forecast_week(silver: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast each series' sales for the seven days after ``cutoff``, with baseline and actuals.

    The forecast is the series' recent level times its store's weekday factor. Weekly seasonality is
    pooled per store, so it is available even for short series. The baseline is the series'
    historical mean. Neither uses data after the cut-off, and the errors of both are logged.
    """
    series = materialize(_build_weekday_history(silver, cutoff))

    def compute_weekday_factor(index: int) -> Column:
        observed = F.sum(col("units")[index])
        expected = F.sum(col("days")[index] * col("mean_units"))
        return (observed + _WEEKDAY_PRIOR_UNITS) / (expected + _WEEKDAY_PRIOR_UNITS)

    factors = array(*[compute_weekday_factor(step - 1) for step in _HORIZON_DAYS])
    store_factors = series.groupBy("store_code").agg(factors.alias("factors"))
    exposure = sum(
        col("recency")[step - 1] * col("factors")[step - 1] for step in _HORIZON_DAYS
    )
    forecast = (
        null_safe_join(series, store_factors, ["store_code"])
        .withColumn(
            "level", coalesce(safe_ratio("recent_units", exposure), "mean_units")
        )
        .select("*", posexplode("factors").alias("index", "factor"))
        .select(
            *SERIES_KEYS,
            date_add(lit(cutoff), col("index") + 1).alias("forecast_date"),
            (col("level") * col("factor")).alias("forecast_units"),
            "baseline_units",
            get("actual", "index").alias("actual_units"),
        )
    )
    log.info(
        "forecast after %s: %s", cutoff, compute_forecast_errors(forecast).asDict()
    )
    return forecast


def _build_weekday_history(silver: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return one row per series with sales history, with arrays indexed by forecast day."""
    days_ahead = datediff("day", lit(cutoff))
    past_sales = when(days_ahead <= 0, greatest("sales", lit(0)))
    geometric_mean = exp(avg(log1p(past_sales)).over(Window.partitionBy(SERIES_KEYS)))
    through_horizon = silver.filter(
        col("date_reported") <= cutoff + dt.timedelta(days=len(_HORIZON_DAYS))
    )
    daily = aggregate_daily_stock_and_sales(
        through_horizon, required=("sale_units",)
    ).withColumns(
        {
            "step": pmod(days_ahead - 1, lit(7)) + 1,
            "units": when(
                days_ahead <= 0, least(past_sales, geometric_mean * _OUTLIER_MULTIPLE)
            ),
            "recency": when(days_ahead <= 0, F.pow(2.0, days_ahead / _HALF_LIFE_DAYS)),
        }
    )

    def aggregate_by_step(agg_fn, value: Column) -> Column:
        return array(
            *[agg_fn(when(col("step") == step, value)) for step in _HORIZON_DAYS]
        )

    series = daily.groupBy(SERIES_KEYS).agg(
        avg(when(days_ahead <= 0, col("sales"))).alias("baseline_units"),
        avg("units").alias("mean_units"),
        F.sum(col("units") * col("recency")).alias("recent_units"),
        aggregate_by_step(total, col("units")).alias("units"),
        aggregate_by_step(count, col("units")).alias("days"),
        aggregate_by_step(total, col("recency")).alias("recency"),
        aggregate_by_step(F.max, when(days_ahead > 0, col("sales"))).alias("actual"),
    )
    return filter_not_null(series, "baseline_units")


def compute_forecast_errors(forecast: DataFrame) -> Row:
    """Compute the mean absolute error of forecast and baseline over days with plausible actuals."""
    actual = col("actual_units")
    return (
        forecast.filter(actual.between(0, _MAX_PLAUSIBLE_UNITS))
        .agg(
            count("*").alias("days"),
            avg(F.abs(col("forecast_units") - actual)).alias("forecast_error"),
            avg(F.abs(col("baseline_units") - actual)).alias("baseline_error"),
        )
        .first()
    )


def stockout_risk(
    silver: DataFrame, scoring_day: dt.date, horizon_days: int = 3
) -> DataFrame:
    """Estimate stock-out probability over the horizon for each series in stock on ``scoring_day``.

    Historical days are bucketed by days of cover: closing stock divided by the recent sales rate.
    A bucket's risk is the fraction of its days followed by a stock-out, so it is calibrated by
    construction. Training uses only days whose full horizon had elapsed by the scoring day.
    ``ran_out`` is the actual outcome, and evaluation metrics are logged.
    """
    stock, day = col("stock"), col("day")
    series_window = Window.partitionBy(SERIES_KEYS).orderBy("day_number")
    # Sales cannot exceed stock, and out-of-stock days carry no demand signal.
    capped_sales = when((stock > 0) & (col("sales") >= 0), least("sales", stock))
    rate = zeroifnull(
        avg(capped_sales).over(series_window.rangeBetween(1 - _SALES_RATE_DAYS, 0))
    )
    closing_stock = greatest(stock - coalesce(capped_sales, "rate"), lit(0))
    raw_bucket = ceil(
        log1p(closing_stock / (col("rate") + 0.1)) * _COVER_CLASSES_PER_LOG
    )
    cover_bucket = least(raw_bucket, lit(_LAST_COVER_CLASS))

    horizon = dt.timedelta(days=horizon_days)
    through_horizon = silver.filter(col("date_reported") <= scoring_day + horizon)
    daily = (
        aggregate_daily_stock_and_sales(through_horizon, required=("stock_units",))
        .withColumn("day_number", unix_date(day))
        .withColumns(
            {
                "rate": rate,
                "ran_out": F.min(stock).over(
                    series_window.rangeBetween(1, horizon_days)
                )
                <= 0,
            }
        )
        .filter(stock > 0)
        .select(*SERIES_KEYS, day, stock, "ran_out", cover_bucket.alias("cover"))
    )
    with cached(daily):
        outcomes = materialize(
            daily.filter(day <= scoring_day - horizon)
            .groupBy("cover")
            .agg(
                count("ran_out").alias("known"), count_if("ran_out").alias("stockouts")
            )
        )
        # The prior has the weight of one observation, so it only dominates buckets with no history.
        prior = F.pow(0.6, col("cover") + 1)
        risk = (zeroifnull("stockouts") + prior) / (zeroifnull("known") + 1)
        scored = checkpoint(
            daily.filter(day == scoring_day)
            .join(broadcast(outcomes), "cover", "left")
            .select(
                *SERIES_KEYS, stock.alias("stock_units"), risk.alias("risk"), "ran_out"
            )
        )
    log.info("stock-out risk on %s: %s", scoring_day, evaluate_risk_scores(scored))
    return scored


def evaluate_risk_scores(scored: DataFrame) -> dict[str, float | None]:
    """Compute the mean predicted risk, observed stock-out rate and ROC AUC."""
    ran_out = col("ran_out")
    buckets = scored.groupBy("risk").agg(count_if(ran_out), count_if(~ran_out))
    positives = negatives = concordant_pairs = risk_sum = 0
    for risk, n_pos, n_neg in sorted(
        collect_bounded(buckets, _LAST_COVER_CLASS + 1, "risk classes")
    ):
        concordant_pairs += n_pos * (negatives + n_neg / 2)
        positives = positives + n_pos
        negatives = negatives + n_neg
        risk_sum = risk_sum + risk * (n_pos + n_neg)
    labelled_count = positives + negatives
    return {
        "mean_risk": risk_sum / labelled_count if labelled_count else None,
        "ran_out_share": positives / labelled_count if labelled_count else None,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def price_elasticity(silver: DataFrame) -> DataFrame:
    """Estimate each product's price elasticity by regressing log sales on log price.

    Each store and currency pair has a fixed effect, so only price changes over time contribute.
    Sold-out days censor demand and are excluded, as are prices above twice a series' minimum.
    """
    product_key = ["brand", "ean_code"]
    series_key = [*product_key, "store_code", "currency"]
    price = col("price")
    sales = col("sale_units")
    row_count = col("rows")
    prices = (
        filter_not_null(silver, *series_key)
        .filter((price > 0) & (sales > 0) & (sales < col("stock_units")))
        .groupBy(*series_key, price)
        .agg(count("*").alias("rows"), F.sum(F.log(sales)).alias("y"))
        .withColumn(
            "lowest", F.min(price).over(Window.partitionBy(series_key)).cast("long")
        )
        .filter(price <= 2 * col("lowest"))
    )
    # Measure relative to the minimum price to preserve precision for small changes in large prices.
    x = log1p((price - col("lowest")) / col("lowest"))
    y = col("y")
    mean_x = F.sum(row_count * x) / F.sum(row_count)
    series_stats = prices.groupBy(series_key).agg(
        F.sum(row_count).alias("rows"),
        (count("*") > 1).alias("varies"),
        (F.sum(row_count * x * x) - mean_x * F.sum(row_count * x)).alias("xx"),
        (F.sum(x * y) - mean_x * F.sum(y)).alias("xy"),
    )
    slope = safe_ratio(F.sum("xy"), F.sum("xx"))
    return series_stats.groupBy(product_key).agg(
        F.sum(row_count).alias("row_count"),
        count_if("varies").alias("varying_series"),
        when(F.abs(slope) <= 1e-9, 0.0).otherwise(slope).alias("elasticity"),
    )
