"""Model tests: exact outputs against reference SQL, and prediction quality on holdout data."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallylake.models import queries
from tallylake.models.channels import predict_channels
from tallylake.models.demand import forecast_week, evaluate_risk_scores, stockout_risk
from tallylake.models.queries import LAST_KNOWN_DAY
from tallylake.models.stores import segment_stores
from tallylake.sales.sql import silver_not_null_sql
from tallylake.sources.snapshot import read_table, read_tables
from tests.builders import line, silver, values
from tests.comparison import assert_matches_sql, run_sql, fetch_sql_rows

SERIES_ROWS_SQL = silver_not_null_sql("store_code", "ean_code")
CUTOFF = f"DATE '{LAST_KNOWN_DAY}'"


def daily(column):
    return f"""(
        SELECT store_code, ean_code, date_reported AS day, sum({column})::BIGINT AS units
        FROM {silver_not_null_sql("store_code", "ean_code", "date_reported", column)} GROUP BY ALL)"""


def units_per_store(snapshot, column, condition="true"):
    sales_sql = f"""
        SELECT store_code, {column} AS item, sum(sale_units)::DOUBLE AS units
        FROM {silver_not_null_sql("store_code", column)}
        WHERE sale_units > 0 AND {condition} GROUP BY ALL"""
    sales_pdf = run_sql(snapshot, sales_sql).to_pandas()
    return sales_pdf.pivot(index="store_code", columns="item", values="units").fillna(0)


def test_similar_stores_approximate_brute_force_search(spark, any_snapshot):
    profiles = units_per_store(any_snapshot, "ean_code")
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T * (1 - np.eye(len(unit_vectors)))
    top_cosines = -np.sort(-cosines)[:, :5]
    result = queries.similar_stores(spark, any_snapshot).toPandas()
    store, peer = (
        profiles.index.get_indexer(result[name]) for name in ("store_code", "peer_code")
    )

    assert len(set(zip(store, peer))) == len(result) == (top_cosines > 0).sum()
    np.testing.assert_allclose(result.similarity, cosines[store, peer])
    assert (
        np.mean(result.similarity >= top_cosines[store, result.peer_rank - 1] - 0.05)
        >= 0.95
    )


def test_segments_are_compact_with_exact_centroid_distances(spark, any_snapshot):
    units = units_per_store(
        any_snapshot, "brand", "brand IN (SELECT brand FROM catalogue)"
    )
    result = (
        queries.store_segments(spark, any_snapshot).toPandas().set_index("store_code")
    )
    assert sorted(result.index) == sorted(units.index)
    result = result.loc[units.index]
    shares = units.div(units.sum(axis=1), axis=0)
    centroids = shares.groupby(result.segment).mean()
    min_dist = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    dist = np.linalg.norm(
        shares.to_numpy() - centroids.loc[result.segment].to_numpy(), axis=1
    )

    assert set(result.segment) <= set(range(5))
    np.testing.assert_array_equal(result.units_sold, units.sum(axis=1))
    np.testing.assert_allclose(result.distance, dist, atol=1e-9)
    assert np.mean(dist <= min_dist + 1e-9) >= 0.95
    assert (dist**2).sum() <= ((shares - shares.mean()) ** 2).sum().sum() / 2


def test_fewer_stores_than_segments(spark):
    df = silver(spark, line(), line(store_code="twin"))
    assert values(segment_stores(df, df), "segment", "distance") == [(0, 0), (0, 0)]


def test_demand_factors_fit_every_store_and_product(spark, any_snapshot):
    fitted_df = queries.store_product_demand_factors(spark, any_snapshot)
    expected_sql = f"""
        SELECT store_code, ean_code, count(*) AS row_count, sum(sale_units)::BIGINT AS units_sold
        FROM {SERIES_ROWS_SQL} WHERE sale_units >= 0 GROUP BY ALL HAVING units_sold > 0"""
    assert_matches_sql(
        fitted_df.select(fitted_df.columns[:4]), any_snapshot, expected_sql
    )

    result = fitted_df.toPandas()
    assert (result.store_factor > 0).all() and (result.product_factor > 0).all()
    expected_units = result.row_count * result.store_factor * result.product_factor
    np.testing.assert_allclose(result.expected_units, expected_units)
    for group_col in ("store_code", "ean_code"):
        totals = result.groupby(group_col)[["expected_units", "units_sold"]].sum()
        np.testing.assert_allclose(totals.expected_units, totals.units_sold, rtol=0.005)


def test_forecast_baseline_and_actuals_match_sql(spark, snapshot):
    forecast_df = queries.demand_forecast(spark, snapshot)
    expected_sql = f"""
        WITH week AS (
            SELECT store_code, ean_code, {CUTOFF} + unnest(range(1, 8))::INT AS day, mean
            FROM (SELECT store_code, ean_code, avg(units) AS mean FROM {daily("sale_units")}
                WHERE day <= {CUTOFF} GROUP BY ALL))
        SELECT store_code, ean_code, day AS forecast_date, mean AS baseline_units,
            units AS actual_units
        FROM week LEFT JOIN {daily("sale_units")} USING (store_code, ean_code, day)"""
    assert_matches_sql(forecast_df.drop("forecast_units"), snapshot, expected_sql)
    assert all(0 <= units < np.inf for units in values(forecast_df, "forecast_units"))


@pytest.mark.parametrize("size", ["usual", "large"])
def test_forecast_beats_mean_baseline_on_holdout_week(spark, snapshots, size):
    week = queries.demand_forecast(spark, snapshots[size]).toPandas()
    week = week[week.actual_units.between(0, 1_000)]
    errors = (
        week[["forecast_units", "baseline_units"]]
        .sub(week.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 0.9 * errors.baseline_units


def test_stockout_risk_rows_and_labels_match_sql(spark, snapshot):
    scored_df = queries.stockout_risk(spark, snapshot)
    expected_sql = f"""
        SELECT store_code, ean_code, max(units) FILTER (day = {CUTOFF}) AS stock_units,
            bool_or(units <= 0) FILTER (day - {CUTOFF} BETWEEN 1 AND 3) AS ran_out
        FROM {daily("stock_units")} GROUP BY ALL HAVING stock_units > 0"""
    assert_matches_sql(scored_df.drop("risk"), snapshot, expected_sql)
    assert all(0 <= risk <= 1 for risk in values(scored_df, "risk"))


@pytest.mark.parametrize("size", ["usual", "large"])
def test_stockout_risk_auc_and_calibration_on_holdout_days(spark, snapshots, size):
    scored_df = queries.stockout_risk(spark, snapshots[size])
    pos, neg = (
        np.array(values(scored_df.where(cond), "risk"))
        for cond in ("ran_out", "!ran_out")
    )
    auc = (np.sign(pos[:, None] - neg).mean() + 1) / 2
    assert auc >= 0.85
    assert evaluate_risk_scores(scored_df)["auc"] == pytest.approx(auc)
    assert abs(pos.sum() + neg.sum() - len(pos)) <= 0.05 * (len(pos) + len(neg))


@pytest.mark.parametrize(
    ("model", "column"), [(forecast_week, "forecast_units"), (stockout_risk, "risk")]
)
def test_future_data_does_not_leak_into_predictions(spark, snapshots, model, column):
    silver_df = read_table(spark, snapshots["small"], "silver_rows")
    history_df = silver_df.where(col("date_reported") <= LAST_KNOWN_DAY)
    with_future, without_future = (
        sorted(values(model(df, LAST_KNOWN_DAY), "store_code", "ean_code", column))
        for df in (silver_df, history_df)
    )
    assert [row[:2] for row in with_future] == [row[:2] for row in without_future] != []
    assert [row[2] for row in with_future] == pytest.approx(
        [row[2] for row in without_future]
    )


def test_stale_series_still_gets_a_forecast(spark):
    df = silver(spark, line(date_reported=dt.date(1900, 1, 1)))
    assert values(forecast_week(df, LAST_KNOWN_DAY), "forecast_units") == pytest.approx(
        [2] * 7
    )


def test_channel_prediction_rows_and_labels_match_sql(spark, snapshot):
    expected_sql = f"""
        SELECT store_code, known_channel
        FROM (SELECT store_code FROM {silver_not_null_sql("store_code")}
            GROUP BY ALL HAVING count(DISTINCT date_reported) >= 14)
        LEFT JOIN (SELECT store_code, min(channel_mode) AS known_channel FROM dim_customer
            GROUP BY ALL HAVING count(DISTINCT channel_mode) = 1) USING (store_code)"""
    result_df = queries.store_channel_prediction(spark, snapshot)
    assert_matches_sql(result_df.drop("predicted_channel"), snapshot, expected_sql)


@pytest.mark.parametrize("size", ["usual", "large"])
def test_channel_error_rate_is_at_most_half_of_majority_class_baseline(
    spark, snapshots, size
):
    stores = queries.store_channel_prediction(spark, snapshots[size]).collect()
    counts = Counter(
        store.known_channel for store in stores if store.known_channel is not None
    )
    errors = sum(
        store.known_channel not in (None, store.predicted_channel) for store in stores
    )
    assert {store.predicted_channel for store in stores} <= set(counts)
    assert errors <= (counts.total() - max(counts.values())) / 2


def test_store_channel_label_does_not_leak_into_its_prediction(spark, snapshots):
    silver_df, customers_df = read_tables(
        spark, snapshots["usual"], "silver_rows", "dim_customer"
    )
    store = (
        predict_channels(silver_df, customers_df).dropna().orderBy("store_code").first()
    )
    is_store = col("store_code") == store.store_code
    relabelled = when(is_store, "one of a kind").otherwise(col("channel_mode"))
    result_df = predict_channels(
        silver_df, customers_df.withColumn("channel_mode", relabelled)
    )
    assert result_df.where(is_store).first()[1:] == (
        "one of a kind",
        store.predicted_channel,
    )


def test_recommendations_are_catalogue_products_new_to_the_store(spark, snapshot):
    result = queries.store_range_recommendations(spark, snapshot).collect()
    carried_sql = f"SELECT store_code, ean_code FROM {SERIES_ROWS_SQL} WHERE stock_units > 0 OR sale_units > 0"
    carried = set(fetch_sql_rows(snapshot, carried_sql))
    catalogue = set(fetch_sql_rows(snapshot, "SELECT brand, ean_code FROM catalogue"))

    assert {row.store_code for row in result} == {store for store, _ in carried}
    assert not {(row.store_code, row.ean_code) for row in result} & carried
    assert {(row.brand, row.ean_code) for row in result} <= catalogue
    assert len({(row.store_code, row.rank) for row in result if row.rank <= 5}) == len(
        result
    )


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, snapshots):
    backtest_df = queries.store_range_backtest(spark, snapshots["large"])
    hit_rates = dict(values(backtest_df, "method", "hit_rate"))
    assert hit_rates["brand_taste"] > 1.1 * hit_rates["best_sellers"]
