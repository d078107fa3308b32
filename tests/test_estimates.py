"""Check that sketches and samples stay within their stated error bounds of the exact results."""

import bisect
import math
from collections import Counter

from tallylake.quality.queries import approx_dominant_keys, distributor_audit_sample
from tallylake.sales.prices import QUANTILES
from tallylake.sales.queries import approx_price_quantiles, approx_selling_stores
from tallylake.sales.sql import silver_not_null_sql
from tallylake.schemas import BUSINESS_KEY
from tests.comparison import fetch_sql_rows


def test_dominant_keys(spark, any_snapshot):
    total = fetch_sql_rows(any_snapshot, "SELECT count(*) FROM silver_rows")[0][0]
    key_counts_sql = " UNION ALL ".join(
        f"SELECT '{column}', {column}::VARCHAR, count(*) FROM silver_rows GROUP BY 2"
        for column in ("market_code", *BUSINESS_KEY)
    )
    exact = {row[:2]: row[2] for row in fetch_sql_rows(any_snapshot, key_counts_sql)}
    estimates = approx_dominant_keys(spark, any_snapshot).collect()

    keys = {row[:2] for row in estimates}
    assert len(keys) == len(estimates)
    assert keys >= {key for key, row_count in exact.items() if row_count >= total / 100}
    for row in estimates:
        assert row.total_rows == total
        assert exact[row[:2]] >= total / 200 >= abs(row.row_estimate - exact[row[:2]])


def test_price_quantiles(spark, any_snapshot):
    sorted_prices_sql = f"""
        SELECT brand, currency, date_trunc('month', date_reported)::DATE, list_sort(list(price))
        FROM {silver_not_null_sql("brand", "currency", "date_reported")} WHERE price > 0 GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in fetch_sql_rows(any_snapshot, sorted_prices_sql)}
    estimates = approx_price_quantiles(spark, any_snapshot).collect()

    assert Counter(row[:3] for row in estimates) == Counter(list(exact))
    for row in estimates:
        prices = exact[row[:3]]
        assert row.row_count == len(prices)
        assert row.p10 <= row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            lower_rank = bisect.bisect_left(prices, row[name])
            upper_rank = bisect.bisect(prices, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(prices) + 1
            assert upper_rank >= (quantile - 0.005) * len(prices) - 1


def test_selling_stores(spark, any_snapshot):
    store_counts_sql = f"""
        SELECT grain, date_trunc(grain, date_reported)::DATE, market_code, brand, count(*),
            count(DISTINCT store_code)
        FROM {silver_not_null_sql("market_code", "brand", "store_code", "date_reported")},
            unnest(['day', 'week', 'month']) grains(grain)
        WHERE sale_units > 0 GROUP BY ALL"""
    exact = {row[:5]: row[5] for row in fetch_sql_rows(any_snapshot, store_counts_sql)}
    estimates = approx_selling_stores(spark, any_snapshot).collect()

    assert Counter(row[:5] for row in estimates) == Counter(list(exact))
    for row in estimates:
        assert row.store_estimate >= 1
        assert abs(row.store_estimate - exact[row[:5]]) <= max(1, 0.05 * exact[row[:5]])


def test_audit_sample(spark, any_snapshot):
    population_sql = "SELECT distributor_code, date_reported, * FROM silver_rows"
    population = fetch_sql_rows(any_snapshot, population_sql)
    stratum_sizes = Counter(row[0] for row in population)
    sample = distributor_audit_sample(spark, any_snapshot).collect()

    assert len({row[:-2] for row in sample} & {row[2:] for row in population}) == len(
        sample
    )
    assert Counter(
        (row.distributor_code, row.stratum_rows, row.weight) for row in sample
    ) == {
        (code, size, size / min(size, 50)): min(size, 50)
        for code, size in stratum_sizes.items()
    }
    residuals = Counter(row.date_reported for row in sample)
    for code, day, *_ in population:
        residuals[day] -= min(1, 50 / stratum_sizes[code])
    days = sorted(filter(None, residuals))
    for cutoff in days:
        assert abs(
            sum(residuals[day] for day in days if day <= cutoff)
        ) <= 2.5 * math.sqrt(len(sample))
