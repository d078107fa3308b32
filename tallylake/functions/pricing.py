"""Local list prices, price tiers and expected stock levels per store."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    regexp_substr,
    rint,
    try_element_at,
    when,
)

from tallylake.functions import ColumnLike, as_column


class PriceTier(NamedTuple):
    """A tier's minimum price (inclusive, in any currency) and expected stock range per store."""

    tier: int
    min_price: int | None
    stock_min: int
    stock_max: int


# More expensive phones have lower stock levels. The last tier covers all remaining prices.
PRICE_TIERS = (
    PriceTier(1, 100_000, 3, 20),
    PriceTier(2, 50_000, 5, 35),
    PriceTier(3, 25_000, 10, 60),
    PriceTier(4, 15_000, 20, 90),
    PriceTier(5, None, 40, 180),
)

# Distributor 1 holds 85% of the baseline stock; each subsequent number adds 3 percentage points.
FIRST_DISTRIBUTOR_SCALE = 0.85
DISTRIBUTOR_SCALE_STEP = 0.03


def local_price(
    base_price: ColumnLike, fx_rate: ColumnLike, markup_factor: ColumnLike
) -> Column:
    """Apply the exchange rate and markup, rounding half to even to an integer of at least 1."""
    unrounded_price = (
        as_column(base_price) * as_column(fx_rate) * as_column(markup_factor)
    )
    return greatest(rint(unrounded_price), lit(1.0)).try_cast("long")


def price_tier(price: ColumnLike) -> Column:
    """Return the tier for a price; null if the price is null."""
    price = as_column(price)
    *bounded_tiers, fallback_tier = PRICE_TIERS
    tier_matches = [when(price >= tier.min_price, tier.tier) for tier in bounded_tiers]
    return coalesce(*tier_matches, when(price.isNotNull(), fallback_tier.tier))


def stock_band(tier: ColumnLike) -> tuple[Column, Column]:
    """Return the minimum and maximum expected stock for a tier."""
    return (
        try_element_at(lit([spec.stock_min for spec in PRICE_TIERS]), tier),
        try_element_at(lit([spec.stock_max for spec in PRICE_TIERS]), tier),
    )


def distributor_scale(distributor_code: ColumnLike) -> Column:
    """Return a distributor's stock band multiplier; null unless its code ends in two digits."""
    distributor_num = regexp_substr(distributor_code, lit(r"[0-9]{2}\z")).cast("int")
    return FIRST_DISTRIBUTOR_SCALE + (distributor_num - 1) * DISTRIBUTOR_SCALE_STEP
