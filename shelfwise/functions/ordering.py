"""Business rules of the weekly ordering policy, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults applied when the product catalog gives no usable value.
DEFAULT_PACK_SIZE = 1
DEFAULT_SHELF_LIFE_DAYS = 7
DEFAULT_PRICE = 0.0
DEFAULT_COST = 0.0


def effective_pack(pack: Column) -> Column:
    """Units per order pack; null or zero means 1."""
    return F.coalesce(F.nullif(pack, F.lit(0)), F.lit(DEFAULT_PACK_SIZE)).cast("int")


def effective_shelf_life_days(days: Column) -> Column:
    """Shelf life in days; null or zero means 7."""
    return F.coalesce(F.nullif(days, F.lit(0)), F.lit(DEFAULT_SHELF_LIFE_DAYS)).cast("int")


def shelf_life_weeks(days: Column) -> Column:
    """Whole weeks a received unit can be sold: ``max(1, ceil(days / 7))``."""
    return F.greatest(F.lit(1), F.ceil(days / F.lit(7.0))).cast("int")


def order_quantity(forecast: Column, on_hand: Column, pack: Column) -> Column:
    """Shortfall against the forecast, rounded up to whole packs."""
    short = F.greatest(F.lit(0.0), forecast - on_hand)
    return F.ceil(short / pack) * pack


def weekly_profit(sold: Column, waste: Column, price: Column, cost: Column) -> Column:
    """Margin on units sold minus the cost of units wasted."""
    return sold * (price - cost) - waste * cost


def fill_rate_pct(sold: Column, demand: Column) -> Column:
    """Percent of demand served, with demand floored at one unit."""
    return F.lit(100.0) * sold / F.greatest(F.lit(1.0), demand)


def margin_pct(price: Column, cost: Column) -> Column:
    """Gross margin as a percent of price; null for a missing or zero price."""
    return F.when(
        price.isNotNull() & (price != 0) & cost.isNotNull(),
        (price - cost) / price * F.lit(100.0),
    )


def money_total(amounts: Column) -> Column:
    """Sum of amounts already rounded to cents, rounded to cents again.

    The exact sum of two-decimal amounts has two decimals; rounding removes
    the floating-point noise that the order of summation leaves behind.
    """
    return F.round(F.sum(amounts), 2)
