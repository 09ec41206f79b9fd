"""Daily sales to weekly series, and the catalog enrichment of weekly rows.

Weekly units are a plain hash aggregate: Spark sums map-side per partition
before the shuffle, so a product holding a large share of the log reaches the
exchange as at most one partial row per (store, product, week) and task.
Catalog attributes are added after aggregating, never before, so the joins
see weekly rows rather than daily ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import MONDAY, week_label

WEEK_KEYS = ["store_id", "sku_id", "week"]


def weekly_units(sales: DataFrame, label: str = MONDAY) -> DataFrame:
    """One row per (store_id, sku_id, week) group of the daily log.

    ``week`` is the Monday on or before ``sale_date`` (or, with
    ``label="prior_sunday"``, the Sunday before that Monday). Null keys form
    groups of their own. ``weekly_units`` sums units with nulls ignored and is
    0 when every value is null; exact repeats and restated days all add up.
    Weeks without sales stay absent.
    """
    return (
        sales.select(
            "store_id", "sku_id", week_label(F.col("sale_date"), label).alias("week"), "units"
        )
        .groupBy(*WEEK_KEYS)
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("weekly_units"))
    )


def enrich_products(weekly: DataFrame, products: DataFrame) -> DataFrame:
    """Left join of product attributes; a product listed n times yields n rows."""
    cols = ["sku_id", "price", "unit_cost", "shelf_life_days", "pack_size"]
    return weekly.join(products.select(*cols), "sku_id", "left")


def enrich_stores(weekly: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join of region and market, copied exactly as listed."""
    return weekly.join(stores.select("store_id", "region", "market"), "store_id", "left")


def enrich_stock(weekly: DataFrame, stock: DataFrame) -> DataFrame:
    """Left join of opening stock on (store_id, sku_id); a null stays null."""
    return weekly.join(
        stock.select("store_id", "sku_id", "opening_stock"), ["store_id", "sku_id"], "left"
    )


def weekly_table(
    sales: DataFrame, products: DataFrame, stores: DataFrame, label: str = MONDAY
) -> DataFrame:
    """Weekly units with product and store attributes (the weekly stage)."""
    weekly = weekly_units(sales, label)
    out = enrich_stores(enrich_products(weekly, products), stores)
    return out.select(
        "store_id", "sku_id", "week", "weekly_units",
        "price", "unit_cost", "shelf_life_days", "pack_size", "region", "market",
    )


def weekly_table_with_stock(
    sales: DataFrame, products: DataFrame, stores: DataFrame, stock: DataFrame
) -> DataFrame:
    """Exploration layout: weekly units, product attributes, opening stock, store."""
    weekly = enrich_products(weekly_units(sales), products)
    out = enrich_stores(enrich_stock(weekly, stock), stores)
    return out.select(
        "store_id", "sku_id", "week", "weekly_units",
        "price", "unit_cost", "shelf_life_days", "pack_size",
        "opening_stock", "region", "market",
    )


def weekly_preview(weekly: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` weekly rows by store, product and week, nulls first.

    A total order on a unique key makes the result repeatable; Spark runs it
    as a top-k per partition followed by one small merge.
    """
    return weekly.orderBy(
        F.col("store_id").asc_nulls_first(),
        F.col("sku_id").asc_nulls_first(),
        F.col("week").asc_nulls_first(),
    ).limit(n)
