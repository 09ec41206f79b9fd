"""The daily log with corrections applied: one row per store, product and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import latest_by_key


def corrected_daily_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each store-product-day with the units of its last report, and the product's price, cost and pack size.

    The last report is the one loaded last among those with units; equal load
    times are decided by the later source file, then by more units. A day
    without any units keeps null. Rows without store, product or day are left
    out. ``products`` must carry file positions: the later listing counts,
    its values as stored; an unlisted product has nulls.
    """
    report = F.when(F.col("units").isNotNull(), F.struct("loaded_at", "source_file", "units"))
    days = (
        sales.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("store_id", "sku_id", "sale_date")
        .agg(F.max(report)["units"].alias("units"))
    )
    listed = latest_by_key(products.where(F.col("sku_id").isNotNull()), ["sku_id"], ["price", "unit_cost", "pack_size"])
    return days.join(listed, "sku_id", "left").select(
        "store_id", "sku_id", "sale_date", "units", "price", "unit_cost", "pack_size"
    )
