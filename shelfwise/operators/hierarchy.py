"""Forecasts per store, region and product that add up.

Each level is forecast from its own history, so the levels disagree. They are
reconciled by the smallest change, in the sense of least squares, after which every
region equals its stores and the product its regions. For this tree the solution has a
closed form: the product's excess over its own forecast weighs on all of its stores
alike, and each region's excess on the stores of that region. It takes sums per
region and product, and no matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW = 4


def latest_mean(units: DataFrame, series: list[str], window: int = WINDOW) -> DataFrame:
    """Mean of the last ``window`` weekly rows of each series; 0 for shorter ones.

    A series has one row a week at most, so its window is bounded.
    """
    newest = F.row_number().over(Window.partitionBy(*series).orderBy(F.desc("week")))
    latest = units.withColumn("newest", newest).where(F.col("newest") <= window)
    mean = F.when(F.count("*") == window, F.avg("weekly_units")).otherwise(F.lit(0.0))
    return latest.groupBy(*series).agg(mean.alias("base_forecast"))


def reconciled_forecasts(hist: DataFrame, regions: DataFrame, window: int = WINDOW) -> DataFrame:
    """Next week's demand per store, region and product, with sums that agree.

    ``hist`` has one value per store, product and week; ``regions`` one row per
    listed store (stores without one form a region of their own). Returns a row per
    series: ``level`` ('store', 'region' or 'product'), ``sku_id``, ``region``, ``store_id``,
    ``base_forecast`` from the series alone and the reconciled ``forecast``.
    """
    placed = hist.join(regions, "store_id", "left").select("store_id", "sku_id", "region", "week", "weekly_units")
    weekly = lambda rows, *keys: rows.groupBy(*keys, "week").agg(F.sum("weekly_units").alias("weekly_units"))
    by_region = weekly(placed, "sku_id", "region")
    stores = latest_mean(placed, ["sku_id", "region", "store_id"], window)
    of_region = latest_mean(by_region, ["sku_id", "region"], window).withColumnRenamed("base_forecast", "region_base")
    of_product = latest_mean(weekly(by_region, "sku_id"), ["sku_id"], window).withColumnRenamed("base_forecast", "product_base")

    sums = stores.groupBy("sku_id", "region").agg(F.sum("base_forecast").alias("total"), F.count("*").alias("n"))
    same = [F.col("s.sku_id").eqNullSafe(F.col("r.sku_id")), F.col("s.region").eqNullSafe(F.col("r.region"))]
    joined = sums.alias("s").join(of_region.alias("r"), same).select("s.*", "region_base")
    # What a region would be if only its own forecast pulled at it, and how far the product's excess moves it.
    alone = (F.col("total") + F.col("n") * F.col("region_base")) / (1 + F.col("n"))
    joined = joined.withColumns({"alone": alone, "share": F.col("n") / (1 + F.col("n"))})
    products = joined.groupBy("sku_id").agg(F.sum("alone").alias("alone_total"), F.sum("share").alias("share_total"))
    products = products.join(of_product, "sku_id").select(
        "sku_id", "product_base", ((F.col("alone_total") + F.col("product_base") * F.col("share_total")) / (1 + F.col("share_total"))).alias("product_forecast"),
    )
    excess = F.col("product_forecast") - F.col("product_base")
    found = joined.join(products.withColumn("excess", excess), "sku_id").select(
        "sku_id", "region", "region_base", "excess", (F.col("alone") - F.col("share") * F.col("excess")).alias("region_forecast")
    )
    pull = F.col("region_forecast") - F.col("region_base") + F.col("excess")
    of_stores = stores.alias("s").join(found.alias("r"), same).select(
        F.lit("store").alias("level"), "s.sku_id", "s.region", "store_id", "base_forecast", (F.col("base_forecast") - pull).alias("forecast")
    )
    none = F.lit(None)
    return of_stores.union(
        found.select(F.lit("region"), "sku_id", "region", none.cast("bigint"), "region_base", "region_forecast")
    ).union(products.select(F.lit("product"), "sku_id", none.cast("string"), none.cast("bigint"), "product_base", "product_forecast"))
