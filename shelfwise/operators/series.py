"""Weekly totals across stores and gaps inside each store-product series.

Totals are taken from the compact (store, product, week) series rather than
the daily log, so each total groups pre-summed rows; a product or region
holding a large share of the log is combined map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import mondays_between, week_monday
from shelfwise.functions.partitions import by_pair
from shelfwise.schemas import PAIR


def store_week_units(sales: DataFrame) -> DataFrame:
    """Units and row counts per (store, product, Monday week)."""
    return sales.groupBy(
        "store_id", "sku_id", week_monday(F.col("sale_date")).alias("week")
    ).agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.count("*").alias("n_rows"),
    )


def sku_weekly_units(sales: DataFrame) -> DataFrame:
    """Per product and week: units, stores with a row that week, rows counted."""
    valid = sales.where(F.col("sku_id").isNotNull() & F.col("sale_date").isNotNull())
    per_store = store_week_units(valid)
    return per_store.groupBy("sku_id", "week").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count("store_id").alias("n_stores"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
    )


def weekly_units_by_region(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Per normalized region and week: units, distinct stores and products.

    ``regions`` has one row per store (``store_id``, ``region``); stores not
    in it, and sales of a null store, fall under region null.
    """
    per_store = store_week_units(sales.where(F.col("sale_date").isNotNull()))
    tagged = per_store.join(regions, "store_id", "left")
    return tagged.groupBy("region", "week").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct("store_id").alias("n_stores"),
        F.count_distinct("sku_id").alias("n_skus"),
    )


def sales_totals_all_levels(sales: DataFrame, places: DataFrame) -> DataFrame:
    """Units, rows and stores at every level: all stores, regions or markets, by product or not, by week or not.

    ``places`` has one row per store (``store_id``, ``region``, ``market``). Columns that a
    level doesn't split by are null, as are missing values; ``place_level``, ``by_sku`` and
    ``by_week`` tell them apart. The log is summed per store first: a store is then one
    row of each group it belongs to, so counting stores needs no distinct count. Dealt out
    by store and product, sums that keep both move no rows. Regions are summed
    from their markets.
    """
    weekly = store_week_units(by_pair(sales))
    sums = lambda *more: [F.sum(c).cast("bigint").alias(c) for c in ("units", "n_rows", *more)]
    by_week = weekly.groupBy("store_id", "week").agg(*sums())
    of_stores = {
        (True, True): weekly, (True, False): weekly.groupBy(*PAIR).agg(*sums()),
        (False, True): by_week, (False, False): by_week.groupBy("store_id").agg(*sums()),
    }
    rows = [
        part.select(
            "store_id", F.lit(sku).alias("by_sku"), F.lit(week).alias("by_week"),
            (F.col("sku_id") if sku else F.lit(None).cast("bigint")).alias("sku_id"),
            (F.col("week") if week else F.lit(None).cast("date")).alias("week"), "units", "n_rows",
        )
        for (sku, week), part in of_stores.items()
    ]
    split = ["by_sku", "by_week", "region", "market", "sku_id", "week"]
    markets = reduce(DataFrame.union, rows).join(places, "store_id", "left").groupBy(*split).agg(
        *sums(), F.count("store_id").alias("n_stores")
    )
    none = F.lit(None).cast("string")
    levels = F.array(*[
        F.struct(F.lit(level).alias("place_level"), region.alias("region"), market.alias("market"))
        for level, region, market in (("all", none, none), ("region", F.col("region"), none), ("market", F.col("region"), F.col("market")))
    ])
    placed = markets.withColumn("place", F.explode(levels)).drop("region", "market").select("*", "place.*")
    return placed.groupBy("place_level", *split).agg(*sums("n_stores"))


def pair_week_gaps(weekly: DataFrame) -> DataFrame:
    """Per pair: span of weeks, weeks observed, weeks missing and the longest gap.

    A pair's series has at most one row per calendar week, so the window per
    pair is bounded by the length of the calendar.
    """
    weeks = weekly.where(
        F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("week").isNotNull()
    ).select(*PAIR, "week").dropDuplicates()
    ordered = Window.partitionBy(*PAIR).orderBy("week")
    gaps = weeks.select(
        *PAIR, "week",
        (F.datediff("week", F.lag("week").over(ordered)) / 7 - 1).cast("bigint").alias("_gap"),
    )
    per_pair = gaps.groupBy(*PAIR).agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("*").alias("weeks_observed"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    span = mondays_between(F.col("first_week"), F.col("last_week"))
    return per_pair.select(
        *PAIR, "first_week", "last_week",
        span.alias("weeks_in_span"),
        "weeks_observed",
        (span - F.col("weeks_observed")).alias("weeks_missing"),
        "longest_gap",
    )
