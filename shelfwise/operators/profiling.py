"""Profiles of the daily sales log, the weekly table and the opening stock.

Every profile is one aggregate over its table: Spark computes partial
results per task and merges them, so none moves rows to the driver.
Distinct counts where "null counts as a value" count distinct one-field
structs, since a struct holding a null is itself not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.stats import histogram, histogram_summary


def distinct_with_null(*cols: str) -> Column:
    """Distinct count of the columns' combined values, a null counting as a value."""
    return F.count_distinct(F.struct(*cols))


def sales_overview(sales: DataFrame) -> DataFrame:
    """First and last sale date, distinct stores and products, row count."""
    return sales.agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        distinct_with_null("store_id").alias("n_stores"),
        distinct_with_null("sku_id").alias("n_skus"),
        F.count("*").alias("n_rows"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: lower-case ``column_name`` and its ``null_count``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = F.explode(
        F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns])
    )
    return counts.select(stack.alias("s")).select("s.column_name", "s.null_count")


def units_distribution(sales: DataFrame, value: str = "units") -> DataFrame:
    """mean, median, sample std, min, max and nearest-rank p95 and p99 of units.

    All from one histogram of units: a single pass over the log.
    """
    summary = histogram_summary(histogram(sales, [], value), value, {"p95": 0.95, "p99": 0.99}, median=True)
    return summary.select("mean", "median", "std", "min", "max", "p95", "p99")


def weekly_overview(weekly: DataFrame) -> DataFrame:
    """Rows, first and last week, distinct weeks, stores and products."""
    return weekly.agg(
        F.count("*").alias("n_rows"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        distinct_with_null("week").alias("n_weeks"),
        distinct_with_null("store_id").alias("n_stores"),
        distinct_with_null("sku_id").alias("n_skus"),
    )


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each named table."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pair_census(sales: DataFrame, stock: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct pairs in sales and in stock against the catalogs' possible pairs.

    Four independent one-row aggregates combined as scalars, each computed
    once.
    """
    counts = sales.sparkSession.range(1).select(
        sales.agg(distinct_with_null("store_id", "sku_id")).scalar().alias("sales_pairs"),
        stock.agg(distinct_with_null("store_id", "sku_id")).scalar().alias("stock_pairs"),
        products.agg(F.count_distinct("sku_id")).scalar().alias("_skus"),
        stores.agg(F.count_distinct("store_id")).scalar().alias("_stores"),
    ).select("sales_pairs", "stock_pairs", (F.col("_skus") * F.col("_stores")).cast("bigint").alias("possible_pairs"))

    def pct(x: str) -> Column:
        return F.when(F.col("possible_pairs") > 0, F.lit(100.0) * F.col(x) / F.col("possible_pairs"))

    return counts.select(
        "sales_pairs", "stock_pairs", "possible_pairs",
        pct("sales_pairs").alias("sales_pct"), pct("stock_pairs").alias("stock_pct"),
    )


def stock_without_sales(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Stocked pairs that never appear in the sales log, with their stock rows."""
    per_pair = stock.groupBy("store_id", "sku_id").agg(
        F.count("*").alias("n_stock_rows"), F.sum("opening_stock").alias("total_stock")
    )
    sold = sales.select("store_id", "sku_id").where(
        F.col("store_id").isNotNull() & F.col("sku_id").isNotNull()
    ).distinct()
    return per_pair.join(sold, ["store_id", "sku_id"], "left_anti")


def distinct_pairs(sales: DataFrame) -> DataFrame:
    """Pairs with sales: first and last sale date and row count."""
    return sales.groupBy("store_id", "sku_id").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count("*").alias("n_rows"),
    )


def repeated_sale_keys(sales: DataFrame) -> DataFrame:
    """Store-product-days reported more than once, exact repeats told from restatements.

    Keys reported once are dropped first with a cheap three-column count, so
    the detailed distinct counts run on repeated keys only.
    """
    keys = ["store_id", "sku_id", "sale_date"]
    valid = sales.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("sale_date").isNotNull())
    repeated = valid.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).drop("_n")
    rows = valid.join(repeated, keys, "left_semi")
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        distinct_with_null("units").alias("n_distinct_units"),
        F.count_distinct("source_file").alias("n_files"),
        (F.count("*") - distinct_with_null(*sales.columns)).alias("n_exact_repeats"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_units"),
    )


def stock_census(stock: DataFrame) -> DataFrame:
    """Stock rows by sign of the count, fractional counts and total positive stock."""
    v = F.col("opening_stock")
    return stock.agg(
        F.count("*").alias("n_rows"),
        distinct_with_null("store_id", "sku_id").alias("n_pairs"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v < 0).alias("n_negative"),
        F.count_if(v == 0).alias("n_zero"),
        F.count_if(v > 0).alias("n_positive"),
        F.count_if(v.isNotNull() & (v != F.floor(v))).alias("n_fractional"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0.0)).alias("total_positive"),
    )
