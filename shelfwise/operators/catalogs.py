"""Product, store and stock catalog checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import ordering
from shelfwise.functions.text import normalize_label
from shelfwise.operators.profiling import distinct_with_null


def value_counts(df: DataFrame, column: str, count_name: str = "n_products") -> DataFrame:
    """Frequency of each value (null included), ordered by value, null first."""
    return df.groupBy(column).agg(F.count("*").alias(count_name)).orderBy(F.col(column).asc_nulls_first())


def product_margins(products: DataFrame) -> DataFrame:
    """Every catalog row with its gross margin in percent of price."""
    return products.select(
        "sku_id", "price", "unit_cost",
        ordering.margin_pct(F.col("price"), F.col("unit_cost")).alias("margin_pct"),
    )


def top_margin_products(products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` catalog rows with the highest margin, ranked 1 to n."""
    order = [F.col("margin_pct").desc_nulls_last(), F.col("sku_id").asc(), F.col("price").desc()]
    top = product_margins(products).orderBy(*order).limit(n)
    # The window runs over at most n rows, after the top-k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sku_id", "price", "unit_cost", "margin_pct",
    )


def key_conflicts(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Keys listed more than once, with the number of distinct full rows."""
    grouped = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), distinct_with_null(*df.columns).alias("n_distinct")
    ).where(F.col("n_rows") > 1)
    return grouped.select(
        F.lit(table_name).alias("table_name"),
        (F.col("store_id") if "store_id" in keys else F.lit(None)).cast("bigint").alias("store_id"),
        (F.col("sku_id") if "sku_id" in keys else F.lit(None)).cast("bigint").alias("sku_id"),
        "n_rows",
        "n_distinct",
        (F.col("n_distinct") > 1).alias("conflicting"),
    )


def catalog_key_conflicts(products: DataFrame, stores: DataFrame, stock: DataFrame) -> DataFrame:
    return (
        key_conflicts(products, "sku_catalog", ["sku_id"])
        .unionByName(key_conflicts(stores, "store_catalog", ["store_id"]))
        .unionByName(key_conflicts(stock, "store_stock", ["store_id", "sku_id"]))
    )


def price_cost_issues(products: DataFrame) -> DataFrame:
    """One row per catalog row and each issue that keeps it from driving the rule."""
    price, cost = F.col("price"), F.col("unit_cost")
    pack, life = F.col("pack_size"), F.col("shelf_life_days")
    checks = [
        ("price_missing", price.isNull() | (price == 0)),
        ("cost_missing", cost.isNull()),
        ("cost_not_below_price", price.isNotNull() & cost.isNotNull() & (price > 0) & (cost >= price)),
        ("pack_missing", pack.isNull() | (pack == 0)),
        ("shelf_life_missing", life.isNull() | (life == 0)),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return products.select("sku_id", F.explode(issues).alias("issue"))


def _settled(label: str) -> Column:
    """The normalized ``label`` of a store's listings; null when they disagree or one has none."""
    agree = (F.count_distinct(label) == 1) & (F.count_if(F.col(label).isNull()) == 0)
    return F.when(agree, F.max(label)).alias(label)


def store_regions(stores: DataFrame) -> DataFrame:
    """One normalized region per listed store; null when listings disagree.

    Region names are trimmed, case-folded and composed (NFC). A store whose
    listings normalize to different regions, or to null, gets region null.
    """
    return stores.select("store_id", normalize_label(F.col("region")).alias("region")).groupBy("store_id").agg(_settled("region"))


def store_places(stores: DataFrame) -> DataFrame:
    """One normalized region and market per listed store, each settled as in ``store_regions``."""
    names = stores.select("store_id", *[normalize_label(F.col(c)).alias(c) for c in ("region", "market")])
    return names.groupBy("store_id").agg(_settled("region"), _settled("market"))


def unlisted_keys(sales: DataFrame, stock: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Stores and products that sales or stock name but no catalog lists, with the units that lack a price or region.

    Sales and stock are counted per store and product once, for both kinds.
    """
    sold = sales.groupBy("store_id", "sku_id").agg(F.count("*").alias("n_sales_rows"), F.sum("units").alias("units"))
    held = stock.groupBy("store_id", "sku_id").agg(F.count("*").alias("n_stock_rows"))
    named = sold.unionByName(held, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_sales_rows", "units", "n_stock_rows")]

    def missing(kind: str, key: str, catalog: DataFrame) -> DataFrame:
        found = named.where(F.col(key).isNotNull()).groupBy(key).agg(*counts).join(catalog.select(key), key, "left_anti")
        return found.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "n_sales_rows", "units", "n_stock_rows")

    return missing("store", "store_id", stores).union(missing("product", "sku_id", products))
