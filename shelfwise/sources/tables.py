"""Typed readers for the sales log and the catalog tables.

Parquet binds columns by name, so a file whose columns come in another order
still reads correctly. Each reader selects and casts only the columns a
table is known to carry, which keeps projections prunable at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas

# Canonical Spark type of every known column.
COLUMN_TYPES = {
    "store_id": "bigint",
    "sku_id": "bigint",
    "sale_date": "date",
    "units": "int",
    "source_file": "string",
    "loaded_at": "timestamp_ntz",
    "price": "double",
    "unit_cost": "double",
    "shelf_life_days": "int",
    "pack_size": "int",
    "region": "string",
    "market": "string",
    "opening_stock": "double",
    "file_name": "string",
    "line_no": "int",
    "line": "string",
    "content": "binary",
}

TABLE_COLUMNS = {
    schemas.SALES: schemas.SALES_COLUMNS,
    schemas.PRODUCTS: schemas.PRODUCT_COLUMNS,
    schemas.STORES: schemas.STORE_COLUMNS,
    schemas.STOCK: schemas.STOCK_COLUMNS,
    schemas.SALES_TEXT: ["file_name", "line_no", "line"],
    schemas.WORKBOOKS: ["file_name", "content"],
}

# Hidden columns giving each row's position in its source files.
FILE_PATH = "_source_path"
ROW_INDEX = "_source_row"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` by name, cast to their canonical types."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select(*[F.col(c).cast(COLUMN_TYPES[c]).alias(c) for c in columns])


def read_table(
    spark: SparkSession, base: str, name: str, file_order: bool = False
) -> DataFrame:
    """Read a known table from ``base`` with canonical names and types.

    With ``file_order`` the result also carries ``_source_path`` and
    ``_source_row``, which order rows as they are stored; catalog rules such
    as "the later listing wins" use them.
    """
    raw = spark.read.parquet(table_path(base, name))
    columns = TABLE_COLUMNS[name]
    out = [F.col(c).cast(COLUMN_TYPES[c]).alias(c) for c in columns]
    if file_order:
        out += [
            F.col("_metadata.file_path").alias(FILE_PATH),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        ]
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}; found {raw.columns}")
    return raw.select(*out)


def file_position() -> Column:
    """Sortable position of a row read with ``file_order=True``."""
    return F.struct(F.col(FILE_PATH), F.col(ROW_INDEX))


def latest_by_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keep, per key, the values of the row stored last.

    An aggregate (``max_by`` over the file position) rather than a window, so
    Spark combines map-side and a key listed many times costs nothing extra.
    """
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), file_position())
    return (
        df.groupBy(*keys)
        .agg(picked.alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
    )


def sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, schemas.SALES)


def products(spark: SparkSession, base: str, file_order: bool = False) -> DataFrame:
    return read_table(spark, base, schemas.PRODUCTS, file_order)


def stores(spark: SparkSession, base: str, file_order: bool = False) -> DataFrame:
    return read_table(spark, base, schemas.STORES, file_order)


def stock(spark: SparkSession, base: str, file_order: bool = False) -> DataFrame:
    return read_table(spark, base, schemas.STOCK, file_order)
