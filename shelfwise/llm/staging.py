"""Intermediate tables in shared storage, and joins against id lists."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

#: Column with the number that ``numbered`` gives each row.
ROW = "_row"
#: Id lists up to this many rows (16 MB of ids) are broadcast; longer ones are shuffled.
BROADCAST_IDS = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or the warehouse folder where that is unset."""
    return (checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def staged(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    The stored copy replaces the plan behind ``df``: later steps neither
    repeat it nor depend on executors that have gone. The folder is in
    ``shared_folder``.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{what}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame) -> DataFrame:
    """A stored copy of ``rows`` with a number of its own for each row in ``_row``.

    Steps that decide about rows can then tell apart those that are equal,
    share an id or have none. A column ``_row`` is replaced.
    """
    return staged(rows.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def set_aside(columns: list[str]) -> tuple[list[Column], list[Column]]:
    """``columns`` under names that no step adds itself, and the way back to their own."""
    aside = [f"kept_{i}" for i in range(len(columns))]
    return [F.col(f"`{c}`").alias(a) for c, a in zip(columns, aside)], [F.col(a).alias(c) for c, a in zip(columns, aside)]


def by_number(rows: DataFrame) -> DataFrame:
    """The texts of ``numbered`` rows, with the row's number as ``doc_id``."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _listed(ids: DataFrame, column: str, what: str) -> DataFrame:
    stored = staged(ids.select(column).distinct(), what)
    return F.broadcast(stored) if stored.count() <= BROADCAST_IDS else stored


def without_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows whose ``column`` is not in ``ids``; a null id is never listed, so it stays."""
    return rows.join(_listed(ids, column, "dropped-ids"), column, "left_anti").select(rows.columns)


def without_numbers(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """``numbered`` rows but for those whose number is a ``doc_id`` of ``numbers``; their numbers are dropped."""
    return without_ids(rows, numbers.select(F.col("doc_id").alias(ROW)), ROW).drop(ROW)


def with_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows whose ``column`` is in ``ids``."""
    return rows.join(_listed(ids, column, "kept-ids"), column, "left_semi").select(rows.columns)
