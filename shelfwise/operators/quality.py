"""Outlier caps per product and weekly coverage per store-product pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.stats import describe, histogram, positions_from_histogram, quantile_positions

CAP_QUANTILE = 0.995
LOW_COVERAGE_PCT = 10.0


def catalog_multiplicity(weekly: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``_mult``: how many rows the catalog joins turn each weekly row into.

    A product listed twice doubles its weekly rows in the enriched table.
    Counting that multiplicity instead of materializing the copies lets caps
    be computed from the compact weekly series with identical results.
    """
    p = products.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(F.count("*").alias("_np"))
    s = stores.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count("*").alias("_ns"))
    return (
        weekly.join(p, "sku_id", "left")
        .join(s, "store_id", "left")
        .withColumn("_mult", F.coalesce("_np", F.lit(1)) * F.coalesce("_ns", F.lit(1)))
        .drop("_np", "_ns")
    )


def sku_caps(weekly: DataFrame, q: float = CAP_QUANTILE, weight: str | None = None) -> DataFrame:
    """Per product: ``n_rows`` and ``cap``, the nearest-rank ``q`` quantile of weekly units.

    A null sku_id is a group of its own. The cap is always an observed value;
    groups of 101 rows or fewer are never clipped at ``q = 0.995``.
    """
    return caps_from_histogram(units_histogram(weekly, weight), q)


def units_histogram(weekly: DataFrame, weight: str | None = None) -> DataFrame:
    """Weekly rows counted per product and weekly units value (``_c``)."""
    return histogram(weekly, ["sku_id"], "weekly_units", weight)


def caps_from_histogram(hist: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    caps = positions_from_histogram(hist, ["sku_id"], "weekly_units", quantile_positions({"cap": q}))
    return caps.select(
        "sku_id", F.col("n").cast("bigint").alias("n_rows"), F.col("cap").cast("bigint").alias("cap")
    )


def winsorize(weekly: DataFrame, caps: DataFrame, value: str = "weekly_units") -> DataFrame:
    """Replace values strictly above their product's cap by the cap; upper side only.

    No row is dropped, a null value stays null and rows of a null product keep
    their value. The result column is a double.
    """
    capped = weekly.join(caps.select("sku_id", F.col("cap").alias("_cap")), "sku_id", "left")
    clipped = F.when(F.col(value) > F.col("_cap"), F.col("_cap")).otherwise(F.col(value))
    return capped.select(
        *[clipped.cast("double").alias(value) if c == value else F.col(c) for c in weekly.columns]
    )


def outlier_summary(hist: DataFrame, caps: DataFrame) -> DataFrame:
    """Rows strictly above their cap: ``n_rows``, ``n_above_cap``, ``pct_above_cap``.

    Works on the per-product histogram of weekly units, so the weekly rows are
    read once for both the caps and the counts.
    """
    joined = hist.join(caps.select("sku_id", F.col("cap").alias("_cap")), "sku_id", "left")
    above = F.col("sku_id").isNotNull() & (F.col("weekly_units") > F.col("_cap"))
    totals = joined.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(above, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_above_cap"),
    )
    return totals.select(
        "n_rows",
        "n_above_cap",
        F.when(F.col("n_rows") > 0, F.lit(100.0) * F.col("n_above_cap") / F.col("n_rows")).alias(
            "pct_above_cap"
        ),
    )


def pair_coverage(weekly: DataFrame) -> DataFrame:
    """Per (store_id, sku_id): distinct weeks observed and percent of all weeks.

    ``W`` counts the distinct week values of the whole table (null as one
    value); a zero-sales week counts as observed and repeated rows of a week
    count once. Null keys are values of their own.
    """
    weeks = weekly.select("store_id", "sku_id", "week").dropDuplicates()
    total = weekly.agg(F.count_distinct(F.struct("week"))).scalar()
    per_pair = weeks.groupBy("store_id", "sku_id").agg(F.count("*").alias("weeks_observed"))
    return per_pair.select(
        "store_id",
        "sku_id",
        "weeks_observed",
        (F.lit(100.0) * F.col("weeks_observed") / total).alias("coverage_pct"),
    )


def coverage_describe(coverage: DataFrame) -> DataFrame:
    """count, mean, std, min, nearest-rank quartiles and max of ``coverage_pct``."""
    return describe(coverage, "coverage_pct").drop("null_count")


def low_coverage_count(coverage: DataFrame, threshold: float = LOW_COVERAGE_PCT) -> DataFrame:
    """Pairs with coverage strictly below ``threshold`` percent (reported, not removed)."""
    return coverage.agg(
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("coverage_pct") < F.lit(threshold)).alias("n_low"),
    )
