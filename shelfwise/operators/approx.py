"""Bounded-memory quantiles and distinct counts.

``approx_nearest_rank`` answers nearest-rank quantiles (the value at
zero-based position ``floor((n-1)*q + 0.5)``) in one pass: Spark's
``percentile_approx`` keeps a Greenwald-Khanna summary of constant size per
group and reports the values at a fixed grid of 2,001 ranks. Once a group's
count ``n`` is known, the grid point nearest to the wanted position is taken.
Groups of up to 1,000 values are answered exactly, since the grid is finer
than their ranks; in larger ones the rank is off by at most 0.025% of ``n``
for the grid plus the summary's own error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.stats import nearest_rank_position

DEFAULT_ACCURACY = 10_000
#: Steps between the smallest and the largest value at which a group's summary is read.
GRID = 2_000
HLL_LG_K = 16


def approx_nearest_rank(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate nearest-rank quantiles per group; returns keys, n and one column per quantile.

    Nulls are ignored; without keys, an input without values gives ``n = 0`` and nulls.
    """
    ranks = [i / GRID for i in range(GRID + 1)]
    summary = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx(value, ranks, accuracy).alias("_at")
    )

    def pick(q: float) -> F.Column:
        middle = (nearest_rank_position(F.col("n"), q) + F.lit(0.5)) / F.col("n")
        return F.when(F.col("n") > 0, F.get("_at", F.round(middle * GRID).cast("int")))

    return summary.select(*keys, "n", *[pick(q).alias(name) for name, q in quantiles.items()])


def approx_distinct(col: F.Column, lg_config_k: int = HLL_LG_K) -> F.Column:
    """HyperLogLog distinct count of a bigint, int or string column (nulls ignored)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_distinct_counts(sales: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Distinct stores, products and pairs from HyperLogLog sketches, exact row count.

    Each sketch is a fixed-size binary buffer merged across tasks; it is exact
    while few values have been seen and has a relative standard error of
    about ``1.04 / sqrt(2**lg_config_k)`` beyond that (0.4% at the default).
    Pairs are sketched through a 64-bit hash of both keys.
    """
    pair = F.when(
        F.col("store_id").isNotNull() & F.col("sku_id").isNotNull(), F.xxhash64("store_id", "sku_id")
    )
    return sales.agg(
        approx_distinct(F.col("store_id"), lg_config_k).alias("n_stores"),
        approx_distinct(F.col("sku_id"), lg_config_k).alias("n_skus"),
        approx_distinct(pair, lg_config_k).alias("n_pairs"),
        F.count("*").alias("n_rows"),
    )
