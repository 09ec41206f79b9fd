"""Exact statistics: nearest-rank quantiles and column descriptions.

Nearest-rank means the value at zero-based position ``floor((n-1)*q + 0.5)``
of the ``n`` sorted non-null values. It is always an observed value. Spark's
``percentile`` interpolates and ``percentile_disc`` ranks differently, so the
quantile is found from a histogram: values are counted per distinct value
(partial aggregation before the shuffle), cumulative counts are taken per
group, and the value whose count range covers the position is picked. The
histogram has one row per distinct value, not per input row, so a group
holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_position(n: Column, q: float) -> Column:
    """Zero-based nearest-rank position for quantile ``q`` among ``n`` values."""
    return F.floor((n - F.lit(1)).cast("double") * F.lit(q) + F.lit(0.5))


def histogram(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Count per group and distinct value (nulls included as a value).

    Returns ``keys``, ``value`` and ``_c``. A partial aggregate: each task
    combines its rows before the shuffle, so the output has one row per
    distinct value per group however the input is skewed.
    """
    w = F.col(weight) if weight else F.lit(1)
    return df.groupBy(*keys, value).agg(F.sum(w).cast("bigint").alias("_c"))


def _ranked(hist: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Histogram rows with running counts of non-null values.

    Adds ``_cn`` (the row's count when its value is not null, else 0),
    ``_cum`` (running ``_cn`` in value order), ``_n`` (non-null values in the
    group) and ``_sv`` (their sum). Windows run over distinct values only.
    """
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cn = F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(F.lit(0))
    return hist.withColumn("_cn", cn).select(
        *keys, value, "_c", "_cn",
        F.sum("_cn").over(running).alias("_cum"),
        F.sum("_cn").over(by_group).alias("_n"),
        F.sum(F.col(value) * F.col("_cn")).over(by_group).alias("_sv"),
    )


def _at(position: Column, value: str) -> Column:
    """Aggregate picking the histogram value whose count range covers ``position``."""
    covers = (F.col("_cum") - F.col("_cn") <= position) & (position < F.col("_cum"))
    return F.max(F.when(covers, F.col(value)))


def grouped_positions(
    df: DataFrame,
    keys: list[str],
    value: str,
    positions: dict[str, Callable[[Column], Column]],
    weight: str | None = None,
) -> DataFrame:
    """Values at given zero-based sorted positions of ``value`` per group.

    ``positions`` maps an output name to a function of the group's non-null
    count ``n`` giving a position. Returns ``keys``, ``n`` (weighted when
    ``weight`` names a column of row multiplicities) and one column per
    position. Nulls are ignored. With no keys the result is one row over the
    whole input (``n = 0`` and null values when there are no values).
    """
    return positions_from_histogram(histogram(df, keys, value, weight), keys, value, positions)


def positions_from_histogram(
    hist: DataFrame, keys: list[str], value: str, positions: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """As ``grouped_positions``, from a histogram made by ``histogram``."""
    ranked = _ranked(hist, keys, value)
    picks = [_at(position(F.col("_n")), value).alias(name) for name, position in positions.items()]
    return ranked.groupBy(*keys).agg(F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("n"), *picks)


def grouped_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per group of ``keys``."""
    return positions_from_histogram(histogram(df, keys, value, weight), keys, value, quantile_positions(quantiles))


def quantile_positions(quantiles: dict[str, float]) -> dict[str, Callable[[Column], Column]]:
    return {name: (lambda n, q=q: nearest_rank_position(n, q)) for name, q in quantiles.items()}


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STAT_DECIMALS = 9


def histogram_summary(
    hist: DataFrame, value: str, quantiles: dict[str, float], median: bool = False
) -> DataFrame:
    """One row of statistics from a histogram with no group keys.

    count, null_count, mean, std (sample), min, max, the nearest-rank
    ``quantiles`` and, with ``median``, the interpolated median. The
    histogram has one row per distinct value, so the whole summary costs one
    pass over the input plus work on distinct values. The deviation is
    summed around the mean rather than taken from a difference of large sums.
    """
    ranked = _ranked(hist, [], value)
    n = F.col("_n")
    mean = F.col("_sv") / n
    picks = [_at(nearest_rank_position(n, q), value).alias(k) for k, q in quantiles.items()]
    if median:
        picks += [
            _at(F.floor((n - F.lit(1)) / F.lit(2)), value).alias("_lo"),
            _at(F.ceil((n - F.lit(1)) / F.lit(2)), value).alias("_hi"),
        ]
    row = ranked.agg(
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.sum(F.when(F.col(value).isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.max(mean).alias("mean"),
        F.sum(F.col("_cn") * F.pow(F.col(value) - mean, 2)).alias("_ss"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *picks,
    )
    # Means and deviations are reported to nine decimals: beyond that the
    # digits depend on the order of floating-point summation.
    cols = [
        "count", "null_count", F.round("mean", STAT_DECIMALS).alias("mean"),
        F.round(
            F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1))), STAT_DECIMALS
        ).alias("std"),
        "min", *quantiles, "max",
    ]
    if median:
        cols.append(((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("median"))
    return row.select(*cols)


def describe(df: DataFrame, value: str, weight: str | None = None) -> DataFrame:
    """One row: count, null_count, mean, std, min, nearest-rank quartiles, max."""
    return histogram_summary(histogram(df, [], value, weight), value, QUARTILES)
