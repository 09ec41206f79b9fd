"""Sets of products that often sell in the same store on the same day.

A set can't be frequent unless all its subsets are, so sets grow by one product at a
time, and only those whose subsets are all frequent are counted. A basket is stored as
one bit for each product that may be frequent. A batch of baskets is turned into a row of
bits for each product; the baskets that contain a set are the bits common to its rows.
Counting thus costs little for each set and basket, however many frequent sets overlap.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# This code runs on executors, which may not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_PERCENT = 2
#: Sets counted at a time in a batch of baskets, which bounds the memory for their bits.
SETS_AT_A_TIME = 1000


def products_sold_together(sales: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Every set of two or more products that at least ``least_percent`` of all baskets contain whole.

    A basket has the distinct products that one store sold on one day, with units above
    0. Returns ``products`` (ascending ids), ``n_baskets``, ``support_pct`` and ``lift``: how
    much oftener the set sells than if its products sold independently. Rows
    lacking a store, product, day or units are left out.
    """
    sold = sales.where("units > 0 and store_id is not null and sku_id is not null and sale_date is not null")
    n = sold.select("store_id", "sale_date").distinct().count()
    # A product has at least as many rows as baskets.
    often = sold.groupBy("sku_id").agg(F.count("*").alias("n")).where(F.col("n") * 100 >= F.lit(least_percent) * F.lit(n))
    items = sorted(r["sku_id"] for r in often.collect())
    baskets = _as_bits(sold, items).persist()
    try:
        found = _frequent_sets(baskets, len(items), least_percent * n)
    finally:
        baskets.unpersist()
    share = {s[0]: count / n for s, count in found.items() if len(s) == 1}
    rows = [
        ([items[i] for i in s], count, 100.0 * count / n, count / n / math.prod(share[i] for i in s))
        for s, count in found.items() if len(s) > 1
    ]
    return sales.sparkSession.createDataFrame(rows, "products array<bigint>, n_baskets bigint, support_pct double, lift double")


def _as_bits(sold: DataFrame, items: list[int]) -> DataFrame:
    """A row for each basket with any of ``items``; bit ``i`` of its columns, 64 to each, stands for item ``i``."""
    masks = np.left_shift(np.uint64(1), np.arange(len(items), dtype=np.uint64) % np.uint64(64)).view(np.int64)
    places = [(item, i // 64, mask) for i, (item, mask) in enumerate(zip(items, masks.tolist()))]
    placed = sold.join(F.broadcast(sold.sparkSession.createDataFrame(places, "sku_id bigint, word int, mask bigint")), "sku_id")
    words = [
        F.coalesce(F.bit_or(F.when(F.col("word") == w, F.col("mask"))), F.lit(0)).cast("bigint").alias(f"word_{w}")
        for w in range(len(items) // 64 + 1)
    ]
    return placed.groupBy("store_id", "sale_date").agg(*words).drop("store_id", "sale_date")


def _frequent_sets(baskets: DataFrame, n_items: int, least: float) -> dict[tuple[int, ...], int]:
    """Sets of items, by place, with the number of baskets that contain them, where 100 times that is at least ``least``."""
    found: dict[tuple[int, ...], int] = {}
    sets = [(i,) for i in range(n_items)]
    while sets:
        frequent = {s: count for s, count in zip(sets, _baskets_with(baskets, sets)) if 100 * count >= least}
        found |= frequent
        sets = _one_larger(frequent)
    return found


def _one_larger(frequent: dict[tuple[int, ...], int]) -> list[tuple[int, ...]]:
    """Sets with one product more than those in ``frequent``, which has all their subsets of that size."""
    larger = []
    for start, group in itertools.groupby(sorted(frequent), lambda s: s[:-1]):
        for a, b in itertools.combinations([s[-1] for s in group], 2):
            s = (*start, a, b)
            if all(s[:i] + s[i + 1 :] in frequent for i in range(len(start))):
                larger.append(s)
    return larger


def _baskets_with(baskets: DataFrame, sets: list[tuple[int, ...]]) -> list[int]:
    """For each of ``sets``, all of one size, the number of baskets that contain it whole."""
    wanted = np.array(sets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            words = np.stack([column.to_numpy() for column in batch.columns], axis=1).astype("<i8")
            bits = np.packbits(np.unpackbits(words.view(np.uint8), axis=1, bitorder="little").T, axis=1)
            for i in range(0, len(wanted), SETS_AT_A_TIME):
                common = np.bitwise_and.reduce(bits[wanted[i : i + SETS_AT_A_TIME]], axis=1)
                counts[i : i + SETS_AT_A_TIME] += np.bitwise_count(common).sum(1, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"set": np.arange(len(wanted)), "n": counts})

    rows = baskets.mapInArrow(count, "set bigint, n bigint").groupBy("set").agg(F.sum("n").alias("n")).collect()
    by_set = {r["set"]: r["n"] for r in rows}
    return [by_set.get(i, 0) for i in range(len(sets))]
