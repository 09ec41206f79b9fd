"""Stores whose sales of a product rise and fall together.

Correlation of two demand curves is the inner product of their standardized forms, so
whole blocks of stores are compared by one matrix product. With at most a value for
each calendar week, that costs less than finding candidates by hashing would, and it
misses no pair. A product sold in many stores is spread over many pairs of blocks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators import ledger
from shelfwise.schemas import PAIR

# This code runs on executors, which may not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_ROWS = 26
LEAST_SIMILARITY = 0.7
#: Stores of a product that are compared with as many others at a time.
BLOCK = 1000
#: Curves that a task compares on average. Each takes about a kilobyte in memory, but far less in a shuffle.
CURVES_PER_TASK = 50_000


def similar_demand_series(
    hist: DataFrame, weeks: Column, least: float = LEAST_SIMILARITY, least_rows: int = LEAST_ROWS, block: int = BLOCK
) -> DataFrame:
    """Per product, pairs of stores whose weekly units correlate by at least ``least``.

    ``hist`` has one value per store, product and week; ``weeks`` is the array of all
    history weeks, in which a curve without a row is 0. Series of fewer than ``least_rows``
    rows and constant curves take no part. Returns ``sku_id``, ``store_a`` (the smaller
    id), ``store_b`` and ``similarity``.
    """
    rows = F.count("*").over(Window.partitionBy(*PAIR))
    curves = ledger.pair_arrays(hist, weeks, {"units": (F.col("weekly_units"), 0.0)}, {"n_rows": rows})
    curves = curves.where(F.col("n_rows") >= least_rows).select(*PAIR, "units")
    # About ``block`` stores in each part, also of a product that every store sells.
    parts = curves.groupBy("sku_id").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    placed = curves.join(parts, "sku_id").withColumn("part", F.pmod(F.xxhash64("store_id"), F.col("parts")).cast("int"))
    # Each part meets every part of its product, itself included, in a group of its own.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = placed.withColumn("other", other).select(
        "sku_id", "store_id", "units", "part", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")
    )

    # Each curve is copied once for every part of its product, so copies grow faster than the history.
    stores = hist.groupBy("sku_id").agg(F.approx_count_distinct("store_id").alias("n"))
    copies = stores.agg(F.sum(F.col("n") * F.ceil(F.col("n") / block))).first()[0] or 0
    tasks = max(hist.sparkSession.sparkContext.defaultParallelism, -(-copies // CURVES_PER_TASK))
    cells = cells.repartition(tasks, "sku_id", "a", "b")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sku, a, b = key
        curves = np.stack(group["units"].to_numpy())
        curves -= curves.mean(1, keepdims=True)
        length = np.sqrt((curves**2).sum(1))
        varied = length > 1e-9
        stores, part = group["store_id"].to_numpy()[varied], group["part"].to_numpy()[varied]
        curves = curves[varied] / length[varied, None]
        first, second = np.flatnonzero(part == a), np.flatnonzero(part == b)
        alike = curves[first] @ curves[second].T
        i, j = np.nonzero(alike >= least)
        one, two = stores[first[i]], stores[second[j]]
        once = one < two if a == b else one != two
        return pd.DataFrame({
            "sku_id": sku, "store_a": np.minimum(one, two)[once], "store_b": np.maximum(one, two)[once],
            "similarity": np.minimum(alike[i, j][once], 1.0),
        })

    return cells.groupBy("sku_id", "a", "b").applyInPandas(compare, "sku_id long, store_a long, store_b long, similarity double")
