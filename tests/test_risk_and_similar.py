"""Similar demand curves against comparing all pairs, and scenario profits against a plain replay."""

import datetime
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import  similar
from shelfwise.operators.similar import similar_demand_series

HIST = "store_id long, sku_id long, week date, weekly_units double"
WEEK = lambda i: datetime.date(2019, 1, 7) + datetime.timedelta(7 * i)


@pytest.mark.parametrize("block", [1000, 4])
def test_similar_series_equal_comparing_all_pairs(spark, block):
    rng = random.Random(12)
    waves, curves = [[rng.randint(0, 9) for _ in range(30)] for _ in range(3)], {}
    for store, sku in itertools.product(range(14), (1, 2)):
        curves[store, sku] = [float(store * wave + rng.randint(0, 12)) for wave in waves[store % 3]]
    curves[20, 1], curves[21, 1] = [5.0] * 30, curves[5, 1][:20] + [0.0] * 10
    rows = [(*pair, WEEK(i), u) for pair, own in curves.items() for i, u in enumerate(own) if pair != (21, 1) or i < 20]
    weeks = F.array(*[F.lit(WEEK(i)) for i in range(30)])
    got = {tuple(r)[:3]: r.similarity for r in similar_demand_series(spark.createDataFrame(rows, HIST), weeks, block=block).collect()}
    want = {}
    for (a, sku), (b, other) in itertools.combinations(sorted(curves), 2):
        if sku == other and not {a, b} & {20, 21}:  # constant, and too few rows
            if (similarity := np.corrcoef(curves[a, sku], curves[b, sku])[0, 1]) >= 0.7:
                want[sku, a, b] = similarity
    assert len(want) > 15 and got == pytest.approx(want)


def test_curves_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(similar, "CURVES_PER_TASK", 2)
    rows = [(store, sku, WEEK(i), float(i % 3)) for store in (1, 2) for sku in range(30) for i in range(6)]
    weeks = F.array(*[F.lit(WEEK(i)) for i in range(6)])
    found = similar_demand_series(spark.createDataFrame(rows, HIST), weeks, least_rows=6)
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 8 and sum(r["count"] for r in tasks) == 30
