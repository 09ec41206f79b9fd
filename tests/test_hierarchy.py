"""Reconciled forecasts against a dense least-squares solution."""

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.operators.hierarchy import reconciled_forecasts

WEEK = datetime.date(2019, 1, 7)


def _frames(spark, rows, regions):
    hist = spark.createDataFrame([(s, k, WEEK + datetime.timedelta(7 * w), u) for s, k, w, u in rows], "store_id long, sku_id long, week date, weekly_units double")
    return hist, spark.createDataFrame(regions, "store_id long, region string")


def _dense(rows, regions):
    """By product: every series' base forecast, projected on the values that add up."""
    region, series, found = dict(regions), defaultdict(lambda: defaultdict(float)), {}
    for store, sku, week, units in rows:
        for key in (("store", sku, region.get(store), store), ("region", sku, region.get(store), None), ("product", sku, None, None)):
            series[key][week] += units
    for sku in {r[1] for r in rows}:
        keys = [k for k in series if k[1] == sku]
        base = [sum(series[k][w] for w in sorted(series[k])[-4:]) / 4 if len(series[k]) >= 4 else 0.0 for k in keys]
        stores = [k for k in keys if k[0] == "store"]
        adds = np.array([[k[0] == "product" or k[0] == "region" and k[2] == s[2] or k == s for s in stores] for k in keys], float)
        best = adds @ np.linalg.lstsq(adds, np.array(base), rcond=None)[0]
        found |= {k: (b, f) for k, b, f in zip(keys, base, best)}
    return found


def test_two_stores_in_one_region(spark):
    rows = [(store, 1, w, units) for store, units in ((5, 3.0), (6, 4.0)) for w in range(3)]
    rows += [(5, 1, 3, 3.0), (6, 1, 4, 4.0), (5, 1, 5, 3.0), (6, 1, 6, 4.0)]
    got = {(r.level, r.store_id): r for r in reconciled_forecasts(*_frames(spark, rows, [(5, "north"), (6, "north")])).collect()}
    assert got["store", 5].base_forecast == 3.0 and got["region", None].base_forecast == 3.5
    total = got["product", None].forecast
    assert total == pytest.approx(got["store", 5].forecast + got["store", 6].forecast) == pytest.approx(got["region", None].forecast)


def test_forecasts_equal_a_dense_solution(spark):
    rng = random.Random(2)
    regions = [(store, rng.choice(["north", "south", "west", None])) for store in range(1, 12)]
    rows = [(s, k, w, float(rng.randint(-2, 30))) for s in range(1, 14) for k in (1, 2, 3) for w in range(9) if rng.random() < 0.2 * k + 0.2]
    got = reconciled_forecasts(*_frames(spark, rows, regions)).collect()
    want = _dense(rows, regions)
    assert {tuple(r)[:4] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert (r.base_forecast, r.forecast) == pytest.approx(want[tuple(r)[:4]])
