"""Level shifts against every possible cut, and past states against sums over the rows loaded by then."""

import datetime
import random

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import versions, weekly
from shelfwise.operators.levels import demand_level_shifts, stretch_ends
from shelfwise.sources import tables


def _every_cut(n, shortest=4):
    if n >= shortest:
        yield [n]
    for first in range(shortest, n - shortest + 1):
        yield from ([first, *[first + end for end in rest]] for rest in _every_cut(n - first))


def _best_cut(units):
    n, each = len(units), 3 * np.mean(np.diff(units) ** 2) / 2 * np.log(len(units))
    cost = lambda ends: sum(((part - part.mean()) ** 2).sum() + each for part in np.split(units, ends[:-1]))
    cuts = [(cost(ends), ends) for ends in _every_cut(n)]
    limit = min(cuts)[0] * (1 + 1e-9)
    return min((len(ends), ends) for found, ends in cuts if found <= limit)[1]


def test_stretches_equal_trying_every_cut():
    assert stretch_ends(np.array([2.0, 2, 3, 3, 9, 9, 8, 8])) == [4, 8]
    assert stretch_ends(np.full(20, 7.0)) == [20] and stretch_ends(np.arange(7.0)) == [7]
    rng = random.Random(9)
    for _ in range(60):
        levels = [rng.randrange(30) for _ in range(3)]
        units = np.array([float(levels[i * 3 // 18] + rng.choice([0, 0, 1, 3])) for i in range(rng.randint(8, 18))])
        assert stretch_ends(units) == _best_cut(units) == stretch_ends(units + 1000)


def test_level_shifts_of_pairs(spark):
    week = lambda i: datetime.date(2019, 1, 7) + datetime.timedelta(7 * i)
    units = [2.0, 2.0, 3.0, 3.0, 9.0, 9.0, 8.0, 8.0]
    rows = [(1, 5, week(2 * i), u) for i, u in enumerate(units)] + [(2, 5, week(0), 4.0)]
    hist = spark.createDataFrame(rows[::-1], "store_id long, sku_id long, week date, weekly_units double")
    got = sorted(map(tuple, demand_level_shifts(hist).collect()))
    assert got == [(1, 5, week(0), week(6), 4, 2.5, None), (1, 5, week(8), week(14), 4, 8.5, 6.0), (2, 5, week(0), week(0), 1, 4.0, None)]


def test_units_known_at_any_moment_equal_the_sums_of_rows_loaded_by_then(spark, sf0001):
    sales = tables.sales(spark, sf0001).where("sale_date >= '2019-03-01'").persist()
    states = versions.weekly_units_as_of(sales).persist()
    for moment in (datetime.datetime(2019, 4, 2, 13), datetime.datetime(2019, 5, 20), datetime.datetime(2030, 1, 1)):
        known = versions.known_at(states, moment)
        want = weekly.weekly_units(sales.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz")))
        assert known.count() > 100
        assert known.exceptAll(want).count() == 0 and want.exceptAll(known).count() == 0
    asked = states.select("store_id", "sku_id", "week", F.col("valid_from").alias("decided_at"), F.col("weekly_units").alias("then"))
    answered = versions.with_known_units(asked, states, "decided_at")
    assert answered.count() == asked.count() and answered.where("weekly_units is distinct from then").count() == 0
    before = asked.withColumn("decided_at", F.lit("2001-01-01"))
    assert versions.with_known_units(before, states, "decided_at").where("weekly_units is not null").count() == 0
