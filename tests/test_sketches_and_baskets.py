"""Stored weekly sketches against exact answers, and frequent product sets against counting them all."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import sketches
from shelfwise.operators.baskets import products_sold_together
from shelfwise.plans import queries
from shelfwise.sources import tables

SALES = "store_id long, sku_id long, sale_date date, units int"


def _near(value, ordered, q, share):
    """Whether some position of ``value`` is near the nearest rank."""
    n = len(ordered)
    wanted = int((n - 1) * q + 0.5)
    return any(abs(i - wanted) <= share * n for i, v in enumerate(ordered) if v == value)


def test_any_span_is_answered_from_stored_summaries(spark, sf0001, scratch_dir):
    found = {r.week: r for r in queries.weekly_sales_sketches(spark, sf0001, work_dir=scratch_dir).collect()}
    rows = defaultdict(list)
    for r in tables.sales(spark, sf0001).where("sale_date is not null").collect():
        rows[r.sale_date - datetime.timedelta(r.sale_date.weekday())].append(r)
    assert set(found) == set(rows)
    summary = queries.stored_sketches(spark, sf0001, work_dir=scratch_dir)
    spans = [(week - datetime.timedelta(84), week, found[week]) for week in sorted(rows)[::9]]
    first, last = min(rows), max(rows)
    spans.append((first, last, sketches.span_summary(summary, str(first), str(last)).first()))
    for begin, end, got in spans:
        span = [r for week in rows if begin <= week <= end for r in rows[week]]
        pairs = len({(r.store_id, r.sku_id) for r in span if None not in (r.store_id, r.sku_id)})
        units = sorted(r.units for r in span if r.units is not None)
        assert got.n_rows == len(span) and got.n_pairs == pytest.approx(pairs, rel=0.03)
        assert _near(got.p50, units, 0.5, 0.01) and _near(got.p95, units, 0.95, 0.01)


def test_weeks_without_units_or_pairs(spark):
    day = datetime.date(2019, 1, 7)
    rows = [(None, 1, day, None), (1, 2, day + datetime.timedelta(7), 5), (1, 2, None, 9)]
    got = sketches.trailing_summaries(sketches.weekly_sketches(spark.createDataFrame(rows, SALES))).orderBy("week").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 0, None, None), (2, 1, 5, 5)]


def test_small_samples_have_exact_ranks(spark):
    for n in (1, 2, 20, 999):
        row = spark.range(n).agg(F.kll_sketch_agg_bigint("id", 1000).alias("s"), F.count("*").alias("n"))
        got = row.select(*[sketches.nearest_rank("s", F.col("n"), q).alias(str(q)) for q in (0.5, 0.95, 0.995)]).first()
        assert tuple(got) == tuple(int((n - 1) * q + 0.5) for q in (0.5, 0.95, 0.995))


def test_frequent_sets_equal_counting_all_sets(spark):
    rng, day = random.Random(6), datetime.date(2019, 1, 7)
    baskets, rows = defaultdict(set), []
    for store in range(5):
        for d in range(30):
            for sku in range(9):
                if rng.random() < (0.9 if sku < 4 else 0.3):
                    units = rng.choice([None, -1, 0, 1, 4])
                    rows += [(store, sku, day + datetime.timedelta(d), units)] * rng.choice([1, 2])
                    if (units or 0) > 0:
                        baskets[store, d].add(sku)
    rows += [(None, 1, day, 3), (1, None, day, 3), (1, 1, None, 3)]
    counts = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    n, want = len(baskets), {}
    for products, count in counts.items():
        if len(products) > 1 and 100 * count >= 5 * n:
            by_chance = 1.0
            for sku in products:
                by_chance *= counts[sku,] / n
            want[products] = (count, 100 * count / n, count / n / by_chance)
    got = {tuple(r.products): tuple(r)[1:] for r in products_sold_together(spark.createDataFrame(rows, SALES), 5).collect()}
    assert len(want) > 5 and got.keys() == want.keys()
    for products, found in got.items():
        assert found == pytest.approx(want[products])


def test_more_frequent_products_than_fit_a_word(spark):
    """Five products sell everywhere and 80 in one of 40 stores each. The sales are made up for this test."""
    day = datetime.date(2019, 1, 7)
    rows = [(store, sku, day, 1) for store in range(40) for sku in [*range(100, 105), store, store + 40]]
    got = {tuple(r.products): tuple(r)[1:] for r in products_sold_together(spark.createDataFrame(rows, SALES)).collect()}
    always = {s for k in range(2, 6) for s in itertools.combinations(range(100, 105), k)}
    assert {s for s, found in got.items() if found == (40, 100.0, 1.0)} == always
    assert got[0, 40, 104] == pytest.approx((1, 2.5, 40.0)) and (0, 41) not in got


def test_no_baskets(spark):
    assert not products_sold_together(spark.createDataFrame([(1, 1, None, 1)], SALES)).collect()
