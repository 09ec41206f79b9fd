import datetime
import unicodedata

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.dates import week_monday, week_prior_sunday
from shelfwise.functions.partitions import by_pair
from shelfwise.functions.stats import describe, grouped_quantiles
from shelfwise.operators import approx, catalogs, learned, profiling, quality, weekly
from shelfwise.plans import queries as Q
from shelfwise.sources import tables

D = datetime.date


def test_week_labels(spark):
    days = [D(2017, 1, 1), D(2017, 1, 2), D(2017, 1, 8), D(2019, 6, 23), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(week_monday(F.col("d")).alias("m"), week_prior_sunday(F.col("d")).alias("s")).collect()
    assert [(r.m, r.s) for r in got] == [
        (D(2016, 12, 26), D(2016, 12, 25)),
        (D(2017, 1, 2), D(2017, 1, 1)),
        (D(2017, 1, 2), D(2017, 1, 1)),
        (D(2019, 6, 17), D(2019, 6, 16)),
        (None, None),
    ]


@pytest.mark.parametrize("n,cap,clipped", [(101, 101, 0), (102, 101, 1), (150, 149, 1)])
def test_nearest_rank_caps(spark, n, cap, clipped):
    rows = spark.createDataFrame([(1, v) for v in range(1, n + 1)] + [(None, 5)], "sku_id bigint, weekly_units bigint")
    caps = quality.sku_caps(rows)
    got = {r.sku_id: (r.n_rows, r.cap) for r in caps.collect()}
    assert got[1] == (n, cap)
    assert got[None] == (1, 5)
    summary = quality.outlier_summary(quality.units_histogram(rows), caps).first()
    assert summary.n_above_cap == clipped
    capped = quality.winsorize(rows, caps)
    assert capped.count() == n + 1
    assert capped.agg(F.max("weekly_units")).first()[0] == float(cap)


def test_describe_quartiles_and_median(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 11)] + [(None,)], "x bigint")
    row = describe(df, "x").first()
    assert (row["count"], row.null_count, row.q25, row.q50, row.q75) == (10, 1, 3, 6, 8)
    from shelfwise.operators.profiling import units_distribution

    dist = units_distribution(df.withColumnRenamed("x", "units")).first()
    assert dist.median == 5.5 and dist.p95 == 10 and dist.min == 1


def test_grouped_quantiles_on_empty_input(spark):
    df = spark.createDataFrame([], "x bigint")
    row = grouped_quantiles(df, [], "x", {"q": 0.5}).first()
    assert row.n == 0 and row.q is None


def test_weekly_totals_equal_daily_totals(spark, sf001):
    sales = tables.sales(spark, sf001)
    wu = weekly.weekly_units(sales)
    assert wu.agg(F.sum("weekly_units")).first()[0] == sales.agg(F.sum("units")).first()[0]
    assert wu.count() == wu.select("store_id", "sku_id", "week").distinct().count()


def test_weekly_result_ignores_row_order_and_partitioning(spark, sf001):
    sales = tables.sales(spark, sf001)
    a = weekly.weekly_units(sales)
    b = weekly.weekly_units(sales.repartition(13).orderBy(F.rand(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_region_normalization(spark):
    decomposed = unicodedata.normalize("NFD", "Bajío")
    # Made-up store listings for the test.
    rows = [(1, "Bajío"), (1, f"  {decomposed.upper()} "), (2, "Norte"), (2, "Sur"), (3, None), (4, "norte ")]
    stores = spark.createDataFrame(rows, "store_id bigint, region string")
    got = {r.store_id: r.region for r in catalogs.store_regions(stores).collect()}
    assert got == {1: "bajío", 2: None, 3: None, 4: "norte"}


def test_approx_caps_and_quantiles_within_bounds(spark, sf001):
    exact = {r.sku_id: (r.n_rows, r.cap) for r in Q.sku_caps(spark, sf001).collect()}
    rows = Q._weekly_table(spark, sf001).where(F.col("sku_id").isNotNull())
    values = {}
    for r in rows.select("sku_id", "weekly_units").collect():
        values.setdefault(r.sku_id, []).append(r.weekly_units)
    for r in Q.approx_sku_caps(spark, sf001).collect():
        n, _ = exact[r.sku_id]
        assert r.n_rows == n
        ordered = sorted(values[r.sku_id])
        p = int((n - 1) * 0.995 + 0.5)
        positions = [i for i, v in enumerate(ordered) if v == r.cap]
        assert positions and min(abs(i - p) for i in positions) <= 0.001 * n
    q = Q.approx_units_quantiles(spark, sf001).first()
    units = sorted(r.units for r in tables.sales(spark, sf001).where("units is not null").select("units").collect())
    assert q.n == len(units)
    for name, frac in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
        p = int((len(units) - 1) * frac + 0.5)
        positions = [i for i, v in enumerate(units) if v == q[name]]
        assert min(abs(i - p) for i in positions) <= 0.001 * len(units)


def test_approx_quantiles_exact_on_small_groups(spark):
    df = spark.createDataFrame([(1, v) for v in range(1, 151)], "g int, v bigint")
    got = approx.approx_nearest_rank(df, ["g"], "v", {"cap": 0.995}).first()
    assert got.cap == 149


def test_approx_distinct_counts_close(spark, sf001):
    a = Q.approx_distinct_counts(spark, sf001).first()
    sales = tables.sales(spark, sf001)
    exact_pairs = sales.where("store_id is not null and sku_id is not null").select("store_id", "sku_id").distinct().count()
    assert abs(a.n_pairs - exact_pairs) <= 0.02 * exact_pairs
    assert a.n_stores == sales.select("store_id").where("store_id is not null").distinct().count()
    assert a.n_rows == sales.count()


def test_learned_forecast_beats_baseline_on_held_out_weeks(spark, sf001, scratch_dir):
    scored = Q.learned_demand_forecast(spark, sf001, work_dir=scratch_dir)
    err = learned.forecast_errors(scored).first()
    assert err.n_rows > 1000
    assert err.learned_mae < err.baseline_mae


def test_repeated_sale_keys_by_hand(spark):
    day, at = D(2019, 6, 1), datetime.datetime(2019, 6, 2)
    # Made-up reports: an exact repeat, a restatement, and units or files missing.
    sales = spark.createDataFrame([
        (1, 1, day, 5, "a", at), (1, 1, day, 5, "a", at), (1, 1, day, None, None, at), (1, 1, day, 7, "b", None),
        (1, 2, day, 5, "a", at), (None, 2, day, 5, "a", at), (None, 2, day, 5, "a", at),
    ], "store_id bigint, sku_id bigint, sale_date date, units int, source_file string, loaded_at timestamp_ntz")
    assert [tuple(r) for r in profiling.repeated_sale_keys(sales).collect()] == [(1, 1, day, 4, 3, 2, 1, 17)]


@pytest.mark.parametrize("n", [1, 7, 40, 101, 102, 999])
def test_approx_quantiles_of_small_groups_are_exact(spark, n):
    df = spark.range(n).select("id")
    got = approx.approx_nearest_rank(df, [], "id", {"low": 0.1, "mid": 0.5, "high": 0.9, "cap": 0.995}).first()
    assert tuple(got)[1:] == tuple(int((n - 1) * q + 0.5) for q in (0.1, 0.5, 0.9, 0.995))


def test_larger_tables_are_dealt_to_more_tasks(spark):
    rows = spark.range(1000).selectExpr("id % 50 store_id", "id % 7 sku_id", "date'2019-01-07' week", "id weekly_units")
    dealt = by_pair(rows, rows_per_task=10)
    assert dealt.rdd.getNumPartitions() == 100 and dealt.count() == 1000
    placed = dealt.select("store_id", "sku_id", F.spark_partition_id().alias("part")).distinct()
    assert placed.count() == rows.select("store_id", "sku_id").distinct().count()
