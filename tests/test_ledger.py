import pytest
from pyspark.sql import functions as F
from shelfwise.operators import forecast
from shelfwise.plans import queries as Q


def _pairs(spark, rows):
    schema = (
        "store_id bigint, sku_id bigint, weeks array<date>, demands array<double>, "
        "forecasts_4 array<double>, pack_size int, life_weeks int, price double, "
        "unit_cost double, opening_stock double"
    )
    return spark.createDataFrame(rows, schema)


def _weeks(n):
    import datetime

    return [datetime.date(2019, 1, 7) + datetime.timedelta(days=7 * i) for i in range(n)]


HAND_CASES = [
    # opening, pack, life, forecasts, demands, expected (order, sold, waste, closing, profit)
    (5.0, 6, 2, [8, 8, 8, 1, 1], [4, 3, 20, 0, 0],
     [(6, 4, 0, 7, 16), (6, 3, 4, 6, -12), (6, 12, 0, 0, 48), (6, 0, 0, 6, 0), (0, 0, 6, 0, -36)]),
    (0.0, 1, 1, [3.25, 3.25], [2, -1], [(4, 2, 2, 0, -4), (4, 0, 4, 0, -24)]),
    (10.0, 4, 3, [2, 12, 5, 5], [1, 2, 3, 6],
     [(0, 1, 0, 9, 4), (4, 2, 0, 11, 8), (0, 3, 4, 4, -12), (4, 6, 0, 2, 24)]),
]


def test_forecast_counts_rows_not_weeks(spark):
    import datetime

    days = [datetime.date(2019, 1, 7) + datetime.timedelta(days=7 * i) for i in (0, 1, 3, 4, 8, 9)]
    hist = spark.createDataFrame(
        [(1, 1, d, float(u)) for d, u in zip(days, [4, 8, 6, 2, 10, 0])],
        "store_id bigint, sku_id bigint, week date, weekly_units double",
    )
    got = [r.forecast for r in forecast.baseline_forecast(hist).orderBy("week").collect()]
    assert got == [1.0, 1.0, 1.0, 1.0, 6.0, 7.5]


def test_ledger_properties(spark, sf001):
    rows = Q.ledger_table(spark, sf001)
    n_pairs = Q.capped_history(spark, sf001).select("store_id", "sku_id").distinct().count()
    n_weeks = Q.horizon_weeks(spark, sf001).count()
    assert rows.count() == n_pairs * n_weeks
    bad = rows.where(
        (F.col("sold") < 0) | (F.col("sold") > F.greatest(F.col("demand"), F.lit(0.0)) + 1e-9)
        | (F.col("waste") < 0) | (F.col("closing_stock") < -1e-9) | (F.col("order_qty") < 0)
    )
    assert bad.count() == 0


def test_stored_chain_equals_direct_ledger(spark, sf001, scratch_dir):
    stored = Q.replenishment_chain(spark, sf001, work_dir=scratch_dir)
    direct = Q.ledger_table(spark, sf001)
    assert stored.count() == direct.count()
    assert stored.exceptAll(direct).count() == 0


def test_dormant_pairs_have_no_demand_in_horizon(spark, sf001, scratch_dir):
    dormant = {(r.store_id, r.sku_id) for r in Q.dormant_pairs(spark, sf001, work_dir=scratch_dir).collect()}
    assert dormant
    rows = Q.stored_ledger(spark, sf001, work_dir=scratch_dir).collect()
    for r in rows:
        if (r.store_id, r.sku_id) in dormant:
            assert r.demand == 0 and r.forecast == 1.0


def test_product_parameters_defaults(spark):
    from shelfwise.operators.ledger import with_parameter_defaults

    df = spark.createDataFrame(
        [(1, None, None, 0, None), (2, 5.0, 3.0, 8, 6), (3, 4.0, None, 15, 0), (4, 4.0, 1.0, 14, 1), (5, 1.0, 1.0, 1, 2)],
        "sku_id bigint, price double, unit_cost double, shelf_life_days int, pack_size int",
    )
    got = {r.sku_id: (r.pack_size, r.shelf_life_days, r.life_weeks, r.price, r.unit_cost)
           for r in with_parameter_defaults(df).collect()}
    assert got == {
        1: (1, 7, 1, 0.0, 0.0),
        2: (6, 8, 2, 5.0, 3.0),
        3: (1, 15, 3, 4.0, 0.0),
        4: (1, 14, 2, 4.0, 1.0),
        5: (2, 1, 1, 1.0, 1.0),
    }


def test_waste_by_shelf_life_adds_up(spark, sf001, scratch_dir):
    kpi = Q.policy_kpis(spark, sf001, work_dir=scratch_dir).first()
    parts = Q.waste_by_shelf_life(spark, sf001, work_dir=scratch_dir).collect()
    assert sum(r.waste for r in parts) == pytest.approx(kpi.waste)
    assert sum(r.profit for r in parts) == pytest.approx(kpi.profit)
    assert all(r.life_weeks >= 1 for r in parts)
