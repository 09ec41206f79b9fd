"""Plans built on the ordering rule, against made-up series and a plain replay."""

import datetime
import math

import pytest
from shelfwise.operators import daily
from shelfwise.plans import queries as Q

D = datetime.date
LAST = D(2019, 6, 17)
PARAMS = "sku_id bigint, pack_size int, shelf_life_days int, life_weeks int, price double, unit_cost double"


def _series(pair, units):
    """Weekly rows of a made-up pair: ``units`` maps weeks before the last one to units."""
    return [(*pair, LAST - datetime.timedelta(weeks=back), float(u)) for back, u in units.items()]


def _pair_rows(spark, base, work_dir):
    series = {}
    for r in Q.clean_history(spark, base, work_dir=work_dir).collect():
        series.setdefault((r.store_id, r.sku_id), {})[r.week] = r.weekly_units
    params = {r.sku_id: (r.pack_size, r.life_weeks, r.price, r.unit_cost) for r in Q.ledger_product_parameters(spark, base).collect()}
    opening = {(r.store_id, r.sku_id): r.opening_stock for r in Q.planning_grid(spark, base, work_dir=work_dir).collect()}
    return series, params, opening


def _mean(units, week):
    before = [u for w, u in sorted(units.items()) if w < week][-4:]
    return sum(before) / 4 if len(before) == 4 else None


def test_last_report_of_a_day_counts(spark):
    at = lambda day: datetime.datetime(2019, 6, day)
    day = D(2019, 6, 1)
    # Made-up reports.
    sales = spark.createDataFrame([
        (1, 1, day, 5, "a", at(2)), (1, 1, day, 7, "b", at(3)), (1, 1, day, None, "c", at(4)), (1, 1, day, 7, "b", at(3)),
        (1, 2, day, 5, "a", at(2)), (1, 2, day, 3, "b", at(2)), (1, 2, day, 4, "b", at(2)),
        (1, 3, day, None, "a", at(2)), (None, 3, day, 1, "a", at(2)), (1, None, day, 1, "a", at(2)), (1, 3, None, 1, "a", at(2)),
    ], "store_id bigint, sku_id bigint, sale_date date, units int, source_file string, loaded_at timestamp_ntz")
    listed = spark.createDataFrame(
        [(1, 2.0, 1.0, 6, "f", 0), (1, None, 1.5, 0, "f", 1), (None, 9.0, 9.0, 9, "f", 2)],
        "sku_id bigint, price double, unit_cost double, pack_size int, _source_path string, _source_row bigint",
    )
    got = sorted(tuple(r)[1:] for r in daily.corrected_daily_sales(sales, listed).collect())
    assert got == [(1, day, 7, None, 1.5, 0), (2, day, 4, None, None, None), (3, day, None, None, None, None)]


def test_learned_forecast_beats_the_plain_mean_and_meets_the_same_demand(spark, sf001, scratch_dir):
    rows = {r.policy: r for r in Q.learned_policy_kpis(spark, sf001, work_dir=scratch_dir).collect()}
    totals = Q.policy_kpis(spark, sf001, work_dir=scratch_dir).first().asDict()
    assert {k: rows["baseline"][k] for k in totals} == totals
    assert rows["learned"].demand == rows["baseline"].demand
    scored = Q.learned_demand_forecast(spark, sf001, work_dir=scratch_dir).where("full_window")
    plain = scored.selectExpr("avg(abs(baseline_forecast - 1 - weekly_units))").first()[0]
    assert rows["learned"].mae < plain
