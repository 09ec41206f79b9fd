"""The live ledger against one replay of all rows, for any division of the log into batches."""

import datetime
import random

from pyspark.sql import functions as F

from shelfwise.operators import ledger, weekly
from shelfwise.sources.tables import FILE_PATH, ROW_INDEX
from shelfwise.streaming import ledger as live

SALES = "store_id long, sku_id long, sale_date date, units int, source_file string, loaded_at timestamp_ntz"
START = datetime.date(2019, 4, 1)


def _sales():
    """Made-up sales in load order; some come weeks late, and some weeks are first seen late or have no sales."""
    rng, rows = random.Random(4), []
    for day in range(-50, 60):
        date = START + datetime.timedelta(day)
        for store in (1, 2, None):
            for sku in (10, 20, 30):
                # In the week from 15 April only late rows of one pair.
                odd_week = 14 <= day < 21
                if rng.random() < 0.3 and (not odd_week or (store, sku) == (1, 10)) and not 35 <= day < 42:
                    late = 30 if odd_week else rng.choice([1, 1, 1, 20])
                    units = rng.choice([None, -2, 0, 3, 8, 21])
                    rows.append((store, sku, date, units, "f", datetime.datetime.combine(date, datetime.time()) + datetime.timedelta(late)))
    rows.append((2, 40, START + datetime.timedelta(3), 5, "f", datetime.datetime(2019, 6, 20)))
    return sorted(rows, key=lambda r: r[-1])


def _catalogs(spark):
    products = spark.createDataFrame(
        [(10, 5.0, 2.0, 7, 4, "a", 0), (20, 3.0, 1.0, 20, 6, "a", 1), (30, 9.0, 4.0, 14, 1, "a", 2)],
        f"sku_id long, price double, unit_cost double, shelf_life_days int, pack_size int, {FILE_PATH} string, {ROW_INDEX} long",
    )
    stock = spark.createDataFrame(
        [(1, 10, 7.5, "a", 0), (2, 20, 40.0, "a", 1)], f"store_id long, sku_id long, opening_stock double, {FILE_PATH} string, {ROW_INDEX} long"
    )
    return products, stock


def _whole_replay(spark, rows):
    hist = weekly.weekly_units(spark.createDataFrame(rows, SALES)).where("store_id is not null and week is not null")
    hist = hist.withColumn("weekly_units", F.col("weekly_units").cast("double"))
    weeks = hist.where(F.col("week") >= START).agg(F.sort_array(F.collect_set("week"))).scalar()
    return sorted(map(tuple, ledger.fifo_ledger(hist, *_catalogs(spark), weeks=weeks).collect()))


def test_stream_in_any_batches_with_a_restart_equals_one_replay(spark, scratch_dir):
    rows = _sales()
    for run, (size, files) in enumerate([(len(rows), 1), (40, 2)]):
        landing, table, progress = (f"{scratch_dir}/{run}/{name}" for name in ("landing", "ledger", "progress"))
        cut = len(rows) * 2 // 3 if run else len(rows)
        for part in filter(None, (rows[:cut], rows[cut:])):  # the second part lands after a stop
            for start in range(0, len(part), size):
                spark.createDataFrame(part[start : start + size], SALES).coalesce(1).write.mode("append").parquet(landing)
            out = live.stream_ledger(spark, landing, table, progress, *_catalogs(spark), files_per_batch=files)
        got = sorted(map(tuple, out.collect()))
        assert got == _whole_replay(spark, rows)
    assert len({r[2] for r in got}) == 8 and len({r[:2] for r in got}) == 7
    last = {}
    for r in got:
        before = last.get(r[:2], {(1, 10): 7.5, (2, 20): 40.0}.get(r[:2], 0.0))
        assert before + r[4] == r[6] + r[7] + r[8]
        last[r[:2]] = r[8]


def test_repeated_and_unfinished_batches_change_nothing(spark, scratch_dir, monkeypatch):
    products, stock = _catalogs(spark)
    catalogs = ledger.product_parameters(products), ledger.opening_stock(stock)
    totals = lambda *rows: spark.createDataFrame([(1, s, START + datetime.timedelta(7 * w), u) for s, w, u in rows], "store_id long, sku_id long, week date, units long")
    read = lambda: sorted(map(tuple, live.read_ledger(spark, scratch_dir).collect()))
    monkeypatch.setattr(live, "MOST_UPDATES", 2)
    assert live.update_ledger(totals((10, 0, 5), (20, 1, 3)), scratch_dir, *catalogs, batch=0) == 2
    first = read()
    assert live.update_ledger(totals((10, 0, 99)), scratch_dir, *catalogs, batch=0) == 0 and read() == first
    spark.range(1).write.parquet(f"{scratch_dir}/update-99999999999999999999-x/pairs/part")  # cut off before it was complete
    assert read() == first
    for batch in range(1, 6):  # totals replace those before; folders are joined on the way
        assert live.update_ledger(totals((10, 0, 5 + batch)), scratch_dir, *catalogs, batch=batch) == 0
    demands = {(r[1], r[2]): r[5] for r in read()}
    week = START + datetime.timedelta(7)
    assert demands == {(10, START): 10.0, (10, week): 0.0, (20, START): 0.0, (20, week): 3.0}
