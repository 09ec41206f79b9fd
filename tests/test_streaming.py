import datetime

from pyspark.sql import functions as F

from shelfwise.operators import weekly
from shelfwise.plans import queries
from shelfwise.sources import tables
from shelfwise.streaming import weekly as W

SCHEMA = "store_id bigint, sku_id bigint, sale_date date, units int, source_file string, loaded_at timestamp_ntz"
D = datetime.date
T = datetime.datetime


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_twice_counts_once_and_late_rows_land_in_their_week(spark, scratch_dir):
    table = f"{scratch_dir}/weekly"
    first = _rows(spark, [
        (1, 10, D(2019, 5, 6), 3, "f1", T(2019, 5, 7, 2)),
        (1, 10, D(2019, 5, 7), 2, "f1", T(2019, 5, 7, 2)),
        (1, 10, D(2019, 5, 7), 2, "f1", T(2019, 5, 7, 2)),  # an exact repeat counts
        (None, 10, D(2019, 5, 7), 1, "f1", T(2019, 5, 7, 2)),
        (2, 20, None, 4, "f1", T(2019, 5, 7, 2)),
        (2, 20, D(2019, 5, 8), None, "f1", T(2019, 5, 7, 2)),
    ])
    late = _rows(spark, [(1, 10, D(2019, 5, 6), 5, "f9", T(2019, 6, 20, 2))])  # 45 days late
    assert W.merge_weekly(spark, table, first) == 2
    assert W.merge_weekly(spark, table, first) == 0
    W.merge_weekly(spark, table, late)
    W.merge_weekly(spark, table, late)
    got = {(r.store_id, r.sku_id, r.week): r.weekly_units for r in W.read_weekly(spark, table).collect()}
    assert got == {
        (1, 10, D(2019, 5, 6)): 12,
        (None, 10, D(2019, 5, 6)): 1,
        (2, 20, None): 4,
        (2, 20, D(2019, 5, 6)): 0,
    }


def test_file_split_across_merges_is_counted_whole(spark, scratch_dir):
    table = f"{scratch_dir}/weekly"
    rows = [(1, 10, D(2019, 5, 6), 1, "f1", T(2019, 5, 7, 2, 0, s)) for s in range(6)]
    W.merge_weekly(spark, table, _rows(spark, rows[:3]))
    W.merge_weekly(spark, table, _rows(spark, rows))  # the whole file again, with its later rows
    assert W.read_weekly(spark, table).first().weekly_units == 6


def test_parts_of_a_file_with_one_load_time_all_count_and_repeats_do_not(spark, scratch_dir):
    table = f"{scratch_dir}/weekly"
    at = T(2019, 5, 7, 2)
    one, two = [_rows(spark, [(1, 10, D(2019, 5, 6), units, "f1", at)]) for units in (3, 5)]
    for part in (one, two, one, two):
        W.merge_weekly(spark, table, part)
    assert W.read_weekly(spark, table).first().weekly_units == 8


def test_file_sent_whole_after_its_parts_is_not_counted_again(spark, scratch_dir):
    table = f"{scratch_dir}/weekly"
    rows = [(1, 10, D(2019, 5, 6), 1 + s, "f1", T(2019, 5, 7, 2, 0, s)) for s in range(6)]
    rows += [(1, 10, D(2019, 5, 6), 50, "f1", None)]
    # Parts whose load times interleave, the whole file, then the file with one more row.
    W.merge_weekly(spark, table, _rows(spark, rows[::2]))
    W.merge_weekly(spark, table, _rows(spark, rows[1::2]))
    assert W.merge_weekly(spark, table, _rows(spark, rows)) == 0
    assert W.merge_weekly(spark, table, _rows(spark, rows[::2])) == 0
    W.merge_weekly(spark, table, _rows(spark, [*rows, (1, 10, D(2019, 5, 6), 100, "f1", T(2019, 5, 8))]))
    assert W.read_weekly(spark, table).first().weekly_units == 171


def test_equal_stream_batches_count_and_a_repeated_batch_does_not(spark, scratch_dir):
    table = f"{scratch_dir}/weekly"
    rows = _rows(spark, [(1, 10, D(2019, 5, 6), 3, "f1", T(2019, 5, 7, 2))])
    for number in (0, 1, 1):
        W.merge_weekly(spark, table, rows, "sales", number)
    assert W.read_weekly(spark, table).first().weekly_units == 6


def test_merged_table_equals_batch_for_any_cutoff(spark, sf0001, scratch_dir):
    sales = tables.sales(spark, sf0001)
    batch = weekly.weekly_units(sales)
    for i, cutoff in enumerate(["2017-06-01", "2019-06-01"]):
        table = f"{scratch_dir}/weekly-{i}"
        at = F.lit(cutoff).cast("timestamp_ntz")
        W.merge_weekly(spark, table, sales.where(F.col("loaded_at") < at))
        W.merge_weekly(spark, table, sales.where(F.col("loaded_at") >= at))
        merged = W.read_weekly(spark, table)
        assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0


def test_incremental_units_follow_a_log_that_lost_and_changed_rows(spark, sf0001, scratch_dir):
    sales = tables.sales(spark, sf0001)
    changed = F.when(F.col("units") > 5, F.col("units") - 1).otherwise(F.col("units"))
    for rows in (sales, sales.where("store_id % 2 = 0").withColumn("units", changed)):
        rows.write.mode("overwrite").parquet(f"{scratch_dir}/store_sales_daily.parquet")
        merged = queries.weekly_sales_incremental(spark, scratch_dir, work_dir=f"{scratch_dir}/work")
        batch = weekly.weekly_units(rows)
        assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0
