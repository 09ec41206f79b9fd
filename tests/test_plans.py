"""Physical-plan properties of the core jobs."""

import re

from shelfwise.operators import forecast, quality, weekly
from shelfwise.plans import queries as Q
from shelfwise.plans import stages
from shelfwise.sources import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, sf001, scratch_dir):
    jobs = [
        weekly.weekly_units(tables.sales(spark, sf001)),
        Q.sku_caps(spark, sf001),
        Q.ledger_table(spark, sf001),
        Q.planning_grid(spark, sf001, work_dir=scratch_dir),
        Q.baseline_forecast(spark, sf001, work_dir=scratch_dir),
        Q.policy_kpis(spark, sf001, work_dir=scratch_dir),
    ]
    for df in jobs:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_windows_are_partitioned_and_series_windows_by_pair(spark, sf001, scratch_dir):
    # No window moves all rows to one task; the forecast window runs per pair
    # (the caps window runs per product over a histogram of distinct values).
    for df in (Q.ledger_table(spark, sf001), forecast.baseline_forecast(Q.clean_history(spark, sf001, work_dir=scratch_dir))):
        plan = _plan(df)
        windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)
        assert windows and all(spec.strip() for spec in windows), windows
        assert any("store_id" in spec and "sku_id" in spec for spec in windows), windows


def test_weekly_units_reads_only_needed_columns(spark, sf001):
    plan = _plan(weekly.weekly_units(tables.sales(spark, sf001)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "source_file" not in schema and "loaded_at" not in schema
    assert all(c in schema for c in ("store_id", "sku_id", "sale_date", "units"))


def test_caps_join_leaves_weekly_rows_where_they_are(spark, sf001, scratch_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    root = f"{scratch_dir}/stages"
    stored = stages.weekly_stage(spark, sf001, root)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        caps = quality.caps_from_histogram(stages.unit_counts(spark, stored, root))
        plan = _plan(stages.capped(spark.read.parquet(stored), caps))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan


def test_totals_of_all_levels_deal_out_the_log_by_rows(spark, sf001):
    # Parts sized by shuffled bytes would be far too large in memory.
    plan = _plan(Q.sales_totals_all_levels(spark, sf001))
    assert re.search(r"hashpartitioning\(store_id#\d+L, sku_id#\d+L, \d+\), REPARTITION_BY_NUM", plan), plan
