"""The three stored stages of the replenishment job and the chain that runs them.

weekly  : daily sales log -> weekly units with product and store attributes
clean   : weekly table    -> weekly units capped per product, with reports
ledger  : clean table     -> replay of the ordering rule, with business totals

Each stage writes zstd Parquet into its own folder and is skipped when a
complete output (an attempt with ``_SUCCESS``) for the same inputs exists.
Folder names carry a digest of the input files and of the version of the
stage's rule, so a restart, in whatever process, finds what is finished, and an
output made from other inputs or by an older rule is never mistaken for it. Every stage reads the stored output of the one before it, so a rerun
after a stop resumes at the first unfinished stage.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.partitions import by_pair
from shelfwise.functions.stats import describe
from shelfwise.operators import forecast, learned, ledger, quality, weekly
from shelfwise.operators.profiling import weekly_overview
from shelfwise.sources import sinks, tables, text, workbooks

log = logging.getLogger("shelfwise")


#: Raise a stage's version when its rule changes: outputs of older ones are then not reused.
VERSIONS = {
    "weekly": 1, "unit_counts": 1, "early_unit_counts": 1, "clean": 2, "demand_features": 1, "learned_forecast": 1,
    "ledger": 1, "weekly_with_stock": 1, "weekly_from_text": 1, "quarantine": 1,
    "imported": 1, "parsed": 1, "cells": 1, "incremental_units": 1, "weekly_sketches": 1,
    "stock_plan_workbooks": 1,
}


def stage_path(spark: SparkSession, root: str, name: str, inputs: list[str]) -> str:
    """Folder of a stage's output for the present state of its ``inputs``."""
    return f"{root.rstrip('/')}/{name}-{sinks.input_digest(spark, inputs, VERSIONS[name])}"


def imported_tables(spark: SparkSession, sales_files: str, workbook_table: str, root: str) -> str:
    """Store the tables that the chain reads, made from text extracts and catalog workbooks; return their folder.

    ``sales_files`` is a file or folder of pipe-delimited
    extracts. Rejected lines are stored beside them as ``rejected_lines``.
    """
    inputs = [sales_files, workbook_table]
    path = stage_path(spark, root, "imported", inputs)
    names = [schemas.SALES, schemas.PRODUCTS, schemas.STORES, schemas.STOCK, "rejected_lines"]
    for attempt in reversed(sinks.list_folders(spark, path, "attempt-")):
        if all(sinks.is_complete(spark, p) for p in table_paths(f"{path}/{attempt}", *names)):
            log.info("skip import: complete tables in %s/%s", path, attempt)
            return f"{path}/{attempt}"
    folder = f"{path}/{sinks.new_version_name('attempt-')}"
    parsed_path, _ = sinks.write_once(text.parse_sales_files(spark, sales_files), stage_path(spark, root, "parsed", inputs[:1]))
    parsed = spark.read.parquet(parsed_path)
    sales = parsed.where("reason is null").select(
        "store_id", "sku_id", "sale_date", "units",
        F.col("file_name").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )
    cells_path, _ = sinks.write_once(
        workbooks.workbook_cells(spark.read.parquet(workbook_table)), stage_path(spark, root, "cells", inputs[1:])
    )
    cells = spark.read.parquet(cells_path)
    made = [
        sales,
        workbooks.last_listed(workbooks.workbook_products(cells), ["sku_id"]),
        workbooks.last_listed(workbooks.workbook_stores(cells), ["store_id"]),
        workbooks.last_listed(workbooks.workbook_inventory(cells), schemas.PAIR),
        text.numbered_rejects(parsed),
    ]
    for table, df in zip(table_paths(folder, *names), made):
        sinks.write_parquet(df, table, "errorifexists")
    return folder


def table_paths(base: str, *names: str) -> list[str]:
    return [tables.table_path(base, name) for name in names]


SORT_KEYS = ["store_id", "sku_id", "week"]

#: Caps of up to this many products (about 50 MB) are broadcast to the weekly rows.
BROADCAST_CAPS = 1_000_000


def _log_rows(reports: dict[str, DataFrame]) -> None:
    """Compute one-row reports as concurrent Spark jobs and log them in order."""
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        rows = {name: pool.submit(lambda df=df: df.first()) for name, df in reports.items()}
        for name, row in rows.items():
            log.info("%s: %s", name, row.result().asDict())


def _run(
    spark: SparkSession, name: str, root: str, rows: Callable[[], DataFrame], inputs: list[str], overwrite: bool,
    in_order: bool = False, log_table: str | None = None,
) -> tuple[str, bool]:
    """Store ``rows()``, which is called only if no complete output exists.

    With ``in_order``, rows come from sorted files in their order and are not sorted again.
    ``log_table`` is a large table among the inputs that was not stored here, to be read in parts of few rows.
    """
    path = stage_path(spark, root, name, inputs)
    started = time.time()
    log.info("stage %s start %s -> %s", name, time.strftime("%Y-%m-%d %H:%M:%S"), path)
    output = None if overwrite else sinks.complete_attempt(spark, path)
    written = output is None
    if written:
        # Rows sorted by pair and week inside each file compress better and give
        # row groups tight min/max statistics for later filters on the keys.
        made = rows() if in_order else rows().sortWithinPartitions(*SORT_KEYS)
        with sinks.short_reads(spark, log_table) if log_table else nullcontext():
            output, _ = sinks.write_once(made, path, overwrite=True)
    log.info(
        "stage %s end %s (%s, %.1fs)", name, time.strftime("%Y-%m-%d %H:%M:%S"),
        "written" if written else "skipped", time.time() - started,
    )
    return output, written


def weekly_stage(
    spark: SparkSession, base: str, root: str, overwrite: bool = False, report: bool = True
) -> str:
    """Roll the daily log up to weeks, add catalog attributes, store it."""
    def rows() -> DataFrame:
        return weekly.weekly_table(by_pair(tables.sales(spark, base)), tables.products(spark, base), tables.stores(spark, base))

    inputs = table_paths(base, schemas.SALES, schemas.PRODUCTS, schemas.STORES)
    path, written = _run(spark, "weekly", root, rows, inputs, overwrite, log_table=inputs[0])
    if report and written:
        stored = spark.read.parquet(path)
        row = stored.agg(F.count("*").alias("n"), F.min("week").alias("first"), F.max("week").alias("last")).first()
        log.info("weekly: %s rows, columns %s, weeks %s to %s", row["n"], stored.columns, row["first"], row["last"])
    return path


def unit_counts(spark: SparkSession, weekly_path: str, root: str, before: Column | None = None) -> DataFrame:
    """Stored counts of weekly rows per product and weekly units: small, and read for caps and reports alike.

    ``before`` leaves out the replay horizon, for caps that haven't seen it.
    """
    path = stage_path(spark, root, "unit_counts" if before is None else "early_unit_counts", [weekly_path])
    output = sinks.complete_attempt(spark, path)
    if output is None:
        rows = spark.read.parquet(weekly_path)
        output, _ = sinks.write_once(quality.units_histogram(rows if before is None else rows.where(F.col("week") < before)), path)
    return spark.read.parquet(output)


def learned_forecast(spark: SparkSession, paths: dict[str, str], root: str) -> DataFrame:
    """Learned forecasts of the horizon's history rows, from caps and a model that haven't seen the horizon."""
    path = stage_path(spark, root, "learned_forecast", [paths["clean"]])
    output = sinks.complete_attempt(spark, path)
    if output is None:
        first = F.array_min(ledger.horizon_array(forecast.history_rows(spark.read.parquet(paths["clean"]))))
        caps = quality.caps_from_histogram(unit_counts(spark, paths["weekly"], root, before=first))
        hist = forecast.history(capped(spark.read.parquet(paths["weekly"]), caps))
        features, _ = _run(
            spark, "demand_features", root, lambda: learned.demand_features(hist), [paths["clean"]], overwrite=False
        )
        output, _ = sinks.write_once(learned.fit_and_forecast(spark.read.parquet(features), first), path)
    return spark.read.parquet(output)


def capped(weekly_rows: DataFrame, caps: DataFrame) -> DataFrame:
    """``weekly_rows`` winsorized without moving them: one product may hold a large share of all rows."""
    return quality.winsorize(weekly_rows, F.broadcast(caps) if caps.count() <= BROADCAST_CAPS else caps)


def clean_stage(
    spark: SparkSession, weekly_path: str, root: str, overwrite: bool = False, report: bool = True
) -> str:
    """Cap weekly units per product at the 0.995 nearest-rank quantile, store it."""
    sinks.require_complete(spark, weekly_path, "weekly")
    stored = spark.read.parquet(weekly_path)

    def rows() -> DataFrame:
        return capped(stored, quality.caps_from_histogram(unit_counts(spark, weekly_path, root)))

    path, written = _run(spark, "clean", root, rows, [weekly_path], overwrite, in_order=True)
    if report and written:
        counts = unit_counts(spark, weekly_path, root)
        coverage = quality.pair_coverage(by_pair(stored)).persist()
        _log_rows({
            "weekly units": describe(counts, "weekly_units", weight="_c"),
            "weekly overview": weekly_overview(stored),
            "outliers": quality.outlier_summary(counts, quality.caps_from_histogram(counts)),
            "coverage": quality.coverage_describe(coverage),
            "low coverage": quality.low_coverage_count(coverage),
        })
        coverage.unpersist()
    return path


def ledger_stage(
    spark: SparkSession, base: str, clean_path: str, root: str, overwrite: bool = False, report: bool = True
) -> str:
    """Replay the ordering rule over the stored clean table, store the ledger."""
    sinks.require_complete(spark, clean_path, "clean")
    clean = spark.read.parquet(clean_path)

    def rows() -> DataFrame:
        return ledger.fifo_ledger(
            forecast.history(clean),
            tables.products(spark, base, file_order=True),
            tables.stock(spark, base, file_order=True),
            weeks=ledger.horizon_array(forecast.history_rows(clean)),
        )

    path, written = _run(spark, "ledger", root, rows, [clean_path, *table_paths(base, schemas.PRODUCTS, schemas.STOCK)], overwrite)
    if report and written:
        log.info("policy totals: %s", ledger.policy_kpis(spark.read.parquet(path)).first().asDict())
    return path


def replenishment_chain(
    spark: SparkSession, base: str, root: str, overwrite: bool = False, report: bool = True
) -> dict[str, str]:
    """Run weekly, clean and ledger stages in order; return their folders."""
    weekly_path = weekly_stage(spark, base, root, overwrite, report)
    clean_path = clean_stage(spark, weekly_path, root, overwrite, report)
    ledger_path = ledger_stage(spark, base, clean_path, root, overwrite, report)
    return {"weekly": weekly_path, "clean": clean_path, "ledger": ledger_path}
