"""The ledger of the ordering rule, kept up to date while the daily log arrives.

Spark's streaming aggregate holds the units of every store, product and week
between batches and tells each batch's new totals. These replace earlier ones in a
stored table with one row per store and product: its weekly history and its
ledger. A batch replays the pairs it touches. Only when it opens a week that no
pair had before, all pairs get that week, as the rule orders for each of them
every week.

The table lies in ``update-<sequence>/`` folders. One that holds all pairs replaces
those before it; the others hold the pairs of one batch. ``manifest.json`` in each
names the folders that are current, the weeks replayed and the last batch, so that a
batch repeated after a stop is recognized. An unfinished folder is ignored. Totals
are absolute: neither a repeated batch nor another division of the log into batches
changes them.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.dates import week_monday
from shelfwise.operators import ledger
from shelfwise.operators.forecast import FORECAST_OFFSET, FORECAST_WINDOW
from shelfwise.sources import sinks
from shelfwise.streaming.weekly import SALES_STREAM_SCHEMA

#: First week replayed: the Monday to which the opening stock belongs.
START = "2019-04-01"
#: After this many folders with some of the pairs, the next one holds all.
MOST_UPDATES = 20

_HISTORY = "array<struct<week:date,units:bigint>>"
_PAIR = f"store_id bigint, sku_id bigint, batch bigint, history {_HISTORY}, ledger array<{ledger.LEDGER_ROW}>"


def _manifest(spark: SparkSession, table_dir: str) -> dict:
    for folder in reversed(sinks.list_folders(spark, table_dir, "update-")):
        if sinks.is_complete(spark, f"{table_dir}/{folder}/pairs"):
            return json.loads(sinks.read_small_text(spark, f"{table_dir}/{folder}/manifest.json"))
    return {"folders": [], "weeks": [], "batch": -1}


def _current_pairs(spark: SparkSession, table_dir: str, manifest: dict) -> DataFrame:
    """The latest row of each pair."""
    paths = [f"{table_dir}/{folder}/pairs" for folder in manifest["folders"]]
    if not paths:
        return spark.createDataFrame([], _PAIR)
    rows = spark.read.schema(_PAIR).parquet(*paths)
    if len(paths) == 1:
        return rows
    latest = F.max_by(F.struct("batch", "history", "ledger"), "batch").alias("row")
    return rows.groupBy(*schemas.PAIR).agg(latest).select(*schemas.PAIR, "row.*")


def replayed_series(pairs: DataFrame, weeks: Column) -> DataFrame:
    """Forecast and demand of each of the ``weeks`` from a pair's ``history``, as arrays for ``ledger.replay``."""
    units = lambda i: F.element_at("units", i)

    def forecast(i: Column) -> Column:
        earlier = [units(i - back) for back in range(FORECAST_WINDOW, 0, -1)]
        mean = sum(earlier[1:], earlier[0]) / F.lit(float(FORECAST_WINDOW))
        return F.when(i > FORECAST_WINDOW, F.lit(FORECAST_OFFSET) + mean).otherwise(F.lit(1.0))

    arrays = pairs.select(
        *schemas.PAIR, "history", weeks.alias("weeks"),
        F.col("history.week").alias("observed"), F.col("history.units").cast("array<double>").alias("units"),
    )
    # Where in the history each week stands; 0 if it has no row.
    placed = arrays.withColumn("at", F.transform("weeks", lambda w: F.array_position("observed", w).cast("int")))
    return placed.select(
        *schemas.PAIR, "history", "weeks",
        F.transform("at", lambda i: F.when(i > 0, units(i)).otherwise(F.lit(0.0))).alias("demands"),
        F.transform("at", forecast).alias(f"forecasts_{FORECAST_WINDOW}"),
    )


def update_ledger(
    totals: DataFrame, table_dir: str, parameters: DataFrame, stock: DataFrame, start: str = START, batch: int = 0
) -> int:
    """Put new weekly ``totals`` (store_id, sku_id, week, units) into the stored ledger; return weeks opened.

    ``totals`` replace earlier ones of the same pair and week; those with a null key
    don't count. ``parameters`` and ``stock`` come from ``ledger.product_parameters``
    and ``ledger.opening_stock``. A ``batch`` at or below the last one is left out.
    """
    spark, table_dir = totals.sparkSession, table_dir.rstrip("/")
    manifest = _manifest(spark, table_dir)
    if manifest["batch"] >= batch:
        return 0
    totals = totals.where("store_id is not null and sku_id is not null and week is not null").persist()
    try:
        # One value a week: bounded by the calendar.
        arrived = {r["week"].isoformat() for r in totals.where(F.col("week") >= start).select("week").distinct().collect()}
        opened = arrived - set(manifest["weeks"])
        everyone = bool(opened) or not manifest["folders"] or len(manifest["folders"]) > MOST_UPDATES
        weeks = sorted(arrived | set(manifest["weeks"]))
        changes = totals.groupBy(*schemas.PAIR).agg(F.collect_list(F.struct("week", "units")).cast(_HISTORY).alias("changes"))
        known = _current_pairs(spark, table_dir, manifest).select(*schemas.PAIR, "history")
        both = changes.join(known, schemas.PAIR, "full" if everyone else "left")
        none = F.array().cast(_HISTORY)
        changed, history = F.coalesce("changes", none), F.coalesce("history", none)
        kept = F.filter(history, lambda h: ~F.array_contains(changed["week"], h["week"]))
        pairs = both.select(*schemas.PAIR, F.array_sort(F.concat(kept, changed)).alias("history"))
        dates = F.array(*[F.lit(datetime.date.fromisoformat(w)) for w in weeks]).cast("array<date>")
        series = ledger.attach_parameters(replayed_series(pairs, dates), parameters, stock)
        rows = F.when(F.size("weeks") > 0, ledger.replay()).otherwise(F.array().cast(f"array<{ledger.LEDGER_ROW}>"))
        updated = series.select(*schemas.PAIR, F.lit(batch).cast("bigint").alias("batch"), "history", rows.alias("ledger"))
        folder = sinks.new_version_name("update-")
        folders = [folder] if everyone else [*manifest["folders"], folder]
        text = json.dumps({"folders": folders, "weeks": weeks, "batch": batch})
        sinks.write_small_text(spark, f"{table_dir}/{folder}/manifest.json", text)
        sinks.write_parquet(updated, f"{table_dir}/{folder}/pairs", "errorifexists")
        return len(opened)
    finally:
        totals.unpersist()


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """The present ledger: one row per pair and week."""
    table_dir = table_dir.rstrip("/")
    pairs = _current_pairs(spark, table_dir, _manifest(spark, table_dir))
    return pairs.select(*schemas.PAIR, F.inline("ledger")).select(*schemas.LEDGER_COLUMNS)


def stream_ledger(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_location: str,
    products: DataFrame,
    stock: DataFrame,
    start: str = START,
    files_per_batch: int = 1,
) -> DataFrame:
    """Update the ledger in ``table_dir`` with every file now in ``landing_dir``; return it.

    Files of the daily log are read oldest first. ``products`` and ``stock`` are the
    catalogs, read with file positions. The replay covers the history weeks from
    ``start`` on; history is the plain weekly sum of units. Progress and weekly totals
    are in ``checkpoint_location``: a restart goes on after the last finished batch. No
    total is ever given up, as a late row may belong to any week; where they outgrow
    executor memory, choose Spark's RocksDB state store.
    """
    parameters, opening = ledger.product_parameters(products), ledger.opening_stock(stock)
    sales = (
        spark.readStream.schema(SALES_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    )
    totals = sales.groupBy("store_id", "sku_id", week_monday(F.col("sale_date")).alias("week")).agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")
    )
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda rows, number: update_ledger(rows, table_dir, parameters, opening, start, number) and None)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_ledger(spark, table_dir)
