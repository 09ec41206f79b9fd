"""Incremental weekly units: an upsert into a week-partitioned table.

The stored table lives in ``table_dir``. Each merge writes one new folder
``merge-<sequence>/`` holding, under ``data/`` partitioned by ``week``, the
complete new content of every week it touches: the weekly rows (``kind =
'units'``) and one marker row for each part of a source file merged into that
week (``kind = 'mark'``): the file, its first and last load time and a
fingerprint of the rows. Markers grow with files and merges, not with rows. Its
``manifest.json`` names, for every week of the table, the merge folder
holding that week's current version (one entry per calendar week), and the
last batch merged from each stream, so reading the current table opens one
manifest however many merges came before. Nothing is deleted or rewritten in
place: a merge is complete when ``data/_SUCCESS`` exists, so an interrupted
merge is simply ignored and redone.

A merge
1. leaves out what was merged before: of a stream, a batch whose number was
   already merged; otherwise rows of a file that, within the load times of a
   marker, have the marker's fingerprint;
2. sums what is left per (store, product, week);
3. adds the current rows and markers of the touched weeks and writes the
   result as the touched weeks' new version.

The rows of one file may come in several merges, in any order, even with equal
load times; each part counts. Without a stream, sending rows again must send
the same parts or all that came of the file, and parts with equal load times
must differ. Late rows, even weeks after their
sale day, simply touch an older week. Merges into one table must not run
concurrently.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import week_monday
from shelfwise.sources import sinks

UNITS = "units"
MARK = "mark"
NULL_WEEK = "__HIVE_DEFAULT_PARTITION__"
#: Load time of rows that have none.
NO_TIME = "0001-01-01"

SALES_STREAM_SCHEMA = (
    "store_id bigint, sku_id bigint, sale_date date, units int, "
    "source_file string, loaded_at timestamp_ntz"
)

_STORED = ["kind", "store_id", "sku_id", "weekly_units", "source_file", "loaded_at", "loaded_to", "part", "week"]
#: What the files hold; the week is in their folder's name.
_FILE_SCHEMA = (
    "kind string, store_id bigint, sku_id bigint, weekly_units bigint, "
    "source_file string, loaded_at timestamp_ntz, loaded_to timestamp_ntz, part string"
)


def _latest_manifest(spark: SparkSession, table_dir: str) -> dict[str, dict]:
    """Of the newest complete merge: ``weeks`` (label -> merge folder) and ``streams`` (name -> last batch)."""
    root = table_dir.rstrip("/")
    for merge in reversed(sinks.list_folders(spark, root, "merge-")):
        if sinks.is_complete(spark, f"{root}/{merge}/data"):
            return json.loads(sinks.read_small_text(spark, f"{root}/{merge}/manifest.json"))
    return {"weeks": {}, "streams": {}}


def current_partitions(spark: SparkSession, table_dir: str, manifest: dict[str, dict] | None = None) -> list[str]:
    """Folders of the current version of every week."""
    root = table_dir.rstrip("/")
    if manifest is None:
        manifest = _latest_manifest(spark, root)
    return [f"{root}/{merge}/data/week={week}" for week, merge in sorted(manifest["weeks"].items())]


def _read_current(
    spark: SparkSession, table_dir: str, weeks: list[str] | None = None, manifest: dict[str, dict] | None = None
) -> DataFrame:
    """Rows of the current version of the given weeks (all weeks by default), in one scan."""
    paths = current_partitions(spark, table_dir, manifest)
    if weeks is not None:
        wanted = {f"week={w}" for w in weeks}
        paths = [p for p in paths if p.rsplit("/", 1)[1] in wanted]
    if not paths:
        return spark.createDataFrame([], f"{_FILE_SCHEMA}, week date")
    label = F.regexp_extract(F.col("_metadata.file_path"), r"/week=([^/]+)/", 1)
    week = F.when(label != NULL_WEEK, label).cast("date")
    return spark.read.schema(_FILE_SCHEMA).parquet(*paths).select(*_STORED[:-1], week.alias("week"))


def read_weekly(spark: SparkSession, table_dir: str) -> DataFrame:
    """The weekly units rows of the current table."""
    return (
        _read_current(spark, table_dir)
        .where(F.col("kind") == UNITS)
        .select("store_id", "sku_id", "week", "weekly_units")
    )


def _label(week: datetime.date | None) -> str:
    return NULL_WEEK if week is None else week.isoformat()


def _fingerprint() -> Column:
    """Number of rows and the sum of their codes, whatever their order.

    Halves of the codes are summed as integers, which takes far less time than decimals.
    """
    code = F.xxhash64("store_id", "sku_id", "sale_date", "units")
    high, low = F.sum(F.shiftright(code, 32)), F.sum(code.bitwiseAND(F.lit((1 << 32) - 1)))
    total = high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(20,0)")
    return F.concat_ws(":", F.count("*"), total)


def _parts(daily: DataFrame) -> DataFrame:
    """Markers of ``daily`` rows: one for each file and week."""
    return daily.groupBy("week", "source_file").agg(
        F.min("loaded_at").alias("loaded_at"), F.max("loaded_at").alias("loaded_to"), _fingerprint().alias("part")
    )


def _merged_before(daily: DataFrame, parts: DataFrame, known: DataFrame) -> DataFrame | None:
    """Markers in ``known`` whose rows ``daily`` holds again, if any; ``parts`` are the markers of ``daily``.

    Fingerprints add up, so a file that came in parts is also known as a whole.
    """
    count, code = (F.split("part", ":")[i].cast("decimal(38,0)") for i in (0, 1))
    whole = known.groupBy("week", "source_file").agg(
        F.min("loaded_at"), F.max("loaded_to"), F.concat_ws(":", F.sum(count), F.sum(code))
    )
    marks = known.union(whole).distinct().toDF("_week", "_file", "_from", "_to", "_part")
    of_file = F.col("week").eqNullSafe(F.col("_week")) & F.col("source_file").eqNullSafe(F.col("_file"))
    marks = marks.join(parts, of_file & (F.col("loaded_at") <= F.col("_to")) & (F.col("loaded_to") >= F.col("_from")), "left_semi")
    if marks.isEmpty():
        return None
    again = daily.join(marks, of_file & F.col("loaded_at").between(F.col("_from"), F.col("_to")))
    return again.groupBy(*marks.columns).agg(_fingerprint().alias("_found")).where("_found = _part").drop("_found")


def merge_weekly(
    spark: SparkSession, table_dir: str, rows: DataFrame, stream: str | None = None, batch: int = 0
) -> int:
    """Merge daily sales ``rows`` into the stored weekly table; return weeks rewritten.

    Only the weeks the incoming rows fall in are read and rewritten, so the
    cost of a merge follows the size of the batch, not of the table. Batches
    of a ``stream`` are told apart by their rising number ``batch``.
    """
    manifest = _latest_manifest(spark, table_dir)
    if stream is not None and manifest["streams"].get(stream, -1) >= batch:
        return 0
    daily = rows.select(
        "store_id", "sku_id", week_monday(F.col("sale_date")).alias("week"),
        "sale_date", "units", "source_file", F.coalesce("loaded_at", F.lit(NO_TIME).cast("timestamp_ntz")).alias("loaded_at"),
    )
    # One entry a week: bounded by the calendar, not by the data.
    weeks_of = lambda df: [_label(r["week"]) for r in df.select("week").distinct().collect()]
    marks = parts = _parts(daily).persist()
    try:
        fresh, touched = daily, weeks_of(parts)
        if stream is None and not manifest["weeks"].keys().isdisjoint(touched):
            known = _read_current(spark, table_dir, touched, manifest).where(F.col("kind") == MARK)
            known = known.select("week", "source_file", "loaded_at", F.coalesce("loaded_to", "loaded_at"), "part")
            known = known.toDF("week", "source_file", "loaded_at", "loaded_to", "part")
            merged_before = _merged_before(daily, parts, known)
            if merged_before is not None:
                repeats = F.col("week").eqNullSafe(F.col("_week")) & F.col("source_file").eqNullSafe(F.col("_file"))
                repeats &= F.col("loaded_at").between(F.col("_from"), F.col("_to"))
                fresh = daily.join(merged_before, repeats, "left_anti")
                marks = _parts(fresh)
                touched = weeks_of(marks)
        if not touched:
            return 0
        current = _read_current(spark, table_dir, touched, manifest)
        # Daily rows and the stored sums are added up in one shuffle.
        units = (
            fresh.select("store_id", "sku_id", "week", F.col("units").cast("bigint").alias("weekly_units"))
            .unionByName(current.where(F.col("kind") == UNITS).select("store_id", "sku_id", "week", "weekly_units"))
            .groupBy("store_id", "sku_id", "week")
            .agg(F.coalesce(F.sum("weekly_units"), F.lit(0)).cast("bigint").alias("weekly_units"))
        )
        merged = (
            units.withColumn("kind", F.lit(UNITS))
            .unionByName(marks.withColumn("kind", F.lit(MARK)), allowMissingColumns=True)
            .select(*_STORED)
            .unionByName(current.where(F.col("kind") == MARK))
        )
        merge = sinks.new_version_name("merge-")
        target = f"{table_dir.rstrip('/')}/{merge}"
        manifest["weeks"].update({label: merge for label in touched})
        if stream is not None:
            manifest["streams"][stream] = batch
        sinks.write_small_text(spark, f"{target}/manifest.json", json.dumps(manifest, sort_keys=True))
        # Rebalancing by week lets adaptive execution size the write tasks by
        # bytes: small weeks share a task and few files, while a week holding
        # a large share of all rows is split across several tasks.
        (
            merged.hint("rebalance", "week")
            .write.mode("errorifexists")
            .option("compression", "zstd")
            .partitionBy("week")
            .parquet(f"{target}/data")
        )
        return len(touched)
    finally:
        parts.unpersist()


def stream_weekly_units(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_location: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the streaming merge over every file now in ``landing_dir``.

    Reads the landing folder as a Structured Streaming file source, oldest
    files first, and merges each micro-batch into ``table_dir`` with
    ``foreachBatch``. Progress lives in ``checkpoint_location``: a restart
    resumes after the last committed batch, and a batch replayed after a
    crash is known by its number, so nothing is lost or counted
    twice. Returns the weekly rows once all available files are merged.
    """
    source = (
        spark.readStream.schema(SALES_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        source.writeStream.foreachBatch(
            lambda rows, number: merge_weekly(rows.sparkSession, table_dir, rows, checkpoint_location, number)
        )
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_weekly(spark, table_dir)
