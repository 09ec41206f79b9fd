"""Pipe-delimited sales extracts, bound by header name.

Input is one row per line of a text file: ``file_name``, ``line_no`` (1-based)
and ``line``. Line 1 of each file is its header naming the fields ``Loc``
(store), ``Sku`` (product), ``Fecha`` (ISO day) and ``Uni`` (units) in any
order; other fields, such as ``Canal``, are ignored. Fields bind by header
name, never by position, since an explicit schema would silently swap
columns between files with different orders.

Parsing is column expressions only: ``split`` on ``|``, ``array_position``
of each name in the file's header, ``trim``, regular expressions and
``try_`` casts, so it runs inside Spark's generated code. Each line joins
its file's header on ``file_name``; the header side has one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELDS = {"store_id": "Loc", "sku_id": "Sku", "sale_date": "Fecha", "units": "Uni"}
INTEGER = r"^-?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

#: Headers of up to this many files are broadcast to their lines.
BROADCAST_FILES = 100_000

# Quarantine reasons, in the order they are checked.
REASONS = ["bad_header", "field_count", "bad_store", "bad_sku", "bad_date", "bad_units"]


def _text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _fields(header: Column) -> Column:
    return F.transform(F.split(_text(header), r"\|", -1), lambda h: F.trim(h))


def _typed(lines: DataFrame, place: list[str]) -> DataFrame:
    """Typed fields and ``reason`` (the first failing check) of ``lines``, which carry their file's ``_header``."""
    joined = lines.withColumn("_fields", F.split(_text(F.col("line")), r"\|", -1))
    pos = {k: F.coalesce(F.array_position("_header", name), F.lit(0)).cast("int") for k, name in FIELDS.items()}

    def raw(key: str) -> Column:
        return F.trim(F.try_element_at(F.col("_fields"), F.when(pos[key] > 0, pos[key])))

    store, sku, day, units = (raw(k) for k in FIELDS)
    store_v = F.when(store.rlike(INTEGER), store.try_cast("bigint"))
    sku_v = F.when(sku.rlike(INTEGER), sku.try_cast("bigint"))
    day_v = F.when(day.rlike(ISO_DATE), F.try_to_date(day, "yyyy-MM-dd"))
    units_v = F.when(units.rlike(INTEGER), units.try_cast("int"))

    header_ok = F.col("_header").isNotNull()
    for p in pos.values():
        header_ok = header_ok & (p > 0)
    reason = (
        F.when(~header_ok, F.lit("bad_header"))
        .when(F.size("_fields") != F.size("_header"), F.lit("field_count"))
        .when(store_v.isNull(), F.lit("bad_store"))
        .when(sku_v.isNull(), F.lit("bad_sku"))
        .when(day_v.isNull(), F.lit("bad_date"))
        .when((units != "") & units_v.isNull(), F.lit("bad_units"))
    )
    return joined.select(
        *place,
        "line",
        store_v.alias("store_id"),
        sku_v.alias("sku_id"),
        day_v.alias("sale_date"),
        units_v.alias("units"),
        reason.alias("reason"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its typed fields and its first failing check.

    Returns file_name, line_no, line, store_id, sku_id, sale_date, units and
    ``reason`` (null for a valid line). Header lines and blank lines are left
    out.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_name", _fields(F.col("line")).alias("_header"))
    data = lines.where((F.col("line_no") != 1) & (F.trim(_text(F.col("line"))) != ""))
    return _typed(data.join(headers, "file_name", "left"), ["file_name", "line_no"])


def scan_sales_text(lines: DataFrame) -> DataFrame:
    """Valid extract lines as typed daily sales rows (repeated lines kept)."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "store_id", "sku_id", "sale_date", "units"
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected data lines with the first reason that applies, text unchanged."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line"
    )


def _same_file(name: Column) -> Column:
    """File names differ in the slashes after their scheme, depending on who reports them."""
    return F.regexp_replace(name, "^([A-Za-z0-9]+):/+", "$1:/")


def first_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """``_file`` (see ``_same_file``) and first ``line`` of each file; nothing else of it is read."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        stream = path.getFileSystem(conf).open(path)
        try:
            found.append((name, jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()))
        finally:
            stream.close()
    return spark.createDataFrame(found, "_file string, line string").withColumn("_file", _same_file(F.col("_file")))


def parse_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of pipe-delimited extract files, typed where valid, for storing.

    Files of any size are read in splits, by as many tasks as they need, and
    each file's own header decides which field is which. ``split_start`` and
    ``line_id`` tell a line's place once the result is stored (see
    ``numbered_rejects``); ``line`` is kept for rejected lines only, and
    headers and blank lines have the reasons ``header`` and ``blank``.
    """
    files = spark.read.option("lineSep", "\n").text(path)
    names = files.inputFiles()
    headers = first_lines(spark, names).select(
        "_file", F.col("line").alias("_header_line"), _fields(F.col("line")).alias("_header")
    )
    lines = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    ).withColumn("_file", _same_file(F.col("file_name")))
    lines = lines.join(F.broadcast(headers) if len(names) <= BROADCAST_FILES else headers, "_file", "left")
    place = ["file_name", "split_start", "line_id"]
    blank = F.trim(_text(F.col("line"))) == ""
    is_header = (F.col("split_start") == 0) & (_text(F.col("line")) == _text(F.col("_header_line")))
    special = F.when(blank, F.lit("blank")).when(is_header, F.lit("header"))
    typed = _typed(lines.withColumn("_special", special), [*place, "_special"])
    reason = F.coalesce("_special", "reason")
    return typed.select(
        *place, "store_id", "sku_id", "sale_date", "units", reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line")
    )


def numbered_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines of a stored ``parse_sales_files``: file_name, line_no (from 1), reason and line."""
    splits = parsed.groupBy("file_name", "split_start").agg(F.count("*").alias("_n"), F.min("line_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    rejected = parsed.where("reason is not null and reason <> 'blank'").join(before, ["file_name", "split_start"])
    numbered = rejected.withColumn("line_no", F.col("_before") + F.col("line_id") - F.col("_first") + 1)
    # A header repeated further down is a data line without a store.
    reason = F.when(F.col("reason") == "header", F.lit("bad_store")).otherwise(F.col("reason"))
    return numbered.where("line_no > 1").select("file_name", "line_no", reason.alias("reason"), "line")
