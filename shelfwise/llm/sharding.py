"""Shards of near-equal size, cut by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together.
A sample of the keys, drawn in proportion to document size, gives boundaries
of about equal bytes. Ranges that still hold too much are subdivided by text, and
only a text whose copies alone are too much is divided by document id. Whole
ranges then fill the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.staging import set_aside, staged

#: Bytes a document takes in a shard besides its text.
ROW_BYTES = 8
#: Ranges cut for each shard: shard sizes differ by about one range.
RANGES_PER_SHARD = 64
#: Ranges hold about this many bytes at most, as one task orders the documents of a range.
RANGE_BYTES = 1 << 30
#: Keys sampled for each range.
SAMPLES_PER_RANGE = 40


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _ranges(spark: SparkSession, splitters: list[int]) -> DataFrame:
    """The ranges between ``splitters``, once for each value of a key's leading bits that they hold."""
    edges = [-(1 << 63), *splitters, 1 << 63]
    ranges = spark.createDataFrame(
        [(i, low, high - 1) for i, (low, high) in enumerate(zip(edges, edges[1:]))], "_range int, _low long, _high long"
    )
    return ranges.withColumn("_lead", F.explode(F.sequence(F.shiftright("_low", 52), F.shiftright("_high", 52))))


def assign_shards(docs: DataFrame, shards: int, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Put every document (doc_id, text) into one of ``shards`` shards of near-equal bytes.

    Returns the rows of ``docs`` with ``size`` (bytes of the text in UTF-8,
    none if null, plus 8), ``text_crc32``, ``shard`` (from 0) and ``slot`` (position
    in the shard, from 0, without gaps); columns of these names are replaced.
    Every row is placed, repeated ones too; with fewer rows than shards, some
    shards stay empty. Sizes differ by about a sixty-fourth of a shard, or by
    the largest document. Equal texts share a shard unless they alone would take
    more than about a thirty-second of one.
    """
    kept = [c for c in docs.columns if c not in ("size", "text_crc32", "shard", "slot")]
    aside, back = set_aside(kept)
    keyed = docs.select(
        *aside, "doc_id",
        (F.octet_length(_text()) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(_text()).alias("text_crc32"),
        F.xxhash64(_text()).alias("_key"),
    )
    sizes = staged(keyed.select("doc_id", "size", "_key"), "shard-sizes")
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n_ranges = max(shards * RANGES_PER_SHARD, -(-total // range_bytes))
    share = max(1.0, total / n_ranges)

    # A key is drawn with probability size / (share / samples), several times if above one.
    draws = F.col("size") * SAMPLES_PER_RANGE / share
    luck = F.pmod(F.xxhash64("doc_id", "_key", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    drawn = sizes.select("_key", F.floor(draws + luck).cast("long").alias("times")).filter("times > 0")
    # Keys at which the drawn ones pass another n-th of their number. The sample grows with the ranges alone.
    by_key = Window.orderBy("_key")
    passed = lambda times: F.floor(times * n_ranges / F.col("all"))
    found = (
        drawn.groupBy("_key").agg(F.sum("times").alias("times"))
        .withColumn("upto", F.sum("times").over(by_key))
        .withColumn("all", F.sum("times").over(by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .filter((F.col("upto") < F.col("all")) & (passed(F.col("upto")) > passed(F.col("upto") - F.col("times"))))
        .select("_key").collect()
    )
    splitters = sorted(r["_key"] for r in found)

    ranges = F.broadcast(_ranges(docs.sparkSession, splitters))

    def in_ranges(rows: DataFrame) -> DataFrame:
        here = (F.shiftright("_key", 52) == F.col("_lead")) & F.col("_key").between(F.col("_low"), F.col("_high"))
        return rows.join(ranges, here).drop("_low", "_high", "_lead")

    too_much = F.greatest(F.lit(1), F.ceil(F.sum("size") / (2 * share)))
    parts = staged(in_ranges(sizes).groupBy("_range").agg(too_much.alias("_parts")), "shard-ranges")
    # Texts that overfill a range by themselves: fewer than there are ranges.
    crowded = in_ranges(sizes).join(F.broadcast(parts.filter("_parts > 1")), "_range")
    copied = staged(crowded.groupBy("_key").agg(too_much.alias("_copies")).filter("_copies > 1"), "shard-copied-texts")

    def in_cells(rows: DataFrame) -> DataFrame:
        found = in_ranges(rows).join(F.broadcast(parts), "_range").join(F.broadcast(copied), "_key", "left")
        by_text = F.pmod(F.xxhash64("_key"), F.col("_parts"))
        return found.withColumns({
            "_alone": F.when(F.col("_copies").isNotNull(), F.col("_key")).otherwise(F.lit(0)),
            "_part": F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("_copies")), by_text).cast("int"),
        }).drop("_parts", "_copies")

    cell = ["_range", "_alone", "_part"]
    in_order = Window.orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    cells = (
        in_cells(sizes)
        .groupBy(*cell)
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .withColumn("middle", before("bytes", in_order) + F.col("bytes") / 2)
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("middle") * shards / max(1, total))).cast("int"))
        .withColumn("first", before("n", Window.partitionBy("shard").orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)))
        .select(*cell, "shard", "first")
    )
    # At most about three cells for each range: some 200,000 for 100 TB.
    cells = F.broadcast(staged(cells, "shard-cells"))
    in_cell = Window.partitionBy(*cell).orderBy("_key", "doc_id")
    return (
        in_cells(keyed)
        .withColumn("_place", F.row_number().over(in_cell))
        .join(cells, cell)
        .select(*back, "size", "text_crc32", "shard", (F.col("first") + F.col("_place") - 1).cast("long").alias("slot"))
    )
