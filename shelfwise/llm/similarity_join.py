"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse 0/1 matrix; its product with its own
transpose holds the overlap of every pair. Only entries that can reach the
threshold are computed. N-grams are ordered from rare to frequent: two similar
sets must share one among their first few, and the places where they meet bound
their overlap together with their sizes. That block of rare columns yields the
pairs; the remaining columns complete the overlap of those pairs alone.

Equal sets are one row of the matrix. Sets that share an n-gram are first
compared with the most typical of them; pairs already connected through it need
no comparison, so large groups of near copies never become all their pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.staging import ROW, by_number, numbered, staged, with_ids
from shelfwise.llm.text import SPACED, mixed, shingle_codes, shingle_sets, text_blocks, word_codes

#: Sizes of the table that counts n-grams by hash: it sets their order, not the result.
COUNT_BITS = 22
CHUNKS = 64


def _set_key(found: np.ndarray) -> int:
    """One code for a whole set."""
    return int(mixed(np.add.reduce(mixed(found), keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            yield rows, list(shingle_sets(*word_codes(data, offsets, SPACED), width))


def set_keys(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``size`` of its n-gram set and ``key``, equal for equal sets (null if empty)."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _sets(batches, width):
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"),
                "size": pa.array(map(len, sets), pa.int64()),
                "key": pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
            })

    return docs.select("doc_id", "text").mapInArrow(keys, "doc_id long, size long, key long")


def shingle_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent n-grams are in all of ``docs``, by the leading bits of their code.

    The table has a fixed size; its entries are logarithms of counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                codes = shingle_codes(word_codes(data, offsets, SPACED)[0], width)
                np.add.at(table, codes >> np.uint64(64 - COUNT_BITS), 1)
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(table, CHUNKS)]
        yield pa.record_batch({"chunk": pa.array(range(CHUNKS), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(zlib.decompress(part), np.uint32).astype(np.uint64)
        levels = [np.round(256 * np.log2(1.0 + s)).astype(np.uint16).tobytes() for s in sums.values()]
        yield pa.record_batch({"chunk": pa.array(list(sums), pa.int32()), "counts": pa.array(levels, pa.binary())})

    schema = "chunk int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    return np.frombuffer(b"".join(r["counts"] for r in sorted(parts, key=lambda r: r["chunk"])) or bytes(2 << COUNT_BITS), np.uint16)


def rare_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rare n-grams by which each set can meet a similar one: ``shingle``, ``key``, ``size``, ``place``.

    ``place`` counts from the set's rarest n-gram. A set that several documents
    of a partition have is sent once.
    """
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, width))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for _, sets in _sets(batches, width):
            shingles, keys, sizes = [np.zeros(0, np.uint64)], [], []
            for found in sets:
                if not len(found) or (key := _set_key(found)) in sent:
                    continue
                sent.add(key)
                first = len(found) - -(-percent * len(found) // 100) + 1
                level = levels.value[found >> np.uint64(64 - COUNT_BITS)]
                if first < len(found) // 2:
                    rare = np.flatnonzero(level <= np.partition(level, first - 1)[first - 1])
                    found, level, size = found[rare], level[rare], len(found)
                else:
                    size = len(found)
                shingles.append(found[np.lexsort((found, level))[:first]])
                keys.append(key)
                sizes.append(size)
            n = [len(s) for s in shingles[1:]]
            yield pa.record_batch({
                "shingle": pa.array(np.concatenate(shingles).view(np.int64)),
                "key": pa.array(np.repeat(np.array(keys, np.int64), n)),
                "size": pa.array(np.repeat(np.array(sizes, np.int32), n)),
                "place": pa.array(np.concatenate([np.zeros(0, np.int32), *[np.arange(x, dtype=np.int32) for x in n]])),
            })

    return docs.select("text").mapInArrow(send, "shingle long, key long, size int, place int")


def _can_link(size: str, place: str, other_size: str, other_place: str, percent: int) -> Column:
    """Whether sets whose rarest common n-gram has these places can still overlap enough."""
    needed = F.ceil(percent * (F.col(size) + F.col(other_size)) / (100.0 + percent) - 1e-6)
    return (F.col(size) - F.col(place) >= needed) & (F.col(other_size) - F.col(other_place) >= needed)


def promising(pairs: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose overlap can still reach the threshold once their ``rare`` n-grams are counted.

    Beyond the rare ones, two sets have no more in common than either has left.
    """
    of = lambda x: rare.select("shingle", F.col("key").alias(x), F.col("size").alias(f"size_{x}"))
    left = F.ceil(percent * F.greatest("size_a", "size_b") / 100.0 - 1e-6) - 1
    needed = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100.0 + percent) - 1e-6)
    return (
        pairs.join(of("a"), "a").join(of("b"), ["b", "shingle"])
        .groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("common"))
        .filter(F.col("common") + left >= needed)
        .select("a", "b")
    )


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose n-gram sets are similar enough."""
    one, two = (sets.select(F.col("key").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a").join(two, "b")
        .withColumn("common", common)
        .filter(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common")))
        .select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest ``root`` that each ``node`` named in ``links`` (a, b) can reach.

    Every round points a node's larger neighbours, then its smaller ones, to
    the smallest of them, until only stars are left; roots point to none.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node <> root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.filter("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = staged(small.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges
        state = now


def _near_duplicate_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``near_duplicates`` where some rows have no id: they are told apart by number."""
    rows = numbered(docs.select("doc_id", "text"))
    groups = near_duplicates(by_number(rows), width, percent).withColumnsRenamed({"doc_id": ROW, "component_id": "group"})
    groups = staged(groups.join(rows.select(ROW, "doc_id"), ROW), "groups-of-rows")
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "group").select("doc_id", "n_shingles", "component_id")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text) connected by similar texts.

    Two documents are linked when their sets of ``width``-word n-grams have a
    Jaccard similarity of at least ``percent`` / 100. Words are separated by
    white space, A-Z lower-cased; a text of fewer words is one n-gram, and one
    without words is linked with nothing. Returns one row per document:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links, its own included. Repeated rows are all returned. Rows
    without id are linked like others; a group in which none has an id has a null
    ``component_id``.
    """
    members = staged(set_keys(docs, width), "set-keys")
    if not members.filter("doc_id is null").isEmpty():
        return _near_duplicate_rows(docs, width, percent)
    # Rows of an n-gram come with the most typical set that has it first: the one with the fewest rarer ones.
    meeting = Window.partitionBy("shingle").orderBy("place", "size", "key")
    shared = (
        rare_shingles(docs, width, percent)
        .withColumn("typical", F.first(F.struct("key", "size", "place")).over(meeting.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next", F.lead("key").over(meeting))
        # Of a set sent by several partitions, one row; none of an n-gram that one set alone has.
        .filter("(next is null or key <> next) and (next is not null or key <> typical.key)")
        .select("shingle", "key", "size", "place", *[F.col(f"typical.{c}").alias(f"typical_{c}") for c in ("key", "size", "place")])
    )
    shared = staged(shared, "shared-shingles")

    first = members.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, width):
            yield pa.record_batch({
                "key": pa.array([_set_key(s) for s in sets], pa.int64()),
                "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
            })

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = staged(promising(pairs, shared, percent), "promising-pairs")
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        texts = with_ids(docs.select("doc_id", "text"), first.join(keys, "key")).select("text")
        return linked(pairs, texts.mapInArrow(whole_sets, "key long, shingles array<long>").dropDuplicates(["key"]), percent)

    # Each set against the typical one it shares most rare n-grams with.
    tried = staged(
        shared.filter(F.col("key") != F.col("typical_key"))
        .filter(_can_link("size", "place", "typical_size", "typical_place", percent))
        .groupBy("key", "typical_key").count()
        .groupBy("key").agg(F.max_by("typical_key", F.struct("count", "typical_key")).alias("typical"))
        .select(F.greatest("key", "typical").alias("a"), F.least("key", "typical").alias("b")).distinct(),
        "typical-pairs",
    )
    links = staged(similar(tried), "typical-links")
    roots = connected(links)

    # What is left: pairs that meet in an n-gram and aren't connected yet.
    grouped = (
        shared.select("shingle", "key", "size", "place")
        .join(roots, F.col("key") == F.col("node"), "left")
        .select("shingle", "key", "size", "place", F.coalesce("root", "key").alias("root"))
    )
    split = grouped.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("shingle")
    rest = staged(grouped.join(split, "shingle").distinct(), "unconnected-shingles")
    other = rest.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("key", "size", "place", "root")])
    left = (
        rest.join(other, "shingle")
        .filter((F.col("root") < F.col("other_root")) & _can_link("size", "place", "other_size", "other_place", percent))
        .select(F.greatest("key", "other_key").alias("a"), F.least("key", "other_key").alias("b"))
        .distinct().join(tried, ["a", "b"], "left_anti")
    )
    roots = connected(links.union(similar(staged(left, "unconnected-pairs"))))

    by_root = (
        first.join(roots, F.col("key") == F.col("node"), "left")
        .select("key", "doc_id", F.coalesce("root", "key").alias("root"))
    )
    smallest = by_root.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = by_root.join(smallest, "root").select("key", "component_id")
    return members.join(component, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
