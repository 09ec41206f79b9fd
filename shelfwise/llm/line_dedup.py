"""Lines that many documents repeat, found by streaming over range-partitioned line hashes.

Each document sends one row for each different line: the line's hash, the
document and the line's positions. Sorted by hash and then by document, from
the largest id down, the rows show a line's first occurrence first; every later
document drops the line. The answer is a compressed bitmap of kept lines for
each document, so no text moves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import shared_folder, staged

#: Shorter lines are never dropped (code points after stripping).
LEAST_LENGTH = 20
#: A line is repeated when at least this many documents hold it.
LEAST_DOCS = 3

_SPACE = "\t\n\x0b\x0c\r "
_LOWER = {c: c + 32 for c in range(65, 91)}


def line_key(line: str) -> str:
    """What makes two lines equal: A-Z lower-cased, white space at both ends ignored."""
    return line.strip(_SPACE).translate(_LOWER)


def _lines(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, docs, places = [], [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            own: dict[int, list[int]] = {}
            for at, line in enumerate((text.as_py() or "").split("\n")):
                line = line.strip(_SPACE)
                if len(line) >= least_length:
                    own.setdefault(xxhash.xxh3_64_intdigest(line.translate(_LOWER)) - (1 << 63), []).append(at)
            hashes += own
            docs += [doc] * len(own)
            places += own.values()
        yield pa.record_batch({
            "line": pa.array(hashes, pa.int64()),
            "doc_id": pa.array(docs, pa.int64()),
            "places": pa.array(places, pa.list_(pa.int32())),
        })


def _repeats(batches: Iterator[pa.RecordBatch], least_docs: int, shared: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Stream rows sorted by line and descending document; yield those to drop.

    ``shared`` has the largest document and the number of documents of the
    lines that reach into another partition.
    """
    line = top = last = None
    count, waiting = 0, []
    for batch in batches:
        lines, docs = batch.column("line").to_numpy(), batch.column("doc_id").to_numpy()
        begins = np.concatenate(([0], np.flatnonzero(lines[1:] != lines[:-1]) + 1, [len(lines)]))
        settled, drop = [], []
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b == a:
                continue
            if lines[a] != line:
                line, top, last, count, waiting = lines[a], docs[a], docs[a], 1, []
            own = docs[a:b]
            count += int((own != np.concatenate(([last], own[:-1]))).sum())
            last = own[-1]
            known = shared.get(int(line), (top, count))
            later = np.flatnonzero(own != known[0]) + a
            if known[1] >= least_docs:
                settled += waiting
                waiting = []
                drop.append(later)
            else:
                waiting += [batch.slice(i, 1) for i in later.tolist()]
        yield from settled
        yield batch.take(pa.array(np.concatenate([np.zeros(0, np.int64), *drop])))


def keep_bitmap(dropped: list[int]) -> bytes:
    """One bit a line up to the last dropped one, set where the line stays, compressed."""
    keep = np.ones((max(dropped) // 8 + 1) * 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str | None, bitmap: bytes | None) -> list[str]:
    """The lines of ``text`` that ``bitmap`` keeps; lines beyond its end stay."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
    return [line for line, stays in zip(lines, keep) if stays] + lines[len(keep) :]


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dropped = [[x for places in lists for x in places] for lists in batch.column("places").to_pylist()]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "keep": pa.array([keep_bitmap(d) for d in dropped], pa.binary()),
        })


def repeated_line_bitmaps(docs: DataFrame, least_length: int = LEAST_LENGTH, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Which lines each document (doc_id, text) keeps when repeated lines go.

    A line found in at least ``least_docs`` documents stays only in the one
    with the largest ``doc_id``, there as often as it stands. Returns
    ``doc_id`` and ``keep`` (see ``kept_lines``) for documents that lose a
    line; the bitmap ends with the last lost line, and lines beyond it stay.
    A session without a checkpoint folder gets one in ``shared_folder``.
    Null and empty texts have one empty line, which is never repeated.
    """
    # Stored first: choosing the ranges and dealing the rows out both read them.
    found = staged(
        docs.select("doc_id", "text").filter("doc_id is not null")
        .mapInArrow(lambda it: _lines(it, least_length), "line long, doc_id long, places array<int>"),
        "document-lines",
    )
    # Both columns set the ranges, so that a line of very many documents spans several.
    # The checkpoint fixes the ranges for the two looks at them below.
    spark = docs.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        found.repartitionByRange(n, "line", F.desc("doc_id")).sortWithinPartitions("line", F.desc("doc_id")).checkpoint()
    )
    edges = ordered.groupBy(F.spark_partition_id()).agg(F.min("line"), F.max("line")).collect()
    at_edges = [int(x) for x in {line for row in edges for line in row[1:]}]
    shared = {
        r["line"]: (r["last"], r["n"])
        for r in ordered.filter(F.col("line").isin(at_edges)).groupBy("line")
        .agg(F.max("doc_id").alias("last"), F.count_distinct("doc_id").alias("n")).collect()
    }
    return (
        ordered.mapInArrow(lambda it: _repeats(it, least_docs, shared), ordered.schema)
        .groupBy("doc_id").agg(F.collect_list("places").alias("places"))
        .mapInArrow(_bitmaps, "doc_id long, keep binary")
    )


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the kept lines as ``text``, and ``n_lines`` and ``n_dropped`` added.

    ``doc_id`` must tell documents apart: of different texts that share one, each
    also loses the lines dropped from the others. Rows without id keep all lines.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keep in zip(batch.column("text"), batch.column("keep")):
                text = text.as_py()
                kept = kept_lines(text, keep.as_py())
                n_lines.append((text or "").count("\n") + 1)
                n_dropped.append(n_lines[-1] - len(kept))
                texts.append("\n".join(kept))
            out = {name: batch.column(name) for name in columns}
            out |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.record_batch(out)

    rows = docs.drop("keep", "n_lines", "n_dropped")
    columns = rows.columns
    marked = rows.join(repeated_line_bitmaps(docs, **options), "doc_id", "left").select(*columns, "keep")
    schema = rows.withColumn("n_lines", F.lit(0).cast("long")).withColumn("n_dropped", F.lit(0).cast("long")).schema
    return marked.mapInArrow(apply, schema)
