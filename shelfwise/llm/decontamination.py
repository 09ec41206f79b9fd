"""Benchmark passages in training documents, found by Wu-Manber multi-pattern search.

The test strings are all windows of 13 consecutive benchmark words (an item
with fewer words is one shorter window). A table holds, for each block of two
words, how far the search may move on when it meets that block: far for blocks
that no window contains, nothing for blocks that end one. Where it may not
move, the hash of the last and first block selects the windows to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import ROW, by_number, numbered, without_numbers
from shelfwise.llm.text import ALPHANUMERIC, mixed, text_blocks, word_codes

WINDOW = 13
#: A document is contaminated when at least one word in this many is benchmark text.
ONE_IN = 20
#: Benchmark words searched for in one scan; a larger benchmark takes several scans.
SCAN_WORDS = 1_000_000

#: Stands between documents; no word has this code.
_GAP = np.uint64(0)
_LANES = 4096
_SECOND = np.uint64(0x9E3779B97F4A7C15)


class WindowSearch:
    """Search for windows of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        """``windows``: word codes, one window a row; ``items``: the item each came from."""
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        self.windows, which = np.unique(windows, axis=0, return_inverse=True)
        self.owners = np.unique(np.stack([which.ravel(), items], 1), axis=0)
        self.first_owner = np.searchsorted(self.owners[:, 0], np.arange(len(self.windows) + 1))

        furthest = self.length - self.block + 1
        bits = max(16, int(self.windows.size * 8).bit_length())
        self.down = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, furthest, np.uint8 if furthest < 256 else np.int64)
        for start in range(furthest):
            blocks = self._blocks(self.windows[:, start : start + self.block])
            np.minimum.at(self.shift, blocks >> self.down, furthest - 1 - start)

        keys = self._keys(self.windows)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        return mixed(words[:, 0] * _SECOND + words[:, -1])

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        return mixed(self._blocks(windows[:, -self.block :]) * _SECOND + self._blocks(windows[:, : self.block]))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in ``words``: where it starts, and which window it is."""
        length, block = self.length, self.block
        if len(words) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Many stretches of the text are searched side by side, one array step moving all.
        lanes = np.linspace(length - 1, len(words), min(_LANES, len(words) // (4 * length) + 1) + 1).astype(np.int64)
        at, stop, stuck = lanes[:-1], lanes[1:], []
        while len(at := at[live := at < stop]):
            stop = stop[live]
            move = self.shift[mixed(words[at - block + 1] * _SECOND + words[at]) >> self.down]
            stuck.append(at[move == 0])
            at = at + np.maximum(move, 1)
        starts = np.concatenate(stuck) - length + 1
        spans = np.lib.stride_tricks.sliding_window_view(words, length)
        keys = mixed(
            mixed(words[starts + length - block] * _SECOND + words[starts + length - 1]) * _SECOND
            + mixed(words[starts] * _SECOND + words[starts + block - 1])
        )
        bucket = np.searchsorted(self.keys, keys)
        found = []
        while len(starts):
            same = bucket < len(self.keys)
            same[same] = self.keys[bucket[same]] == keys[same]
            starts, keys, bucket = starts[same], keys[same], bucket[same]
            window = self.order[bucket]
            equal = (spans[starts] == self.windows[window]).all(1)
            found.append((starts[equal], window[equal]))
            bucket = bucket + 1
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*found)) or ([], [])))


def window_searches(texts: list[str | None], window: int = WINDOW) -> list[WindowSearch]:
    """One search for each window length among the items ``texts``."""
    column = pa.record_batch({"text": pa.array(texts, pa.string())})
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    item = 0
    for _, data, offsets in text_blocks(column):
        words, bounds = word_codes(data, offsets, ALPHANUMERIC)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if n := min(window, b - a):
                for row in np.lib.stride_tricks.sliding_window_view(words[a:b], n):
                    by_length.setdefault(int(n), []).append((row, item))
            item += 1
    return [
        WindowSearch(np.array([row for row, _ in found]), np.array([i for _, i in found]))
        for _, found in sorted(by_length.items())
    ]


_FOUND = "doc_id long, _row long, n_words long, hit_words array<int>, items array<string>"


def _scan(batches: Iterator[pa.RecordBatch], benchmark: Broadcast) -> Iterator[pa.RecordBatch]:
    names, searches = benchmark.value
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            words, bounds = word_codes(data, offsets, ALPHANUMERIC)
            # One gap after each document keeps occurrences from reaching into the next.
            spaced = np.full(len(words) + len(rows), _GAP)
            n_words = np.diff(bounds)
            spaced[np.arange(len(words)) + np.repeat(np.arange(len(rows)), n_words)] = words
            begins = bounds[:-1] + np.arange(len(rows))
            cover = np.zeros(len(spaced) + 1, np.int32)
            items: dict[int, set[int]] = {}
            for search in searches:
                starts, windows = search.find(spaced)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + search.length, -1)
                docs = np.searchsorted(begins, starts, "right") - 1
                for doc, w in np.unique(np.stack([docs, windows], 1), axis=0).tolist():
                    owners = search.owners[search.first_owner[w] : search.first_owner[w + 1], 1]
                    items.setdefault(doc, set()).update(owners.tolist())
            hit = np.cumsum(cover[:-1]) > 0
            hits = [
                np.flatnonzero(hit[begins[i] : begins[i] + n_words[i]]) if i in items else ()
                for i in range(len(rows))
            ]
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"),
                ROW: rows.column(ROW),
                "n_words": pa.array(n_words, pa.int64()),
                "hit_words": pa.array(hits, pa.list_(pa.int32())),
                "items": pa.array(
                    [sorted({names[x] for x in items.get(i, ()) if names[x] is not None}) for i in range(len(rows))],
                    pa.list_(pa.string()),
                ),
            })


def _benchmark_scans(benchmark: DataFrame, scan_words: int) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """Ids and texts of the benchmark, in portions of about ``scan_words`` words."""
    names, texts, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for name, text in rows.toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text or "") // 2
        if size >= scan_words:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = ONE_IN, scan_words: int = SCAN_WORDS
) -> DataFrame:
    """What each document (doc_id, text) shares with the benchmark (item_id, text).

    Returns one row per document: ``n_words``, ``hit_words`` (positions of the
    words inside any occurrence of a benchmark window, ascending), ``items``
    (ids, as strings, of the items whose windows occur, sorted) and
    ``contaminated`` (some word is hit, and at least one word in ``one_in``).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A null or empty text has no words and no hits; an item
    without words has no window; an item without id still marks words but is
    not listed; equal items are all listed. Documents are read whole, however
    long, and each row is answered by itself, also if its ``doc_id`` is null
    or repeated. Texts are never shuffled; if the benchmark needs several
    scans, they are stored once with row numbers, by which hits are merged.
    """
    spark = docs.sparkSession
    portions = [
        spark.sparkContext.broadcast((names, window_searches(texts, window)))
        for names, texts in _benchmark_scans(benchmark, scan_words)
    ] or [spark.sparkContext.broadcast(([], []))]
    texts = docs.select("doc_id", "text")
    rows = numbered(texts) if len(portions) > 1 else texts.withColumn(ROW, F.lit(None).cast("long"))
    scans = [rows.mapInArrow(lambda it, b=shared: _scan(it, b), _FOUND) for shared in portions]
    found = scans[0]
    if len(scans) > 1:
        for more in scans[1:]:
            found = found.unionByName(more)
        merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        found = found.groupBy(ROW, "doc_id", "n_words").agg(merged("hit_words"), merged("items"))
    found = found.drop(ROW)
    n_hit = F.size("hit_words")
    return found.withColumn("contaminated", (n_hit > 0) & (n_hit * F.lit(one_in).cast("long") >= F.col("n_words")))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without its contaminated rows (see ``benchmark_hits``), columns unchanged."""
    rows = numbered(docs)
    return without_numbers(rows, benchmark_hits(by_number(rows), benchmark, **options).filter("contaminated"))
