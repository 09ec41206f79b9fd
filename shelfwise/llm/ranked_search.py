"""Ranked lexical search with a length-stratified index.

A word adds more to a document's score the rarer it is in the corpus, the
oftener it stands in the document and the shorter the document is. Length
counts through a whole number, the normaliser, so documents with equal ones form
a stratum in which a word's impact depends on its count alone. Each task indexes
its documents by stratum, with postings in the order of word, then count: an
impact is computed once for all documents that have the word equally often, and
the last one of a word bounds what it can add in that stratum. A query visits
strata in the order of their bounds and stops where no bound reaches its worst
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.text import ALPHANUMERIC, text_blocks, word_codes

#: Characters of queries answered in one pass over the documents; more take several passes.
PASS_CHARACTERS = 2_000_000
#: A task indexes its documents in segments of about this many bytes of text.
SEGMENT_BYTES = 64 << 20
#: Scores are added up in tables of about this many cells: documents by words of queries.
CELLS = 4_000_000

_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Distinct words of the queries, and which of them each query has how often."""

    words: np.ndarray
    #: Words (as places in ``words``) and counts of all queries, one after another.
    terms: np.ndarray
    counts: np.ndarray
    #: Where each query begins among ``terms``; all have a word.
    begins: np.ndarray
    #: Number of each query among those asked.
    numbers: np.ndarray

    @staticmethod
    def of(texts: list[str | None]) -> Queries:
        codes, owners, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for _, data, offsets in text_blocks(pa.record_batch({"text": pa.array(texts, pa.string())})):
            found, bounds = word_codes(data, offsets, ALPHANUMERIC)
            codes.append(found)
            owners.append(first + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
            first += len(bounds) - 1
        words, terms = np.unique(np.concatenate(codes), return_inverse=True)
        pairs, counts = np.unique(np.concatenate(owners) * max(1, len(words)) + terms, return_counts=True)
        owner, terms = np.divmod(pairs, max(1, len(words)))
        numbers, begins = np.unique(owner, return_index=True)
        return Queries(words, terms, counts, begins, numbers)


def postings(words: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many words each text has; then text, place in ``words`` and count of each word it shares with ``words``."""
    found, bounds = word_codes(data, offsets, ALPHANUMERIC)
    place = np.minimum(np.searchsorted(words, found), len(words) - 1)
    known = np.flatnonzero(words[place] == found)
    texts = np.searchsorted(bounds, known, "right") - 1
    pairs, counts = np.unique(texts * len(words) + place[known], return_counts=True)
    return np.diff(bounds), *np.divmod(pairs, len(words)), counts


def _count(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Documents with words (word -1), all their words (-2), and documents that have each query word."""
    words = shared.value.words
    totals, holders = np.zeros(2, np.int64), np.zeros(len(words), np.int64)
    for batch in batches:
        for _, data, offsets in text_blocks(batch):
            lengths, _, terms, _ = postings(words, data, offsets)
            totals += np.count_nonzero(lengths), lengths.sum()
            holders += np.bincount(terms, minlength=len(words))
    yield pa.record_batch({
        "word": pa.array(np.arange(-2, len(words), dtype=np.int64)),
        "n": pa.array(np.concatenate((totals[::-1], holders))),
    })


@dataclass
class Corpus:
    """What scores need to know of all documents; ``weights`` go with the words of the queries."""

    documents: int
    words: int
    weights: np.ndarray

    def normaliser(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * self.documents // max(1, self.words)

    def impact(self, terms: np.ndarray, counts: np.ndarray, normaliser: np.ndarray) -> np.ndarray:
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * normaliser))


class Results:
    """The ``k`` best (score, document) of each query; equal scores rank by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.worst = k, np.ones(queries, np.int64)  # a result has a score of 1 at least
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        query, score, doc = map(np.concatenate, zip((self.query, self.score, self.doc), *found))
        order = np.lexsort((doc, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        first, last = order[rank < self.k], order[rank == self.k - 1]
        self.query, self.score, self.doc = query[first], score[first], doc[first]
        self.worst[query[last]] = score[last]


class Segment:
    """Some documents, by stratum."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray, corpus: Corpus):
        self.strata, stratum = np.unique(corpus.normaliser(lengths), return_inverse=True)
        by_stratum = np.argsort(stratum, kind="stable")
        self.ids = ids[by_stratum]
        self.first_doc = np.searchsorted(stratum[by_stratum], np.arange(len(self.strata) + 1))
        place = np.empty(len(ids), np.int64)
        place[by_stratum] = np.arange(len(ids))
        # Postings by stratum, word and count; those equal in all three share one impact.
        order = np.lexsort((counts, terms, stratum[docs]))
        self.docs, self.terms, counts = place[docs[order]], terms[order], counts[order]
        owner = stratum[docs[order]]
        new = np.ones(len(order), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (self.terms[1:] != self.terms[:-1]) | (counts[1:] != counts[:-1])
        runs = np.flatnonzero(new)
        impacts = corpus.impact(self.terms[runs], counts[runs], self.strata[owner[runs]])
        self.impacts = np.repeat(impacts, np.diff(np.append(runs, len(order))))
        self.first_posting = np.searchsorted(owner, np.arange(len(self.strata) + 1))

    def bounds(self, queries: Queries) -> np.ndarray:
        """The highest score that a document of each stratum could have for each query."""
        bounds = np.empty((len(self.strata), len(queries.begins)), np.int64)
        most = np.zeros(len(queries.words), np.int64)
        for s, (a, b) in enumerate(zip(self.first_posting[:-1], self.first_posting[1:])):
            # Counts rise within a word, so its last impact, the highest, is the one that stays.
            most[self.terms[a:b]] = self.impacts[a:b]
            bounds[s] = np.add.reduceat(most[queries.terms] * queries.counts, queries.begins)
            most[self.terms[a:b]] = 0
        return bounds

    def scores(self, stratum: int, asked: np.ndarray, queries: Queries, results: Results) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, score and id of the stratum's documents that could enter the ``results`` of the queries ``asked``."""
        ends = np.append(queries.begins, len(queries.terms))
        sizes = ends[asked + 1] - ends[asked]
        begins = np.cumsum(sizes) - sizes
        of = np.arange(sizes.sum()) + np.repeat(ends[asked] - begins, sizes)
        words, columns = np.unique(queries.terms[of], return_inverse=True)
        column = np.full(len(queries.words), -1)
        column[words] = np.arange(len(words))
        postings = slice(self.first_posting[stratum], self.first_posting[stratum + 1])
        docs, at, impacts = self.docs[postings], column[self.terms[postings]], self.impacts[postings]
        rows = max(1, CELLS // len(of))
        for start in range(self.first_doc[stratum], self.first_doc[stratum + 1], rows):
            end = min(start + rows, self.first_doc[stratum + 1])
            here = (at >= 0) & (docs >= start) & (docs < end)
            table = np.zeros((end - start, len(words)), np.int64)
            table[docs[here] - start, at[here]] = impacts[here]
            total = np.add.reduceat(table[:, columns] * queries.counts[of], begins, axis=1)
            doc, query = np.nonzero(total >= results.worst[asked])
            yield asked[query], total[doc, query], self.ids[start + doc]

    def search(self, queries: Queries, results: Results) -> None:
        bounds = self.bounds(queries)
        order = np.argsort(-bounds, axis=0, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=0)
        start, step = 0, 1
        while start < len(order):
            # The next strata of each query, as long as they can still change its results.
            depth, query = np.nonzero(bounds[start : start + step] >= results.worst)
            if not len(query):
                break
            visits = order[start + depth, query]
            found = [x for s in np.unique(visits) for x in self.scores(s, query[visits == s], queries, results)]
            results.add(found)
            start, step = start + step, 2 * step


def _search(batches: Iterator[pa.RecordBatch], shared: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    queries, corpus = shared.value
    results = Results(len(queries.begins), k)
    parts, n_docs, size = [], 0, 0

    def index() -> None:
        Segment(*map(np.concatenate, zip(*parts)), corpus).search(queries, results)

    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            lengths, docs, terms, counts = postings(queries.words, data, offsets)
            parts.append((ids, lengths, n_docs + docs, terms, counts))
            n_docs, size = n_docs + len(ids), size + len(data)
            if size >= SEGMENT_BYTES:
                index()
                parts, n_docs, size = [], 0, 0
    if parts:
        index()
    yield pa.record_batch({
        "query": pa.array(queries.numbers[results.query]),
        "doc_id": pa.array(results.doc, mask=results.doc == _NO_ID),
        "score": pa.array(results.score),
    })


def _passes(items: DataFrame, most: int) -> Iterator[list]:
    """The items in portions of about ``most`` characters."""
    rows, size = [], 0
    for row in items.toLocalIterator():
        rows.append(row)
        size += len(row["text"] or "")
        if size >= most:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, pass_characters: int = PASS_CHARACTERS) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each of the ``items`` (item_id, text).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A word adds
    ``w * (10**9 * tf // (1000 * tf + 12 * m))`` for each time the item has
    it, where ``tf`` is its count in the document, ``w`` is ``1000 * ln((2N +
    2) / (2 df + 1))`` rounded down and ``m`` is ``75 + 25 n N // L``: N documents with
    words have L words in all, df of them have this one, and the document has n.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased; texts are read whole. Equal scores rank by smaller ``doc_id``,
    documents without id last. Null texts and those without words are never
    found, and items without words find nothing. Repeated rows, of either table,
    count and are answered each by itself. An empty table of either kind gives
    an empty result.

    Items are read into the driver, a bounded portion at a time, and each portion
    takes two passes over the documents: one counts, one searches. Only the ``k``
    best of each task are shuffled.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    wanted = items.select("item_id", "text")
    results = []
    for rows in _passes(wanted, pass_characters):
        queries = Queries.of([row["text"] for row in rows])
        if not len(queries.begins):
            continue
        shared = spark.sparkContext.broadcast(queries)
        counted = texts.select("text").mapInArrow(lambda it, b=shared: _count(it, b), "word long, n long")
        # One row for each word of the portion.
        n = dict(counted.groupBy("word").agg(F.sum("n")).collect())
        documents = n.get(-1, 0)
        weights = [int(1000 * math.log((2 * documents + 2) / (2 * n.get(word, 0) + 1))) for word in range(len(queries.words))]
        index = spark.sparkContext.broadcast((queries, Corpus(documents, n.get(-2, 0), np.array(weights, np.int64))))
        found = texts.mapInArrow(lambda it, b=index: _search(it, b, k), "query long, doc_id long, score long")
        # Many tasks find results for an item: the best of each share of them come first, then the best of all.
        order = (F.desc("score"), F.asc_nulls_last("doc_id"))
        share = F.pmod(F.spark_partition_id(), F.lit(1000))
        for keys in (["query", "share"], ["query"]):
            found = found.withColumn("share", share) if "share" in keys else found
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"query long, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return wanted.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.unionByName(more)
    return ranked
