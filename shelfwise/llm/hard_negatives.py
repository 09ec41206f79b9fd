"""Hard negatives for contrastive training, found through rotated one-bit codes.

Each vector is turned by a fixed random rotation and keeps one bit per
component, its sign. Stored beside the bits is how far the vector reaches along
the direction they stand for (its alignment), and how much of it lies off that
direction. For an anchor, counting bits gives its product with that direction,
and the Cauchy-Schwarz inequality bounds what the rest can add: an interval that
surely holds the true score. Only vectors whose interval can still matter are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.staging import staged
from shelfwise.llm.vector_search import whole_vectors

#: Anchors that are in the driver and on each executor at a time.
PORTION = 20_000
#: Bits to which an anchor's rotated components are rounded for counting.
LEVELS = 6
#: Part of the lengths' product by which intervals are widened, against rounding errors.
SLACK = 1e-9

_CODED = "vec_id long, label int, vector array<double>, code array<long>, alignment double, rest double"
_FOUND = "anchor long, goal int, vec_id long, score long"


@lru_cache(4)
def rotation(dimensions: int) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    square = np.random.default_rng(dimensions).standard_normal((dimensions, dimensions))
    return np.linalg.qr(square)[0]


def packed_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1 as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Usable rows of ``vectors`` with integer components, codes, alignments and lengths of the rest."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.array(range(len(batch)), pa.int64())
            for rows, whole in whole_vectors(places, batch.column("embedding")):
                turned = whole @ rotation(whole.shape[1])
                alignment = np.abs(turned).sum(1) / np.sqrt(whole.shape[1])
                rest = np.sqrt(np.maximum(0, (whole**2).sum(1) - alignment**2))
                bits = packed_bits(turned > 0).view(np.int64)
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id").take(pa.array(rows)),
                    "label": batch.column("label").take(pa.array(rows)),
                    "vector": _lists(whole),
                    "code": _lists(bits),
                    "alignment": pa.array(alignment),
                    "rest": pa.array(rest),
                })

    usable = vectors.filter("vec_id is not null and label is not null and embedding is not null")
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding").mapInArrow(code, _CODED)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


@dataclass
class Vectors:
    """Coded vectors of one length."""

    ids: np.ndarray
    labels: np.ndarray
    whole: np.ndarray
    code: np.ndarray
    alignment: np.ndarray
    rest: np.ndarray

    def by_label(self) -> dict[int, Vectors]:
        columns = (self.ids, self.labels, self.whole, self.code, self.alignment, self.rest)
        return {label: Vectors(*[c[self.labels == label] for c in columns]) for label in np.unique(self.labels).tolist()}


@dataclass
class Anchor:
    """What is wanted for one anchor: for each goal, the best scores from ``lows`` to ``highs``."""

    number: int
    vec_id: int
    label: int
    vector: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def __post_init__(self):
        n = len(self.vector)
        turned = self.vector @ rotation(n)
        self.low, top = turned.min(), turned.max()
        self.step = (top - self.low) / ((1 << LEVELS) - 1) or 1.0
        steps = np.rint((turned - self.low) / self.step).astype(np.int64)
        self.planes = packed_bits(np.stack([steps >> b & 1 for b in range(LEVELS)]))
        self.offset = -(self.low * n + self.step * steps.sum()) / np.sqrt(n)
        #: How far rounding can move the product with any code.
        self.error = np.abs(turned - self.low - self.step * steps).sum() / np.sqrt(n)
        self.length = np.sqrt((self.vector**2).sum())

    def intervals(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the anchor's score with each vector."""
        ones = lambda code: np.bitwise_count(code).sum(1, dtype=np.int64)
        weighted = sum(ones(vectors.code & plane) << b for b, plane in enumerate(self.planes))
        along = self.offset + 2 * (self.low * ones(vectors.code) + self.step * weighted) / np.sqrt(len(self.vector))
        least = np.maximum(0, np.abs(along) - self.error)
        off = np.sqrt(np.maximum(0, self.length**2 - least**2))
        reach = vectors.alignment * self.error + vectors.rest * off
        reach += SLACK * self.length * (vectors.alignment + vectors.rest) + SLACK
        return vectors.alignment * along - reach, vectors.alignment * along + reach


class Best:
    """The ``k`` best scores and ids so far for each goal of an anchor."""

    def __init__(self, goals: int, k: int):
        self.k = k
        self.found = [(np.zeros(0), np.zeros(0, np.int64))] * goals

    def worst(self, goal: int) -> float:
        scores = self.found[goal][0]
        return scores[-1] if len(scores) == self.k else -np.inf

    def add(self, goal: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(x) for x in zip(self.found[goal], (scores, ids)))
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[goal] = scores[order], ids[order]


def improve(anchor: Anchor, vectors: Vectors, best: Best, same_label: bool) -> None:
    """Add to ``best`` what ``vectors`` of the anchor's label, or of all others, have for each of its goals."""
    least, most = anchor.intervals(vectors)
    barred = (vectors.ids == anchor.vec_id) | ((vectors.labels == anchor.label) != same_label)
    least[barred] = -np.inf
    wanted = np.zeros(len(least), bool)
    for goal, (low, high) in enumerate(zip(anchor.lows, anchor.highs)):
        enough = max(low, best.worst(goal))
        sure = least[(least >= enough) & (most <= high) & ~barred]
        if len(sure) >= best.k:
            enough = np.partition(sure, -best.k)[-best.k]
        wanted |= (most >= enough) & (least <= high)
    rows = np.flatnonzero(wanted & ~barred)
    scores, ids = vectors.whole[rows] @ anchor.vector, vectors.ids[rows]
    for goal, (low, high) in enumerate(zip(anchor.lows, anchor.highs)):
        right = (scores >= max(low, best.worst(goal))) & (scores <= high)
        if right.any():
            best.add(goal, scores[right], ids[right])


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, Vectors]]:
    """The vectors in ``batch`` by number of components."""
    sizes = batch.column("vector").value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        part = batch.filter(pa.array(sizes == size))
        column = lambda name: part.column(name).to_numpy(zero_copy_only=False)
        rows = lambda name: part.column(name).flatten().to_numpy().reshape(len(part), -1)
        yield size, Vectors(
            column("vec_id"), column("label"), rows("vector"), rows("code").view(np.uint64), column("alignment"), column("rest")
        )


def _search(batches: Iterator[pa.RecordBatch], shared: Broadcast, k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    anchors = [Anchor(*values) for values in shared.value]
    best = [Best(len(a.lows), k) for a in anchors]
    for batch in batches:
        for size, vectors in _by_size(batch):
            of_label = vectors.by_label() if same_label else {}
            for anchor, own in zip(anchors, best):
                part = of_label.get(anchor.label) if same_label else vectors
                if part is not None and len(anchor.vector) == size:
                    improve(anchor, part, own, same_label)
    rows = [
        (anchor.number, goal, vec_id, int(score))
        for anchor, own in zip(anchors, best) for goal, found in enumerate(own.found) for score, vec_id in zip(*found)
    ]
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
    names = ("anchor", "goal", "vec_id", "score")
    yield pa.record_batch({n: pa.array(v, t) for n, t, v in zip(names, types, list(zip(*rows)) or [()] * 4)})


def _best(vectors: DataFrame, anchors: list[tuple], k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each goal of the ``anchors``, with their ``rank``."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)
    found = vectors.mapInArrow(lambda it: _search(it, shared, k, same_label), _FOUND)
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _portions(anchors: DataFrame, size: int) -> Iterator[list]:
    rows = []
    for row in anchors.select("vec_id", "label", "vector").toLocalIterator():
        rows.append(row)
        if len(rows) == size:
            yield rows
            rows = []
    if rows:
        yield rows


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    portion: int = PORTION,
) -> DataFrame:
    """Rows that resemble an anchor, but less than its positives do, and have another label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; its rows for which
    ``is_anchor`` holds are the anchors. A score is the inner product of two
    vectors' components times 256, rounded down. An anchor's positives are the
    other rows of its label with the highest scores. For each of them the
    ``negatives`` highest-scoring rows of other labels are returned whose score lies
    between ``least_percent`` and ``most_percent`` of the positive's:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Fewer are all returned; equal scores
    rank by smaller ``vec_id``.

    Rows without id or label take no part, nor do vectors that are null, empty or
    hold a null or non-finite component; vectors are compared only with those of
    as many components. Repeated rows count each by itself, but a row never
    stands as positive or negative of an anchor with its own id. An empty table,
    or one without anchors, gives an empty result. Scores are exact below 2**53.

    Coded vectors are stored once. Anchors pass through the driver in bounded
    portions, one at a time; each takes two passes over the codes, and its result
    is stored before the next begins.
    """
    spark = vectors.sparkSession
    coded = staged(coded_vectors(vectors), "coded-vectors")
    chosen = staged(coded_vectors(vectors.filter(is_anchor)), "anchors")
    results = []
    for rows in _portions(chosen, portion):
        values = [(i, r["vec_id"], r["label"], np.array(r["vector"])) for i, r in enumerate(rows)]
        anything = (np.array([-np.inf]), np.array([np.inf]))
        near: dict[int, list] = {}
        # At most ``positives`` rows for each anchor of the portion.
        for r in _best(coded, [(*v, *anything) for v in values], positives, True).collect():
            near.setdefault(r["anchor"], []).append((r["rank"], r["vec_id"], r["score"]))
        goals, known = [], []
        for i, found in near.items():
            scores = np.array([score for *_, score in sorted(found)], np.int64)
            lows, highs = -(-least_percent * scores // 100), most_percent * scores // 100
            goals.append((*values[i], lows.astype(float), highs.astype(float)))
            known += [(i, rank - 1, values[i][1], vec_id, score) for rank, vec_id, score in found]
        pairs = spark.createDataFrame(known, "anchor long, goal int, anchor_id long, positive_id long, positive_score long")
        found = _best(coded, goals, negatives, False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        found = found.join(F.broadcast(pairs), ["anchor", "goal"])
        columns = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        results.append(staged(found.select(*columns), "hard-negatives"))
    if not results:
        none = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], none)
    together = results[0]
    for more in results[1:]:
        together = together.unionByName(more)
    return together
