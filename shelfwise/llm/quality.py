"""Text quality from supervised subword embeddings.

Words, pairs of neighbouring words and runs of characters are hashed into a
table of learned vectors; a document is the average of its vectors, and a
softmax over two classes gives its quality. Because the average is linear, a
trained model shrinks to one number for each table row, and scoring a text is
a sum of look-ups over whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import SPACED, mixed, powers, text_blocks, word_codes

BITS = 18
DIMENSIONS = 8
#: Characters (bytes of UTF-8) in a run.
RUNS = (3, 5)
#: Labelled documents used for training, at most this many of each label.
MOST_EXAMPLES = 600
EPOCHS = 8
RATE = 0.5

_BASE = 0x9E3779B97F4A7C15
_SAME = np.uint64(1)


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table rows of all features of a block of texts, with each text's bounds; one pair for each kind.

    A word that repeats the one before it gives the same pair feature whatever the word.
    """
    down = np.uint64(64 - BITS)
    words, bounds = word_codes(data, offsets, SPACED)
    pairs = mixed(words[:-1] * np.uint64(_BASE) + words[1:])
    pairs[words[:-1] == words[1:]] = _SAME << down
    # The pair that reaches into the next text belongs to neither.
    pair_bounds = np.minimum(bounds, len(pairs))
    found = [(words >> down, np.stack([bounds[:-1], bounds[1:]])), (pairs >> down, np.stack([pair_bounds[:-1], np.maximum(pair_bounds[:-1], bounds[1:] - 1)]))]
    wide = data.astype(np.uint64) + np.uint64(1)
    for n in RUNS:
        size = max(0, len(data) - n + 1)
        codes = np.zeros(size, np.uint64)
        for i in range(n):
            codes += wide[i : i + size] * powers(_BASE, n + 1)[i + 1]
        begins = np.minimum(offsets[:-1], size)
        found.append((mixed(codes) >> down, np.stack([begins, np.maximum(begins, offsets[1:] - n + 1)])))
    return found


@dataclass
class QualityModel:
    """``weights``: what each table row adds to the log-odds of good quality; ``bias``: the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for rows, (begins, ends) in features(data, offsets):
            sums = np.concatenate(([0.0], np.cumsum(self.weights[rows], dtype=np.float64)))
            total += sums[ends] - sums[begins]
            count += ends - begins
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def train(texts: list[str | None], labels: list[int], seed: int = 0) -> QualityModel:
    """Learn vectors and softmax weights by stochastic gradient descent; both labels weigh as in ``labels``."""
    rng = np.random.default_rng(seed)
    examples = []
    for _, data, offsets in text_blocks(pa.record_batch({"text": pa.array(texts, pa.string())})):
        kinds = features(data, offsets)
        for i in range(len(offsets) - 1):
            rows, counts = np.unique(np.concatenate([r[b[i] : e[i]] for r, (b, e) in kinds]), return_counts=True)
            examples.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(examples)
    for step, i in enumerate(x for _ in range(EPOCHS) for x in rng.permutation(len(examples))):
        rows, shares = examples[i]
        rate = RATE * (1 - step / steps)
        mean = shares @ table[rows]
        odds = out @ mean + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = error @ out
        out -= rate * np.outer(error, mean)
        bias -= rate * 0.1 * error
        # Shares are small; scaled by their largest, every feature of a text still learns.
        table[rows] -= np.outer(rate * shares / (shares.max() if len(shares) else 1), back)
    return QualityModel((table @ (out[1] - out[0])).astype(np.float32), float(bias[1] - bias[0]))


def train_on(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> QualityModel:
    """Train on the whole texts of at most ``most`` documents of each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1). The
    labels used are those with the smallest hash of ``doc_id``, so reruns
    agree. Other labels, null ones and those without a text are passed over;
    with none left, every text scores 0.5.
    """
    of = lambda label: labels.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = of(0).union(of(1)).select("doc_id", F.col("quality").cast("int").alias("_label"))
    rows = docs.filter("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_label").collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    return train([r[1] for r in rows], [r[2] for r in rows])


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for each text of ``docs``, read whole.

    Null and empty texts score what the model gives a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "score": pa.array(shared.value.scores(data, offsets), pa.float64()),
                })

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
