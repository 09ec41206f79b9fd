"""Token counts of texts under a unigram model, with one trie for all words.

A text is split into pre-tokens (words with their leading space, numbers,
punctuation). The best segmentation of a pre-token into vocabulary pieces is
found by dynamic programming over its prefixes; pre-tokens are kept in a trie,
so a prefix that many of them share is scored once, and each one's number of
pieces is stored where it ends.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts split into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A trie that reaches this many nodes is replaced by a new one; counts stay the same.
MOST_NODES = 600_000
#: Longer pre-tokens (bytes) are scored the same way but not kept.
LONGEST_KEPT = 48


def piece_scores(path: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces in a rank file (a base64 piece and its rank on each line).

    Ranks follow frequency, so a piece's probability is taken as falling with
    its rank by Zipf's law. All single bytes are pieces, so any text can be segmented.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = sum(1 / (rank + 1) for rank in ranks.values())
    return {piece: -math.log((rank + 1) * total) for piece, rank in ranks.items()}


class PieceCounts(dict):
    """Number of pieces of each pre-token, found when first asked for.

    The trie is flat: ``children`` leads from a node and a byte to the next
    node, and two lists have each node's best score and, for that, its fewest pieces.
    """

    def __init__(self, scores: dict[bytes, float]):
        super().__init__()
        # Every ending of a piece, with a score where it is a piece itself.
        self.endings: dict[bytes, float | None] = dict.fromkeys(p[i:] for p in scores for i in range(1, len(p)))
        self.endings |= scores
        self._plant()

    def _plant(self) -> None:
        self.clear()
        self.children: dict[int, int] = {}
        self.best, self.fewest = [0.0], [0]

    def __missing__(self, word: str) -> int:
        if len(self.best) > MOST_NODES:
            self._plant()
        data = word.encode()
        if len(data) > LONGEST_KEPT:
            return self._score_prefixes(data, [0.0], [0])
        children, best, fewest = self.children, self.best, self.fewest
        node, path = 0, [0]
        for byte in data:
            node = children.get(node << 8 | byte)
            if node is None:
                break
            path.append(node)
        if node is None:
            # From here on no earlier pre-token had this prefix.
            known = len(path)
            scores, pieces = [best[n] for n in path], [fewest[n] for n in path]
            self._score_prefixes(data, scores, pieces)
            node = path[-1]
            for end in range(known, len(data) + 1):
                children[node << 8 | data[end - 1]] = node = len(best)
                best.append(scores[end])
                fewest.append(pieces[end])
        self[word] = fewest[node]
        return fewest[node]

    def _score_prefixes(self, data: bytes, scores: list[float], pieces: list[int]) -> int:
        """Extend the scores of the first prefixes of ``data`` to all; return the pieces of the whole."""
        ending = self.endings.get
        for end in range(len(scores), len(data) + 1):
            top, least = -math.inf, 0
            for start in range(end - 1, -1, -1):
                score = ending(data[start:end], 0)
                if score is None:
                    continue
                if score == 0:
                    break  # no piece ends like this, so none that starts earlier does
                score += scores[start]
                if score > top or score == top and pieces[start] + 1 < least:
                    top, least = score, pieces[start] + 1
            scores.append(top)
            pieces.append(least)
        return pieces[-1]


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens in each text of ``docs`` (doc_id, text) under the vocabulary file ``vocabulary``.

    Returns one row per document: ``doc_id``, ``n_pre_tokens`` and ``n_tokens``.
    Null and empty texts have none. Texts are counted whole, each row by
    itself; the file is read where the job starts and sent to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(piece_scores(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = regex.compile(PRE_TOKEN).findall, PieceCounts(shared.value)
        for batch in batches:
            n_pre, n_tokens = [], []
            for text in batch.column("text"):
                words = split(text.as_py() or "")
                n_pre.append(len(words))
                n_tokens.append(sum(map(pieces.__getitem__, words)))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_pre_tokens": pa.array(n_pre, pa.int64()),
                "n_tokens": pa.array(n_tokens, pa.int64()),
            })

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_pre_tokens long, n_tokens long")
