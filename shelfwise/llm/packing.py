"""Tokenized documents packed into training sequences of one length, with next to no padding.

Documents are placed as they come. For each one the packer looks at how many
windows are filled up to each level and chooses the level that leaves the sum of
the squared counts smallest. That keeps windows spread over many levels, so that
a document of any length soon finds one that it fills exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WINDOW = 4096
#: Windows that may be partly filled at once; at this number they are joined.
MOST_OPEN = 2048
#: Known words (about 150 bytes each) are forgotten at this number.
MOST_WORDS = 1_000_000
#: A batch of results has about this many bytes of tokens.
BATCH_BYTES = 16 << 20

_TOKEN = np.dtype("<u4")
#: White space to ``str.split`` but not to tokenizers.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordTokens(dict):
    """Tokens, as bytes, of everything that stands between white space.

    Holds for tokenizers that drop white space and never join text across it, nor
    letters and the punctuation after them.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def learn(self, words: set[str]) -> None:
        """Add ``words``; those that differ in their last punctuation share the work."""
        if len(self) > MOST_WORDS:
            self.clear()
        new, divided = set(), []
        for word in words:
            if word not in self:
                stem = word.rstrip(punctuation)
                if stem != word and stem[-1:].isalpha():
                    divided.append((word, stem, word[len(stem) :]))
                    new.update(divided[-1][1:])
                else:
                    new.add(word)
        unknown = [word for word in new if word not in self]
        for word, found in zip(unknown, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)):
            self[word] = np.array(found.ids, _TOKEN).tobytes()
        for word, stem, end in divided:
            self[word] = self[stem] + self[end]


@lru_cache(1)
def _word_tokens(model: str) -> WordTokens | None:
    """Kept between the tasks of a worker; null if words can't be tokenized one by one."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    tokenizer = Tokenizer.from_str(model)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    apart = ids("ab cd, 'S\t\n12  Éf?!") == [i for w in ("ab", "cd", ",", "'S", "12", "Éf", "?!") for i in ids(w)]
    return WordTokens(tokenizer) if apart else None


def tokenized(texts: Iterable[str], model: str) -> Iterator[bytes]:
    """Tokens of each text as unsigned 32-bit little-endian numbers; ``model`` is a tokenizer's JSON."""
    known = _word_tokens(model)
    tokenizer = known.tokenizer if known is not None else Tokenizer.from_str(model)
    whole = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN).tobytes()
    if known is None:
        yield from map(whole, texts)
        return
    # Texts with these are tokenized as a whole.
    special = [*_SEPARATORS, *[token.content for token in tokenizer.get_added_tokens_decoder().values()]]
    for group in _groups(texts):
        words = [None if any(s in text for s in special) else text.split() for text in group]
        known.learn(set().union(*filter(None, words)))
        for text, own in zip(group, words):
            yield whole(text) if own is None else b"".join(map(known.__getitem__, own))


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """``texts`` in lists of about a million characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= 1_000_000:
            yield group
            group, size = [], 0
    yield group


@dataclass
class Piece:
    """Tokens of one document that stand together in a sequence."""

    doc: object
    start: int
    doc_tokens: int
    tokens: bytes

    def __len__(self) -> int:
        return len(self.tokens) // _TOKEN.itemsize

    def cut(self, at: int) -> tuple[Piece, Piece]:
        b = at * _TOKEN.itemsize
        return Piece(self.doc, self.start, self.doc_tokens, self.tokens[:b]), Piece(self.doc, self.start + at, self.doc_tokens, self.tokens[b:])


@dataclass
class Packer:
    """Partly filled windows by fill level. Methods return the sequences that are finished."""

    window: int = WINDOW
    most_open: int = MOST_OPEN
    open: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self):
        #: Number of windows filled up to each level; full ones don't count.
        self.levels = np.zeros(self.window + 1, np.int64)

    def add(self, piece: Piece) -> list[list[Piece]]:
        full = []
        while len(piece) > self.window:
            first, piece = piece.cut(self.window)
            full.append([first])
        level = self._best_level(len(piece))
        pieces = self._take(level) if level else []
        full += self._put([*pieces, piece], level + len(piece))
        if self.levels.sum() >= self.most_open:
            *joined, rest = self._joined()
            full += joined + self._put(rest, sum(map(len, rest)))
        return full

    def finish(self) -> list[list[Piece]]:
        """The windows still open, joined; the tokens left over form sequences whose lengths are powers of two."""
        if not self.levels.any():
            return []
        *full, rest = self._joined()
        left = sum(map(len, rest))
        while left:
            size = 1 << left.bit_length() - 1
            first, rest = _divided(rest, size)
            full.append(first)
            left -= size
        return full

    def _best_level(self, size: int) -> int:
        """The level whose windows take ``size`` more tokens at the least sum of squares; 0 is a new window."""
        levels = self.levels
        # Moving a window from level h to h + size changes the sum by 2 * (levels[h + size] - levels[h]) + 2.
        change = 2 * (levels[size:] - levels[: self.window - size + 1]) + 2
        change[levels[: self.window - size + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * levels[size] + 1
        if size == self.window:
            return 0
        if levels[self.window - size]:
            change[-1] -= 1  # a window that gets full no longer counts
        # Of equal changes, the fullest window.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _put(self, pieces: list[Piece], level: int) -> list[list[Piece]]:
        if level == self.window:
            return [pieces]
        if level:
            self.levels[level] += 1
            self.open.setdefault(level, []).append(pieces)
        return []

    def _joined(self) -> list[list[Piece]]:
        """All open windows one after another, divided where one is full; the last may be partly filled or empty."""
        rest = [piece for level in sorted(self.open) for pieces in self.open[level] for piece in pieces]
        self.open.clear()
        self.levels[:] = 0
        full = []
        while True:
            first, rest = _divided(rest, self.window)
            if not rest and sum(map(len, first)) < self.window:
                return [*full, first]
            full.append(first)


def _divided(pieces: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``size`` tokens of ``pieces``, and the others."""
    for i, piece in enumerate(pieces):
        if len(piece) > size:
            first, second = piece.cut(size)
            return pieces[:i] + [first] * (size > 0), [second, *pieces[i + 1 :]]
        size -= len(piece)
    return pieces, []


_PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def packed_sequences(docs: DataFrame, tokenizer: str, end: int, window: int = WINDOW, most_open: int = MOST_OPEN) -> DataFrame:
    """Pieces of all documents (doc_id, text), laid out in sequences of ``window`` tokens.

    ``tokenizer`` is the JSON file of a tokenizer; ``end`` is the token put after
    each document. Returns one row per piece: ``doc_id``, ``start`` (tokens of
    its document before it), ``length``, ``doc_tokens`` (of the whole document,
    ``end`` included), ``sequence_id``, ``offset`` (its place in the sequence)
    and ``tokens`` (unsigned 32-bit little-endian numbers).

    Each task packs the documents it reads, so no text is shuffled. Every token
    stands in one piece. A document longer than a window fills whole ones
    first; others are cut only where partly filled windows are joined: when
    ``most_open`` are open, and at the end of the task. What a task has left
    then, less than a window, becomes sequences whose lengths are powers of two,
    so nothing needs padding. A null or empty text is the end token alone.
    Repeated rows are packed each by itself. An empty table gives no pieces.
    Sequence ids aren't consecutive. The result stays the same as long as the
    table's files are read in the same portions.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end], _TOKEN).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, rows, size = Packer(window, most_open), [], 0
        sequence = TaskContext.get().partitionId() << 33

        def placed(finished: list[list[Piece]]) -> int:
            nonlocal sequence
            added = 0
            for pieces in finished:
                offset = 0
                for p in pieces:
                    rows.append((p.doc, p.start, len(p), p.doc_tokens, sequence, offset, p.tokens))
                    offset += len(p)
                    added += len(p.tokens)
                sequence += 1
            return added

        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column("text"))
            for doc, tokens in zip(batch.column("doc_id").to_pylist(), tokenized(texts, shared.value)):
                tokens += last
                size += placed(packer.add(Piece(doc, 0, len(tokens) // _TOKEN.itemsize, tokens)))
                if size >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        placed(packer.finish())
        yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, _PACKED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "binary": pa.binary()}
    columns = [name.split() for name in _PACKED.split(", ")]
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.record_batch({name: pa.array(v, types[kind]) for (name, kind), v in zip(columns, values)})
