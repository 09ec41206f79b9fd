"""Main text of web pages, chosen by a linear-chain conditional random field over page blocks.

A page is read as a sequence of leaf blocks: stretches of text between
block-level tags. Each block has features of its ancestors (tags and the words
of their class, id and role) and of its text. The field scores labels for
whole sequences, so that neighbours support each other; Viterbi's algorithm
finds the best one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: On an element of a labelled page: "main" or "other", for it and what it holds.
LABEL = "data-label"
#: Labelled pages used for training, at most.
MOST_PAGES = 1000
EPOCHS = 6
RATE = 0.2

_BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html label legend li main nav ol option p pre section select summary table tbody "
    "td textarea tfoot th thead tr ul".split()
)
_HIDDEN = frozenset("head iframe noscript script style svg template title".split())
#: What a head can hold; anything else ends it, as its end tag may be left out.
_IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements that end an unclosed drawing, except within the parts of it that hold HTML.
_ENDS_SVG = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
    "ol p pre ruby s small span strike strong sub sup table tt u ul var".split()
)
_HTML_IN_SVG = ("desc", "foreignobject", "title")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an element of the same kind closes.
_SIBLINGS = frozenset("dd dt li option p td th tr".split())
#: Blocks that hold text rather than parts of a page.
_TEXT = frozenset("blockquote br button caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr label legend li ol option p pre td th tr ul".split())
_NAME = re.compile(r"[a-z]+")
_STEPS = (1, 3, 6, 12, 25, 50, 100)


@dataclass
class Block:
    """A leaf block: its text, the features it takes from its ancestors, and its label if given."""

    around: frozenset[str]
    label: str | None
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Blocks(HTMLParser):
    """Collects the leaf blocks of one page, whatever is left unclosed in it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Of each open element: tag, features of it and its ancestors, label.
        self.open: list[tuple[str, frozenset[str], str | None]] = [("", frozenset(), None)]
        self.count: dict[str, int] = {}
        self.hidden = 0
        self.done: list[Block] = []
        self.block: Block | None = None

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self._close("head")
        while self.count.get("svg") and tag in _ENDS_SVG and not any(map(self.count.get, _HTML_IN_SVG)):
            self._close("svg")
        if tag == "br" and self.block:
            self.block.parts.append(" ")
        if tag in _BLOCKS:
            self.block = None
        if tag in _VOID:
            return
        if tag in _SIBLINGS and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        elif tag in _BLOCKS and self.count.get("p") and tag != "p":
            self._close("p")
        _, around, label = self.open[-1]
        given = {f"in {tag}"} if tag in _BLOCKS else set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                given.update(f"named {word}" for word in _NAME.findall(value.lower()))
            elif name == LABEL:
                label = value
        if given and not tag in _TEXT:
            # Of nested parts, the innermost says most.
            around = frozenset(f for f in around if not f.startswith("closest"))
            given |= {f"closest {f}" for f in given}
        self.open.append((tag, around if given <= around else around | given, label))
        self.count[tag] = self.count.get(tag, 0) + 1
        self.hidden += tag in _HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A drawing can close itself; in the tags of HTML elements the slash means nothing.
        if tag != "svg":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.block = None
        self._close(tag)

    def _close(self, tag: str) -> None:
        if self.count.get(tag):
            while True:
                closed = self.open.pop()[0]
                self.count[closed] -= 1
                self.hidden -= closed in _HIDDEN
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close("head")
        if self.hidden:
            return
        if self.block is None:
            if not data.strip():
                return
            _, around, label = self.open[-1]
            self.block = Block(around, label)
            self.done.append(self.block)
        self.block.parts.append(data)
        if self.count.get("a"):
            self.block.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """Leaf blocks with text, in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.done


def text_features(block: Block, text: str, near: int) -> list[str]:
    """``near``: the words of the longer neighbour."""
    words = text.count(" ") + 1
    found = [f"words {sum(words >= s for s in _STEPS)}", f"linked {round(3 * block.linked / max(1, len(text)))}"]
    found.append(f"words near {sum(near >= s for s in _STEPS)}")
    if text[-1:] in ".!?":
        found.append("ends a sentence")
    if "©" in text:
        found.append("copyright")
    return found


def page_texts(html: str | None) -> list[tuple[Block, str, int]]:
    """The page's blocks with their text and the words of their longer neighbour."""
    blocks = [(b, text) for b in page_blocks(html) if (text := b.text())]
    words = [0, *[text.count(" ") + 1 for _, text in blocks], 0]
    return [(*block, max(pair)) for block, pair in zip(blocks, zip(words, words[2:]))]


@dataclass
class BlockModel:
    """Weights of each feature, and of each pair of neighbouring labels, for the labels other (0) and main (1)."""

    weights: dict[str, tuple[float, float]]
    steps: list[list[float]]
    #: Sums for sets of ancestors' features, which neighbouring blocks share.
    around: dict[frozenset[str], tuple[float, float]] = field(default_factory=dict)

    def _sum(self, features: Iterable[str]) -> tuple[float, float]:
        found = [self.weights[f] for f in features if f in self.weights]
        return sum(w[0] for w in found), sum(w[1] for w in found)

    def score(self, block: Block, text: str, near: int) -> tuple[float, float]:
        """What the block itself adds to each label."""
        if block.around not in self.around:
            if len(self.around) > 10_000:
                self.around.clear()
            self.around[block.around] = self._sum(block.around)
        a, b = self.around[block.around], self._sum(text_features(block, text, near))
        return a[0] + b[0], a[1] + b[1]

    def best_labels(self, scores: list[tuple[float, float]]) -> list[int]:
        """Viterbi's algorithm: the labels with the highest total score."""
        if not scores:
            return []
        (stay0, to1), (to0, stay1) = self.steps
        back = []
        zero, one = scores[0]
        for s0, s1 in scores[1:]:
            from0, from1 = zero + stay0 < one + to0, zero + to1 < one + stay1
            back.append((int(from0), int(from1)))
            zero, one = max(zero + stay0, one + to0) + s0, max(zero + to1, one + stay1) + s1
        labels = [int(one > zero)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each block's label and summed ones of each pair of neighbours (forward-backward)."""
    n = len(scores)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0]
    for i in range(1, n):
        ahead[i] = np.logaddexp(*(ahead[i - 1][:, None] + steps)) + scores[i]
    for i in range(n - 2, -1, -1):
        behind[i] = np.logaddexp(*(steps + scores[i + 1] + behind[i + 1]).T)
    whole = np.logaddexp(*ahead[-1])
    pairs = np.exp(ahead[:-1, :, None] + steps + (scores[1:] + behind[1:])[:, None, :] - whole).sum(0)
    return np.exp(ahead + behind - whole), pairs


def train(pages: list[str | None], seed: int = 0) -> BlockModel:
    """Fit the field to labelled pages by stochastic gradient ascent on their likelihood."""
    rows: dict[str, int] = {}
    examples = []
    for html in pages:
        if blocks := page_texts(html):
            features = [[rows.setdefault(f, len(rows)) for f in [*sorted(b.around), *text_features(b, *rest)]] for b, *rest in blocks]
            examples.append((features, np.array([b.label == "main" for b, *_ in blocks], int)))
    weights, steps = np.zeros((len(rows), 2)), np.zeros((2, 2))
    rng = np.random.default_rng(seed)
    for epoch in range(EPOCHS):
        rate = RATE / (1 + epoch)
        for i in rng.permutation(len(examples)):
            features, labels = examples[i]
            scores = np.array([weights[f].sum(0) for f in features])
            likely, pairs = _expected(scores, steps)
            error = np.eye(2)[labels] - likely
            for f, e in zip(features, error):
                weights[f] += rate * e
            np.add.at(pairs, (labels[:-1], labels[1:]), -1.0)
            steps -= rate * pairs
    return BlockModel({f: tuple(weights[row].tolist()) for f, row in rows.items()}, steps.tolist())


def extract(html: str | None, model: BlockModel) -> str:
    """The main blocks of a page, white space reduced to single spaces."""
    blocks = page_texts(html)
    labels = model.best_labels([model.score(*b) for b in blocks])
    return " ".join(text for (_, text, _), label in zip(blocks, labels) if label)


def main_text(pages: DataFrame, labelled: DataFrame, most: int = MOST_PAGES) -> DataFrame:
    """Main text of each of ``pages`` (html): its rows with ``text`` in place of ``html``.

    ``labelled`` has pages (html) whose elements carry ``data-label="main"`` or
    ``"other"``; at most ``most`` of them train the model. Pages are read
    whole. A null or empty page, or one without main text, gives an empty
    text; stray tags and end tags left out do no harm, except that what
    browsers hide up to its end tag, such as a script, stays hidden to the end
    of the page without one; repeated rows are all returned.
    A column ``text`` is replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(train([r[0] for r in labelled.select("html").limit(most).collect()]))
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(html.as_py(), model.value) for html in batch.column("html")]
            yield pa.record_batch({c: batch.column(c) for c in kept} | {"text": pa.array(texts, pa.string())})

    rows = pages.select(*kept, "html")
    return rows.mapInArrow(read, rows.withColumnRenamed("html", "text").schema)
