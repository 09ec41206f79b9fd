"""Slow, literal versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

SPACE = "\t\n\x0b\x0c\r "


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(docs: dict, items: list, window: int = 13) -> dict:
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    wanted = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1)) if own else ():
            wanted[tuple(own[i : i + window])].add(str(item))
    found = {}
    for doc, text in docs.items():
        own, hit, names = words(text), set(), set()
        for n in {len(w) for w in wanted}:
            for i in range(len(own) - n + 1):
                if (key := tuple(own[i : i + n])) in wanted:
                    hit.update(range(i, i + n))
                    names |= wanted[key]
        found[doc] = (len(own), sorted(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(own))
    return found


def near_duplicates(docs: dict, width: int, percent: int) -> dict:
    sets = {}
    for doc, text in docs.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()
    root = {doc: doc for doc in docs}
    holders = defaultdict(set)
    for doc, own in sets.items():
        for shingle in own:
            holders[shingle].add(doc)

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for doc, own in sets.items():
        for other, common in Counter(x for s in own for x in holders[s] if x < doc).items():
            if 100 * common >= percent * (len(own) + len(sets[other]) - common):
                a, b = sorted((top(doc), top(other)))
                root[b] = a
    return {doc: (len(sets[doc]), top(doc)) for doc in docs}


def kept_lines(docs: dict, least_length: int = 20, least_docs: int = 3) -> dict:
    key = lambda line: lower(line.strip(SPACE))
    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    stays = lambda doc, k: len(k) < least_length or len(holders[k]) < least_docs or doc == max(holders[k])
    return {doc: [line for line in (text or "").split("\n") if stays(doc, key(line))] for doc, text in docs.items()}


def base_personal_data(text: str | None) -> str:
    """Spans of the four certain kinds, from the patterns as they are defined."""
    text, found = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(number):
        total = 0
        for i, d in enumerate(map(int, reversed(number))):
            total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
        return total % 10 == 0

    kinds = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "email", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "ip", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", "card", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", "phone", lambda m: 9 <= len(digits(m)) <= 15),
    )
    for place, (pattern, kind, right) in enumerate(kinds):
        found += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if right(m)]
    return ",".join(x[2] for x in sorted(found))


def nearest(vectors: dict, queries: list, k: int) -> dict:
    scores = lambda q: sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
    return {q: [(i, -s) for s, i in scores(q)[:k]] for q in queries}


def ranked(docs: list, text: str | None, k: int) -> list:
    """(rank, doc_id, score) of the k best of ``docs`` (id, text) for a query."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counts = [(doc, Counter(words(t))) for doc, t in docs]
    with_words = [c for _, c in counts if c]
    total, scores = sum(sum(c.values()) for c in with_words), []
    for doc, own in counts:
        score = 0
        for word in words(text):
            if tf := own[word]:
                weight = int(1000 * math.log((2 * len(with_words) + 2) / (2 * sum(word in c for c in with_words) + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 12 * (75 + 25 * sum(own.values()) * len(with_words) // total)))
        if score:
            scores.append((-score, doc is None, doc))
    return [(i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k])]


def hard_negatives(rows: list, anchors: set, positives: int, negatives: int) -> list:
    """From ``rows`` (id, label, integer vector): anchor, positive, rank, negative and both scores."""
    found = []
    for anchor, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for high, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -high <= 100 * -s[0] <= 90 * -high][:negatives]
            found += [(anchor, positive, i + 1, other, -high, -score) for i, (score, other, _) in enumerate(near)]
    return sorted(found)
