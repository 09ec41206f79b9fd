"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of spans; spans that start together are listed in this order.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "key")
#: Kinds that count wherever their pattern and checks hold, whatever the score.
CERTAIN = KINDS[:4]
#: Other kinds count from this score on.
LEAST_SCORE = 0.5

#: Score of a span that passes its checks, without context.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.7, "ssn": 0.3, "key": 0.2}
#: Words that make a kind likelier when they stand near, and words that speak against it.
CONTEXT = {
    "email": ("mail contact write correo courriel", "example"),
    "ip": ("ip address host server login", "version release chapter section"),
    "card": ("card visa mastercard amex credit debit payment tarjeta carte karte", "isbn order tracking"),
    "phone": ("phone call tel mobile fax whatsapp telefon", "score result"),
    "iban": ("iban bank account transfer konto cuenta compte", "example"),
    "ssn": ("ssn social security taxpayer", "part model serial"),
    "key": ("key secret token password passwd credential credentials bearer", "example checksum hash md5 sha commit uuid"),
}
#: Characters looked at on both sides of a span.
NEAR = 60

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive digits: a run of digits is read once, however long.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_KEY = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,128}+(?![A-Za-z0-9_-])")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit payment cards use."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number carries the right check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Found from each @ outwards, so that long runs without one cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1, start):
            start -= 1
        after = _DOMAIN.match(text, at + 1)
        if start < at and after:
            yield start, after.end()
            free = after.end()
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def addresses(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield m.span()


def cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        digits = digits_of(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            yield m.span()


def accounts(text: str) -> Iterator[Span]:
    for m in _IBAN.finditer(text):
        account = m[0].replace(" ", "")
        if 15 <= len(account) <= 34 and mod_97(account):
            yield m.span()


def social_security_numbers(text: str) -> Iterator[Span]:
    for m in _SSN.finditer(text):
        area, group, serial = m[0].split("-")
        if area not in ("000", "666") and area < "900" and group != "00" and serial != "0000":
            yield m.span()


def access_keys(text: str) -> Iterator[Span]:
    """Long runs that mix letters and digits, as passwords of programs do."""
    for m in _KEY.finditer(text):
        if _DIGIT.search(m[0]) and _WORD.search(m[0]):
            yield m.span()


_FINDERS = {"ip": addresses, "card": cards, "phone": phones, "iban": accounts, "ssn": social_security_numbers, "key": access_keys}


def score(kind: str, text: str, span: Span) -> float:
    """How sure a span is, from 0 to 1, with the words around it."""
    start, end = span
    near = {w.lower() for w in _WORD.findall(text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR])}
    helpful, harmful = CONTEXT[kind]
    found = BASE_SCORE[kind] + 0.4 * (not near.isdisjoint(helpful.split())) - 0.3 * (not near.isdisjoint(harmful.split()))
    return round(min(1.0, max(0.0, found)), 2)


def personal_spans(text: str | None) -> list[tuple[int, int, str, float]]:
    """All spans of personal data: start, kind (its place in ``KINDS``), end and score, in order."""
    text = text or ""
    found = [(s, 0, e) for s, e in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(s, KINDS.index(kind), e) for kind, find in _FINDERS.items() for s, e in find(text)]
    scored = [(s, k, e, score(KINDS[k], text, (s, e))) for s, k, e in sorted(found)]
    return [x for x in scored if KINDS[x[1]] in CERTAIN or x[3] >= LEAST_SCORE]


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text of ``docs`` (doc_id, text), read whole.

    Returns ``doc_id`` and ``found``: an array of ``kind``, ``start``, ``end``
    (code points, end exclusive) and ``score``, ordered by start and then by
    kind. Null and empty texts have none; every row is answered by itself.

    E-mail addresses, IPv4 addresses, payment cards (Luhn) and phone numbers
    count wherever they are well-formed. The other kinds also need a sufficient
    score: account numbers (mod 97) unless the words around them speak against
    it, social security numbers and access keys only where words speak for it.
    """
    schema = "doc_id long, found array<struct<kind:string,start:int,end:int,score:double>>"
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": s, "end": e, "score": p} for s, k, e, p in personal_spans(text.as_py())]
                for text in batch.column("text")
            ]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "found": pa.array(found, spans)})

    return docs.select("doc_id", "text").mapInArrow(find, schema)
