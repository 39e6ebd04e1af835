"""Finding and masking personal data in texts.

Patterns propose spans, checksums and digit counts confirm them, and words just
before a span raise its score.  Email and IP addresses, card and phone numbers
are reported whenever they are valid.  Bank account numbers need the length
of their country and their mod-97 checksum, and access tokens a word nearby that
says what they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "secret")
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried once, from its first digit, which finds the same matches in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+")

#: Characters of a bank account number, by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = {
    country: re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]){{{length - 4}}}\b") for length, names in _IBAN_LENGTHS.items() for country in names.split()
}
_OTHER_ACCOUNT = re.compile(r"[A-Z0-9]{4}(?: ?[A-Z0-9]){11,30}\b")

_CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto", re.I),
    "secret": re.compile(r"token|secret|passw|api.?key|credential", re.I),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # the local part may start here at the earliest
    at = text.find("@")
    while at >= 0:
        head = text[free:at]
        start = free + len(head.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # the next number may start here at the earliest
    for head in _IBAN.finditer(text):
        m = _ACCOUNTS.get(head[0][:2], _OTHER_ACCOUNT).match(text, head.start())
        if m and m.start() >= free and mod97(m[0].replace(" ", "")):
            free = m.end()
            yield m.span()


def _proposed(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Spans with the score that their own form gives them."""
    for start, end in _emails(text):
        yield "email", start, end, 0.8
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end(), 0.7
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end(), 0.8
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", m.start(), m.end(), 0.7
    for start, end in _accounts(text):
        yield "iban", start, end, 0.8
    for m in _SECRET.finditer(text):
        if any(map(str.isdigit, m[0])) and any(map(str.isalpha, m[0])):
            yield "secret", m.start(), m.end(), 0.4


def find_spans(text: str | None) -> list[Span]:
    """All personal data in ``text``, by kind and then position, in code points."""
    found = []
    for kind, start, end, score in _proposed(text or ""):
        if _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
            score = min(1.0, score + 0.2)
        if score >= LEAST_SCORE:
            found.append(Span(kind, start, end, score))
    return found


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += text[done : span.start], f"[{span.kind.upper()}]"
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has no spans.  Repeated rows are searched alike.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "spans": spans})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        search, "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>"
    )


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars`` follows where it exists."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else masked(t, find_spans(t)))

    clean = docs.withColumn("text", mask("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)
