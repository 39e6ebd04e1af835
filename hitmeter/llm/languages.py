"""The language of web pages from several kinds of evidence.

The visible text gives a likelihood per language from its letter trigrams.  The
language declared in the markup and the suffix of the host name count as further
evidence, weighed by how often they go with each language over all pages.  The
prior comes from the other pages of the same host, smoothed by those of its
domain, and these by all pages.  The counts behind all this are sums of text
probabilities in grouped aggregations, so no page has to be labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.tables import saved

BINS = 1 << 14
#: About how many documents of each language the text model is fitted on; all of a language that has fewer.
SAMPLE = 1000
#: Neighbouring trigrams repeat each other's evidence; so much of it counts.
TEXT_WEIGHT = 0.1
#: Pages' worth of the wider group that smooth a narrower one.
SMOOTHING = 5.0

# Each part stops at the next tag or takes all that follows, so unclosed tags do not make the search start over.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<nav\b(?:(?!<nav\b).)*?</nav\s*>|<[^<>]*>", re.S | re.I
)
_DECLARED = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})\b", re.I)
_HOST = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)")


#: Names below a country's suffix under which organisations register, as in ``example.co.uk``.
REGISTRIES = {"ac", "co", "com", "edu", "go", "gov", "ltd", "mil", "ne", "net", "or", "org"}


def domain(host: str) -> str:
    """The part of a host name that its owner registered."""
    names = host.split(".")
    shared = len(names) > 2 and len(names[-1]) == 2 and names[-2] in REGISTRIES
    return ".".join(names[-3 if shared else -2 :])


class TextModel(NamedTuple):
    languages: tuple[str, ...]
    logs: np.ndarray  # log probability of each trigram bin, a row per language

    def score(self, text: str) -> np.ndarray:
        """Log likelihood of ``text`` per language, up to a constant."""
        counts = trigrams(text)
        seen = np.flatnonzero(counts)
        return TEXT_WEIGHT * (self.logs[:, seen] @ counts[seen])


def trigrams(text: str) -> np.ndarray:
    """Counts of hashed letter trigrams; everything but letters acts as one space."""
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(BINS)
    mixed = (codes[:-2] * np.uint64(31) + codes[1:-1]) * np.uint64(8191) + codes[2:]
    return np.bincount((mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int64), minlength=BINS)


def fit_text_model(labelled: DataFrame, sample: int = SAMPLE) -> TextModel:
    """Learn from about ``sample`` rows of each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows are chosen by a hash, and all of a language with fewer rows are taken.
    Null texts and languages teach nothing; without any others the model knows
    no language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                totals[lang] = totals.get(lang, 0) + trigrams(text)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bin": seen, "n": total[seen].astype(np.int64)})

    sizes = {r["lang"]: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    if not sizes:
        return TextModel((), np.empty((0, BINS)))
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n)))), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.where("lang is not null and text is not null").where(place < share).select("lang", "text")
    bins = chosen.mapInPandas(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(bins["lang"].unique()))
    counts = np.full((len(languages), BINS), 0.5)
    counts[np.searchsorted(np.array(languages, object), bins["lang"]), bins["bin"]] += bins["n"]
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def visible_text(html: str) -> str:
    return unescape(_HIDDEN.sub(" ", html))


def page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Per page: ``host``, ``domain``, ``suffix``, ``declared`` (empty if unknown) and text log likelihoods."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                html = html or ""
                host = m[1].lower().strip(".") if (m := _HOST.match(url or "")) else ""
                declared = m[1].lower() if (m := _DECLARED.search(html)) else ""
                rows.append((page, host, domain(host), host.split(".")[-1], declared, model.score(visible_text(html))))
            yield pd.DataFrame(rows, columns=["page_id", "host", "domain", "suffix", "declared", "text"]).astype({"page_id": "Int64"})

    schema = "page_id long, host string, domain string, suffix string, declared string, text array<double>"
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInPandas(read, schema)


def _shares(logs: Sequence[Column]) -> list[Column]:
    """Probabilities from log weights."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    weights = [F.exp(x - top) for x in logs]
    return [w / sum(weights[1:], weights[0]) for w in weights]


def page_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """``page_id``, ``host``, ``declared``, ``language`` and ``probability`` for every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; each may be null.  A page
    without text or address is judged by what remains, in the end by how common
    each language is.  Equal probabilities go to the first language by name.  With
    a model that knows no language, both are null.
    """
    n = range(len(model.languages))
    own = [F.col(f"p{i}") for i in n]
    evidence = page_evidence(pages, model)
    if not own:
        return evidence.select(
            "page_id", "host", "declared", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability")
        )
    shares = _shares([F.get("text", F.lit(i)) for i in n])
    known = saved(evidence.select("*", *(s.alias(f"p{i}") for i, s in enumerate(shares))), "page-evidence")

    def sums(key: str) -> DataFrame:
        return known.groupBy(key).agg(*(F.sum(f"p{i}").alias(f"{key}{i}") for i in n))

    joined = known.crossJoin(F.broadcast(known.agg(*(F.sum(f"p{i}").alias(f"all{i}") for i in n))))  # one row
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(sums(key), key)

    def others(key: str) -> list[Column]:
        """A group's sums without the page itself."""
        return [F.greatest(F.col(f"{key}{i}") - own[i], F.lit(0.0)) for i in n]

    def smoothed(counts: list[Column], wider: list[Column]) -> list[Column]:
        total = sum(counts[1:], counts[0])
        return [(c + SMOOTHING * w) / (total + SMOOTHING) for c, w in zip(counts, wider)]

    overall = smoothed(others("all"), [F.lit(1 / len(n))] * len(n))
    prior = smoothed(others("host"), smoothed(others("domain"), overall))
    # How much likelier each language is among pages that share the value than among all pages.
    lift = {key: [s / o for s, o in zip(smoothed(others(key), overall), overall)] for key in ("declared", "suffix")}
    logs = [
        F.get("text", F.lit(i)) + F.log(prior[i]) + F.when(F.col("declared") != "", F.log(lift["declared"][i])).otherwise(0.0)
        + F.when(F.col("suffix") != "", F.log(lift["suffix"][i])).otherwise(0.0)
        for i in n
    ]
    final = joined.select("page_id", "host", "declared", *(x.alias(f"log{i}") for i, x in enumerate(logs)))
    final = final.select("page_id", "host", "declared", F.array(*_shares([F.col(f"log{i}") for i in n])).alias("found"))
    names = F.array(*map(F.lit, model.languages))
    return final.select(
        "page_id", "host", "declared", F.get(names, F.array_position("found", F.array_max("found")).cast("int") - 1).alias("language"),
        F.array_max("found").alias("probability"),
    )
