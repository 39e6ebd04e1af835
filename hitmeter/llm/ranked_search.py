"""Ranked lexical search of whole documents for a set of query texts.

Terms are runs of letters and digits, and of all characters beyond ASCII; only ``A``-``Z``
are lower-cased.  One pass over the documents notes how often each holds the queries'
terms, and the counts over all documents give each term its weight.  The search itself
runs where these notes lie, stretch by stretch of the documents:

* the lists of a query's rare terms in the stretch are summed at once (term at a time),
  and the sums serve as one more list with a known greatest value;
* this list and those of the frequent terms are then followed together (document at a
  time).  Lists whose greatest values together cannot lift a document among the best so
  far propose none; they are only looked up, with skips, for documents that others
  proposed and that can still make it.

Every partition hands on its best documents per query, and the best of these remain.
Scores are whole numbers, so the order never depends on how the data are cut.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.llm.tables import saved

BEST = 10
QUERY_TERMS = 200_000  # terms of the queries that one pass over the documents looks for, about
RARE = 16  # a list is summed ahead if it holds at most one in so many documents of a stretch
NO_ID = np.iinfo(np.int64).max

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order, as UTF-8."""
    return _TERM.findall((text or "").encode().lower())


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def indexed(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and which of ``vocabulary`` it holds how often."""

    def note(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, found = [], []
            for text in part.column("text"):
                words = terms_of(text.as_py())
                sizes.append(len(words))
                found.append(np.unique([t for t in map(vocabulary.get, words) if t is not None], return_counts=True))
            cuts = pa.array(np.cumsum([0, *(len(t) for t, _ in found)]).astype(np.int32))
            terms, uses = (pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(x).astype(np.int32))) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), terms, uses], ["doc_id", "n", "terms", "uses"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        note, "doc_id long, n long, terms array<int>, uses array<int>"
    )


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores; of equal ones those with the smallest ids."""
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class Stretch:
    """The term lists of a stretch of documents, each with what its term adds to a document's score."""

    def __init__(self, terms: np.ndarray, uses: np.ndarray, holds: np.ndarray, lengths: np.ndarray, weights: np.ndarray):
        """``holds``: how many entries of ``terms`` and ``uses`` each document has; ``lengths``: its factor for length."""
        self.documents = len(holds)
        order = np.argsort(terms, kind="stable")
        at, terms, uses = np.repeat(np.arange(self.documents), holds)[order], terms[order], uses[order].astype(np.int64)
        adds = weights[terms] * ((1_000_000_000 * uses) // (1000 * uses + 8 * lengths[at]))
        present, starts = np.unique(terms, return_index=True)
        most = np.maximum.reduceat(adds, starts).tolist() if len(adds) else []
        ends = [*starts[1:].tolist(), len(terms)]
        self.lists = {t: (at[a:b], adds[a:b], m) for t, a, b, m in zip(present.tolist(), starts.tolist(), ends, most)}

    def matches(self, query: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` (1 or more) for the query's terms, and their scores."""
        lists = [self.lists[t] for t in query if t in self.lists]
        scores = np.zeros(self.documents, np.int64)
        long = []
        for entry in lists:
            if len(entry[0]) * RARE <= self.documents:
                scores[entry[0]] += entry[1]
            else:
                long.append(entry)
        summed = np.flatnonzero(scores)
        sums = scores[summed]
        long.append((summed, sums, int(sums.max(initial=0))))
        long.sort(key=lambda entry: entry[2])
        rest = np.cumsum([entry[2] for entry in long]).tolist()  # the most that a list and all before it can add
        looked_up = sum(r < least for r in rest)
        scores[summed] = 0
        for at, adds, _ in long[looked_up:]:
            scores[at] += adds
        found = np.flatnonzero(scores)
        for (at, adds, _), can_add in zip(reversed(long[:looked_up]), reversed(rest[:looked_up])):
            found = found[scores[found] + can_add >= least]
            if not len(at) or not len(found):
                continue
            where = np.minimum(np.searchsorted(at, found), len(at) - 1)
            hit = at[where] == found
            scores[found[hit]] += adds[where[hit]]
        found = found[scores[found] >= least]
        return found, scores[found]


def _searched(index: DataFrame, items: list[int | None], queries: list[list[int]], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """The best documents of every partition of ``index`` for each item, given its terms."""

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not queries:
            return
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for part in parts:
            terms, uses = part.column("terms"), part.column("uses")
            lengths = 100 - 90 + 90 * part.column("n").to_numpy() * documents // words
            holds = np.diff(terms.offsets.to_numpy())
            stretch = Stretch(terms.flatten().to_numpy(), uses.flatten().to_numpy(), holds, lengths, weights)
            ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
            for i, query in enumerate(queries):
                scores, known = best[i]
                found, new = stretch.matches(query, int(scores[-1]) if len(scores) == k else 1)
                if len(found):
                    best[i] = _best(np.concatenate([scores, new]), np.concatenate([known, ids[found]]), k)
        of = pa.array(items, pa.int64()).take(pa.array(np.repeat(np.arange(len(items)), [len(s) for s, _ in best])))
        scores, ids = (pa.array(np.concatenate(x)) for x in zip(*best))
        yield pa.RecordBatch.from_arrays([of, ids, scores], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def _pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents for ``items`` (``item_id``, ``terms``), whose terms are few enough for the driver."""
    rows = items.collect()
    vocabulary = {t: i for i, t in enumerate(sorted({bytes(t) for r in rows for t in r["terms"]}))}
    queries = [[vocabulary[bytes(t)] for t in r["terms"]] for r in rows]
    index = saved(indexed(docs, vocabulary), "term-notes")
    documents, words = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(index.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    return _searched(index, [r["item_id"] for r in rows], queries, weights, documents, max(words, 1), k)


def best_matches(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored.  Only scores above 0 count, so an item can have fewer documents or
    none.  Equal scores rank by ``doc_id``; documents without one come last and keep a null.
    Repeated rows of ``docs`` are documents of their own.  Rows of ``items`` with the same
    ``item_id`` (or none) make one item.  Null texts have no terms.

    Items with very many terms in all are searched in several passes over ``docs``.
    """

    def split(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            terms = [sorted(set(terms_of(t.as_py()))) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])

    each = items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(split, "item_id long, terms array<binary>")
    gathered = saved(
        each.select("item_id", F.explode("terms").alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms")), "search-items"
    )
    total = gathered.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    passes = total // QUERY_TERMS + 1
    found = None
    for i in range(passes):
        part = _pass(docs, gathered.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
