"""Ranked search against a plain scoring of every document."""

import math
import random
import re

from hitmeter.llm import ranked_search
from hitmeter.llm.ranked_search import best_matches, terms_of

DOCS = "lang string, doc_id long, text string, score int, item_id int"
ITEMS = "text string, item_id long, rank int"


def plain_terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, k=10):
    texts = [(d, plain_terms(t)) for _, d, t, _, _ in docs]
    total, words = sum(1 for _, t in texts if t), sum(len(t) for _, t in texts)
    wanted = {}
    for text, item, _ in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    holding = {t: sum(t in set(words) for _, words in texts) for t in set().union(*wanted.values())}
    rows = []
    for item, terms in wanted.items():
        scores = []
        for doc, have in texts:
            m = 10 + 90 * len(have) * total // max(words, 1)
            score = 0
            for t in terms & set(have):
                tf = have.count(t)
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc, score))
        rows += [(item, i + 1, doc, score) for i, (_, _, doc, score) in enumerate(sorted(scores)[:k])]
    return sorted(rows, key=repr)


def made_tables():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "中文", "x1"]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(n))
    docs = [("en", i, draw(rng.choice([3, 40, 200])), i, i) for i in range(400)]
    docs += [("en", 500 + i, "W1, w2; w3_w200!", 0, 0) for i in range(40)]  # equal scores
    docs += [(None, 600, None, 0, 0), (None, 601, "", 0, 0), (None, 602, " .\n", 0, 0), (None, 7, docs[7][2], 0, 0)]
    docs += [(None, None, "w1 w299 w298", 0, 0), (None, 603, "w5 " * 30_000 + "w299", 0, 0)]
    items = [(draw(25), i, 0) for i in range(30)] + [("w299 W299 w298", 50, 0), ("w1", 51, 0), ("w1 w200", 52, 0), ("nowhere", 53, 0)]
    return docs, items + [(None, 54, 0), ("", 55, 0), ("w297", None, 0), ("w296", None, 0), ("ÉTÉ été Été", 56, 0), ("w9", 3, 0)]


def check(spark, docs, items, parts):
    found = best_matches(spark.createDataFrame(docs, DOCS).repartition(parts), spark.createDataFrame(items, ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, items)


def test_terms():
    text = "Don't STOP: Ünïcode_42, Ä\x7fz q"
    assert [t.decode() for t in terms_of(text)] == plain_terms(text)


def test_ranks_equal_scoring_every_document(spark):
    check(spark, *made_tables(), 3)


def test_short_stretches_and_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 150)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        check(spark, *made_tables(), 2)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark):
    docs, items = made_tables()
    none = lambda schema: spark.createDataFrame([], schema)
    assert best_matches(none(DOCS), spark.createDataFrame(items, ITEMS)).count() == 0
    assert best_matches(spark.createDataFrame(docs, DOCS), none(ITEMS)).count() == 0
