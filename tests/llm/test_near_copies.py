import random
import re

import pytest

from hitmeter.llm import near_copies
from hitmeter.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets = [(d, shingles(t)) for d, t in rows]
    parent = {d: d for d, _ in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                lo, hi = sorted((root(a), root(b)))
                parent[hi] = lo
    return sorted((d, len(s), root(d)) for d, s in sets)


def result(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted(tuple(r) for r in near_copies.near_copy_groups(docs).collect())


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    quoted = " ".join(rng.choices(vocabulary, k=60))
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one two"), (4, "ONE\ttwo"), (5, "one two three"), (6, "É é a b c d"), (7, "é é a b c d")]
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([5, 9, 30, 200, 900]))
        for _ in range(6):
            rows.append((len(rows), edited(words, rng.randrange(len(words) // 15 + 2), rng)))
        rows.append((len(rows), quoted + " " + " ".join(rng.choices(vocabulary, k=50))))
        rows.append((len(rows), quoted + " " + " ".join(rng.choices(vocabulary, k=8))))
    assert result(spark, rows) == expected(rows)


def test_text_inside_a_longer_one_links_when_few_keys_are_shared(spark):
    # 96 of 128 shingles, similarity 0.75; by their hashes the longer text offers only 55 of the 96.
    words = [f"w1138x{i}" for i in range(132)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words))]
    assert result(spark, rows) == [(1, 96, 1), (2, 128, 1)]


def test_real_texts_equal_brute_force(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    assert result(spark, rows) == expected(rows)


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(9, text, "s"), (4, text + " 1", "s"), (4, text + " 1", "s"), (5, "other words", None), (None, text, "s"), (7, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = near_copies.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["4", "5", "7", "None"]


def test_empty_table(spark):
    assert result(spark, []) == []


@pytest.mark.parametrize("length", [2, 60])
def test_chains_form_one_component(spark, length):
    links = spark.createDataFrame([(i, i + 1) for i in range(length)] + [(1000, 1001)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert len({found[i] for i in range(length + 1)}) == 1
    assert found[1000] == found[1001] != found[0]
    assert len(found) == length + 3


def test_bitmaps_never_bound_the_overlap_too_low():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    for _ in range(50):
        a, b = (near_copies.shingle_sets([" ".join(words[: rng.randrange(5, 300)])], 5)[0] for _ in range(2))
        bound = near_copies.overlap_bound(near_copies.bitmap(a), near_copies.bitmap(b), len(a) + len(b))
        assert len(set(a) & set(b)) <= bound
