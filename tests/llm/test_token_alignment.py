"""Token alignment against groups cut token by token."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hitmeter.llm import queries, token_alignment

SCHEMA = "row string, doc_id long, text string, links int"
TEXTS = [
    None, "", " ", "a", "▁x", "  two spaces", "中文字 é ﬁ", "<|endoftext|> <s></s> <0x0A>", "x\n\n\t y", "\x00z",
    "\U0001F600\U0001F601 ok", "a" * 3000, "=-" * 900, "١٢٣ 12345", "Don't count unbelievably long-winded antidisestablishmentarianism twice.",
    "the cat and the dog", "the cat and the dog", "The cat.\nThe dog.", "word " * 2000,
    "\n \t" * 5000 + "end",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, files):
    """The groups of a text: both sides' tokens up to each byte where both end."""
    first, second = token_alignment.ByteTokens(files[0]), token_alignment.PieceTokens(files[1])
    a_bytes, b_bytes = first.entries, second.entries
    if not text:
        return []
    a, b = first.slow.encode(" " + text, add_special_tokens=False).ids, second.model.encode(text)
    if any(b"".join(entries[i] for i in ids) != (" " + text).encode() for entries, ids in ((a_bytes, a), (b_bytes, b))):
        return []
    groups, x, y, at_a, at_b = [], [], [], 0, 0
    while a or b or x:
        if at_a <= at_b:
            x, at_a, a = x + a[:1], at_a + len(a_bytes[a[0]]), a[1:]
        else:
            y, at_b, b = y + b[:1], at_b + len(b_bytes[b[0]]), b[1:]
        if at_a == at_b:
            groups, x, y = groups + [(x, y)], [], []
    return groups


def expected(rows, files):
    groups = [groups_of(text, files) for _, _, text, _ in rows]
    links = [Counter((i, j) for x, y in g for i in x for j in y) for g in groups]
    texts = Counter(pair for c in links for pair in c)
    most = defaultdict(int)
    for (a, _), n in texts.items():
        most[a] = max(most[a], n)
    for (_, doc, _, _), g, c in zip(rows, groups, links):
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        yield (
            doc, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(c.values()),
            sum(n for (a, b), n in c.items() if texts[a, b] == most[a]), sum(n * texts[p] for p, n in c.items()),
            hashlib.sha256(listed.encode()).hexdigest() if g else "",
        )


@pytest.mark.parametrize("frequent, wide", [(1 << 20, 1 << 12), (40, 2)])
def test_alignment_of_documents(spark, files, scratch, monkeypatch, frequent, wide):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)  # few frequent pairs: the others are joined by shuffle
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", wide)
    rows = [("x", i, text, 0) for i, text in enumerate(TEXTS)] + [(None, None, "the cat", None), (None, 3, "a", None)]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{scratch}/documents.parquet")
    found = queries.token_alignments(spark, scratch).drop("n_overlaps")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows, files), key=repr)


def test_overlaps_are_the_tokens_that_share_bytes(files):
    text = "antidisestablishmentarianism 12345 中文"
    a_bytes, b_bytes = token_alignment.ByteTokens(files[0]).entries, token_alignment.PieceTokens(files[1]).entries
    n_a, n_b, overlaps, n_groups, _, groups, *_ = next(token_alignment.align([text], *files))
    sides = [[int(i) for g in groups.split(";") for i in g.split("|")[side].split(",")] for side in (0, 1)]
    spans = []
    for ids, entries in zip(sides, (a_bytes, b_bytes)):
        ends = [sum(len(entries[i]) for i in ids[: k + 1]) for k in range(len(ids))]
        spans.append(list(zip([0, *ends], ends)))
    assert (n_a, n_b, n_groups) == (len(sides[0]), len(sides[1]), groups.count(";") + 1)
    assert overlaps == sum(a0 < b1 and b0 < a1 for a0, a1 in spans[0] for b0, b1 in spans[1])


def test_both_byte_level_libraries_agree(files):
    tokens = token_alignment.ByteTokens(files[0])
    letters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = [f" a{c}1{c} {c}!{c}\n{c}  b's" for c in letters] + [" " * 12_000 + "x", " <|endoftext|>" * 3]
    for text in texts:
        assert tokens.encode(text).tolist() == tokens.slow.encode(text, add_special_tokens=False).ids


def test_no_documents(spark, files, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert queries.token_alignments(spark, scratch).count() == 0
    assert token_alignment.aligned(spark.createDataFrame([], SCHEMA), *files).select(F.max("n_a")).first()[0] is None
