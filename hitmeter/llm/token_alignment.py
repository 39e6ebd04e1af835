"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the bytes of a text without a gap, so every token start lies
inside exactly one token of the other side.  A nearest-start merge in each direction
finds that covering token; both directions together give all overlapping pairs.  Where
covering token and token start at the same byte, all tokens before it end together:
there one group of tokens ends and the next begins.

Two tokens are linked when they share a group.  How often two vocabulary entries are
linked over the whole corpus shows which entries stand for each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitmeter.llm.hashing import slices
from hitmeter.llm.tables import saved

SLICE = 1 << 19  # characters tokenized at once
# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_GROUP = 1 << 12  # groups with more links are counted by distinct tokens
FREQUENT = 1 << 20  # most linked entry pairs that are broadcast

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_overlaps long, n_groups long, n_links long, groups string, "
    "links array<struct<a: int, b: int, uses: long>>"
)


def byte_level_codes() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


class ByteTokens:
    """A byte-level tokenizer from a file of the ``tokenizers`` library.

    Its entries are numbered in the order of their merges, so ``tiktoken``, which is several
    times faster, gives the same ids.  Only very long blank runs overflow it; texts with
    these go through the library itself.
    """

    _LONG_BLANK = re.compile(r"\s{10000}")

    def __init__(self, file: str):
        self.slow = Tokenizer.from_file(file)
        self.slow.encode_special_tokens = True
        codes = byte_level_codes()
        special = set(self.slow.get_added_tokens_decoder())
        entries = [self.slow.id_to_token(i) for i in range(self.slow.get_vocab_size())]
        self.entries = [e.encode() if i in special else bytes(codes[c] for c in e) for i, e in enumerate(entries)]
        ranks = {e: i for i, e in enumerate(self.entries) if i not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self._LONG_BLANK.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """A SentencePiece tokenizer, which sets a space before each text by itself."""

    def __init__(self, file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=file)
        self.entries = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)


@lru_cache(maxsize=2)
def _tokenizers(byte_file: str, piece_file: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(byte_file), PieceTokens(piece_file)


def _tokens(text: str | None, first: ByteTokens, second: PieceTokens) -> tuple[np.ndarray, np.ndarray]:
    """A text's ids on both sides; none if one side does not give back its bytes."""
    if text:
        raw, a, b = f" {text}".encode(), first.encode(f" {text}"), second.encode(text)
        if all(b"".join(map(side.entries.__getitem__, ids.tolist())) == raw for side, ids in ((first, a), (second, b))):
            return a, b
    return np.empty(0, np.int64), np.empty(0, np.int64)


def _covering(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each token start, the start of the other side's token that covers it."""
    found = pd.merge_asof(pd.DataFrame({"at": starts}), pd.DataFrame({"at": others, "covering": others}), on="at")
    return found["covering"].to_numpy()


def _linked_pairs(a, b, group_a, group_b, first_b, n_b, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys ``base * a + b`` (``a`` carries the text's number) of all linked tokens, and how often each occurs."""
    n_a = np.bincount(group_a, minlength=len(n_b))
    wide = n_a * n_b > WIDE_GROUP
    some = np.flatnonzero(~wide[group_a])
    partners = n_b[group_a[some]]
    before = np.cumsum(partners) - partners
    at = np.arange(partners.sum()) + np.repeat(first_b[group_a[some]] - before, partners)
    keys, uses = np.unique(np.repeat(a[some] * base, partners) + b[at], return_counts=True)
    if wide.any():
        keys, uses = [keys], [uses]
        for g in np.flatnonzero(wide):
            lo, hi = np.searchsorted(group_a, [g, g + 1])
            x, x_uses = np.unique(a[lo:hi], return_counts=True)
            y, y_uses = np.unique(b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
            keys.append(np.add.outer(x * base, y).ravel())
            uses.append(np.multiply.outer(x_uses, y_uses).ravel())
        keys, where = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, where, np.concatenate(uses))
        uses = total
    return keys, uses


def _listed(a, b, group_a, group_b, first_a, first_b, sizes: tuple[int, int]) -> tuple[list[str], np.ndarray]:
    """All tokens as text, group by group, and where each group starts: ``a1,a2|b1;a3|b2,b3;``"""
    a_ends = np.append(group_a[1:] != group_a[:-1], True)
    b_ends = np.append(group_b[1:] != group_b[:-1], True)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + first_b[group_a]] = a + sizes[0] * a_ends
    order[np.arange(len(b)) + np.append(first_a[1:], len(a))[group_b]] = 2 * sizes[0] + b + sizes[1] * b_ends
    return list(map(_names(*sizes).__getitem__, order.tolist())), first_a + first_b


@lru_cache(maxsize=2)
def _names(size_a: int, size_b: int) -> list[str]:
    return [f"{i}{end}" for size, ends in ((size_a, ",|"), (size_b, ",;")) for end in ends for i in range(size)]


def align(texts: Sequence[str | None], byte_file: str, piece_file: str) -> Iterator[tuple]:
    """For each text: tokens on both sides, overlaps, groups, links, the groups as text, and linked entries of A and B with their uses."""
    first, second = _tokenizers(byte_file, piece_file)
    size_a, size_b = len(first.entries), len(second.entries)
    sides = list(zip(*(_tokens(t, first, second) for t in texts)))
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in sides)
    a, b = map(np.concatenate, sides)
    if not len(a):
        yield from ((0, 0, 0, 0, 0, "", a, a, a) for _ in texts)
        return
    # Positions count on from text to text, so a start is covered by a token of its own text.
    a_len, b_len = (np.array([len(e) for e in entries], np.int64)[x] for entries, x in ((first.entries, a), (second.entries, b)))
    a_at, b_at = np.cumsum(a_len) - a_len, np.cumsum(b_len) - b_len
    a_opens, b_opens = _covering(a_at, b_at) == a_at, _covering(b_at, a_at) == b_at
    group_a, group_b = np.cumsum(a_opens) - 1, np.cumsum(b_opens) - 1
    first_a, first_b = np.flatnonzero(a_opens), np.flatnonzero(b_opens)
    in_a, in_b = np.diff(np.append(first_a, len(a))), np.diff(np.append(first_b, len(b)))
    number = np.repeat(np.arange(len(texts)), n_a)
    keys, uses = _linked_pairs(number * size_a + a, b, group_a, group_b, first_b, in_b, size_b)
    words, starts = _listed(a, b, group_a, group_b, first_a, first_b, (size_a, size_b))
    starts = np.append(starts, len(words))
    span = size_a * size_b
    key_cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * span)
    group_cuts = np.searchsorted(number[first_a], np.arange(len(texts) + 1))
    links = np.concatenate(([0], np.cumsum(in_a * in_b)))
    for i in range(len(texts)):
        (k0, k1), (g0, g1) = key_cuts[i : i + 2], group_cuts[i : i + 2]
        yield (
            n_a[i], n_b[i], n_a[i] + n_b[i] - (g1 - g0), g1 - g0, links[g1] - links[g0],
            "".join(words[starts[g0] : starts[g1]])[:-1], keys[k0:k1] // size_b - i * size_a, keys[k0:k1] % size_b, uses[k0:k1],
        )


def aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The token alignment of every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    ``byte_file`` is a byte-level vocabulary of the ``tokenizers`` library, side A, which
    gets each text behind one space; ``piece_file`` a SentencePiece model, side B.  Returns
    per row its counts; ``groups``, the ids group by group as ``a1,a2|b1;a3|b2,b3``; and
    ``links``, each linked pair of entries with its uses.  Null and
    empty texts, and texts that one of the tokenizers does not give back byte for byte, have no
    tokens.  Repeated rows each get their own result, told apart by ``row``.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column("text")
            for s in slices([len(t.as_py() or "") for t in texts], SLICE):
                rows = part.slice(s.start, s.stop - s.start)
                *counts, groups, from_a, to_b, uses = zip(*align(rows.column("text").to_pylist(), byte_file, piece_file))
                cuts = np.cumsum([0, *map(len, uses)]).astype(np.int32)
                ids = [pa.array(np.concatenate(x).astype(np.int32)) for x in (from_a, to_b)]
                pairs = pa.StructArray.from_arrays([*ids, pa.array(np.concatenate(uses))], ["a", "b", "uses"])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(cuts), pairs)],
                    ["row", "doc_id", "n_a", "n_b", "n_overlaps", "n_groups", "n_links", "groups", "links"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(batches, ALIGNED)


def entry_links(alignment: DataFrame) -> DataFrame:
    """How many texts link the entries ``a`` and ``b``, and whether that is the most for this ``a`` (``best``, ties included)."""
    counts = saved(
        alignment.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("texts")), "entry-links"
    )
    most = counts.groupBy("a").agg(F.max("texts").alias("most"))  # at most one row per entry of the vocabulary
    return counts.join(F.broadcast(most), "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("best"))


def link_strength(alignment: DataFrame) -> DataFrame:
    """Per ``row`` with links: ``n_best``, those to the entry that is linked most with theirs, and ``count_sum``, all links' text counts.

    ``alignment`` is a stored result of :func:`aligned`.  Of all pairs of entries, at most
    ``FREQUENT`` can hold more than a ``FREQUENT``-th of the links each; these are broadcast,
    and only links of the rarer ones are shuffled.
    """
    counts = saved(entry_links(alignment), "link-counts")
    total = counts.agg(F.coalesce(F.sum("texts"), F.lit(0))).first()[0]
    often = F.col("texts") > total // FREQUENT
    links = alignment.select("row", F.explode("links").alias("l")).select("row", "l.*")
    frequent = F.broadcast(counts.where(often))
    strength = [
        F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("n_best"),
        F.sum(F.col("uses") * F.col("texts")).alias("count_sum"),
    ]
    rare = links.join(frequent, ["a", "b"], "left_anti").join(counts.where(~often), ["a", "b"])
    parts = links.join(frequent, ["a", "b"]).groupBy("row").agg(*strength).union(rare.groupBy("row").agg(*strength))
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
