"""Exact n-gram Jaccard join of documents, grouped into linked components.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  Equal sets are merged first.  Each remaining set
then offers the shingles whose hash lies below ``KEYS / size``, about ``KEYS`` of
them, or all of them if it is short.  Two linked sets differ in at most a
quarter of either, so they meet at one of the rarest quarter of their keys; sets
of more than 72 shingles, whose partners may offer only some of theirs, keep seven
standard deviations more for the draw of the hashes, which leaves a link odds of
less than 1e-9 to be missed.
More frequent keys are left out, so passages that many documents quote do not
form groups.

Sets that share a key are compared in steps.  First every set is compared with
one member of each of its keys, which settles most groups of near copies in
linear work.  Then only keys whose members are still in different components are
opened: against some drawn members for as long as that joins many loose groups,
and at last against all that are left, where each pair meets at one of its keys
only.  Members meet in tiles of similar size,
where a small bitmap of each set bounds the overlap from above.  Pairs that pass
are held against bitmaps as wide as the sets need, and only then are the sorted
shingle arrays intersected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.components import connected_components
from hitmeter.llm.hashing import shingle_sets, slices
from hitmeter.llm.tables import saved

WIDTH = 5
KEYS = 96
SPARE = 7.0
TILE_BITS = 1024
SPARSE = 8  # the fewer shingles share a bit, the closer the bound on the overlap
PIVOTS = 4
FEW = 16  # turns against drawn members end when they link fewer than one in so many
BAND = 1.34  # sizes within a ratio of 0.75 fall into the same or the next band


def bitmap(shingles: np.ndarray, width: int = 0) -> bytes:
    """One bit per shingle hash; by default in a power of two of at least ``SPARSE`` bits per shingle."""
    width = width or max(64, 1 << (SPARSE * len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[shingles & np.uint64(width - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def overlap_bound(a: bytes, b: bytes, sizes: int) -> int:
    """The most shingles two sets can share, given their bitmaps and summed sizes.

    Every bit set in only one bitmap stands for a shingle that only one set has.
    """
    x, y = (np.frombuffer(v, np.uint64) for v in sorted((a, b), key=len))
    if len(y) > len(x):  # a wider bitmap folds onto a narrower one
        y = np.bitwise_or.reduce(y.reshape(-1, len(x)))
    return (sizes - int(np.bitwise_count(x ^ y).sum())) // 2


def linked(shared: int, sizes: int) -> bool:
    """Jaccard similarity of at least 0.75, in whole numbers."""
    return 100 * shared >= 75 * (sizes - shared)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in slices(batch["text"].str.len().fillna(0).astype(int).tolist()):
            rows = batch.iloc[part]
            out = []
            for doc, s in zip(rows["doc_id"], shingle_sets(rows["text"].tolist(), WIDTH)):
                name = hashlib.blake2b(s.tobytes(), digest_size=8).digest()
                keys = s[: np.searchsorted(s, np.uint64(int(KEYS / len(s) * 2**64)))] if len(s) > KEYS else s
                out.append((doc, len(s), int.from_bytes(name, "little", signed=True) if len(s) and not pd.isna(doc) else None,
                            bitmap(s) if len(s) else None, np.frombuffer(bitmap(s, TILE_BITS), np.int64), keys.view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "n", "node", "bits", "tile", "keys"]).astype({"doc_id": "Int64", "node": "Int64"})


def _may_link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for p in batches:
        sizes = p["n_a"] + p["n_b"]
        keep = [linked(overlap_bound(a, b, n), n) for a, b, n in zip(p["bits_a"], p["bits_b"], sizes)]
        yield p.loc[np.array(keep, bool), ["a", "b"]]


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in slices((batch["text_a"].str.len() + batch["text_b"].str.len()).tolist()):
            p = batch.iloc[part]
            first, second = (shingle_sets(p[c].tolist(), WIDTH) for c in ("text_a", "text_b"))
            keep = []
            for x, y in zip(first, second):
                at = np.searchsorted(x, y)
                at[at == len(x)] = 0
                keep.append(linked(int((x[at] == y).sum()), len(x) + len(y)))
            yield p.loc[np.array(keep, bool), ["a", "b"]]


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that link: bitmaps first, then the sets themselves."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    pairs = saved(pairs.mapInPandas(_may_link, "a long, b long"), "pairs")
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return saved(pairs.mapInPandas(_links, "a long, b long"), "verified")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after ``links``; only components that gain a link are worked on."""
    for side in "ab":
        links = links.join(groups.toDF(side, f"component_{side}"), side)
    names = connected_components(links.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
    return saved(
        groups.join(names.toDF("component", "name"), "component", "left").select("node", F.coalesce("name", "component").alias("component")),
        "groups",
    )


def _unsettled(postings: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of all keys that join more than one component, with their tile and small bitmap."""
    placed = postings.join(groups, "node")
    open_keys = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key")
    return saved(
        placed.join(open_keys, "key", "left_semi").join(sets, "node").select(
            "key", F.floor(F.log(BAND, F.col("n"))).alias("band"), "node", "n", "component",
            *(F.get("tile", F.lit(i)).alias(f"t{i}") for i in range(TILE_BITS // 64)),
        ),
        "unsettled",
    )


def _pivots(members: DataFrame, turn: int) -> DataFrame:
    """A few members of every tile, others at each turn."""
    row = F.struct(*members.columns)
    draws = [F.min(F.struct(F.xxhash64("node", F.lit(turn), F.lit(i)).alias("draw"), row.alias("row"))) for i in range(PIVOTS)]
    drawn = members.groupBy("key", "band").agg(F.array_distinct(F.transform(F.array(*draws), lambda d: d["row"])).alias("rows"))
    return drawn.select(F.explode("rows").alias("row")).select("row.*")


def _tile_pairs(members: DataFrame, partners: DataFrame, once: Column | None = None) -> DataFrame:
    """Pairs of sets from different components that share a key and may link by their sizes and small bitmaps.

    ``once`` is a further condition on each pair, which is costly and therefore tested last.
    With it, ``partners`` are the members themselves, so each of them only meets its own and the next band.
    """
    x = members.select("key", "band", *(F.col(c).alias(f"x_{c}") for c in members.columns[2:]))
    bands = [F.col("band"), F.col("band") + 1] + ([F.col("band") - 1] if once is None else [])
    y = partners.select("key", F.explode(F.array(*bands)).alias("band"), *(F.col(c).alias(f"y_{c}") for c in members.columns[2:]))
    apart = " + ".join(f"bit_count(x_t{i} ^ y_t{i})" for i in range(TILE_BITS // 64))
    # Linked sets differ in at most a seventh of their summed sizes.
    may_link = F.expr(f"x_component <> y_component and 100 * least(x_n, y_n) >= 75 * greatest(x_n, y_n) and 7 * ({apart}) <= x_n + y_n")
    pairs = x.join(y, ["key", "band"]).where(may_link if once is None else F.when(may_link, once).otherwise(False))
    return pairs.select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).distinct()


def _all_tile_pairs(members: DataFrame) -> DataFrame:
    """All such pairs, each found under the first of its common keys only."""
    keys = members.groupBy("node").agg(F.collect_list("key").alias("keys"))
    listed = members.join(keys, "node").select(*members.columns, "keys")
    first = F.array_min(F.array_intersect("x_keys", "y_keys")) == F.col("key")
    larger = F.struct("x_n", "x_node") > F.struct("y_n", "y_node")
    return _tile_pairs(listed, listed, F.when(larger, first).otherwise(False))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (BIGINT) and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's
    own included.  Null and blank texts have no shingles and link with
    nothing; nor do rows without a ``doc_id``, whose ``component_id`` is null.
    Repeated rows come back as often as they came in.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = saved(docs.mapInPandas(_describe, "doc_id long, n long, node long, bits binary, tile array<long>, keys array<long>"), "shingles")
    distinct = described.where("node is not null").groupBy("node")
    offered = distinct.agg(F.first("keys").alias("keys")).select("node", F.explode("keys").alias("key"))
    common = offered.groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1")
    sizes = distinct.agg(F.first("n").alias("n"), F.first(F.size("keys")).alias("offers"))
    spare = SPARE * F.when(F.col("n") > 0.75 * KEYS, F.sqrt(0.1875 * F.col("offers"))).otherwise(0.0)
    left_out = F.greatest(F.col("offers") - F.floor(0.25 * F.col("offers") + spare) - 1, F.lit(0)).cast("int")
    postings = saved(
        offered.join(common, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("uses", "key"))).alias("shared"))
        .join(sizes, "node")
        .select("node", F.explode(F.slice("shared", F.lit(1), F.greatest(F.size("shared") - left_out, F.lit(0)))).alias("s"))
        .select("node", F.col("s.key").alias("key")),
        "postings",
    )
    sets = saved(
        described.join(postings.select("node").distinct(), "node", "left_semi").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n", "bits", "tile"))),
        "sets",
    )
    texts = saved(docs.join(sets.select("node", "doc_id"), "doc_id").select("node", "text"), "texts")

    pivots = postings.groupBy("key").agg(F.min("node").alias("pivot"))
    tried = saved(
        postings.join(pivots, "key").where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct(),
        "tried",
    )
    groups = _merged(sets.select("node", F.col("node").alias("component")), _verified(tried, sets, texts))

    for turn in count():
        members = _unsettled(postings, groups, sets)
        if members.isEmpty():
            break
        found = _verified(_tile_pairs(members, _pivots(members, turn)), sets, texts)
        groups = _merged(groups, found)
        if found.count() * FEW < members.select("node").distinct().count():
            rest = _unsettled(postings, groups, sets)
            groups = _merged(groups, _verified(_all_tile_pairs(rest), sets, texts))
            break
    named = described.where("node is not null").select("node", "doc_id").join(groups, "node", "left").groupBy(
        F.coalesce("component", "node").alias("component")
    ).agg(F.min("doc_id").alias("component_id"))
    return (
        described.select("doc_id", "n", "node").join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node")).join(named, "component", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every near-copy group, the one that names it.

    Repeated rows of that ``doc_id`` are copies too, so one row stays.  Rows
    without a ``doc_id`` cannot be told apart and stay.
    """
    groups = near_copy_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(groups, "doc_id", "left_semi")
    return named.select(docs.columns).union(docs.where("doc_id is null"))
