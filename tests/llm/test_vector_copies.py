"""Vector links against all cosines computed at once."""

import math

import numpy as np
import pytest

from hitmeter.llm import vector_copies
from hitmeter.llm.vector_copies import Blocks, GridOrder, vector_copy_groups

SCHEMA = "label int, vec_id long, embedding array<float>, row string"


def expected(rows, cosine=0.9):
    """Brute force: links of usable vectors, then components by repeated merging."""
    units = {}
    for i, (_, _, v, _) in enumerate(rows):
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            x = np.zeros(max(len(r[2] or ()) for r in rows))
            x[: len(v)] = np.array(v, np.float32)
            units[i] = x / np.linalg.norm(x)
    at = list(units)
    linked = np.array([units[i] for i in at]) @ np.array([units[i] for i in at]).T >= cosine
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for a in range(len(at)):
        for b in np.flatnonzero(linked[a]):
            if a != b:
                links[at[a]] += 1
                x, y = group[at[a]], group[at[b]]
                group = [min(x, y) if g in (x, y) else g for g in group]
    out = []
    for i, (_, vec, _, _) in enumerate(rows):
        ids = [r[1] for r, g in zip(rows, group) if g == group[i] and r[1] is not None]
        name = min(ids, default=None)
        out.append((vec, links[i], name, vec is not None and vec == name))
    return sorted(out, key=repr)


def made_rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    rows = [(0, i, (centres[i % 12] + rng.normal(size=24) * rng.choice([0.05, 0.4, 2.0])).tolist(), None) for i in range(700)]
    rows += [(None, 1000 + i, [0.5] * 24, "x") for i in range(90)]  # many equal vectors
    rows += [(1, 2000, None, None), (1, 2001, [], None), (1, 2002, [0.0] * 24, None), (1, 2003, [1.0, None], None)]
    rows += [(1, 2004, [float("nan")] + [1.0] * 23, None), (1, 2005, [float("inf")] * 24, None), (1, 2006, [3.0], None)]
    rows += [(1, 2007, [1e-30], None), (1, 7, rows[3][2], None), (1, None, rows[4][2], None), (1, None, [-1.0] * 24, None)]
    return rows


@pytest.mark.parametrize("block, tile", [(8192, 1024), (60, 16)])
def test_links_equal_all_cosines(spark, monkeypatch, block, tile):
    monkeypatch.setattr(vector_copies, "BLOCK", block)
    monkeypatch.setattr(vector_copies, "TILE", tile)
    rows = made_rows()
    found = vector_copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_no_vectors(spark):
    assert vector_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in vector_copy_groups(spark.createDataFrame([(1, 5, None, None)], SCHEMA)).collect()] == [(5, 0, 5, True)]


def test_distant_blocks_are_skipped_and_near_ones_are_not():
    rng = np.random.default_rng(2)
    centres = np.linalg.qr(rng.normal(size=(64, 64)))[0][:6]
    vectors = np.repeat(centres, 300, axis=0) + rng.normal(size=(1800, 64)) * 0.01
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    order = GridOrder(vectors, 12, 0.9)
    led, of = order.led(vectors), order.block_of(order.keys(vectors, np.arange(1800)))
    members = [led[of == b] for b in range(12)]
    blocks = Blocks(np.array([m.min(axis=0) for m in members]), np.array([m.max(axis=0) for m in members]), order.reach)
    near = [set(blocks.near(b)) for b in range(12)]
    for a, b in zip(*np.nonzero(vectors @ vectors.T >= 0.9)):
        assert of[b] in near[of[a]]
    assert sum(map(len, near)) < 12 * 12 / 2
