"""Near copies among vectors by cosine, found with an epsilon grid order join.

Between unit vectors a cosine of at least 0.9 is a distance of at most ``sqrt(0.2)``.
The vectors are turned so that their principal dimensions come first, which changes no
distance, and put in the order of the grid cells they fall into.  This sequence is cut
into blocks.  Stretches of blocks are joined recursively: two whose bounding boxes are
too far apart for any link are skipped whole, others are halved.  Each pair of blocks that remains is one group of work, which
goes on halving down to small tiles, whose cosines are then computed.

Groups of copies are never listed pair by pair: a pair of blocks hands on, for every
vector with links, only their number and one member of its group.

The join is exact.  How much it skips depends on the data: where the vectors spread over
many dimensions alike, few blocks are provably distant and the work grows with the square
of their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.components import connected_components
from hitmeter.llm.tables import saved

COSINE = 0.9
BLOCK = 8192  # vectors in a block, about
TILE = 1024
SAMPLE = 20_000  # vectors that the principal dimensions and block ends are drawn from, about
LEADING = 8  # dimensions of the grid
DIGIT, TIE = 4, 31  # bits of a cell number, and bits that order the vectors of a cell
CLOSE = 1e-5  # single precision is exact to this; closer to the limit, cosines are computed in double


class GridOrder:
    """The sequence of vectors by grid cells on their principal dimensions, and its blocks."""

    def __init__(self, sample: np.ndarray, blocks: int, cosine: float):
        self.reach = 2 - 2 * cosine  # the largest squared distance of a link
        self.cell = np.sqrt(self.reach) / 2
        self.axes = np.linalg.eigh(np.cov(sample.T))[1][:, ::-1] if len(sample) > 1 else np.eye(sample.shape[1])
        keys = np.sort(self.keys(sample, np.arange(len(sample))))
        inner = keys[np.arange(1, blocks) * len(keys) // blocks] if len(keys) else keys
        self.ends = np.array([0, *np.unique(inner).tolist(), np.iinfo(np.int64).max])

    def led(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors in the grid's dimensions."""
        return vectors @ self.axes[:, :LEADING]

    def keys(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Each vector's place in the sequence; vectors of one cell are spread by a hash of their number."""
        led = self.led(vectors)
        keys = np.zeros(len(vectors), np.int64)
        for cells in np.clip(np.floor((led + 1) / self.cell), 0, 2**DIGIT - 1).astype(np.int64).T:
            keys = keys << DIGIT | cells
        spread = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TIE)
        return keys << (DIGIT * (LEADING - led.shape[1]) + TIE) | spread.astype(np.int64)

    def block_of(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, keys, side="right") - 1


class Blocks:
    """The bounding boxes of the blocks in the grid's dimensions, joined recursively."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, reach: float):
        self.lows, self.highs, self.reach = lows, highs, reach
        self.known = {}

    def box(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        if (first, last) not in self.known:
            self.known[first, last] = self.lows[first:last].min(axis=0), self.highs[first:last].max(axis=0)
        return self.known[first, last]

    def near(self, block: int, first: int = 0, last: int | None = None) -> list[int]:
        """The blocks from ``first`` up to ``last`` that may hold links with ``block``."""
        last = len(self.lows) if last is None else last
        if distant(self.box(block, block + 1), self.box(first, last), self.reach):
            return []
        if last - first == 1:
            return [first]
        middle = (first + last) // 2
        return self.near(block, first, middle) + self.near(block, middle, last)


def distant(x: tuple, y: tuple, reach: float) -> bool:
    """Whether no point of one box (its low and high corner) is within ``reach``, a squared distance, of the other."""
    gaps = np.maximum(0, np.maximum(x[0] - y[1], y[0] - x[1]))
    return (gaps**2).sum() > reach + CLOSE


class Links:
    """The number of links of each vector, and the groups that they join."""

    def __init__(self, vectors: np.ndarray, cosine: float):
        self.vectors, self.cosine = vectors, cosine
        self.single = vectors.astype(np.float32)
        self.counts = np.zeros(len(vectors), np.int64)
        self.group = np.arange(len(vectors))

    def _tile(self, x: slice, y: slice) -> None:
        cosines = self.single[x] @ self.single[y].T
        linked = cosines >= self.cosine + CLOSE
        a, b = np.nonzero((cosines >= self.cosine - CLOSE) & ~linked)
        if len(a):
            linked[a, b] = np.einsum("ij,ij->i", self.vectors[x][a], self.vectors[y][b]) >= self.cosine
        if x == y:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.counts[x] += linked.sum(axis=1)
        if x != y:
            self.counts[y] += linked.sum(axis=0)
        while True:
            apart = linked & (self.group[x][:, None] != self.group[y])
            rows = np.flatnonzero(apart.any(axis=1))
            if not len(rows):
                return
            p, q = self.group[x][rows], self.group[y][apart[rows].argmax(axis=1)]
            onto = np.arange(len(self.group))
            np.minimum.at(onto, np.maximum(p, q), np.minimum(p, q))
            while (onto[onto] != onto).any():
                onto = onto[onto]
            self.group = onto[self.group]

    def join(self, x: slice, y: slice, boxes: Callable, reach: float) -> None:
        """Join two stretches of the sequence recursively."""
        if distant(boxes(x.start, x.stop), boxes(y.start, y.stop), reach):
            return
        wide = max(x.stop - x.start, y.stop - y.start)
        if wide <= TILE:
            self._tile(x, y)
            return
        half = lambda s: [slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)]
        xs = half(x) if x.stop - x.start == wide else [x]
        ys = half(y) if y.stop - y.start == wide else [y]
        for i, p in enumerate(xs):
            for q in ys[i:] if x == y else ys:
                self.join(p, q, boxes, reach)


def _joined(order: GridOrder, cosine: float):
    """The join of one pair of blocks, as a function of their rows."""

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "key"])
        vectors = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
        turned = vectors @ order.axes
        boxes = lru_cache(maxsize=None)(lambda a, b: (turned[a:b].min(axis=0), turned[a:b].max(axis=0)))
        links = Links(vectors, cosine)
        cut = int((rows["block"] == rows["block"].iloc[0]).sum())
        if rows["a"].iloc[0] == rows["b"].iloc[0]:
            links.join(slice(0, cut), slice(0, cut), boxes, order.reach)
        elif cut < len(rows):
            links.join(slice(0, cut), slice(cut, len(rows)), boxes, order.reach)
        some = np.flatnonzero(links.counts)
        numbers = rows["row"].to_numpy()
        return pd.DataFrame({"row": numbers[some], "links": links.counts[some], "member": numbers[links.group[some]]})

    return work


def _units(vectors: DataFrame) -> DataFrame:
    """``row``, ``vec_id`` and ``unit``, the vector at length 1 in double precision, or null if it has no direction."""
    width = vectors.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]

    def scale(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            units = []
            for v in part.column("embedding"):
                x = np.zeros(width)
                if v.is_valid and v.values.null_count == 0:
                    x[: len(v.values)] = v.values.to_numpy(zero_copy_only=False)
                most = np.abs(x).max(initial=0)
                usable = np.isfinite(most) and most > 0
                x = x / most if usable else x  # keeps the squares of very large and small components in range
                units.append((x / np.linalg.norm(x)).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("vec_id"), pa.array(units, pa.binary())], ["row", "vec_id", "unit"])

    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return saved(rows.mapInArrow(scale, "row long, vec_id long, unit binary"), "units")


def _in_blocks(units: DataFrame, order: GridOrder) -> DataFrame:
    """Every vector with its key and block in the sequence and its place in the grid's dimensions."""

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            vectors = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(part.num_rows, -1)
            keys = order.keys(vectors, part.column("row").to_numpy())
            led = order.led(vectors)
            led = pa.FixedSizeListArray.from_arrays(pa.array(led.ravel()), led.shape[1]).cast(pa.list_(pa.float64()))
            columns = [part.column("row"), part.column("unit"), pa.array(keys), pa.array(order.block_of(keys)), led]
            yield pa.RecordBatch.from_arrays(columns, ["row", "unit", "key", "block", "led"])

    placed = units.select("row", "unit").mapInArrow(place, "row long, unit binary, key long, block long, led array<double>")
    return saved(placed, "vector-blocks")


def _paired(placed: DataFrame, dimensions: int, reach: float) -> DataFrame:
    """Every vector once for each pair of blocks ``a``, ``b`` that it takes part in."""
    corners = [f(F.get("led", F.lit(i))) for f in (F.min, F.max) for i in range(dimensions)]
    found = placed.groupBy("block").agg(*corners).orderBy("block").collect()  # one row for each block
    boxes = np.array([r[1:] for r in found], float)
    blocks = Blocks(boxes[:, :dimensions], boxes[:, dimensions:], reach)
    numbers = np.array([r["block"] for r in found])

    @F.pandas_udf("array<long>")
    def near(block: pd.Series) -> pd.Series:
        lists = {b: numbers[blocks.near(int(np.searchsorted(numbers, b)))] for b in block.unique()}
        return block.map(lists)

    pairs = placed.select("row", "unit", "key", "block", F.explode(near("block")).alias("other"))
    return pairs.select("row", "unit", "key", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))


def vector_copy_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored.  Two vectors link when their cosine is at least ``cosine``; ``component_id`` is the
    smallest ``vec_id`` reachable by links, the row's own included, and the row that has it
    is ``kept``.  Vectors that are null, empty or zero, or hold null or non-finite numbers
    link with nothing.  A shorter vector counts as filled up with zeros.  Repeated rows are
    vectors of their own and link with each other.  Rows without a ``vec_id`` link too but never name a group.
    """
    units = _units(vectors)
    usable = units.where("unit is not null")
    number = usable.count()
    drawn = usable.where(F.pmod(F.xxhash64("row"), F.lit(max(number, 1))) < SAMPLE).limit(2 * SAMPLE).select("unit").collect()
    links = None
    if drawn:
        sample = np.frombuffer(b"".join(r["unit"] for r in drawn), np.float64).reshape(len(drawn), -1)
        order = GridOrder(sample, -(-number // BLOCK), cosine)
        pairs = _paired(_in_blocks(usable, order), min(LEADING, sample.shape[1]), order.reach).groupBy("a", "b")
        links = saved(pairs.applyInPandas(_joined(order, cosine), "row long, links long, member long"), "vector-links")
    else:
        links = units.where("false").selectExpr("row", "0L as links", "row as member")
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("member").alias("b"))).toDF("row", "component")
    placed = saved(
        units.select("row", "vec_id").join(counts, "row", "left").join(groups, "row", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component")),
        "vector-groups",
    )
    names = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(names, "component").select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
