"""Mixing sources to target weights by proportionate fair scheduling.

Documents of a source are dealt into blocks.  While all sources last, block
``i`` of a source with the share ``w`` may run from slot ``floor(i / w)`` and
must run before slot ``ceil((i + 1) / w)``; running the released block with the
earliest deadline keeps every source within one block of its target at every
slot, however many there are.  When a source is used up, its share goes to the
others.  The schedule is worked out in one place, at one step for each block.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 32
#: Without target weights, a source weighs its document count to this power.
TEMPER = 0.7
SHELVES = 4096
#: A schedule of at most this many blocks is broadcast.
BROADCAST_ROWS = 1_000_000
#: Times this close to a whole slot are that slot.
ROUNDING = 1e-6


def run_times(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first slot in which each block may run and the slot before which it must, source by source.

    If sources could share a slot, each would get its weight's part of it until
    it is used up.  ``spent`` is the number of slots that all have had by then
    when a source of weight 1 has had ``turn`` blocks.
    """
    end = blocks / weights
    order = np.argsort(end, kind="stable")
    used_up = np.append(0, np.cumsum(blocks[order]))
    sharing = np.append(np.cumsum(weights[order][::-1])[::-1], 0.0)

    def spent(turn: np.ndarray) -> np.ndarray:
        ended = np.searchsorted(end[order], turn, side="right")
        return used_up[ended] + turn * sharing[ended]

    weight = np.repeat(weights, blocks)
    i = np.arange(len(weight)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.floor(spent(i / weight) + ROUNDING).astype(int), np.ceil(spent((i + 1) / weight) - ROUNDING).astype(int)


def earliest_deadline_first(release: np.ndarray, deadline: np.ndarray) -> np.ndarray:
    """The slot of each block: of those released, the one with the earliest deadline runs."""
    urgent = np.argsort(deadline, kind="stable")
    released = release[urgent]
    waiting = np.argsort(released, kind="stable")
    arrived = np.searchsorted(released[waiting], np.arange(len(urgent)), side="right").tolist()
    ready: list[int] = []
    order, at = np.empty(len(urgent), int), 0
    for now, until in enumerate(arrived):
        for block in waiting[at:until].tolist():
            heapq.heappush(ready, block)
        at = until
        order[now] = heapq.heappop(ready)
    slots = np.empty(len(urgent), int)
    slots[urgent[order]] = np.arange(len(urgent))
    return slots


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, np.ndarray]:
    """The slots of each source's blocks.

    Sources without a positive weight follow after all others, weighted by
    their size.
    """
    slots, start = {}, 0
    weighted = sorted(k for k in blocks if weights.get(k, 0) > 0)
    rest = sorted(blocks.keys() - set(weighted))
    for names, shares in (weighted, weights), (rest, blocks):
        if names:
            sizes = np.array([blocks[k] for k in names])
            own = start + earliest_deadline_first(*run_times(sizes, np.array([float(shares[k]) for k in names])))
            slots |= zip(names, np.split(own, np.cumsum(sizes)[:-1]))
            start += len(own)
    return slots


def _as_table(slots: Mapping[str, np.ndarray]) -> pa.Table:
    """A row per block: ``stream``, ``block``, ``slot`` and ``phase``, the number of sources used up before."""
    sizes = [len(own) for own in slots.values()]
    every = np.concatenate([np.empty(0, int), *slots.values()])
    last = np.sort([own[-1] for own in slots.values()])
    return pa.table({
        "stream": pa.array(np.repeat(np.array(list(slots), object), sizes), pa.string()),
        "block": pa.array(np.concatenate([np.empty(0, int), *map(np.arange, sizes)]), pa.int64()),
        "slot": pa.array(every, pa.int64()),
        "phase": pa.array(np.searchsorted(last, every), pa.int32()),
    })


def mixed(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Every row of ``docs`` once, with its place in the mix.

    Reading in the order of ``mix_slot`` and ``mix_place`` gives blocks of up to
    32 documents whose sources, however many, follow ``weights``, by default
    tempered sizes.  ``mix_phase`` is 0 while all sources last and grows by one
    whenever one is used up.  ``docs`` needs ``source`` and ``doc_id``; its other
    columns pass through, and columns named like the three new ones are
    replaced.  The order within a source is a fixed shuffle by ``doc_id``; rows
    with equal or null ``doc_id`` share neighbouring places.
    """
    new = ("mix_phase", "mix_slot", "mix_place")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in new)).alias("row"))
    stream = F.coalesce(F.concat(F.lit("="), F.col("row.source").cast("string")), F.lit("null"))  # a null source is one of its own
    # The shuffled order is cut into shelves, numbered by the sizes of those before them, so no source is sorted in one task.
    order = F.xxhash64("row.doc_id")
    rows = rows.select("row", stream.alias("stream"), order.alias("order"), F.pmod(order, F.lit(SHELVES)).alias("shelf"))
    shelves = rows.groupBy("stream", "shelf").count()
    before = F.sum("count").over(Window.partitionBy("stream").orderBy("shelf")) - F.col("count")
    counts = {r["stream"]: r["n"] for r in shelves.groupBy("stream").agg(F.sum("count").alias("n")).collect()}
    if weights is None:
        targets = {k: n**TEMPER for k, n in counts.items()}
    else:
        targets = {"null" if k is None else f"={k}": w for k, w in weights.items()}
    plan = _as_table(schedule({k: -(-n // BLOCK) for k, n in counts.items()}, targets))
    slots = docs.sparkSession.createDataFrame(plan)
    within = F.row_number().over(Window.partitionBy("stream", "shelf").orderBy("order"))
    placed = (
        rows.withColumn("within", within).join(shelves.select("stream", "shelf", before.alias("before")), ["stream", "shelf"])
        .withColumn("at", F.col("before") + F.col("within") - 1)
        .withColumn("block", F.floor(F.col("at") / BLOCK).cast("long"))
        .join(F.broadcast(slots) if plan.num_rows <= BROADCAST_ROWS else slots, ["stream", "block"])
    )
    return placed.select(
        "row.*", F.col("phase").alias("mix_phase"), F.col("slot").alias("mix_slot"), (F.col("at") % BLOCK).cast("int").alias("mix_place")
    )
