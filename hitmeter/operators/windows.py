"""Arrival-time batches, the stale filter and the sliding counts.

The windows run on arrival time.  Event time only decides admission: a
message is stale when its event time is not newer than ``batch_ms - W``
(strict, no upper bound), which is a stateless comparison with the batch
clock, not a watermark.

Counting first sums hits per key and batch.  A key's few sums then meet in one
task, in order of time: a running total gains a batch's hits when it comes and
loses them when it leaves the window, and stands for every tick up to the next
such change.  So counts are made once, where they are needed, and neither a
shuffle nor an aggregation ever holds them; a hot key brings one row for each
batch, however many messages it has.  Sums are held at the limits of BIGINT.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.sums import capped, capped_sum, split_hits
from hitmeter.operators.messages import MESSAGE_ID, distinct_messages, parse_valid, tasks_for
from hitmeter.settings import MeterSettings


def batch_of(arrival_ms, slide_ms: int) -> Column:
    """The batch an arrival belongs to: the next multiple of S strictly after it."""
    a = F.col(arrival_ms) if isinstance(arrival_ms, str) else arrival_ms
    return a - F.pmod(a, F.lit(slide_ms)) + F.lit(slide_ms)


def is_admitted(settings: MeterSettings, event_ms="event_ms", batch_ms="batch_ms") -> Column:
    """Admission rule: event time strictly newer than ``batch_ms - W``."""
    return F.col(event_ms) > F.col(batch_ms) - F.lit(settings.window_ms)


def assign_batches(parsed: DataFrame, settings: MeterSettings) -> DataFrame:
    """Stamp parsed requests with ``batch_ms`` (tumbling arrival-time buckets)."""
    return parsed.withColumn("batch_ms", batch_of("arrival_ms", settings.slide_ms))


def drop_stale(batched: DataFrame, settings: MeterSettings) -> DataFrame:
    """Keep admitted rows and project event and arrival time away."""
    return batched.where(is_admitted(settings)).drop("event_ms", "arrival_ms")


def batched_messages(log: DataFrame, settings: MeterSettings) -> DataFrame:
    """Valid messages of a log with ``batch_ms``, one row per message."""
    return distinct_messages(assign_batches(parse_valid(log), settings), logs=[log])


def admitted_messages(
    log: DataFrame,
    settings: MeterSettings,
    id_columns: Sequence[str] = MESSAGE_ID,
    key: str = "msg_key",
    value: str = "msg_value",
) -> DataFrame:
    """Admitted messages of a raw log: id columns, key, batch_ms, hits.

    Parsing, batching and the stale filter run before copies are removed, so
    the shuffle that removes them carries only these narrow rows.  It deals them
    by key and batch, as the counts need them.
    """
    parsed = parse_valid(log, key=key, value=value, keep=id_columns)
    kept = drop_stale(assign_batches(parsed, settings), settings)
    return distinct_messages(kept, id_columns, ("key", "batch_ms"), [log])


def counts_at_ticks(
    admitted: DataFrame, slide: int | Column, window: int | Column, shown: int | Column, by: Sequence[str] = (),
    logs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Trailing-window sums of every key, at each tick up to ``shown`` ms after one of its batches.

    ``slide``, ``window`` and ``shown`` are numbers or columns among ``by``.
    ``logs`` are the stored logs that the messages come from, so that a task gets no more
    sums in a larger log (see :func:`distinct_messages`).
    Output: ``by`` columns, key, tick_ms, count.
    """
    slide, window, shown = (F.lit(v) if isinstance(v, int) else v for v in (slide, window, shown))
    high, low = split_hits(F.col("hits"))
    batches = admitted.groupBy(*by, "key", "batch_ms").agg(F.sum(high).alias("high"), F.sum(low).alias("low"))
    if logs:
        batches = batches.repartition(tasks_for(logs), *by, "key")
    comes = F.struct(F.col("batch_ms").alias("at"), "high", "low")
    leaves = F.struct((F.col("batch_ms") + window).alias("at"), (-F.col("high")).alias("high"), (-F.col("low")).alias("low"))
    changes = batches.select(*by, "key", "batch_ms", F.inline(F.array(comes, leaves)))
    of_key = Window.partitionBy(*by, "key").orderBy("at")
    totals = changes.select(
        *by, "key", "at",
        F.sum("high").over(of_key).alias("high"),
        F.sum("low").over(of_key).alias("low"),
        # Of changes at the same time only the last one reaches a tick.
        F.least(F.lead("at").over(of_key) - slide, F.max("batch_ms").over(of_key) + shown).alias("until"),
    )
    ticks = F.when(F.col("until") >= F.col("at"), F.sequence("at", "until", slide))
    return totals.select(*by, "key", F.explode(ticks).alias("tick_ms"), capped(F.col("high"), F.col("low")).alias("count"))


def hit_counts(
    admitted: DataFrame, settings: MeterSettings, by: Sequence[str] = (), logs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Hits per key and tick over the trailing window, with explicit zeros.

    A batch ``b`` shows its key at ticks ``b, b+S, ..., b+3W-2S``: the first
    ``n = W/S`` of them count its hits, the rest are the zero rows that take
    the store document down.  Input: ``by`` columns, key, batch_ms, hits.
    Output: ``by`` columns, key, tick_ms, count.
    """
    s, w = settings.slide_ms, settings.window_ms
    return counts_at_ticks(admitted, s, w, 3 * w - 2 * s, by, logs)


def window_sums(
    admitted: DataFrame, settings: MeterSettings, by: Sequence[str] = (), logs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Sliding sum per key at each tick whose window holds an admitted batch."""
    s, w = settings.slide_ms, settings.window_ms
    return counts_at_ticks(admitted, s, w, w - s, by, logs)


def active_keys(
    admitted: DataFrame, settings: MeterSettings, by: Sequence[str] = (), logs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Keys with an admitted batch in the trailing 2W at each tick, count 0.

    This is the zero-fill feed: each batch lists its key at ``2n`` ticks.
    """
    s, w = settings.slide_ms, settings.window_ms
    return counts_at_ticks(admitted.withColumn("hits", F.lit(0).cast("bigint")), s, w, 2 * w - s, by, logs)


def total_hits(admitted: DataFrame) -> DataFrame:
    """One row: number of admitted messages and the sum of their hits."""
    return admitted.agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(capped_sum(F.col("hits")), F.lit(0)).alias("hits"),
    )
