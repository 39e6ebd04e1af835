"""Rate limits applied to requests by the counts that readers of the store see."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.codec import key_group
from hitmeter.functions.sums import capped_sum
from hitmeter.settings import MeterSettings


def counts_at(admitted: DataFrame, asked: DataFrame, settings: MeterSettings) -> DataFrame:
    """The window counts of certain keys at certain ticks: ``key``, ``tick_ms``, ``count``.

    ``asked`` holds the distinct ``key`` and ``tick_ms`` wanted; those without hits in their
    window are left out.  Each asked tick names the batches in its window, so a message meets
    only ticks that someone asked for, and messages of other keys meet none.
    """
    w, s = settings.window_ms, settings.slide_ms
    batches = F.explode(F.sequence(F.col("tick_ms") - (w - s), F.col("tick_ms"), F.lit(s).cast("long")))
    wanted = asked.select("key", "tick_ms", batches.alias("batch_ms"))
    return admitted.select("key", "batch_ms", "hits").join(wanted, ["key", "batch_ms"]).groupBy("key", "tick_ms").agg(
        capped_sum(F.col("hits")).alias("count")
    )


def limited_requests(wire: DataFrame, admitted: DataFrame, settings: MeterSettings, limit: int) -> DataFrame:
    """Each encoded request with its key's count at the last tick before it, and whether it is refused.

    ``wire`` has ``request_id``, ``key`` and ``arrival_ms``.  A request is refused when that count
    has reached ``limit``; its own hits play no part.
    """
    s = settings.slide_ms
    requests = wire.select("request_id", "key", (F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(s))).alias("tick_ms"))
    counts = counts_at(admitted, requests.select("key", "tick_ms").distinct(), settings)
    count = F.coalesce("count", F.lit(0))
    return requests.join(counts, ["key", "tick_ms"], "left").select(
        "request_id", "key", "tick_ms", count.alias("count"), (count >= limit).alias("refused")
    )


def limit_impact(counts: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Per group of keys and candidate limit: how many keys it would limit, and at how many ticks in all.

    Counts are folded to one row per key, whatever the number of limits, before groups are formed.
    """
    ticks = F.array(*(F.struct(F.lit(n).cast("long").alias("limit_hits"), F.count_if(F.col("count") >= n).alias("ticks")) for n in limits))
    per_key = counts.groupBy("key").agg(ticks.alias("ticks")).select(key_group("key").alias("key_group"), F.explode("ticks").alias("t"))
    return per_key.groupBy("key_group", "t.limit_hits").agg(
        F.count("*").alias("keys"), F.count_if(F.col("t.ticks") > 0).alias("limited_keys"), F.sum("t.ticks").alias("limited_ticks")
    )
