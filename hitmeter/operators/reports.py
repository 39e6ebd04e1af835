"""Reports over the message log and the counts: traffic, skew, lag, usage.

All are single-pass aggregations after copies are removed, with partial
aggregation before every shuffle so that a hot key or partition is folded
down inside each task.  Window functions are only used over a key's own ticks
(bounded by the time span, not the data volume) or over bounded stretches of a
group (:mod:`hitmeter.operators.sequences`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.codec import form_decode, key_group, split_key
from hitmeter.functions.sums import LARGEST
from hitmeter.operators.messages import distinct_messages, malformed_messages, tasks_for, with_parse
from hitmeter.operators.sequences import recent_previous, with_previous
from hitmeter.operators.windows import batch_of
from hitmeter.settings import MeterSettings

# Offsets per bucket when walking a log partition in offset order.
OFFSET_BUCKET_BITS = 20
# A producer retry follows the message it repeats within this time.
RETRY_MS = 1000
# Messages of one payload are put in order within stretches of this length.
RETRY_BUCKET_MS = 60_000
HOUR_MS = 3_600_000

# Delivery-lag bands: (label, exclusive upper bound in ms) in ascending order;
# negative lag is 'ahead', beyond the last bound is 'over_1h'.
LAG_BANDS = (("0-1s", 1000), ("1-10s", 10000), ("10-60s", 60000), ("1-60min", 3600000))


def classified_messages(log: DataFrame, settings: MeterSettings) -> DataFrame:
    """Every message once, with batch, validity, admission and parsed fields.

    Columns: log_partition, log_offset, msg_key, arrival_ms, batch_ms, reason,
    event_ms, hits, admitted (null when malformed).
    """
    parsed = with_parse(log.select("log_partition", "log_offset", "msg_key", "msg_value", "arrival_ms"))
    batch = batch_of("arrival_ms", settings.slide_ms)
    return distinct_messages(
        parsed.select(
            "log_partition",
            "log_offset",
            "msg_key",
            "arrival_ms",
            batch.alias("batch_ms"),
            "reason",
            "event_ms",
            "hits",
            F.when(F.col("reason").isNull(), F.col("event_ms") > batch - F.lit(settings.window_ms)).alias("admitted"),
        ),
        logs=[log],
    )


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_if(cond: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint")


def stale_summary(batched: DataFrame, settings: MeterSettings) -> DataFrame:
    """Per key group: admitted and stale messages and hits, and the stale share."""
    admitted = F.col("event_ms") > F.col("batch_ms") - F.lit(settings.window_ms)
    out = batched.groupBy(key_group("key").alias("key_group")).agg(
        _count_if(admitted).alias("admitted"),
        _count_if(~admitted).alias("stale"),
        _sum_if(admitted, "hits").alias("admitted_hits"),
        _sum_if(~admitted, "hits").alias("stale_hits"),
    )
    return out.withColumn(
        "stale_share", F.col("stale") / (F.col("admitted") + F.col("stale")).cast("double")
    )


def future_events(batched: DataFrame, settings: MeterSettings) -> DataFrame:
    """Messages whose event time lies more than one window after their batch."""
    return batched.where(F.col("event_ms") > F.col("batch_ms") + F.lit(settings.window_ms)).select(
        "log_partition", "log_offset", "key", "event_ms", "batch_ms",
        (F.col("event_ms") - F.col("batch_ms")).alias("ahead_ms"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Per log partition: messages, distinct keys and the busiest key's share."""
    per_key = messages.groupBy("log_partition", "msg_key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by(
        F.struct("msg_key", "n"),
        F.when(F.col("msg_key").isNotNull(), F.struct((-F.col("n")).alias("m"), F.col("msg_key"))),
    )
    out = per_key.groupBy("log_partition").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.count("msg_key").alias("distinct_keys"),
        top.alias("top"),
    )
    top_n = F.coalesce(F.col("top.n"), F.lit(0)).cast("bigint")
    return out.select(
        "log_partition",
        "messages",
        "distinct_keys",
        F.when(F.col("top.n").isNotNull(), F.col("top.msg_key")).alias("top_key"),
        top_n.alias("top_key_messages"),
        (top_n / F.col("messages")).cast("double").alias("top_share"),
    )


def log_order_violations(messages: DataFrame) -> DataFrame:
    """Messages that arrived earlier than the previous offset of their partition."""
    walked = with_previous(
        messages.select("log_partition", "log_offset", "arrival_ms"),
        group=["log_partition"],
        order=["log_offset"],
        bucket=F.shiftright(F.col("log_offset"), OFFSET_BUCKET_BITS),
        carry=["arrival_ms"],
    )
    return walked.where(F.col("arrival_ms") < F.col("prev_arrival_ms")).select(
        "log_partition", "log_offset", "arrival_ms",
        F.col("prev_arrival_ms").alias("previous_arrival_ms"),
        (F.col("prev_arrival_ms") - F.col("arrival_ms")).alias("behind_ms"),
    )


def key_traffic(classified: DataFrame) -> DataFrame:
    """Per non-null key: messages, valid, admitted, admitted hits, arrival span."""
    return classified.where(F.col("msg_key").isNotNull()).groupBy(F.col("msg_key").alias("key")).agg(
        F.count(F.lit(1)).alias("messages"),
        _count_if(F.col("reason").isNull()).alias("valid"),
        _count_if(F.col("admitted")).alias("admitted"),
        _sum_if(F.col("admitted"), "hits").alias("admitted_hits"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
    )


def top_keys(admitted: DataFrame, k: int = 20) -> DataFrame:
    """The k keys with most admitted hits; ties by key in byte order.

    ``orderBy().limit()`` runs as a per-task top-k merged once, so no global
    sort of all keys takes place.
    """
    per_key = admitted.groupBy("key").agg(F.sum("hits").alias("hits"))
    top = per_key.orderBy(F.col("hits").desc(), F.col("key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("hits").desc(), F.col("key").asc()))
    return top.select(rank.cast("int").alias("rank"), "key", "hits")


def decoded_group(key) -> Column:
    """The decoded request group of a key; null without ':' or when undecodable."""
    group, _ = split_key(key)
    return form_decode(group)


def group_counts(counts: DataFrame) -> DataFrame:
    """Per decoded request group and tick: total count, keys, non-zero keys."""
    return counts.groupBy(decoded_group("key").alias("request_group"), "tick_ms").agg(
        F.sum("count").alias("total_count"),
        F.count(F.lit(1)).alias("keys"),
        _count_if(F.col("count") != 0).alias("nonzero_keys"),
    )


def delivery_lag() -> Column:
    """Arrival minus event time in ms; the largest BIGINT where the difference exceeds it."""
    return F.coalesce(F.try_subtract(F.col("arrival_ms"), F.col("event_ms")), F.lit(2**63 - 1))


def lag_band(lag: Column) -> Column:
    """Delivery-lag band of a lag in ms."""
    band = F.when(lag < 0, F.lit("ahead"))
    for label, bound in LAG_BANDS:
        band = band.when(lag < bound, F.lit(label))
    return band.otherwise(F.lit("over_1h"))


def lag_histogram(parsed: DataFrame) -> DataFrame:
    """Per key group and lag band: valid messages and their hits."""
    lag = delivery_lag()
    return parsed.groupBy(key_group("key").alias("key_group"), lag_band(lag).alias("band")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("hits").alias("hits")
    )


def hot_key_share(admitted: DataFrame) -> DataFrame:
    """How concentrated admitted traffic is: top key and top 1% of keys.

    Keys are ranked by messages, ties by key.  The top-1% sum needs no global
    sort of keys: keys are grouped by their message count (a table no larger
    than the number of distinct counts), and the first ceil(keys / 100) keys
    are read off that histogram in descending count order.
    """
    per_key = admitted.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hits").alias("h")
    )
    overall = per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("n").alias("total_n"),
        F.sum("h").alias("total_h"),
        F.min_by(F.struct("key", "n", "h"), F.struct((-F.col("n")).alias("m"), F.col("key"))).alias("top"),
    )
    k = F.ceil(per_key.agg(F.count(F.lit(1))).scalar() / F.lit(100))
    hist = per_key.groupBy("n").agg(F.count(F.lit(1)).alias("keys_with_n"))
    desc = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(
        "n", "keys_with_n", F.sum("keys_with_n").over(desc).alias("cum_keys")
    )
    # Keys taken from each count level: all of it until k is reached.
    taken = F.greatest(
        F.lit(0), F.least(F.col("keys_with_n"), k - (F.col("cum_keys") - F.col("keys_with_n")))
    )
    top1pct_n = cum.agg(F.coalesce(F.sum(taken * F.col("n")), F.lit(0))).scalar()
    return overall.withColumn("top1pct_n", top1pct_n).select(
        F.col("keys").cast("bigint").alias("keys"),
        F.col("top.key").alias("top_key"),
        (F.col("top.n") / F.col("total_n")).cast("double").alias("top_message_share"),
        (F.col("top1pct_n") / F.col("total_n")).cast("double").alias("top1pct_message_share"),
        F.when(F.col("total_h") != 0, F.col("top.h") / F.col("total_h")).cast("double").alias("top_hit_share"),
    )


def client_usage(admitted: DataFrame) -> DataFrame:
    """Admitted messages and hits per decoded request group and client.

    Hits are first summed per raw key, so each distinct key is decoded once;
    keys that decode alike are then summed together.  Keys that do not decode
    form one row with null group and client.
    """
    per_key = admitted.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("hits").alias("hits"),
        F.min("batch_ms").alias("first_batch_ms"),
        F.max("batch_ms").alias("last_batch_ms"),
    )
    group, client = split_key("key")
    g, c = form_decode(group), form_decode(client)
    ok = g.isNotNull() & c.isNotNull()
    decoded = per_key.select(
        F.when(ok, g).alias("request_group"), F.when(ok, c).alias("client_key"),
        "messages", "hits", "first_batch_ms", "last_batch_ms",
    )
    return decoded.groupBy("request_group", "client_key").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.min("first_batch_ms").alias("first_batch_ms"),
        F.max("last_batch_ms").alias("last_batch_ms"),
    )


def window_skew(counts: DataFrame) -> DataFrame:
    """Per tick with a positive count: the keys, their total and the top key's share of it."""
    top = F.min(F.struct((-F.col("count")).alias("neg"), F.col("key")))
    out = counts.where(F.col("count") > 0).groupBy("tick_ms").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("count").alias("total_count"), top.alias("top")
    )
    return out.select(
        "tick_ms", "keys", "total_count", F.col("top.key").alias("top_key"), (-F.col("top.neg")).alias("top_count"),
        (-F.col("top.neg") / F.col("total_count")).alias("top_share"),
    )


def peak_counts(counts: DataFrame) -> DataFrame:
    """Per key: highest count, first tick it was reached, non-zero ticks."""
    out = counts.groupBy("key").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("tick_ms"))).alias("p"),
        _count_if(F.col("count") != 0).alias("active_ticks"),
    )
    return out.select(
        "key", (-F.col("p.neg")).alias("peak_count"), F.col("p.tick_ms").alias("peak_tick_ms"),
        "active_ticks",
    )


def quiet_transitions(counts: DataFrame, settings: MeterSettings) -> DataFrame:
    """Ticks where a key's count falls to zero right after a non-zero tick.

    Each row is also offered to the following tick as its predecessor; one
    aggregation by (key, tick) then sees both, with no join and no sort.
    """
    s = settings.slide_ms
    here = counts.select("key", "tick_ms", F.col("count").alias("cur"), F.lit(None).cast("bigint").alias("prev"))
    ahead = counts.select(
        "key", (F.col("tick_ms") + F.lit(s)).alias("tick_ms"), F.lit(None).cast("bigint").alias("cur"),
        F.col("count").alias("prev"),
    )
    both = here.unionByName(ahead).groupBy("key", "tick_ms").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev")
    )
    return both.where((F.col("cur") == 0) & (F.col("prev") != 0)).select(
        "key", "tick_ms", F.col("prev").alias("previous_count")
    )


def activity_spans(counts: DataFrame, settings: MeterSettings) -> DataFrame:
    """Runs of consecutive non-zero ticks per key, with length, sum and peak.

    Gaps and islands: within a run, ``tick / S - row_number`` is constant.
    The window sorts one key's non-zero ticks, which the time span bounds.
    """
    s = settings.slide_ms
    nonzero = counts.where(F.col("count") != 0)
    by_key = Window.partitionBy("key").orderBy("tick_ms")
    island = F.floor(F.col("tick_ms") / F.lit(s)) - F.row_number().over(by_key)
    return nonzero.withColumn("_island", island).groupBy("key", "_island").agg(
        F.min("tick_ms").alias("start_tick_ms"),
        F.max("tick_ms").alias("end_tick_ms"),
        F.count(F.lit(1)).alias("ticks"),
        F.sum("count").alias("total_count"),
        F.max("count").alias("peak_count"),
    ).drop("_island")


def batch_load(classified: DataFrame) -> DataFrame:
    """Per arrival batch: messages, malformed, stale, admitted, hits, keys."""
    valid = F.col("reason").isNull()
    return classified.groupBy("batch_ms").agg(
        F.count(F.lit(1)).alias("messages"),
        _count_if(~valid).alias("malformed"),
        _count_if(valid & ~F.col("admitted")).alias("stale"),
        _count_if(F.col("admitted")).alias("admitted"),
        _sum_if(F.col("admitted"), "hits").alias("admitted_hits"),
        F.count_distinct(F.when(F.col("admitted"), F.col("msg_key"))).alias("distinct_keys"),
    )


def parse_error_summary(malformed: DataFrame) -> DataFrame:
    """Rejected messages per log partition and reason, with their arrival span."""
    return malformed.groupBy("log_partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
    )


def with_retry_gap(messages: DataFrame, logs: Sequence[DataFrame] = ()) -> DataFrame:
    """Add ``gap_ms``, the time since the previous message with the same key and payload if that makes it a retry; else null.

    ``messages`` holds one row per message, with a key and a payload, of one log.
    """
    return recent_previous(
        messages, ["msg_key", "msg_value"], ["arrival_ms", "log_partition", "log_offset"], RETRY_MS, RETRY_BUCKET_MS, "gap_ms",
        tasks_for(logs) if logs else None,
    )


def producer_retries(messages: DataFrame, logs: Sequence[DataFrame] = ()) -> DataFrame:
    """Messages repeating the previous message's key and payload within a second.

    Messages are grouped by exact (key, payload) and ordered by arrival, then log position.
    ``logs`` are the stored logs that they come from, so that a task gets no more of them in a larger log.
    """
    complete = messages.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())
    return with_retry_gap(complete.select("log_partition", "log_offset", "msg_key", "msg_value", "arrival_ms"), logs).where("gap_ms is not null")


def usage_statement(logs: Sequence[DataFrame]) -> DataFrame:
    """True usage per client and hour of event time: all valid messages of ``logs``, stale ones included, without retries.

    Messages are summed per key and hour before keys are decoded; keys that decode alike
    are summed together, and all that do not decode have a null group and client.
    """
    hour = F.col("event_ms") - F.pmod("event_ms", F.lit(HOUR_MS))
    per_key = []
    for log in logs:
        parsed = with_parse(log.select("log_partition", "log_offset", "msg_key", "msg_value", "arrival_ms")).where("reason is null")
        own = with_retry_gap(distinct_messages(parsed.drop("reason"), logs=[log]), [log]).where("gap_ms is null")
        per_key.append(own.select("msg_key", hour.alias("hour_ms"), "hits"))
    usage = reduce(DataFrame.unionByName, per_key).groupBy("msg_key", "hour_ms").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("hits").cast("decimal(38,0)")).alias("hits"),
    )
    group, client = split_key("msg_key")
    names = usage.select(form_decode(group).alias("g"), form_decode(client).alias("c"), "hour_ms", "messages", "hits")
    known = F.col("g").isNotNull() & F.col("c").isNotNull()
    top = F.lit(LARGEST).cast("decimal(38,0)")
    total = F.sum("hits")
    return names.groupBy(
        F.when(known, F.col("g")).alias("request_group"), F.when(known, F.col("c")).alias("client_key"), "hour_ms"
    ).agg(F.sum("messages").alias("messages"), F.greatest(F.least(total, top), -top - 1).cast("bigint").alias("hits"))


def strict_parse_stops(log: DataFrame) -> DataFrame:
    """Per log partition, where a reader stops that fails on the first malformed message, and what it leaves unread.

    The stops come from the few malformed messages; a second look at the log only
    counts positions before and after them.  Nothing is sorted.
    """
    stops = malformed_messages(log).groupBy("log_partition").agg(F.min(F.struct("log_offset", "reason")).alias("stop"))
    positions = log.select("log_partition", "log_offset").distinct()
    stop = F.col("stop.log_offset")
    return positions.join(stops, "log_partition", "left").groupBy("log_partition", "stop").agg(
        _count_if(stop.isNull() | (F.col("log_offset") < stop)).alias("parsed"), _count_if(F.col("log_offset") > stop).alias("unread")
    ).select("log_partition", "parsed", stop.alias("stop_offset"), "stop.reason", "unread")
