"""Streaming hit counts, window sums, change log, quarantine, totals and load.

Plan of the counter, per micro-batch:

1. messages of one or more logs, plus clock rows, carry ``_ts``, the arrival
   time as a timestamp; only clock rows move the watermark, so no message is
   late because of others that were read before it;
2. copies of a message are dropped within the watermark
   (``dropDuplicatesWithinWatermark`` on source and log position, so the
   de-duplication state expires instead of growing for ever);
3. payloads are parsed, batches assigned and stale messages dropped, all
   stateless;
4. hits are summed per key and batch first, so that state holds one row for
   them however many messages they are and however far the clock is behind;
5. closed batches meet in a second windowed aggregation: window ``3W - S``
   sliding by ``S``; a window ending at tick ``t`` holds exactly the batches
   that show at ``t``, and hits count only for batches in ``(t - W, t]``.  Append
   mode emits a tick once the watermark passes it, final, in the same micro-batch
   as the batch that it closes.  Where ticks need not be written one by one, as when
   a stored log is replayed, windows are longer and slide by several ticks at once.

Clock rows are removed *after* the copies: filtering them earlier would stop
the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.functions.payload import reject_reason
from hitmeter.functions.sums import capped, split_hits
from hitmeter.operators.messages import parse_valid, with_parse
from hitmeter.operators.state import changes_from_counts
from hitmeter.operators.windows import assign_batches, batch_of, drop_stale
from hitmeter.settings import MeterSettings

CLOCK_SOURCE = "__clock__"
# Messages get a watermark this far behind them, which the clock's always passes.
NEVER = "36500 days"
# Old state is of no use once the next micro-batches are complete, nor are shuffled rows after their own.
_CLOCKED = {
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.streaming.minBatchesToRetain": "2",
    "spark.sql.streaming.stateStore.maintenanceInterval": "15s",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def clock_decides(spark: SparkSession) -> Iterator[None]:
    """Start queries on clocked messages inside this block.

    Their watermark is then the latest of the clock's and the messages' own.  A
    query keeps the policy it was first started with in its checkpoint.

    State is dealt to one task for each core at most.  Every part of it writes files of its
    own in every micro-batch, even without rows, which soon takes longer than the counting.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = _CLOCKED | {"spark.sql.shuffle.partitions": str(parts)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _ms(duration_ms: int) -> str:
    return f"{duration_ms} milliseconds"


def tag_source(log: DataFrame, source: str) -> DataFrame:
    """Log rows with their source name, the first part of the message id."""
    return log.select(
        F.lit(source).alias("source"), "log_partition", "log_offset", "msg_key", "msg_value", "arrival_ms"
    )


def clock_rows(clock: DataFrame) -> DataFrame:
    """Clock ticks (column ``clock_ms``) shaped like log rows."""
    return clock.select(
        F.lit(CLOCK_SOURCE).alias("source"),
        F.lit(-1).cast("int").alias("log_partition"),
        F.col("clock_ms").alias("log_offset"),
        F.lit(None).cast("string").alias("msg_key"),
        F.lit(None).cast("string").alias("msg_value"),
        F.col("clock_ms").alias("arrival_ms"),
    )


def clocked_messages(logs: list[DataFrame], clock: DataFrame) -> DataFrame:
    """Union of tagged logs and clock rows, watermarked by the clock and without copies.

    The clock must stay behind messages in transit: what arrives before the
    clock's time but is read after it has passed is dropped.
    """
    rows = logs[0]
    for other in logs[1:]:
        rows = rows.unionByName(other)
    stamp = F.timestamp_millis("arrival_ms")
    ticks = clock_rows(clock).withColumn("_ts", stamp).withWatermark("_ts", _ms(0))
    # The clock comes first: the union takes over its watermark delay.
    rows = ticks.unionByName(rows.withColumn("_ts", stamp).withWatermark("_ts", NEVER))
    return rows.withColumn("_clock", F.col("source") == F.lit(CLOCK_SOURCE)).dropDuplicatesWithinWatermark(
        ["source", "log_partition", "log_offset"]
    )


def _parsed(rows: DataFrame, settings: MeterSettings) -> DataFrame:
    return with_parse(rows).withColumn("batch_ms", batch_of("arrival_ms", settings.slide_ms))


def _tick(window_col: str = "window") -> Column:
    return F.unix_millis(F.col(f"{window_col}.end"))


def _batch_sums(rows: DataFrame, settings: MeterSettings) -> DataFrame:
    """Admitted hits per key and closed batch, in two parts (see :func:`split_hits`)."""
    high, low = split_hits(F.col("hits"))
    return (
        stream_admitted(rows, settings)
        .groupBy("key", F.window("_ts", _ms(settings.slide_ms)).alias("batch"))
        .agg(F.sum(high).alias("high"), F.sum(low).alias("low"))
    )


def _at_ticks(
    batches: DataFrame, shown_ms: int, settings: MeterSettings, ticks_at_once: int, **held: Callable[[Column, Column], Column]
) -> DataFrame:
    """Sums at every tick less than ``shown_ms`` after a batch, each over the batches that it holds at the tick.

    State keeps a batch's sums once for each group of ticks that it reaches, not for each tick.
    """
    s = settings.slide_ms
    group_ms = ticks_at_once * s
    grouped = batches.select(
        "key", F.struct(_tick("batch").alias("batch_ms"), "high", "low").alias("sums"),
        F.window(F.window_time("batch"), _ms(shown_ms + group_ms - s), _ms(group_ms)).alias("window"),
    ).groupBy("key", "window").agg(F.collect_list("sums").alias("sums"))
    last, slide = _tick(), F.lit(s).cast("bigint")

    def reached(batch: Column) -> Column:
        return F.sequence(F.greatest(batch["batch_ms"], last - group_ms + s), F.least(batch["batch_ms"] + shown_ms - s, last), slide)

    def total(tick: Column, holds: Callable[[Column, Column], Column]) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.when(alone, F.when(holds(first["batch_ms"], tick), capped(first["high"], first["low"])).otherwise(zero)).otherwise(F.aggregate(
            F.filter("sums", lambda batch: holds(batch["batch_ms"], tick)),
            F.struct(zero.alias("high"), zero.alias("low")),
            lambda held, batch: F.struct((held["high"] + batch["high"]).alias("high"), (held["low"] + batch["low"]).alias("low")),
            lambda held: capped(held["high"], held["low"]),
        ))

    # Most keys have a single batch in a group, which needs no functions over arrays.
    alone, first = F.size("sums") == 1, F.get("sums", F.lit(0))
    ticks = F.when(alone, reached(first)).otherwise(F.array_distinct(F.flatten(F.transform("sums", reached))))
    return grouped.select("key", "sums", F.explode(ticks).alias("tick_ms")).select(
        "key", "tick_ms", *(total(F.col("tick_ms"), holds).alias(name) for name, holds in held.items())
    )


def stream_hit_counts(rows: DataFrame, settings: MeterSettings, ticks_at_once: int = 1) -> DataFrame:
    """Hit counts with explicit zeros from clocked messages (append mode).

    ``ticks_at_once`` ticks are written together, when the clock has passed the last of
    them: the more they are, the less state there is to keep, and the later the first comes.
    """
    s, w = settings.slide_ms, settings.window_ms
    return _at_ticks(
        _batch_sums(rows, settings), 3 * w - s, settings, ticks_at_once,
        count=lambda batch, tick: (batch > tick - w) & (batch <= tick),
    )


def stream_window_sums(rows: DataFrame, settings: MeterSettings, ticks_at_once: int = 1) -> DataFrame:
    """Trailing-window sums at ticks whose window holds a message (append mode)."""
    w = settings.window_ms
    return _at_ticks(
        _batch_sums(rows, settings), w, settings, ticks_at_once, count=lambda batch, tick: (batch > tick - w) & (batch <= tick)
    )


def stream_limit_notices(rows: DataFrame, settings: MeterSettings, limit: int, ticks_at_once: int = 1) -> DataFrame:
    """A notice whenever a key's count reaches ``limit`` (block) or falls below it again (release).

    The batches of a window and one slide more give both the count at a tick and the one
    before it; a key without any of them has 0 at both.  Each notice is final when written.
    """
    s, w = settings.slide_ms, settings.window_ms
    sides = _at_ticks(
        _batch_sums(rows, settings), w + s, settings, ticks_at_once,
        count=lambda batch, tick: (batch > tick - w) & (batch <= tick),
        before=lambda batch, tick: (batch > tick - s - w) & (batch <= tick - s),
    )
    notice = F.when((F.col("count") >= limit) & (F.col("before") < limit), F.lit("block")).when(
        (F.col("count") < limit) & (F.col("before") >= limit), F.lit("release")
    )
    return sides.select("key", "tick_ms", notice.alias("notice"), "count").where("notice is not null")


def stream_change_log(rows: DataFrame, settings: MeterSettings, ticks_at_once: int = 1) -> DataFrame:
    """Store changes of the streaming counts for the settings' site."""
    return changes_from_counts(stream_hit_counts(rows, settings, ticks_at_once), settings.ttl_ms, settings.site)


def stream_quarantine(rows: DataFrame) -> DataFrame:
    """Malformed messages with the reason, each message once."""
    return rows.where(~F.col("_clock")).select(
        "log_partition", "log_offset", "msg_key", "msg_value", "arrival_ms",
        reject_reason("msg_key", "msg_value").alias("reason"),
    ).where(F.col("reason").isNotNull())


def stream_admitted(rows: DataFrame, settings: MeterSettings) -> DataFrame:
    """Admitted messages of the stream (no clock rows): ``_ts``, key, batch_ms, hits."""
    # Clock rows have no key, so they are not valid messages.
    return drop_stale(assign_batches(parse_valid(rows, keep=("_ts",)), settings), settings)


def stream_batch_load(rows: DataFrame, settings: MeterSettings) -> DataFrame:
    """Ingest per arrival batch, emitted once the batch is closed.

    Two chained windowed aggregations: per (batch, key) first, so that the
    count of distinct admitted keys becomes a plain count in the second.
    """
    s, w = settings.slide_ms, settings.window_ms
    parsed = _parsed(rows, settings)
    valid = F.col("reason").isNull()
    admitted = valid & (F.col("event_ms") > F.col("batch_ms") - F.lit(w))
    per_key = parsed.groupBy(F.window("_ts", _ms(s)), "msg_key", "_clock").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~valid, 1)).alias("malformed"),
        F.count(F.when(valid & ~admitted, 1)).alias("stale"),
        F.count(F.when(admitted, 1)).alias("admitted"),
        F.coalesce(F.sum(F.when(admitted, F.col("hits"))), F.lit(0)).alias("admitted_hits"),
    )
    data = F.when(~F.col("_clock"), 1).otherwise(0)
    per_batch = per_key.groupBy("window").agg(
        F.sum(data * F.col("messages")).alias("messages"),
        F.sum(data * F.col("malformed")).alias("malformed"),
        F.sum(data * F.col("stale")).alias("stale"),
        F.sum(data * F.col("admitted")).alias("admitted"),
        F.sum(data * F.col("admitted_hits")).alias("admitted_hits"),
        F.count(F.when(~F.col("_clock") & (F.col("admitted") > 0), 1)).alias("distinct_keys"),
    )
    return per_batch.where(F.col("messages") > 0).select(
        _tick().alias("batch_ms"),
        *[F.col(c).cast("bigint").alias(c) for c in
          ("messages", "malformed", "stale", "admitted", "admitted_hits", "distinct_keys")],
    )


def log_stream(spark: SparkSession, path: str, source: str, schema, max_files_per_trigger: int | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A message log read as a stream with a fixed schema, tagged by source.

    ``fmt="kafka"`` reads a topic instead (``options`` name servers and
    topic): key and value become strings, the record timestamp the arrival.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).load()
        return raw.select(
            F.lit(source).alias("source"),
            F.col("partition").alias("log_partition"),
            F.col("offset").alias("log_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.unix_millis("timestamp").alias("arrival_ms"),
        )
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(location).isFile():
        # A stream reads folders: watch the file's folder for its name.
        reader = reader.option("pathGlobFilter", location.getName())
        path = location.getParent().toString()
    return tag_source(reader.load(path), source)


def file_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Clock ticks read from JSON files in ``folder`` (``{"clock_ms": ...}``)."""
    return spark.readStream.schema("clock_ms bigint").json(folder)
