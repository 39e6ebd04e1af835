"""Counting queries over the message log: batches, admission, window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.operators import messages as msg
from hitmeter.operators import state, windows
from hitmeter.operators.generate import generate_requests
from hitmeter.settings import MeterSettings
from hitmeter.sources.tables import read_table

DEFAULTS = MeterSettings()

# The shared benchmark workload: events counted on 6-hour ticks over a 30-hour
# window, keeping the default window / slide ratio of 5.
EVENTS_SETTINGS = MeterSettings(slide_ms=21_600_000, window_ms=108_000_000)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def assign_batches(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Valid messages stamped with the arrival-time batch they belong to."""
    return windows.batched_messages(_log(spark, tables_dir), settings).select(
        "log_partition", "log_offset", "key", "event_ms", "hits", "arrival_ms", "batch_ms"
    )


def drop_stale(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Admitted messages: event time newer than batch time minus the window."""
    return windows.admitted_messages(_log(spark, tables_dir), settings).select(
        "log_partition", "log_offset", "key", "batch_ms", "hits"
    )


def admitted(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    return windows.admitted_messages(_log(spark, tables_dir), settings)


def hit_counts(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Hits per key and tick over the trailing window, zero rows included."""
    return windows.hit_counts(admitted(spark, tables_dir, settings), settings, logs=[_log(spark, tables_dir)])


def window_sums(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Sliding sums per key at the ticks whose window holds an admitted message."""
    return windows.window_sums(admitted(spark, tables_dir, settings), settings, logs=[_log(spark, tables_dir)])


def active_keys(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """The zero-fill feed: keys active in the trailing two windows, count 0."""
    return windows.active_keys(admitted(spark, tables_dir, settings), settings, logs=[_log(spark, tables_dir)])


def total_hits(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Admitted messages and hits over the whole log."""
    return windows.total_hits(admitted(spark, tables_dir, settings))


def site_keys(spark: SparkSession, tables_dir: str, site: str = "us east") -> DataFrame:
    """Window counts with the store document id of ``site``."""
    return state.site_keys(hit_counts(spark, tables_dir), site)


def state_changes(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Store changes of the counts for the settings' site: delete on 0, else upsert."""
    return state.state_changes(hit_counts(spark, tables_dir, settings), settings)


def events_as_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared events table as keyed requests (benchmark input).

    key = event_type ':' user_id, arrival = whole ms of ts read as UTC,
    event time lagging arrival by -2 h to 34 h, hits in 1..10 for positive
    values.
    """
    ev = read_table(spark, tables_dir, "events")
    arrival = F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    return ev.where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull()
        & F.col("event_type").isNotNull() & F.col("value").isNotNull()
    ).select(
        "event_id",
        F.concat(F.col("event_type"), F.lit(":"), F.col("user_id").cast("string")).alias("key"),
        (arrival - (F.col("event_id") % 37 - 2) * F.lit(3_600_000)).alias("event_ms"),
        (F.floor("value") % 10 + 1).cast("bigint").alias("hits"),
        arrival.alias("arrival_ms"),
    )


def events_hit_counts(
    spark: SparkSession, tables_dir: str, settings: MeterSettings = EVENTS_SETTINGS
) -> DataFrame:
    """The benchmark workload: counts with zeros on the events table."""
    requests = events_as_requests(spark, tables_dir)
    kept = windows.drop_stale(windows.assign_batches(requests, settings), settings)
    return windows.hit_counts(kept, settings)


def gateway_hit_counts(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Counts with zeros straight from gateway request logs, keys encoded."""
    gw = read_table(spark, tables_dir, "gateway_requests")
    wire = msg.encode_requests(gw, keep=("event_ms", "hits"))
    kept = windows.drop_stale(windows.assign_batches(wire, settings), settings)
    return windows.hit_counts(kept, settings)


def stress_end_to_end_counts(
    spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS
) -> DataFrame:
    """Generated traffic published, read back, parsed and counted, per profile.

    The traffic takes the path of a real load test: encoded wire messages are
    published to a message folder, and the counter reads them from there.
    Publishing also cuts the plan, so the seeded hit draw is computed once per
    message rather than once per use of the payload.
    """
    from hitmeter.sources.folders import publish_messages, read_messages
    from hitmeter.sources.workspace import run_folder
    from pyspark.sql import types as T

    folder = f"{run_folder(spark, 'stress_end_to_end_counts')}/messages"
    requests = generate_requests(read_table(spark, tables_dir, "load_profiles"))
    publish_messages(msg.encode_requests(requests, keep=("profile_id",)), folder)
    schema = T.StructType(
        [T.StructField("profile_id", T.LongType()), T.StructField("key", T.StringType()),
         T.StructField("value", T.StringType()), T.StructField("arrival_ms", T.LongType())]
    )
    wire = read_messages(spark, folder, schema)
    parsed = msg.parse_valid(wire, key="key", value="value", keep=("profile_id",))
    kept = windows.drop_stale(windows.assign_batches(parsed, settings), settings)
    return windows.hit_counts(kept, settings, by=("profile_id",))
