"""Jobs that write: publishing, replaying the log into the store, merging.

Each job writes below a fresh run folder under the session's checkpoint
folder (see :mod:`hitmeter.sources.workspace`) and returns what it wrote, read
back from storage, so that the result is what a downstream reader would get.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitmeter.operators import messages as msg
from hitmeter.operators import reports, state, windows
from hitmeter.operators.generate import generate_requests
from hitmeter.operators.limits import limited_requests
from hitmeter.plans.counting import DEFAULTS
from hitmeter.plans.load import settings_reason
from hitmeter.plans.store_reports import REPORT_MS, SNAPSHOT_MS
from hitmeter.settings import HITS_PER_WINDOW, MeterSettings
from hitmeter.sources import store as store_sink
from hitmeter.sources.folders import VersionedTable, publish_messages, read_messages
from hitmeter.sources.tables import CHANGES_SCHEMA, COUNTS_SCHEMA, DOCS_SCHEMA, read_table
from hitmeter.sources.workspace import run_folder

_CHANGE_LOG_SCHEMA = T.StructType([f for f in CHANGES_SCHEMA.fields if f.name != "change_seq"])


def publish_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway requests encoded and published to a folder partitioned by key."""
    folder = run_folder(spark, "publish_requests")
    wire = msg.encode_requests(read_table(spark, tables_dir, "gateway_requests"), keep=())
    publish_messages(wire, f"{folder}/messages")
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
                           T.StructField("arrival_ms", T.LongType())])
    return read_messages(spark, f"{folder}/messages", schema).drop("log_partition")


def gateway_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate gateway requests, quarantine incomplete ones, publish the rest."""
    folder = run_folder(spark, "gateway_publish_job")
    requests = read_table(spark, tables_dir, "gateway_requests")
    msg.incomplete_requests(requests).select("request_id", "reason").write.parquet(f"{folder}/quarantine")
    publish_messages(msg.encode_requests(requests), f"{folder}/messages")
    schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("key", T.StringType()),
                           T.StructField("value", T.StringType()), T.StructField("arrival_ms", T.LongType())])
    return read_messages(spark, f"{folder}/messages", schema).drop("log_partition")


def limit_requests_job(
    spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS, limit: int = HITS_PER_WINDOW
) -> DataFrame:
    """Decide for every gateway request whether its key's rate limit refuses it; incomplete requests go to quarantine."""
    folder = run_folder(spark, "limit_requests_job")
    requests = read_table(spark, tables_dir, "gateway_requests")
    msg.incomplete_requests(requests).select("request_id", "reason").write.parquet(f"{folder}/quarantine")
    admitted = windows.admitted_messages(read_table(spark, tables_dir, "request_log"), settings)
    return limited_requests(msg.encode_requests(requests), admitted, settings, limit)


def usage_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State each client's usage per hour over both message sources; malformed messages go to quarantine."""
    folder = run_folder(spark, "usage_statement_job")
    logs = {name: read_table(spark, tables_dir, name) for name in ("request_log", "edge_log")}
    for name, log in logs.items():
        msg.malformed_messages(log).write.parquet(f"{folder}/quarantine/source={name}")
    return reports.usage_statement(list(logs.values()))


def stress_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate every profile's traffic, encode it and publish it by key."""
    folder = run_folder(spark, "stress_traffic_job")
    requests = generate_requests(read_table(spark, tables_dir, "load_profiles"))
    publish_messages(msg.encode_requests(requests, keep=("profile_id",)), f"{folder}/messages")
    schema = T.StructType([T.StructField("profile_id", T.LongType()), T.StructField("key", T.StringType()),
                           T.StructField("value", T.StringType()), T.StructField("arrival_ms", T.LongType())])
    return read_messages(spark, f"{folder}/messages", schema).drop("log_partition")


def replay_log(log: DataFrame, folder: str, settings: MeterSettings) -> DataFrame:
    """Replay a stored log into the store: quarantine, change log, final store.

    Writes ``quarantine`` (malformed messages with reasons), ``changes`` (one
    upsert or delete per key and tick) and the store table as it stands after
    the last tick.  Returns the change log read back.
    """
    msg.malformed_messages(log).write.parquet(f"{folder}/quarantine")
    counts = windows.hit_counts(windows.admitted_messages(log, settings), settings, logs=[log])
    state.state_changes(counts, settings).write.parquet(f"{folder}/changes")
    changes = log.sparkSession.read.schema(_CHANGE_LOG_SCHEMA).parquet(f"{folder}/changes")
    table = store_sink.StoreTable(log.sparkSession, f"{folder}/store")
    store_sink.write_state(changes, table, 0)
    return changes


def meter_replay_job(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Replay the stored message log in batch into the store's change log."""
    return replay_log(read_table(spark, tables_dir, "request_log"), run_folder(spark, "meter_replay_job"), settings)


def site_changes(log: DataFrame, sites: DataFrame) -> DataFrame:
    """Store changes of every enabled site with valid settings (``site``, ``slide_ms``, ``window_ms``).

    Messages are counted once for each different pair of slide and window, in
    one aggregation; the counts are then handed to all sites that use the pair.
    """
    usable = sites.where(F.col("enabled") & F.col("site").isNotNull() & settings_reason().isNull())
    usable = usable.select("site", "slide_ms", "window_ms")
    pairs = usable.select("slide_ms", "window_ms").distinct()
    parsed = msg.distinct_messages(msg.parse_valid(log), logs=[log]).drop("log_partition", "log_offset")
    slide, window = F.col("slide_ms"), F.col("window_ms")
    batched = parsed.crossJoin(F.broadcast(pairs)).withColumn("batch_ms", F.col("arrival_ms") - F.pmod("arrival_ms", slide) + slide)
    admitted = batched.where(F.col("event_ms") > F.col("batch_ms") - window)
    counts = windows.counts_at_ticks(admitted, slide, window, 3 * window - 2 * slide, by=("slide_ms", "window_ms"), logs=[log])
    ttl = F.floor(window / 1000) * 1000
    return state.changes_from_counts(counts.join(usable, ["slide_ms", "window_ms"]), ttl, F.col("site"), keep=("site",))


@contextmanager
def one_file_per_site(spark: SparkSession) -> Iterator[None]:
    """Let a task write to the files of up to 32 sites at a time, instead of sorting all its rows by site first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, "32")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def site_meter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store changes for every enabled site with valid settings, one log per site."""
    folder = run_folder(spark, "site_meter_job")
    changes = site_changes(read_table(spark, tables_dir, "request_log"), read_table(spark, tables_dir, "meter_sites"))
    with one_file_per_site(spark):
        changes.write.partitionBy("site").parquet(f"{folder}/changes")
    schema = T.StructType(list(_CHANGE_LOG_SCHEMA.fields) + [T.StructField("site", T.StringType())])
    return spark.read.schema(schema).parquet(f"{folder}/changes").select(
        "site", "doc_key", "tick_ms", "op", "doc", "expires_ms"
    )


def store_apply_job(
    spark: SparkSession, tables_dir: str, at_ms: int = REPORT_MS, snapshot_ms: int = SNAPSHOT_MS
) -> DataFrame:
    """Merge the change feed into the snapshot; write the store seen at ``at_ms``."""
    del snapshot_ms  # every change is later than the snapshot
    table = VersionedTable(spark, f"{run_folder(spark, 'store_apply_job')}/store", DOCS_SCHEMA)
    merged = state.merge_snapshot(
        read_table(spark, tables_dir, "store_docs"), read_table(spark, tables_dir, "store_changes"), at_ms
    )
    table.write(merged, 1)
    table.write(merged, 1)
    return table.read()


def write_state(
    spark: SparkSession, tables_dir: str, at_ms: int = REPORT_MS, batches: int = 4,
    settings: MeterSettings = DEFAULTS,
) -> DataFrame:
    """Apply the counting job's changes to a store table, batch by batch.

    The changes are written once (cutting the lineage), split into
    ``batches`` tick ranges up to ``at_ms``, and applied in tick order, one by
    one; the last batch is applied twice, since a replay leaves the table
    unchanged.  Returns the documents that the table holds then.
    """
    folder = run_folder(spark, "write_state")
    log = read_table(spark, tables_dir, "request_log")
    counts = windows.hit_counts(windows.admitted_messages(log, settings), settings, logs=[log])
    state.state_changes(counts, settings).where(F.col("tick_ms") <= at_ms).write.parquet(f"{folder}/changes")
    changes = spark.read.schema(_CHANGE_LOG_SCHEMA).parquet(f"{folder}/changes")
    bounds = changes.agg(F.min("tick_ms"), F.max("tick_ms")).first()
    table = store_sink.StoreTable(spark, f"{folder}/store")
    if bounds[0] is None:
        return table.read()
    lo, hi = bounds[0], bounds[1] + 1
    step = -(-(hi - lo) // batches)
    for b in range(batches):
        part = changes.where((F.col("tick_ms") >= lo + b * step) & (F.col("tick_ms") < lo + (b + 1) * step))
        store_sink.write_state(part, table, b)
    store_sink.write_state(part, table, batches - 1)
    return table.read()


def write_state_with(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Deliver every change to a file-backed writer per partition; read it back."""
    folder = run_folder(spark, "write_state_with")
    log = read_table(spark, tables_dir, "request_log")
    counts = windows.hit_counts(windows.admitted_messages(log, settings), settings, logs=[log])
    changes = state.state_changes(counts, settings)
    target = folder.removeprefix("file:")
    store_sink.write_state_with(changes, lambda: store_sink.JsonLinesWriter(target))
    return spark.read.schema(_CHANGE_LOG_SCHEMA).json(f"{folder}/epoch=0")


def merge_counts(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh counts into a counts table keyed by (key, tick_ms).

    Fresh rows insert or replace; existing rows without a fresh row stay.
    Both sides are keyed by (key, tick), so the anti-join has no hot key.
    """
    kept = existing.join(fresh.select("key", "tick_ms"), ["key", "tick_ms"], "left_anti")
    return fresh.select("key", "tick_ms", "count").unionByName(kept.select("key", "tick_ms", "count"))


def counts_merge_job(
    spark: SparkSession, tables_dir: str, counts_table: str, settings: MeterSettings = DEFAULTS
) -> DataFrame:
    """Recount the whole log and merge into the counts table at ``counts_table``.

    ``counts_table`` is a versioned table root; the merge becomes the next
    version and is returned read back.  Running it again on the same input
    writes an identical version.
    """
    table = VersionedTable(spark, counts_table, COUNTS_SCHEMA)
    done = table.versions()
    log = read_table(spark, tables_dir, "request_log")
    fresh = windows.hit_counts(windows.admitted_messages(log, settings), settings, logs=[log])
    merged = merge_counts(table.read(), fresh)
    version = (done[-1] + 1) if done else 0
    table.write(merged, version)
    return table.read(version)
