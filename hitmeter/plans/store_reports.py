"""Queries over the count store: its change feed and its snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitmeter.operators import state
from hitmeter.sources.tables import read_table

# The time of the store snapshot, 2024-03-04 12:00:00 UTC, and the report
# times the store queries use by default (one hour later, and a stop of the
# writer at 12:40 read five seconds later).
SNAPSHOT_MS = 1_709_553_600_000
REPORT_MS = 1_709_557_200_000
OUTAGE_MS = 1_709_556_000_000
AFTER_OUTAGE_MS = 1_709_556_005_000
DIFF_AFTER_MS = 1_709_556_060_000
SOON_MS = 1_709_553_604_000


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_changes")


def state_as_of(spark: SparkSession, tables_dir: str, at_ms: int = REPORT_MS) -> DataFrame:
    """Documents a reader sees at ``at_ms``, replayed from the change feed."""
    return state.state_as_of(_changes(spark, tables_dir), at_ms)


def state_after_outage(
    spark: SparkSession, tables_dir: str, outage_ms: int = OUTAGE_MS, at_ms: int = AFTER_OUTAGE_MS
) -> DataFrame:
    """Documents seen at ``at_ms`` when the writer stopped after ``outage_ms``."""
    return state.state_as_of(_changes(spark, tables_dir), at_ms, applied_through_ms=outage_ms)


def state_diff(
    spark: SparkSession, tables_dir: str, before_ms: int = OUTAGE_MS, after_ms: int = DIFF_AFTER_MS
) -> DataFrame:
    """Documents added, removed or changed between two times."""
    return state.state_diff(_changes(spark, tables_dir), before_ms, after_ms)


def live_docs_per_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible documents and their total count at every tick."""
    return state.live_docs_per_tick(_changes(spark, tables_dir))


def store_write_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes per tick: upserts, deletes, replays and distinct documents."""
    return state.store_write_load(_changes(spark, tables_dir))


def store_write_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the delay between its count ticks and the store writes that carry them."""
    return state.write_lag(_changes(spark, tables_dir), read_table(spark, tables_dir, "store_writes"))


def store_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick, how far late, failed and disordered writes made the store differ from the documents due."""
    return state.store_accuracy(_changes(spark, tables_dir), read_table(spark, tables_dir, "store_writes"))


def cross_site_counts(spark: SparkSession, tables_dir: str, at_ms: int = SOON_MS) -> DataFrame:
    """Each key's count over all sites, as readers of the store see it at ``at_ms``."""
    store = state.merge_snapshot(read_table(spark, tables_dir, "store_docs"), _changes(spark, tables_dir), at_ms)
    return state.cross_site_counts(store, at_ms)


def redundant_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays and deletes of absent documents."""
    return state.redundant_writes(_changes(spark, tables_dir))


def compact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest change of every document."""
    return state.compact_changes(_changes(spark, tables_dir))


def change_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with different writes for one tick, and the winning write."""
    return state.change_conflicts(_changes(spark, tables_dir))


def expired_docs(spark: SparkSession, tables_dir: str, snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Snapshot documents that expired but are still listed."""
    return state.expired_docs(read_table(spark, tables_dir, "store_docs"), snapshot_ms)


def read_store(spark: SparkSession, tables_dir: str, snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """The snapshot with key, site, count and reader visibility per document."""
    return state.read_store(read_table(spark, tables_dir, "store_docs"), snapshot_ms)
