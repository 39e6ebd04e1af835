"""Queries over the message log: reading, parsing, quarantine and traffic reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.operators import messages as msg
from hitmeter.operators import limits, reports, sketches, windows
from hitmeter.plans.counting import DEFAULTS, admitted, hit_counts
from hitmeter.settings import MeterSettings
from hitmeter.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log as wire messages, one row per message, nothing parsed."""
    return msg.read_requests(_log(spark, tables_dir))


def dedupe_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without re-exported copies, ready for replay."""
    return msg.dedupe_log(_log(spark, tables_dir))


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests of every valid message."""
    return msg.parse_requests(_log(spark, tables_dir))


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every rejected message with its reason."""
    return msg.malformed_messages(_log(spark, tables_dir))


def parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per log partition and reason."""
    return reports.parse_error_summary(malformed_messages(spark, tables_dir))


def union_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire messages of the main and edge logs as one bag, tagged by source."""
    return msg.union_requests(
        {"main": _log(spark, tables_dir), "edge": read_table(spark, tables_dir, "edge_log")}
    )


def decode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct key split into decoded request group and client."""
    keys = _log(spark, tables_dir).where(F.col("msg_key").isNotNull()).select(
        F.col("msg_key").alias("key")
    ).distinct()
    return msg.decode_keys(keys)


def encode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway requests encoded as wire messages."""
    return msg.encode_requests(read_table(spark, tables_dir, "gateway_requests"))


def stale_summary(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Admitted and stale messages per key group."""
    return reports.stale_summary(windows.batched_messages(_log(spark, tables_dir), settings), settings)


def future_events(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Messages stamped more than a window ahead of their batch."""
    return reports.future_events(windows.batched_messages(_log(spark, tables_dir), settings), settings)


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, distinct keys and top-key share per log partition."""
    messages = msg.distinct_messages(
        _log(spark, tables_dir).select("log_partition", "log_offset", "msg_key")
    )
    return reports.partition_load(messages)


def log_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that arrived before the previous offset of their partition."""
    messages = msg.distinct_messages(
        _log(spark, tables_dir).select("log_partition", "log_offset", "arrival_ms")
    )
    return reports.log_order_violations(messages)


def key_traffic(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Per key: messages, valid, admitted, admitted hits, arrival span."""
    return reports.key_traffic(reports.classified_messages(_log(spark, tables_dir), settings))


def batch_load(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Per batch interval: messages, malformed, stale, admitted, hits, keys."""
    return reports.batch_load(reports.classified_messages(_log(spark, tables_dir), settings))


def top_keys(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """The 20 keys with most admitted hits."""
    return reports.top_keys(admitted(spark, tables_dir, settings), 20)


def hot_key_share(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Share of admitted traffic held by the top key and the top 1% of keys."""
    return reports.hot_key_share(admitted(spark, tables_dir, settings))


def client_usage(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Billing view: admitted messages and hits per request group and client."""
    return reports.client_usage(admitted(spark, tables_dir, settings))


def lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages and hits per key group and delivery-lag band."""
    return reports.lag_histogram(parse_requests(spark, tables_dir))


def producer_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages repeating the previous key and payload within one second."""
    log = _log(spark, tables_dir)
    return reports.producer_retries(msg.dedupe_log(log), [log])


def limit_impact(
    spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS, candidates: Sequence[int] = (10, 30, 100, 300, 1000, 3000)
) -> DataFrame:
    """What each of several rate limits would do to the keys of every request group."""
    return limits.limit_impact(hit_counts(spark, tables_dir, settings), candidates)


def strict_parse_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where strict parsing would stop in each log partition, and what it leaves unread."""
    return reports.strict_parse_stops(_log(spark, tables_dir))


def group_counts(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Window counts rolled up to decoded request groups per tick."""
    return reports.group_counts(hit_counts(spark, tables_dir, settings))


def window_skew_report(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Per tick, the share of all window counts held by the top key, to size the salting of store writes."""
    return reports.window_skew(hit_counts(spark, tables_dir, settings))


def peak_counts(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Per key: peak count, its first tick and the non-zero ticks."""
    return reports.peak_counts(hit_counts(spark, tables_dir, settings))


def quiet_transitions(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Ticks where a key's count drops to zero, the moment its document goes."""
    return reports.quiet_transitions(hit_counts(spark, tables_dir, settings), settings)


def activity_spans(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Runs of consecutive non-zero ticks per key."""
    return reports.activity_spans(hit_counts(spark, tables_dir, settings), settings)


def heavy_hitters_approx(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Keys with at least 0.1% of admitted messages."""
    return sketches.heavy_hitters(admitted(spark, tables_dir, settings), 0.001)


def active_keys_approx(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Distinct non-zero keys per key group and tick."""
    return sketches.active_keys_estimate(hit_counts(spark, tables_dir, settings))


def lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery-lag percentiles per key group."""
    return sketches.lag_quantiles(parse_requests(spark, tables_dir))


def count_quantiles_approx(spark: SparkSession, tables_dir: str, settings: MeterSettings = DEFAULTS) -> DataFrame:
    """Percentiles of non-zero window counts per tick."""
    return sketches.count_quantiles(hit_counts(spark, tables_dir, settings))
