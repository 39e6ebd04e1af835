"""Jobs that write: store tables, message folders, per-site change logs."""

import os
import random

from pyspark.sql import functions as F

from hitmeter.functions.codec import form_decode
from hitmeter.operators import reports, sketches, state, windows
from hitmeter.operators.messages import dedupe_log, encode_requests, parse_requests
from hitmeter.settings import MeterSettings, settings_problem
from hitmeter.plans import jobs, store_reports
from hitmeter.sources.tables import DOCS_SCHEMA, LOG_SCHEMA


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_site_meter_job_per_site_settings(spark, tiny):
    out = jobs.site_meter_job(spark, tiny).cache()
    log = spark.read.parquet(f"{tiny}/request_log.parquet")
    usable = {
        r.site: MeterSettings(r.slide_ms, r.window_ms, r.site)
        for r in spark.read.parquet(f"{tiny}/meter_sites.parquet").where("enabled").collect()
        if settings_problem(r.slide_ms, r.window_ms) is None
    }
    assert {r.site for r in out.select("site").distinct().collect()} == set(usable)
    for site, settings in usable.items():
        counts = windows.hit_counts(windows.admitted_messages(log, settings), settings)
        assert same(out.where(F.col("site") == site).drop("site"), state.state_changes(counts, settings)), site


def test_values_at_the_edges(spark):
    lags = spark.createDataFrame([("g:c", -(2**63) + 5, 1000, 1), ("g:c", 900, 1000, 1)], "key string, event_ms long, arrival_ms long, hits long")
    assert {r.band for r in reports.lag_histogram(lags).collect()} >= {"over_1h"}
    assert sketches.lag_quantiles(lags).first().p99_ms == 2**63 - 1
    texts = spark.createDataFrame([("%EF%BF%BD",), ("a%ef%bf%bd",), ("%FF",), ("%EF%BF%BD%FF",)], "c string")
    assert [r[0] for r in texts.select(form_decode("c")).collect()] == ["\ufffd", "a\ufffd", None, None]
    docs = spark.createDataFrame([("a\nb:hq", '{"count":1}', None)], DOCS_SCHEMA)
    assert state.read_store(docs, 0).select("key", "site").first() == ("a\nb", "hq")


def test_usage_statement_against_plain_counting(spark):
    """Retries across the ends of time buckets, copies, stale and malformed messages, keys that decode alike."""
    rng = random.Random(8)
    logs = []
    for _ in range(2):
        rows = []
        for i in range(600):
            key = rng.choice(["g:a+b", "g:a%20b", "G:x", "nocolon", "g:%ZZ", "g:", None])
            value = rng.choice([f"{rng.randrange(3)}{rng.choice('09')}00000,{rng.choice([1, -3, 2**62])}"] * 5 + ["5", "x,1", None])
            arrival = rng.choice([59_000, 60_000, 120_000, 3_600_000]) + rng.randrange(-1500, 1500, 250)
            rows.append((i % 3, i, key, value, arrival))
        logs.append(rows + rows[::7])
    expected = {}
    for rows in logs:
        last = {}
        for part, offset, key, value, arrival in sorted(set(rows), key=lambda r: (r[4], r[0], r[1])):
            before, last[key, value] = last.get((key, value)), arrival
            if key is None or value is None or value in ("5", "x,1") or (before is not None and arrival - before <= 1000):
                continue
            event, hits = map(int, value.split(","))
            client = {"g:a+b": ("g", "a b"), "g:a%20b": ("g", "a b"), "G:x": ("G", "x"), "g:": ("g", "")}.get(key, (None, None))
            entry = expected.setdefault((*client, event // 3_600_000 * 3_600_000), [0, 0])
            entry[0] += 1
            entry[1] += hits
    got = reports.usage_statement([spark.createDataFrame(rows, LOG_SCHEMA) for rows in logs]).collect()
    assert {(r.request_group, r.client_key, r.hour_ms): [r.messages, r.hits] for r in got} == {
        k: [n, min(max(h, -(2**63)), 2**63 - 1)] for k, (n, h) in expected.items()
    }


def test_usage_statement_job_leaves_out_retries_and_malformed_messages(spark, tiny):
    usage = jobs.usage_statement_job(spark, tiny)
    messages = 0
    for name in ("request_log", "edge_log"):
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{tiny}/{name}.parquet")
        valid = parse_requests(log)
        retries = reports.producer_retries(dedupe_log(log)).join(valid, ["log_partition", "log_offset"], "left_semi")
        messages += valid.count() - retries.count()
    assert usage.agg(F.sum("messages")).first()[0] == messages
    assert usage.groupBy("request_group", "client_key", "hour_ms").count().where("count > 1").isEmpty()


def test_publish_round_trip_keeps_keys_together(spark, tiny):
    out = jobs.publish_requests(spark, tiny)
    encoded = encode_requests(spark.read.parquet(f"{tiny}/gateway_requests.parquet"), keep=())
    assert same(out, encoded)


def test_store_apply_job_is_repeatable(spark, tiny):
    a = jobs.store_apply_job(spark, tiny)
    b = jobs.store_apply_job(spark, tiny)
    assert same(a, b)
    docs = {r.doc_key for r in a.collect()}
    live = {r.doc_key for r in store_reports.state_as_of(spark, tiny).collect()}
    assert live <= docs
