"""Approximate reports against brute-force answers computed from exact rows."""

import math

from pyspark.sql import functions as F

from hitmeter.plans import counting, log_reports


def test_heavy_hitters(spark, small):
    adm = counting.admitted(spark, small)
    exact = {r.key: r.n for r in adm.groupBy("key").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.key: r.est_messages for r in log_reports.heavy_hitters_approx(spark, small).collect()}
    for key, n in exact.items():
        if n >= 0.001 * total:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.0005 * total
        assert abs(est - exact[key]) <= 0.0005 * total


def _rank_ok(values, reported, q):
    """The reported value holds a rank within 1% of q, or - when no rank of a
    small group is that close - it is the nearest-rank value ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    if any(abs(r / n - q) <= 0.01 for r in range(1, n + 1)):
        ranks = [i + 1 for i, v in enumerate(values) if v == reported]
        return any(abs(r / n - q) <= 0.01 for r in ranks)
    return reported == values[math.ceil(q * n) - 1]


def test_lag_quantiles(spark, small):
    parsed = log_reports.parse_requests(spark, small)
    lags = {}
    for r in parsed.select(F.substring_index("key", ":", 1).alias("g"), (F.col("arrival_ms") - F.col("event_ms")).alias("lag")).collect():
        lags.setdefault(r.g, []).append(r.lag)
    got = log_reports.lag_quantiles_approx(spark, small).collect()
    assert len(got) == len(lags)
    for r in got:
        vals = lags[r.key_group]
        assert r.messages == len(vals)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, v, q)


def test_count_quantiles_and_active_keys(spark, tiny):
    counts = counting.hit_counts(spark, tiny).where(F.col("count") != 0).collect()
    per_tick, per_group = {}, {}
    for r in counts:
        per_tick.setdefault(r.tick_ms, []).append(r["count"])
        per_group.setdefault((r.key.split(":", 1)[0], r.tick_ms), set()).add(r.key)
    got = log_reports.count_quantiles_approx(spark, tiny).collect()
    assert len(got) == len(per_tick)
    for r in got:
        assert r.keys == len(per_tick[r.tick_ms])
        assert _rank_ok(per_tick[r.tick_ms], r.p50_count, 0.5)
        assert _rank_ok(per_tick[r.tick_ms], r.p99_count, 0.99)
    est = {(r.key_group, r.tick_ms): r.est_keys for r in log_reports.active_keys_approx(spark, tiny).collect()}
    assert set(est) == set(per_group)
    for k, keys in per_group.items():
        n = len(keys)
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n)
    assert all(not math.isnan(v) for v in est.values())
