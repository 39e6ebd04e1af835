"""Decoded keys and the reports built on them, against a plain-Python decoder."""

import re

from hitmeter.plans import counting, log_reports

_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def py_decode(part):
    if part is None or _ESCAPE.search(part):
        return None
    out, i = bytearray(), 0
    while i < len(part):
        ch = part[i]
        if ch == "%":
            out.append(int(part[i + 1:i + 3], 16))
            i += 3
            continue
        out.extend(b" " if ch == "+" else ch.encode("utf-8"))
        i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return None


def py_split(key):
    if ":" not in key:
        return None, None
    group, client = key.split(":", 1)
    return py_decode(group), py_decode(client)


def test_decode_keys(spark, small):
    got = {r.key: (r.request_group, r.client_key) for r in log_reports.decode_keys(spark, small).collect()}
    keys = [r.msg_key for r in spark.read.parquet(f"{small}/request_log.parquet").select("msg_key").distinct().collect()]
    keys = [k for k in keys if k is not None]
    assert set(got) == set(keys)
    for k in keys:
        assert got[k] == py_split(k), k


def test_client_usage_and_group_counts(spark, tiny):
    adm = counting.admitted(spark, tiny).collect()
    want = {}
    for r in adm:
        g, c = py_split(r.key)
        g, c = (g, c) if g is not None and c is not None else (None, None)
        m, h, lo, hi = want.get((g, c), (0, 0, None, None))
        want[(g, c)] = (m + 1, h + r.hits, r.batch_ms if lo is None else min(lo, r.batch_ms),
                        r.batch_ms if hi is None else max(hi, r.batch_ms))
    got = {(r.request_group, r.client_key): (r.messages, r.hits, r.first_batch_ms, r.last_batch_ms)
           for r in log_reports.client_usage(spark, tiny).collect()}
    assert got == want

    counts = counting.hit_counts(spark, tiny).collect()
    groups = {}
    for r in counts:
        g = py_split(r.key)[0]
        tot, n, nz = groups.get((g, r.tick_ms), (0, 0, 0))
        groups[(g, r.tick_ms)] = (tot + r["count"], n + 1, nz + (r["count"] != 0))
    got = {(r.request_group, r.tick_ms): (r.total_count, r.keys, r.nonzero_keys)
           for r in log_reports.group_counts(spark, tiny).collect()}
    assert got == groups


def test_read_store(spark, small):
    docs = spark.read.parquet(f"{small}/store_docs.parquet").collect()
    from hitmeter.plans import store_reports
    got = {r.doc_key: r for r in store_reports.read_store(spark, small).collect()}
    assert len(got) == len(docs)
    for d in docs:
        r = got[d.doc_key]
        key, _, site = d.doc_key.rpartition(":")
        assert r.key == key and r.site == py_decode(site)
        m = re.fullmatch(r'[ \t\n\r]*\{[ \t\n\r]*"count"[ \t\n\r]*:[ \t\n\r]*(-?(?:0|[1-9][0-9]*))[ \t\n\r]*\}[ \t\n\r]*', d.doc)
        assert r["count"] == (int(m.group(1)) if m else None)
        assert r.live == (d.expires_ms is None or d.expires_ms > 1709553600000)
