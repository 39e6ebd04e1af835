"""Window edges, laws of the counts and a tick-by-tick model."""

import random

import pytest
from pyspark.sql import functions as F

from hitmeter.operators import windows
from hitmeter.operators.messages import dedupe_log
from hitmeter.settings import InvalidSettings, MeterSettings
from tests.model import model_hit_counts

DEFAULTS = MeterSettings()

# Edge cases of the default settings (S = 2 s, W = 10 s), in the parsed schema.
EDGES = [
    ("g:a", 100500, 3, 100600),
    ("g:a", 103000, 4, 103100),
    ("g:stale", 92000, 7, 100600),
    ("g:edge", 92001, 5, 100600),
    ("g:future", 999000, 2, 100600),
    ("g:neg", 100500, 5, 100600),
    ("g:neg", 102500, -5, 102600),
    ("g:tick", 102000, 1, 102000),
]

# Expected counts at ticks 102 .. 130 s; None means no row.
Z = [0] * 8
EXPECTED = {
    "g:a": [3, 7, 7, 7, 7, 4] + Z + [0],
    "g:edge": [5, 5, 5, 5, 5, 0] + Z + [None],
    "g:future": [2, 2, 2, 2, 2, 0] + Z + [None],
    "g:neg": [5, 0, 0, 0, 0, -5] + Z + [0],
    "g:tick": [None, 1, 1, 1, 1, 1] + Z + [0],
}


def edges_df(spark, rows=EDGES):
    return spark.createDataFrame(rows, "key string, event_ms bigint, hits bigint, arrival_ms bigint")


def admitted(df, s=DEFAULTS):
    return windows.drop_stale(windows.assign_batches(df, s), s)


def test_window_edges(spark):
    got = {(r.key, r.tick_ms): r["count"] for r in windows.hit_counts(admitted(edges_df(spark)), DEFAULTS).collect()}
    want = {}
    for key, counts in EXPECTED.items():
        for i, c in enumerate(counts):
            if c is not None:
                want[(key, 102000 + 2000 * i)] = c
    assert len(want) == 72
    assert got == want


def test_stale_threshold_and_tick_arrival(spark):
    rows = {r.key: r.batch_ms for r in admitted(edges_df(spark)).collect()}
    assert "g:stale" not in rows
    assert rows["g:edge"] == 102000
    assert rows["g:tick"] == 104000


def test_window_sums_are_counts_within_one_window(spark):
    adm = admitted(edges_df(spark))
    counts = windows.hit_counts(adm, DEFAULTS)
    sums = windows.window_sums(adm, DEFAULTS)
    batches = adm.select("key", "batch_ms")
    near = counts.join(batches, "key").where(
        (F.col("batch_ms") <= F.col("tick_ms")) & (F.col("tick_ms") < F.col("batch_ms") + DEFAULTS.window_ms)
    ).select("key", "tick_ms", "count").distinct()
    assert sorted(sums.collect()) == sorted(near.collect())


def test_active_keys_lists_each_batch_at_2n_ticks(spark):
    one = edges_df(spark, [("k", 5000, 1, 5000)])
    got = windows.active_keys(admitted(one), DEFAULTS).collect()
    assert sorted(r.tick_ms for r in got) == [6000 + 2000 * i for i in range(10)]
    assert {r["count"] for r in got} == {0}


def test_total_hits(spark):
    row = windows.total_hits(admitted(edges_df(spark))).first()
    assert (row.messages, row.hits) == (7, 15)
    empty = windows.total_hits(admitted(edges_df(spark, [("k", 1, 1, 100000)]))).first()
    assert (empty.messages, empty.hits) == (0, 0)


@pytest.mark.parametrize("slide,window", [(2000, 10000), (1000, 1000), (3000, 9000)])
def test_random_logs_match_model(spark, slide, window):
    rnd = random.Random(slide * 31 + window)
    rows = []
    for _ in range(400):
        a = rnd.randrange(0, 120_000)
        lag = rnd.choice([0, 5, 300, window - 1, window, window + 1, 3 * window, -50_000])
        rows.append((rnd.choice(["a", "b", "c", "A", "a ", ""]), a - lag, rnd.choice([1, 1, 2, 0, -3, 5000]), a))
    s = MeterSettings(slide_ms=slide, window_ms=window)
    got = {(r.key, r.tick_ms): r["count"] for r in windows.hit_counts(admitted(edges_df(spark, rows), s), s).collect()}
    assert got == model_hit_counts(rows, slide, window)
    adm_hits = sum(h for k, e, h, a in rows if e > (a // slide + 1) * slide - window)
    assert sum(got.values()) == s.slides_per_window * adm_hits


@pytest.mark.parametrize("slide,window", [(0, 10000), (2000, None), (2000, 500), (3000, 10000), (-1, 1000)])
def test_invalid_settings_rejected(slide, window):
    with pytest.raises(InvalidSettings):
        MeterSettings(slide_ms=slide, window_ms=window)


def test_counts_are_made_after_the_last_shuffle(spark, capsys):
    log = spark.createDataFrame([(1, 1, "k", "1000,1", 1000)], "log_partition int, log_offset bigint, msg_key string, msg_value string, arrival_ms bigint")
    adm = windows.admitted_messages(log, DEFAULTS)
    for count in (windows.hit_counts, windows.window_sums, windows.active_keys):
        count(adm, DEFAULTS).explain()
        plan = capsys.readouterr().out
        assert 0 < plan.index("Generate explode(") < plan.index("Exchange hashpartitioning")


def test_reading_tasks_do_not_collect_messages(spark, capsys):
    log = spark.createDataFrame([(1, 1, "k", "1000,1", 1000)], "log_partition int, log_offset bigint, msg_key string, msg_value string, arrival_ms bigint")
    for messages in (dedupe_log(log), windows.admitted_messages(log, DEFAULTS)):
        messages.explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1
        assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_tasks_get_no_more_messages_in_a_larger_log(spark, monkeypatch):
    monkeypatch.setattr("hitmeter.operators.messages.MESSAGES_PER_TASK", 100)
    rows = [(1, i, f"k{i}", "1000,1", 1000) for i in range(10_000)]
    log = spark.createDataFrame(rows, "log_partition int, log_offset bigint, msg_key string, msg_value string, arrival_ms bigint")
    for messages in (dedupe_log(log), windows.admitted_messages(log, DEFAULTS)):
        per_task = messages.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).max()
        assert per_task < 200


def test_totals_beyond_bigint_recover_when_hits_leave_the_window(spark):
    big = 2**63 - 1
    rows = [("k", 1000, big, 1000), ("k", 3000, big, 3000), ("k", 5000, -5, 5000)]
    got = {r.tick_ms: r["count"] for r in windows.hit_counts(admitted(edges_df(spark, rows)), DEFAULTS).collect()}
    assert [got[t] for t in range(2000, 18000, 2000)] == [big, big, big, big, big, big - 5, -5, 0]


def test_a_larger_log_gets_more_tasks_for_its_sums(spark, monkeypatch):
    from hitmeter.operators import messages
    from hitmeter.sources.tables import LOG_SCHEMA

    monkeypatch.setattr(messages, "MESSAGES_PER_TASK", 2)
    tasks = spark.sparkContext.defaultParallelism + 3
    log = spark.createDataFrame([(0, i, f"k{i}", f"{i},1", i) for i in range(2 * tasks)], LOG_SCHEMA)
    counts = windows.hit_counts(windows.admitted_messages(log, DEFAULTS), DEFAULTS, logs=[log])
    assert counts.rdd.getNumPartitions() == tasks


def test_a_larger_log_gets_more_tasks_for_its_retries(spark, monkeypatch):
    from hitmeter.operators import messages, reports
    from hitmeter.sources.tables import LOG_SCHEMA

    monkeypatch.setattr(messages, "MESSAGES_PER_TASK", 2)
    tasks = spark.sparkContext.defaultParallelism + 3
    log = spark.createDataFrame([(0, i, f"k{i // 2}", "1,1", i) for i in range(2 * tasks)], LOG_SCHEMA)
    retries = reports.producer_retries(messages.dedupe_log(log), [log])
    assert retries.rdd.getNumPartitions() == tasks
    assert retries.count() == tasks
