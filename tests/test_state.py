"""Store changes and the store as readers see it, on the window-edge cases."""

from hitmeter.operators import state, windows
from hitmeter.settings import MeterSettings
from tests.test_windows import admitted, edges_df

DEFAULTS = MeterSettings()


def changes(spark):
    counts = windows.hit_counts(admitted(edges_df(spark)), DEFAULTS)
    ch = state.state_changes(counts, DEFAULTS)
    # A feed needs a sequence; writes of one tick are ordered by key here.
    from pyspark.sql import Window, functions as F
    return ch.withColumn("change_seq", F.row_number().over(Window.orderBy("tick_ms", "doc_key")).cast("bigint"))


def docs(df):
    return {r.doc_key: r.doc for r in df.collect()}


def test_upserts_and_deletes(spark):
    ch = changes(spark)
    ops = {r.op: r.n for r in ch.groupBy("op").count().withColumnRenamed("count", "n").collect()}
    assert ops == {"upsert": 23, "delete": 49}
    row = ch.where("doc_key = 'g:a:hq' and tick_ms = 104000").first()
    assert (row.op, row.doc, row.expires_ms) == ("upsert", '{"count":7}', 114000)


def test_state_as_of(spark):
    ch = changes(spark)
    assert docs(state.state_as_of(ch, 101999)) == {}
    assert docs(state.state_as_of(ch, 104000)) == {
        "g:a:hq": '{"count":7}', "g:edge:hq": '{"count":5}', "g:future:hq": '{"count":2}', "g:tick:hq": '{"count":1}',
    }
    assert docs(state.state_as_of(ch, 112000)) == {
        "g:a:hq": '{"count":4}', "g:neg:hq": '{"count":-5}', "g:tick:hq": '{"count":1}',
    }
    assert docs(state.state_as_of(ch, 114000)) == {}


def test_state_after_outage(spark):
    ch = changes(spark)
    assert docs(state.state_as_of(ch, 113999, applied_through_ms=104000)) == docs(state.state_as_of(ch, 104000))
    assert docs(state.state_as_of(ch, 114000, applied_through_ms=104000)) == {}


def test_live_docs_matches_state_as_of(spark):
    ch = changes(spark)
    live = {r.tick_ms: (r.live_docs, r.total_count) for r in state.live_docs_per_tick(ch).collect()}
    for t in (102000, 104000, 112000, 114000, 130000):
        seen = state.state_as_of(ch, t).collect()
        assert live[t][0] == len(seen)


def test_site_keys_do_not_encode_key_again(spark):
    counts = spark.createDataFrame([("a%20b:c d", 1, 2)], "key string, tick_ms bigint, count bigint")
    assert state.site_keys(counts, "us east").first().doc_key == "a%20b:c d:us+east"
