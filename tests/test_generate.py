"""The seeded load generator."""

from pyspark.sql import functions as F

from hitmeter.operators.generate import generate_requests, generated_totals


def profiles(spark, rows):
    return spark.createDataFrame(
        rows, "profile_id bigint, keys int, groups int, periods int, period_ms bigint, max_hits int, start_ms bigint, salt bigint"
    )


def test_generated_traffic(spark):
    p = profiles(spark, [(1, 2, 2, 20, 1000, 10, 100000, 42), (2, 0, 3, 10, 1000, 10, 0, 1), (3, 5, 2, 0, 1000, 10, 0, 1)])
    reqs = generate_requests(p)
    assert reqs.count() == 80
    assert reqs.agg(F.sum("hits")).first()[0] == 443
    first = {(r.request_group, r.client_key): r.hits for r in reqs.where("period = 0").collect()}
    assert first == {("requestGroup1", "key1"): 4, ("requestGroup1", "key2"): 3,
                     ("requestGroup2", "key1"): 8, ("requestGroup2", "key2"): 4}
    tot = generated_totals(reqs).collect()
    assert [(r.profile_id, r.messages, r.hits, r.first_ms, r.last_ms) for r in tot] == [(1, 80, 443, 100000, 119000)]


def test_chunking_does_not_change_requests(spark):
    p = profiles(spark, [(7, 13, 3, 7, 250, 5, 0, 9)])
    a = generate_requests(p, chunk_rows=10, partitions=3)
    b = generate_requests(p, chunk_rows=100000, partitions=1)
    assert a.count() == 13 * 3 * 7
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select("profile_id", "period", "request_group", "client_key").distinct().count() == 273
