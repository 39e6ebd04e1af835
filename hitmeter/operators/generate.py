"""Deterministic load-test traffic.

Each profile asks for one request per client key ``key1..keys`` and request
group ``requestGroup1..groups`` in every period ``0..periods-1``, at
``start_ms + n * period_ms``.  Hits are drawn from a seeded hash so that a run
is the same whatever the partitioning: the first 8 hex digits of
``md5("<salt>:<n>:<g>:<k>")`` as an unsigned integer, modulo ``max_hits``,
plus 1.

Generation is spread evenly: every profile's request space
``periods x groups x keys`` is numbered, cut into chunks of at most
``chunk_rows`` indices, the chunk rows are spread round-robin over the
cluster, and only then expanded.  A profile with a very large space never
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 100_000


def seeded_hits(salt, period, group, key, max_hits) -> Column:
    """Hits of one generated request, in 1..max_hits."""
    text = F.concat_ws(
        ":",
        F.col(salt).cast("string"),
        F.col(period).cast("string"),
        F.col(group).cast("string"),
        F.col(key).cast("string"),
    )
    draw = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (F.pmod(draw, F.col(max_hits).cast("bigint")) + F.lit(1)).cast("bigint")


def generate_requests(
    profiles: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, partitions: int | None = None
) -> DataFrame:
    """Requests of every profile: profile_id, period, request_group, client_key,
    event_ms, hits.  Profiles with zero keys, groups or periods give nothing."""
    usable = profiles.where(
        (F.col("keys") > 0) & (F.col("groups") > 0) & (F.col("periods") > 0)
    ).withColumn(
        "_size",
        F.col("periods").cast("bigint") * F.col("groups").cast("bigint") * F.col("keys").cast("bigint"),
    )
    chunks = usable.select(
        "*",
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_size") - 1) / F.lit(chunk_rows)).cast("bigint"))
        ).alias("_chunk"),
    )
    spread = chunks.repartition(partitions or chunks.sparkSession.sparkContext.defaultParallelism)
    idx = F.explode(
        F.sequence(
            F.col("_chunk") * F.lit(chunk_rows),
            F.least(F.col("_size"), (F.col("_chunk") + 1) * F.lit(chunk_rows)) - 1,
        )
    )
    rows = spread.select("*", idx.alias("_idx"))
    per_period = F.col("groups").cast("bigint") * F.col("keys").cast("bigint")
    rows = rows.select(
        "*",
        F.floor(F.col("_idx") / per_period).cast("int").alias("period"),
        (F.floor(F.pmod(F.col("_idx"), per_period) / F.col("keys")) + 1).cast("int").alias("_g"),
        (F.pmod(F.col("_idx"), F.col("keys").cast("bigint")) + 1).cast("int").alias("_k"),
    )
    return rows.select(
        "profile_id",
        "period",
        F.concat(F.lit("requestGroup"), F.col("_g").cast("string")).alias("request_group"),
        F.concat(F.lit("key"), F.col("_k").cast("string")).alias("client_key"),
        (F.col("start_ms") + F.col("period").cast("bigint") * F.col("period_ms")).alias("event_ms"),
        seeded_hits("salt", "period", "_g", "_k", "max_hits").alias("hits"),
    )


def generated_totals(requests: DataFrame) -> DataFrame:
    """Per profile: requests, hits, smallest and largest hits, time span."""
    return requests.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.min("hits").alias("min_hits"),
        F.max("hits").alias("top_hits"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )
