"""Streaming jobs over the stored logs, run to the end and read back.

Each function reads its tables as streams, runs the streaming job with a
checkpoint in a fresh run folder under the session's checkpoint folder, closes
every tick by advancing the job's clock past the end, and returns what the
job's sinks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hitmeter.operators.generate import seeded_hits
from hitmeter.settings import HITS_PER_WINDOW, MeterSettings
from hitmeter.sources.tables import COUNTS_SCHEMA, LOG_SCHEMA, read_table
from hitmeter.sources.workspace import make_folder, run_folder
from hitmeter.streaming import counting as sc

DEFAULTS = MeterSettings()
# Queries without windows keep one small row of state for a message, so they take more at a time.
WITHOUT_WINDOWS = 20_000_000
# Sums per batch and key keep one more row for each of them.
TUMBLING_WINDOWS = 5_000_000
# Nobody waits for single ticks of a stored log: a minute's are written at once.
TOGETHER_MS = 60_000

QUARANTINE_SCHEMA = T.StructType(
    list(LOG_SCHEMA.fields) + [T.StructField("reason", T.StringType())]
)
NOTICES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("tick_ms", T.LongType()),
        T.StructField("notice", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("doc_key", T.StringType()),
        T.StructField("tick_ms", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("expires_ms", T.LongType()),
    ]
)
BATCH_LOAD_SCHEMA = T.StructType(
    [T.StructField("batch_ms", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in
       ("messages", "malformed", "stale", "admitted", "admitted_hits", "distinct_keys")]
)
TOTALS_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("messages", T.LongType()),
     T.StructField("hits", T.LongType())]
)


def _together(settings: MeterSettings) -> int:
    """How many ticks a replay writes at once."""
    return max(1, TOGETHER_MS // settings.slide_ms)


def _append_to_files(df: DataFrame, folder: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{folder}/{name}")
        .option("checkpointLocation", f"{folder}/checkpoints/{name}")
        .queryName(f"{name}_{folder.rsplit('/', 1)[-1][:8]}")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_metering(
    rows: DataFrame, folder: str, write_batch, settings: MeterSettings, trigger: dict | None = None, ticks_at_once: int = 1
) -> list[StreamingQuery]:
    """Start counting clocked messages into ``folder``: counts, changes and store by ``write_batch``, and quarantine."""
    counted = (
        sc.stream_hit_counts(rows, settings, ticks_at_once).writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{folder}/checkpoints/counts")
    )
    counted = (counted.trigger(**trigger) if trigger else counted).start()
    return [counted, _append_to_files(sc.stream_quarantine(rows), folder, "quarantine", trigger)]


GENERATED_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("request_group", T.StringType()),
        T.StructField("client_key", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("hits", T.LongType()),
    ]
)


def generated_stream(spark: SparkSession, profiles: DataFrame, periods_per_batch: int = 64) -> DataFrame:
    """Load-test requests as an unbounded stream, periods in order.

    A ``rate-micro-batch`` source numbers the periods, ``periods_per_batch`` per
    micro-batch; each number joins the profiles that have such a period and
    expands into one request per request group and client key.
    """
    periods = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", periods_per_batch)
        .option("numPartitions", spark.sparkContext.defaultParallelism)
        .load()
        .select(F.col("value").cast("int").alias("period"))
    )
    usable = profiles.where((F.col("keys") > 0) & (F.col("groups") > 0) & (F.col("periods") > 0))
    joined = periods.join(usable, F.col("period") < F.col("periods"))
    per_period = F.col("groups") * F.col("keys")
    idx = F.explode(F.sequence(F.lit(0), per_period - 1)).alias("_idx")
    rows = joined.select("*", idx).select(
        "*",
        (F.floor(F.col("_idx") / F.col("keys")) + 1).cast("int").alias("_g"),
        (F.pmod(F.col("_idx"), F.col("keys")) + 1).cast("int").alias("_k"),
    )
    return rows.select(
        "profile_id",
        "period",
        F.concat(F.lit("requestGroup"), F.col("_g").cast("string")).alias("request_group"),
        F.concat(F.lit("key"), F.col("_k").cast("string")).alias("client_key"),
        (F.col("start_ms") + F.col("period").cast("bigint") * F.col("period_ms")).alias("event_ms"),
        seeded_hits("salt", "period", "_g", "_k", "max_hits").alias("hits"),
    )
