"""Fixed schemas of the metering tables and readers that never infer.

Every reader passes an explicit ``StructType`` so that a folder of files is
read the same way in batch and as a stream, and so that Spark can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

GATEWAY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request_group", T.StringType()),
        T.StructField("client_key", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("hits", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("doc_key", T.StringType()),
        T.StructField("tick_ms", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("expires_ms", T.LongType()),
    ]
)

WRITES_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("change_seq", T.LongType()),
        T.StructField("written_ms", T.LongType()),
    ]
)

DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_key", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("expires_ms", T.LongType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("slide_ms", T.LongType()),
        T.StructField("window_ms", T.LongType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("keys", T.IntegerType()),
        T.StructField("groups", T.IntegerType()),
        T.StructField("periods", T.IntegerType()),
        T.StructField("period_ms", T.LongType()),
        T.StructField("max_hits", T.IntegerType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("salt", T.LongType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# Wire messages: a key, a payload and the time the log received them.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("tick_ms", T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)

SCHEMAS = {
    "request_log": LOG_SCHEMA,
    "edge_log": LOG_SCHEMA,
    "gateway_requests": GATEWAY_SCHEMA,
    "store_changes": CHANGES_SCHEMA,
    "store_writes": WRITES_SCHEMA,
    "store_docs": DOCS_SCHEMA,
    "meter_sites": SITES_SCHEMA,
    "load_profiles": PROFILES_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the metering tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one of the metering tables as a stream of its files, schema fixed."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(tables_dir, name))
