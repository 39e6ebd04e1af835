"""Message-level operators: one row per logged message.

A message is one ``(log_partition, log_offset)`` of a log.  Stored logs may
hold re-exported copies of a message (identical rows); every operator here
counts a message once.  Producer retries are different offsets and stay
separate messages.

Because copies are identical, every per-row step (parse, batch, admit) gives
copies the same result.  The operators therefore narrow rows first and remove
copies last, so that the one shuffle on ``(log_partition, log_offset)`` moves
only the columns still needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.codec import form_decode, form_encode, split_key
from hitmeter.functions.payload import parsed_columns, payload_fields, reject_reason

MESSAGE_ID = ("log_partition", "log_offset")
# So many messages fit in a task's memory with room to spare.
MESSAGES_PER_TASK = 500_000


def distinct_messages(
    df: DataFrame, id_columns: Sequence[str] = MESSAGE_ID, deal_by: Sequence[str] = (), logs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Keep one row per message id.

    Copies of a message are identical rows, and every column here is computed
    from the message alone, so whole-row ``distinct`` keeps exactly one row per
    id.  It runs as a hash aggregate; ``dropDuplicates`` on the id would need
    ``first()`` over strings, which falls back to a sort-based aggregate.
    ``id_columns`` must be selected.

    Rows are dealt out first, by ``deal_by`` or all columns: few messages have
    copies, so a task that reads the log would remember all it reads and save nothing.
    ``logs`` are the stored logs that the rows come from.  Their messages are counted, which
    reads no column of a Parquet file, so that a task gets no more of them in a larger log:
    partitions sized by their bytes would, since shuffled messages compress very well.
    """
    missing = [c for c in id_columns if c not in df.columns]
    if missing:
        raise ValueError(f"message id columns {missing} are not selected")
    columns = deal_by or df.columns
    if not logs:
        return df.repartition(*columns).distinct()
    return df.repartition(tasks_for(logs), *columns).distinct()


def tasks_for(logs: Sequence[DataFrame]) -> int:
    """The number of tasks that the messages of stored logs need, one for each core at least."""
    messages = sum(log.count() for log in logs)
    return max(-(-messages // MESSAGES_PER_TASK), logs[0].sparkSession.sparkContext.defaultParallelism)


def dedupe_log(log: DataFrame) -> DataFrame:
    """The stored log with re-exported copies removed: one row per message."""
    return distinct_messages(
        log.select("log_partition", "log_offset", "msg_key", "msg_value", "arrival_ms"), logs=[log]
    )


def read_requests(log: DataFrame) -> DataFrame:
    """Wire messages of a log: key, payload, arrival and log position, unparsed."""
    return distinct_messages(
        log.select(
            "log_partition",
            "log_offset",
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            "arrival_ms",
        ),
        logs=[log],
    )


def union_requests(sources: dict[str, DataFrame]) -> DataFrame:
    """Bag union of several logs, tagged by source; copies removed per source.

    Messages of different sources are never merged, even when key, payload
    and arrival agree: the message id includes the source.
    """
    tagged = [
        log.select(
            F.lit(name).alias("source"),
            "log_partition",
            "log_offset",
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            "arrival_ms",
        )
        for name, log in sources.items()
    ]
    out = tagged[0]
    for other in tagged[1:]:
        out = out.unionByName(other)
    return distinct_messages(out, ("source", *MESSAGE_ID), logs=list(sources.values()))


def with_parse(log: DataFrame, key: str = "msg_key", value: str = "msg_value") -> DataFrame:
    """Add ``reason`` (null when valid), ``event_ms`` and ``hits`` to raw rows."""
    split = log.withColumn("_fields", payload_fields(value))
    parts = F.col("_fields")
    event_ms, hits = parsed_columns(value, parts)
    return split.withColumns(
        {
            "reason": reject_reason(key, value, parts),
            "event_ms": event_ms,
            "hits": hits,
        }
    ).drop("_fields")


def parse_valid(
    log: DataFrame,
    key: str = "msg_key",
    value: str = "msg_value",
    keep: Sequence[str] = MESSAGE_ID,
) -> DataFrame:
    """Valid messages as parsed requests (copies not yet removed).

    Columns: ``keep`` columns, key, event_ms, hits, arrival_ms.
    """
    split = log.select(*keep, key, value, "arrival_ms", payload_fields(value).alias("_fields"))
    event_ms, hits = parsed_columns(value, F.col("_fields"))
    return (
        split.select(
            *keep,
            F.col(key).alias("key"),
            event_ms.alias("event_ms"),
            hits.alias("hits"),
            "arrival_ms",
        )
        .where(F.col("key").isNotNull() & F.col("event_ms").isNotNull() & F.col("hits").isNotNull())
    )


def parse_requests(log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Parsed requests, one per valid message.

    Malformed messages are left out, or end the job with ``on_error="fail"``.
    """
    if on_error == "drop":
        return distinct_messages(parse_valid(log), logs=[log])
    if on_error != "fail":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    reason = reject_reason("msg_key", "msg_value")
    event_ms, hits = parsed_columns("msg_value")
    stop = F.raise_error(F.concat(F.lit("malformed message: "), reason)).cast("string")
    # No filter here: one on the parsed columns could remove bad rows before they are seen.
    return distinct_messages(log.select(
        *MESSAGE_ID, F.when(reason.isNull(), F.col("msg_key")).otherwise(stop).alias("key"),
        event_ms.alias("event_ms"), hits.alias("hits"), "arrival_ms",
    ))


def malformed_messages(log: DataFrame) -> DataFrame:
    """Every message the parser rejects, unchanged, with the reason."""
    rejected = log.select(
        "log_partition",
        "log_offset",
        "msg_key",
        "msg_value",
        "arrival_ms",
        reject_reason("msg_key", "msg_value").alias("reason"),
    ).where(F.col("reason").isNotNull())
    return distinct_messages(rejected)


def encode_requests(requests: DataFrame, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Encode requests as wire messages.

    key = enc(request_group) ':' enc(client_key), value = 'event_ms,hits',
    arrival_ms falls back to event_ms.  Rows missing a group, client, event
    time or hits give no message (see :func:`incomplete_requests`).
    """
    complete = (
        F.col("request_group").isNotNull()
        & F.col("client_key").isNotNull()
        & F.col("event_ms").isNotNull()
        & F.col("hits").isNotNull()
    )
    arrival = (
        F.coalesce(F.col("arrival_ms"), F.col("event_ms"))
        if "arrival_ms" in requests.columns
        else F.col("event_ms")
    )
    return requests.where(complete).select(
        *keep,
        F.concat(form_encode("request_group"), F.lit(":"), form_encode("client_key")).alias("key"),
        F.concat(
            F.col("event_ms").cast("string"), F.lit(","), F.col("hits").cast("string")
        ).alias("value"),
        arrival.alias("arrival_ms"),
    )


def incomplete_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be encoded, with the first missing field as reason."""
    reason = (
        F.when(F.col("request_group").isNull(), F.lit("missing_request_group"))
        .when(F.col("client_key").isNull(), F.lit("missing_client_key"))
        .when(F.col("event_ms").isNull(), F.lit("missing_event_ms"))
        .when(F.col("hits").isNull(), F.lit("missing_hits"))
    )
    return requests.withColumn("reason", reason).where(F.col("reason").isNotNull())


def decode_keys(keys: DataFrame, key: str = "key") -> DataFrame:
    """Split distinct keys at the first ':' and undo the form encoding.

    Without ':' both parts are null; a part with a bad escape or invalid
    UTF-8 is null.  No trimming or case folding.
    """
    group, client = split_key(key)
    return keys.select(
        F.col(key).alias("key"),
        form_decode(group).alias("request_group"),
        form_decode(client).alias("client_key"),
    )
