"""Store changes and the store as its readers see it.

The counting job writes every count row to a key-value store: a count of
exactly 0 deletes the key's document, any other count (negative included)
upserts ``{"count":n}`` with a time to live of one window.  The functions here
turn counts into changes and replay a change feed into the documents a reader
would see, as plain aggregations keyed by document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.codec import form_encode
from hitmeter.functions.docs import count_doc, doc_count
from hitmeter.functions.sums import capped_sum
from hitmeter.operators.sequences import running_totals
from hitmeter.settings import MeterSettings


def doc_suffix(site) -> Column:
    """``':' + enc(site)``, the document-id suffix of a site."""
    site = F.lit(site) if isinstance(site, str) else site
    return F.concat(F.lit(":"), form_encode(site))


def site_keys(counts: DataFrame, site) -> DataFrame:
    """Add ``doc_key = key ':' enc(site)``; the key is not encoded again."""
    return counts.withColumn("doc_key", F.concat(F.col("key"), doc_suffix(site)))


def changes_from_counts(
    counts: DataFrame, ttl_ms, site, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One store change per count row: delete on 0, else upsert with expiry.

    ``ttl_ms`` and ``site`` may be literals or columns (per-site jobs).
    """
    ttl = F.lit(ttl_ms) if isinstance(ttl_ms, int) else ttl_ms
    upsert = F.col("count") != 0
    return site_keys(counts, site).select(
        *keep,
        "doc_key",
        "tick_ms",
        F.when(upsert, F.lit("upsert")).otherwise(F.lit("delete")).alias("op"),
        F.when(upsert, count_doc("count")).alias("doc"),
        F.when(upsert, F.col("tick_ms") + ttl).alias("expires_ms"),
    )


def state_changes(counts: DataFrame, settings: MeterSettings) -> DataFrame:
    """Store changes of the counting job for ``settings.site``."""
    return changes_from_counts(counts, settings.ttl_ms, settings.site)


def _change_struct() -> Column:
    return F.struct("op", "doc", "expires_ms")


def _change_order() -> Column:
    return F.struct("tick_ms", "change_seq")


def latest_changes(changes: DataFrame, through_ms: int | None = None) -> DataFrame:
    """The deciding change per document: greatest tick, then greatest sequence.

    Only changes with ``tick_ms <= through_ms`` take part when it is given.
    Runs as one aggregation with partial aggregation, so a document with many
    writes never gathers them in one place.
    """
    if through_ms is not None:
        changes = changes.where(F.col("tick_ms") <= F.lit(through_ms))
    return changes.groupBy("doc_key").agg(
        F.max_by(
            F.struct("change_seq", "tick_ms", "op", "doc", "expires_ms"), _change_order()
        ).alias("c")
    ).select("doc_key", "c.*")


def compact_changes(changes: DataFrame) -> DataFrame:
    """Log compaction: the whole latest change of every document, deletes kept."""
    return latest_changes(changes).select(
        "change_seq", "doc_key", "tick_ms", "op", "doc", "expires_ms"
    )


def state_as_of(changes: DataFrame, at_ms: int, applied_through_ms: int | None = None) -> DataFrame:
    """Documents a reader sees at ``at_ms``.

    Changes up to ``applied_through_ms`` (default ``at_ms``) apply; the latest
    decides; a delete hides the document and an upsert shows it only while
    ``expires_ms > at_ms``.  With ``applied_through_ms`` earlier than ``at_ms``
    this is the store some time after its writer stopped.
    """
    through = at_ms if applied_through_ms is None else applied_through_ms
    return (
        latest_changes(changes, through)
        .where((F.col("op") == "upsert") & (F.col("expires_ms") > F.lit(at_ms)))
        .select("doc_key", "doc", "expires_ms")
    )


def state_diff(changes: DataFrame, before_ms: int, after_ms: int) -> DataFrame:
    """Documents added, removed or changed (doc text) between two times.

    Both states come from a single aggregation: each document's deciding
    change at either time is a conditional ``max_by``.
    """
    order = _change_order()
    body = _change_struct()
    per_doc = changes.where(F.col("tick_ms") <= F.lit(max(before_ms, after_ms))).groupBy(
        "doc_key"
    ).agg(
        F.max_by(body, F.when(F.col("tick_ms") <= before_ms, order)).alias("a"),
        F.max_by(body, F.when(F.col("tick_ms") <= after_ms, order)).alias("b"),
    )

    def visible(side: str, at: int) -> Column:
        return F.when(
            (F.col(f"{side}.op") == "upsert") & (F.col(f"{side}.expires_ms") > F.lit(at)),
            F.col(f"{side}.doc"),
        )

    in_a = F.col("in_a")
    in_b = F.col("in_b")
    diff = per_doc.select(
        "doc_key",
        visible("a", before_ms).alias("doc_before"),
        visible("b", after_ms).alias("doc_after"),
        F.coalesce((F.col("a.op") == "upsert") & (F.col("a.expires_ms") > before_ms), F.lit(False)).alias("in_a"),
        F.coalesce((F.col("b.op") == "upsert") & (F.col("b.expires_ms") > after_ms), F.lit(False)).alias("in_b"),
    )
    change = (
        F.when(in_b & ~in_a, F.lit("added"))
        .when(in_a & ~in_b, F.lit("removed"))
        .when(in_a & in_b & ~F.col("doc_before").eqNullSafe(F.col("doc_after")), F.lit("changed"))
    )
    return diff.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "doc_key", "change", "doc_before", "doc_after"
    )


def write_lag(changes: DataFrame, writes: DataFrame) -> DataFrame:
    """Per document: ticks, ticks that no write carried, and the delay from tick to first write."""
    applied = writes.where(F.col("written_ms").isNotNull()).groupBy("change_seq").agg(F.min("written_ms").alias("written_ms"))
    ticks = changes.join(applied, "change_seq", "left").groupBy("doc_key", "tick_ms").agg(F.min("written_ms").alias("written_ms"))
    lag = F.col("written_ms") - F.col("tick_ms")
    return ticks.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("ticks"), F.count(F.when(lag.isNull(), 1)).alias("unwritten"),
        F.avg(lag).alias("mean_lag_ms"), F.max(lag).alias("max_lag_ms"),
    )


def expired_docs(docs: DataFrame, snapshot_ms: int) -> DataFrame:
    """Snapshot documents already expired at ``snapshot_ms`` but still listed."""
    return docs.where(
        F.col("expires_ms").isNotNull() & (F.col("expires_ms") <= F.lit(snapshot_ms))
    ).select(
        "doc_key", "doc", "expires_ms",
        (F.lit(snapshot_ms) - F.col("expires_ms")).alias("expired_for_ms"),
    )


def read_store(docs: DataFrame, snapshot_ms: int) -> DataFrame:
    """Store documents with key, decoded site, parsed count and visibility."""
    from hitmeter.functions.codec import form_decode

    has_colon = F.instr("doc_key", ":") > 0
    site_raw = F.substring_index("doc_key", ":", -1)
    before_site = F.substring("doc_key", F.lit(1), F.length("doc_key") - F.length(site_raw) - 1)
    return docs.select(
        "doc_key",
        F.when(has_colon, before_site).alias("key"),
        F.when(has_colon, form_decode(site_raw)).alias("site"),
        doc_count("doc").alias("count"),
        "expires_ms",
        (F.col("expires_ms").isNull() | (F.col("expires_ms") > F.lit(snapshot_ms))).alias("live"),
    )


def cross_site_counts(docs: DataFrame, at_ms: int) -> DataFrame:
    """Each key's documents over all sites: their number, summed count and largest count.

    Documents whose text is no count are left out.
    """
    counted = read_store(docs, at_ms).where("count is not null")
    return counted.groupBy("key").agg(
        F.count("*").alias("sites"), capped_sum(F.col("count")).alias("count"), F.max("count").alias("top_site_count")
    )


def merge_snapshot(docs: DataFrame, changes: DataFrame, at_ms: int) -> DataFrame:
    """Apply a change feed to a store snapshot and keep what is visible at ``at_ms``.

    Documents with a change up to ``at_ms`` take their latest change (a delete
    removes them); the others keep their snapshot row.  Then a document stays
    only while its expiry is null or later than ``at_ms``.  The snapshot joins
    the per-document latest changes on ``doc_key``; both sides are keyed by
    document, so the join has no hot key.
    """
    latest = latest_changes(changes, at_ms).select(
        "doc_key", F.col("op").alias("_op"), F.col("doc").alias("_doc"),
        F.col("expires_ms").alias("_exp"),
    )
    merged = docs.join(latest, "doc_key", "full_outer").select(
        "doc_key",
        F.when(F.col("_op").isNull(), F.lit(True)).otherwise(F.col("_op") == "upsert").alias("_keep"),
        F.when(F.col("_op").isNull(), F.col("doc")).otherwise(F.col("_doc")).alias("doc"),
        F.when(F.col("_op").isNull(), F.col("expires_ms")).otherwise(F.col("_exp")).alias("expires_ms"),
    )
    return merged.where(
        F.col("_keep") & (F.col("expires_ms").isNull() | (F.col("expires_ms") > F.lit(at_ms)))
    ).select("doc_key", "doc", "expires_ms")


def store_write_load(changes: DataFrame) -> DataFrame:
    """Writes per tick: totals by op, replayed writes and distinct documents.

    A replay repeats doc_key, op and doc (null equal to null) of an earlier
    change (lower sequence) of the same tick.  Grouping by that content gives
    each group's size; all but one write of a group are replays.
    """
    per_content = changes.groupBy("tick_ms", "doc_key", "op", "doc").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_doc = per_content.groupBy("tick_ms", "doc_key").agg(
        F.sum("n").alias("writes"),
        F.sum(F.when(F.col("op") == "upsert", F.col("n")).otherwise(0)).alias("upserts"),
        F.sum(F.when(F.col("op") == "delete", F.col("n")).otherwise(0)).alias("deletes"),
        F.sum(F.col("n") - 1).alias("replays"),
    )
    return per_doc.groupBy("tick_ms").agg(
        F.sum("writes").cast("bigint").alias("writes"),
        F.sum("upserts").cast("bigint").alias("upserts"),
        F.sum("deletes").cast("bigint").alias("deletes"),
        F.sum("replays").cast("bigint").alias("replays"),
        F.count(F.lit(1)).alias("distinct_docs"),
    )


def change_conflicts(changes: DataFrame) -> DataFrame:
    """Document ticks that received different (op, doc) writes, and the winner."""
    return (
        changes.groupBy("doc_key", "tick_ms")
        .agg(
            F.count_distinct(F.struct("op", "doc")).alias("versions"),
            F.count(F.lit(1)).alias("writes"),
            F.max("change_seq").alias("winning_seq"),
            F.max_by("doc", "change_seq").alias("winning_doc"),
        )
        .where(F.col("versions") > 1)
    )


def _ceil_to(c: Column, step: int) -> Column:
    return c + F.pmod(-c, F.lit(step))


def live_docs_per_tick(changes: DataFrame, tick_step_ms: int = 2000) -> DataFrame:
    """Documents visible, and the sum of their counts, at every tick.

    Instead of rebuilding the store at each tick, every deciding upsert
    becomes an interval of visibility ``[tick, min(next change, expiry))``;
    +1 / -1 events at its first and first-after-end tick are summed per tick
    and accumulated over the tick grid.  Per-document work is one window over
    the document's own writes, and the ticks are summed up in blocks.
    """
    winners = changes.groupBy("doc_key", "tick_ms").agg(
        F.max_by(F.struct("op", "doc", "expires_ms"), "change_seq").alias("w")
    )
    by_doc = Window.partitionBy("doc_key").orderBy("tick_ms")
    spans = winners.select(
        "tick_ms",
        F.col("w.op").alias("op"),
        F.coalesce(doc_count(F.col("w.doc")), F.lit(0)).alias("n"),
        # An upsert without expiry is never visible (least() would skip the null).
        F.when(
            F.col("w.expires_ms").isNotNull(),
            F.least(F.coalesce(F.lead("tick_ms").over(by_doc), F.col("w.expires_ms")), F.col("w.expires_ms")),
        ).alias("end_ms"),
    ).where((F.col("op") == "upsert") & (F.col("end_ms") > F.col("tick_ms")))
    start = spans.select(
        _ceil_to(F.col("tick_ms"), tick_step_ms).alias("tick_ms"),
        F.lit(1).alias("d_docs"),
        F.col("n").alias("d_count"),
    )
    stop = spans.select(
        _ceil_to(F.col("end_ms"), tick_step_ms).alias("tick_ms"),
        F.lit(-1).alias("d_docs"),
        (-F.col("n")).alias("d_count"),
    )
    deltas = start.unionByName(stop).groupBy("tick_ms").agg(
        F.sum("d_docs").alias("live_docs"), F.sum("d_count").alias("total_count")
    )
    bounds = changes.agg(_ceil_to(F.min("tick_ms"), tick_step_ms).alias("lo"), F.max("tick_ms").alias("hi"))
    return running_totals(deltas, bounds, tick_step_ms, ["live_docs", "total_count"])


def _visible(points: DataFrame, step_ms: int, look_ms: int, side: str) -> DataFrame:
    """When a document's visible text changes: ``doc_key``, ``tick_ms`` and ``side`` (whether it is there, and its text).

    ``points`` has the deciding write ``w`` (op, doc, expires_ms) from each ``tick_ms`` on.
    """
    by_doc = Window.partitionBy("doc_key").orderBy("tick_ms")
    there = (F.col("w.op") == "upsert") & (F.col("w.expires_ms") > F.col("tick_ms") + look_ms)
    gone = _ceil_to(F.col("w.expires_ms") - look_ms, step_ms)
    absent = F.struct(F.lit(False).alias("there"), F.lit(None).cast("string").alias("doc"))
    state = F.when(there, F.struct(F.lit(True).alias("there"), F.col("w.doc").alias("doc"))).otherwise(absent)
    following = F.lead("tick_ms").over(by_doc)
    expiry = F.when(there & (following.isNull() | (gone < following)), F.struct(gone.alias("tick_ms"), absent.alias(side)))
    turns = F.array_compact(F.array(F.struct("tick_ms", state.alias(side)), expiry))
    return points.select("doc_key", turns.alias("turns")).select("doc_key", F.explode("turns").alias("t")).select("doc_key", "t.*")


def store_accuracy(changes: DataFrame, writes: DataFrame, step_ms: int = 2000, look_ms: int = 1000) -> DataFrame:
    """Per tick, how the store as written differed from the documents due, ``look_ms`` after the tick.

    ``due`` documents should be seen then; ``missing`` ones were not, ``wrong`` ones had another text,
    and ``extra`` ones were seen but not due.  What is due follows the changes' ticks, what was
    seen the order in which writes were applied.  Both are timelines of each document; one sweep
    over them finds where the comparison changes, and these turns are summed up tick by tick.
    """
    seen_from = lambda time: _ceil_to(F.col(time) - look_ms, step_ms).alias("tick_ms")
    change = F.struct("op", "doc", "expires_ms")
    due = changes.groupBy("doc_key", seen_from("tick_ms")).agg(F.max_by(change, F.struct(changes.tick_ms, "change_seq")).alias("w"))
    sent = writes.where("written_ms is not null").join(changes, "change_seq")
    seen = sent.groupBy("doc_key", seen_from("written_ms")).agg(F.max_by(change, F.struct("written_ms", "write_id")).alias("w"))
    turns = _visible(due, step_ms, look_ms, "due").unionByName(_visible(seen, step_ms, look_ms, "seen"), allowMissingColumns=True)
    by_doc = Window.partitionBy("doc_key").orderBy("tick_ms")
    timeline = turns.groupBy("doc_key", "tick_ms").agg(F.max("due").alias("due"), F.max("seen").alias("seen")).select(
        "doc_key", "tick_ms", *(F.last(side, ignorenulls=True).over(by_doc).alias(side) for side in ("due", "seen"))
    )
    is_due, is_seen = (F.coalesce(f"{side}.there", F.lit(False)) for side in ("due", "seen"))
    differs = ~F.col("due.doc").eqNullSafe(F.col("seen.doc"))
    kinds = {"due": is_due, "missing": is_due & ~is_seen, "wrong": is_due & is_seen & differs, "extra": is_seen & ~is_due}
    marked = timeline.select("doc_key", "tick_ms", *(kind.cast("long").alias(name) for name, kind in kinds.items()))
    deltas = marked.select("tick_ms", *((F.col(k) - F.coalesce(F.lag(k).over(by_doc), F.lit(0))).alias(k) for k in kinds))
    bounds = changes.agg(_ceil_to(F.min("tick_ms"), step_ms).alias("lo"), F.max("tick_ms").alias("hi"))
    return running_totals(deltas.groupBy("tick_ms").agg(*(F.sum(k).alias(k) for k in kinds)), bounds, step_ms, list(kinds))


def redundant_writes(changes: DataFrame) -> DataFrame:
    """Writes that leave what readers see unchanged.

    'replay': an earlier change of the document (by tick, then sequence) has
    the same tick, op and doc.  'absent_delete': any other delete whose
    document is already gone: no earlier change, the previous one a delete,
    or the previous upsert expired by this tick.
    """
    same_content = Window.partitionBy("doc_key", "tick_ms", "op", "doc").orderBy("change_seq")
    in_order = Window.partitionBy("doc_key").orderBy("tick_ms", "change_seq")
    marked = changes.select(
        "change_seq",
        "doc_key",
        "tick_ms",
        "op",
        (F.row_number().over(same_content) > 1).alias("is_replay"),
        F.lag("op").over(in_order).alias("prev_op"),
        F.lag("expires_ms").over(in_order).alias("prev_expires_ms"),
    )
    absent = (F.col("op") == "delete") & (
        F.col("prev_op").isNull()
        | (F.col("prev_op") == "delete")
        | (F.col("prev_expires_ms") <= F.col("tick_ms"))
    )
    kind = F.when(F.col("is_replay"), F.lit("replay")).when(absent, F.lit("absent_delete"))
    return marked.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "change_seq", "doc_key", "tick_ms", "kind"
    )
