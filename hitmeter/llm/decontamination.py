"""Finding benchmark questions in documents, re-parameterised ones included.

Texts are turned into templates: numbers, names and units become typed slots.
Every window of eight words gets a hash of its template and of the pattern in
which slot values repeat inside it, so "2 apples and 2 pears" matches "7 apples
and 7 pears" but not "7 apples and 9 pears".  Every window also has a hash of its
exact words in lower case.  It finds copies whose names have lost their capitals,
windows of more than four slots, which say too little without their values, and
items of fewer than eight words as a whole.  A document is contaminated by an item if
it holds at least half of the item's windows, or half of those with up to four slots.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.quality_rules import BLANKS
from hitmeter.llm.tables import saved

WINDOW = 8
MAX_SLOTS = 4
COVERAGE = 0.5
#: Items of fewer words are phrases of ordinary text and count only where they stand alone.
SHORTEST = 4
#: A window table of at most this many rows (16 bytes each) is broadcast.
BROADCAST_ROWS = 1_000_000

# Characters put before a word to mark it as a slot; both sort below any printable character.
VALUE, UNIT, FIRST_PLAIN = "\x01", "\x02", "\x03"
PUNCTUATION = ".,;:!?\"'()[]"
UNITS = (
    "mm|cm|km|m|mg|g|kg|ml|l|inches|feet|miles|pounds|ounces|grams|kilograms|meters|metres|kilometers|kilometres|"
    "liters|litres|seconds|minutes|hours|days|weeks|months|years|cents|dollars|euros|percent|degrees"
)


def template_words(text: Column) -> Column:
    """Lower-case words without punctuation; numbers, names and units start with a mark.

    A name is a capitalised word inside a sentence, a unit one of ``UNITS``
    after a number.
    """
    slot = r"[\x20\x09-\x0D(](?:(?=[$+-]?[0-9])|(?=[A-ZÀ-Þ][a-zß-ÿ])(?<=[a-zß-ÿ,][\x20\x09-\x0D]{1,9}))"
    marked = F.regexp_replace(F.concat(F.lit(" "), text), slot, f"$0{VALUE}")
    marked = F.regexp_replace(marked, rf"{VALUE}[$+-]?[0-9][^\x20\x09-\x0D]*[\x20\x09-\x0D]+(?=(?:{UNITS})\b)", f"$0{UNIT}")
    others = BLANKS[1:]
    return F.array_remove(F.split(F.translate(F.lower(marked), others + PUNCTUATION, " " * len(others)), " "), "")


def template_hash(word: Column) -> Column:
    """The hash of a word, or of its type if it is a slot."""
    kind = F.when(word >= UNIT, "unit").when(word < VALUE + "A", "number").otherwise("name")
    return F.when(word < FIRST_PLAIN, F.xxhash64(kind, F.lit(0))).otherwise(F.xxhash64(word))


def exact_windows(length: int) -> Column:
    """Hashes of every run of ``length`` entries of ``words``."""
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(0)))
    return F.transform(starts, lambda _, i: F.xxhash64(*(F.get("words", i + j) for j in range(length))))


def slots_in(i: Column) -> Column:
    """The slot values of the window that starts at ``i``."""
    return F.array_compact(F.array(*(F.get("values", i + j) for j in range(WINDOW))))


def _hashed(texts: DataFrame, key: str) -> DataFrame:
    """``key``, hashes of the ``words`` as such, and by position ``template`` and slot ``values``, null for texts without slots."""
    words = texts.where(F.col(key).isNotNull() & F.col("text").isNotNull()).select(key, template_words(F.col("text")).alias("words"))
    slotted = F.exists("words", lambda w: w < FIRST_PLAIN)
    return words.select(
        key,
        F.transform("words", lambda w: F.xxhash64(F.translate(w, VALUE + UNIT, ""))).alias("words"),
        F.when(slotted, F.transform("words", template_hash)).alias("template"),
        F.when(slotted, F.transform("words", lambda w: F.when(w < FIRST_PLAIN, F.xxhash64(w)))).alias("values"),
    )


def template_windows() -> Column:
    """A hash for every window with one to ``MAX_SLOTS`` slots, null for the others."""

    def alike(_: Column, i: Column) -> Column:
        values = slots_in(i)
        pattern = F.transform(values, lambda v: F.array_position(values, v))
        return F.when(F.size(values).between(1, MAX_SLOTS), F.xxhash64(*(F.get("template", i + j) for j in range(WINDOW)), pattern))

    return F.transform(F.slice("template", F.lit(1), F.greatest(F.size("template") - WINDOW + 1, F.lit(0))), alike)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``place``, ``few`` (not too many slots for a template) and each ``window`` hash that finds the place."""
    items = _hashed(benchmark, "item_id").where(F.size("words") > 0)
    n = F.size("words")
    exact = F.coalesce(*(F.when(n == k, exact_windows(k)) for k in range(1, WINDOW)), exact_windows(WINDOW))
    few = F.transform(exact, lambda _, i: F.coalesce(F.size(slots_in(i)) <= MAX_SLOTS, F.lit(True)))
    places = items.select("item_id", exact.alias("exact"), template_windows().alias("alike"), F.when(F.col("values").isNotNull(), few).alias("few"))
    places = places.select("item_id", "alike", "few", F.posexplode("exact").alias("place", "exact"))
    found_by = F.array_compact(F.array("exact", F.get("alike", F.col("place"))))
    return places.select("item_id", "place", F.coalesce(F.get("few", F.col("place")), F.lit(True)).alias("few"), F.explode(found_by).alias("window"))


def _document_windows(docs: DataFrame, short: Iterable[int]) -> DataFrame:
    """``doc_id`` and ``window``, with further windows of the lengths ``short``; null for texts without any.

    An inner explode would add a filter on the windows, and pushing it down
    would work out all words anew for every window.
    """
    alone = lambda k: F.when(F.size("words") == k, exact_windows(k)).otherwise(F.array().cast("array<bigint>"))
    further = [alone(k) if k < SHORTEST else exact_windows(k) for k in short]
    alike = F.coalesce(F.array_compact(template_windows()), F.array().cast("array<bigint>"))
    windows = F.concat(exact_windows(WINDOW), alike, *further)
    return _hashed(docs, "doc_id").select("doc_id", windows.alias("windows")).select("doc_id", F.explode_outer("windows").alias("window"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``doc_id``, ``item_id``, ``matched`` (places of the item found) and
    ``coverage`` (their share of the item's places, or that among places of up
    to four slots if larger, at least 0.5).  ``docs`` needs ``doc_id`` and
    ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are ignored.
    Null and blank texts and rows without an id match nothing.  Items of fewer
    than four words are found only in documents that hold nothing else.  Rows
    that repeat an id count as one document or item.
    """
    items = saved(_item_windows(benchmark).distinct(), "item-windows")
    n_words = _hashed(benchmark, "item_id").select(F.size("words").alias("n")).distinct()
    short = sorted(r["n"] for r in n_words.where(F.col("n").between(1, WINDOW - 1)).collect())
    places = items.select("item_id", "place", "few").distinct()
    sizes = places.groupBy("item_id").agg(F.count("*").alias("size"), F.count_if("few").alias("size_few"))
    small = items.count() <= BROADCAST_ROWS
    return (
        _document_windows(docs, short).join(F.broadcast(items) if small else items, "window")
        .select("doc_id", "item_id", "place", "few").distinct()
        .groupBy("doc_id", "item_id").agg(F.count("*").alias("matched"), F.count_if("few").alias("matched_few"))
        .join(F.broadcast(sizes) if small else sizes, "item_id")
        .withColumn("coverage", F.greatest(F.col("matched") / F.col("size"), F.try_divide("matched_few", "size_few")))
        .where(F.col("coverage") >= COVERAGE)
        .select("doc_id", "item_id", "matched", "coverage")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without a ``doc_id`` stay."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
