"""Quality rules whose thresholds follow each language and source.

Every document gets a few text statistics.  A table of bucket counts per
language, source and statistic, with buckets of equal relative width, serves as
a quantile sketch: sketches merge by adding counts, in any order, so a rerun
after a lost executor gives the same thresholds.  A document goes when a
statistic lies far above what is usual where it comes from: above the 80th
percentile by three times the distance between the 20th and the 80th.  The smaller a
group is, the more its thresholds lean on those of its language and of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.llm.tables import saved

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Relative width of a sketch bucket.
PRECISION = 0.02
#: A wider group's threshold counts as much as that of so many documents of the group itself.
LEANING = 200
#: The percentiles that span what is usual in a group, and how many such spans above them are still accepted.
LOW, HIGH, SPANS = 0.2, 0.8, 3.0
#: Statistics judged, each with the least threshold, which a few characters or lines of a
#: good text can reach; it holds where nearly all texts of a group have a value of 0.
RULES = {
    "symbols_per_word": 0.05,
    "mean_word_chars": 0.0,
    "dup_line_share": 0.5,
    "shouts_per_word": 0.05,
}


def words_of(text: Column) -> Column:
    """The words of a text: what blanks (space and characters 9 to 13) separate."""
    return F.array_remove(F.split(F.translate(text, BLANKS[1:], " " * (len(BLANKS) - 1)), " "), "")


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows of three that occur more than once.

    ``windows`` holds a (hash, position) pair per window, sorted; equal windows
    are neighbours.  A repeated window adds the words that the one before it
    does not cover.
    """
    places = F.sort_array(
        F.filter(
            F.transform(
                windows,
                lambda x, i: F.when(
                    (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"]), x["i"]
                ),
            ),
            lambda p: p.isNotNull(),
        )
    )
    return places


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, plus counts and shares for each text.

    A null text counts as empty.  Shares of a text without words are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    counted = docs.withColumns(
        {
            "words": words_of(text),
            "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
            "n_symbols": _count_of(text, SYMBOLS),
            "n_shouts": _count_of(text, "!"),
            "lines": lines,
        }
    ).drop("text")
    hashed = counted.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "windows": F.slice(
                F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
                F.lit(1),
                F.greatest(F.size("words") - 2, F.lit(0)),
            ),
        }
    ).drop("words", "lines")
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = hashed.withColumn(
        "windows",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    placed = ordered.withColumn("places", _repeated_words(F.col("windows"))).drop("windows")
    new_words = F.transform("places", lambda p, i: F.least(p - F.coalesce(F.get("places", i - 1), p - 3), F.lit(3)))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return placed.withColumns(
        {
            "n_repeat_words": F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
            "symbols_per_word": share("n_symbols", "n_words"),
            "mean_word_chars": share("word_chars", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "shouts_per_word": share("n_shouts", "n_words"),
        }
    ).drop("places")


def quantile_sketches(stats: DataFrame) -> DataFrame:
    """Bucket counts per ``lang``, ``source`` and statistic; they merge by addition."""
    values = F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), F.col(r))))).alias("rule", "value")
    bucket = F.when(F.col("value") > 0, F.ceil(F.log(1 + PRECISION, F.col("value")))).otherwise(-(1 << 30))
    return stats.select("lang", "source", values).groupBy("lang", "source", "rule", bucket.alias("bucket")).count()


def _thresholds(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys`` and statistic: the highest value allowed (``most``) and the number of documents (``total``)."""
    merged = sketches.groupBy(*keys, "rule", "bucket").agg(F.sum("count").alias("count"))
    group = Window.partitionBy(*keys, "rule")
    below = F.sum("count").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    value = F.when(F.col("bucket") > -(1 << 30), F.pow(F.lit(1 + PRECISION), F.col("bucket"))).otherwise(0.0)
    at = lambda q: F.min(F.when(F.col("below") >= q * F.col("total"), F.col("value")))
    least = F.create_map(*(F.lit(x) for rule in RULES.items() for x in rule))
    return (
        merged.select(*keys, "rule", value.alias("value"), below.alias("below"), F.sum("count").over(group).alias("total"))
        .groupBy(*keys, "rule").agg(at(LOW).alias("low"), at(HIGH).alias("high"), F.max("total").alias("total"))
        .select(*keys, "rule", F.greatest(F.col("high") + SPANS * (F.col("high") - F.col("low")), least[F.col("rule")]).alias("most"), "total")
    )


def thresholds(sketches: DataFrame) -> DataFrame:
    """``lang``, ``source`` and ``most``: for every group the thresholds that apply to it, by statistic."""
    own = _thresholds(sketches, ["lang", "source"])
    by_lang = _thresholds(sketches, ["lang"]).toDF("of", "rule", "wide", "wide_total")
    overall = _thresholds(sketches, []).select("rule", F.col("most").alias("all"))
    leaning = lambda most, total, wider: (F.col(most) * F.col(total) + wider * LEANING) / (F.col(total) + LEANING)
    wide = by_lang.join(overall, "rule").select("of", "rule", leaning("wide", "wide_total", F.col("all")).alias("wide"))
    same = F.col("lang").eqNullSafe(F.col("of")) & (own["rule"] == wide["rule"])
    return own.join(wide, same).groupBy("lang", "source").agg(
        F.map_from_entries(F.collect_list(F.struct(own["rule"], leaning("most", "total", F.col("wide"))))).alias("most")
    )


def judged(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored.  ``base_failed`` marks texts of fewer than 50 words, null and
    blank ones included, and those with more than half of their words in
    repeated runs of three.  ``kept`` is false for them and for texts above a
    threshold of their language and source; null is a language or source of its
    own.  Repeated rows are judged alike.
    """
    stats = saved(text_statistics(docs.select("doc_id", "lang", "source", "text")), "statistics")
    most = thresholds(quantile_sketches(stats)).select(F.col("lang").alias("l"), F.col("source").alias("s"), "most")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    within = F.lit(True)
    for rule in RULES:
        within = within & (F.col(rule) <= F.col("most")[rule])
    return (
        stats.join(most, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("base_failed", base_failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"), *RULES,
        )
    )


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes; a ``doc_id`` used twice goes if one of its texts fails.

    Rows without a ``doc_id`` cannot be matched with their verdict and go.
    """
    verdicts = judged(docs).groupBy("doc_id").agg(F.min("kept").alias("kept")).where("kept").select("doc_id")
    return docs.join(verdicts, "doc_id", "left_semi").select(docs.columns)
