"""Personal data, quality rules and benchmark items against plain Python versions."""

import math
import random
import re
from collections import Counter

import pytest

from hitmeter.llm import decontamination, quality_rules
from hitmeter.llm.personal_data import find_spans, masked, personal_data, without_personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """The basic kinds by their patterns alone."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 13 <= len(re.sub("[ -]", "", m[0])) <= 19 and luhn(re.sub("[ -]", "", m[0])):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


# All personal data below is made up for the tests.
ODD = [
    None, "", "a@b.com_x@c.org", "x@@y.z a@b@c.de %@q.r", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "é +1 (017) 555-7713, +12 3",
    "4111 1111 1111 1111 4111111111111112 4111-1111-1111-1111-1", "mail: a.b@c.d-e.f.", "a@b.c@d.e", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
]


def test_basic_spans_equal_the_patterns(spark, tiny):
    texts = ODD + [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    for text in texts:
        basic = [s[:3] for s in find_spans(text) if s.kind in ("email", "ip", "card", "phone")]
        assert basic == plain_spans(text or ""), text


def test_checksums_and_context_decide_the_other_kinds():
    kinds = lambda text: [s.kind for s in find_spans(text)]
    assert kinds("IBAN DE89 3704 0044 0532 0130 00") == ["iban"]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00") == []
    assert kinds('token = "0123456789abcdef0123456789abcdef"') == ["secret"]
    assert kinds('commit 0123456789abcdef0123456789abcdef') == []


def test_account_numbers_end_where_their_country_says():
    # Sample numbers of no real account.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    found = lambda text: [text[s.start : s.end] for s in find_spans(text) if s.kind == "iban"]
    assert found(f"IBAN {german} BIC COBADEFFXXX") == [german]
    assert found("DE89370400440532013000 2024") == ["DE89370400440532013000"]
    assert found(f"NR12 {german} {british} AND MORE") == [german, british]
    assert found("DE89370400440532013000X") == []


def test_long_tokens_are_found():
    token = "a1B2" * 200  # made up for the test
    assert [(s.kind, s.start, s.end) for s in find_spans(f"token: {token}.")] == [("secret", 7, 807)]


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "é a@b.com 10.0.0.1!", 7), (2, None, None)], "doc_id long, text string, n_chars int")
    rows = without_personal_data(docs).collect()
    assert [tuple(r) for r in rows] == [(1, "é [EMAIL] [IP]!", 15), (2, None, None)]
    assert masked("x", []) == "x"
    assert [r.spans for r in personal_data(docs.where("doc_id = 2")).collect()] == [[]]


def plain_statistics(text):
    words, lines, seen, repeated_lines = WORD.findall(text), text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_quality_statistics_equal_plain_python(spark, tiny):
    odd = [(-1, None, None, None), (-2, "", "en", None), (-3, "a a a a a", "en", "s"), (-4, "x\n\n x\nx\nx \U0001f600 <|>", "en", "s"), (-5, " \x0b\x0c\r\t", None, "s")]
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", "lang", "source")
    docs = docs.union(spark.createDataFrame(odd, "doc_id long, text string, lang string, source string"))
    found = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    for doc in docs.collect():
        r = found[doc.doc_id]
        n, *rest = expected = plain_statistics(doc.text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == tuple(expected)
        assert r.base_failed == (n < 50 or 100 * rest[-1] > 50 * n)
        assert not (r.base_failed and r.kept)
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_thresholds_follow_each_group(spark):
    """Two large groups and a small one against plain quantiles."""
    rng = random.Random(6)
    groups = {("en", "web"): (5.0, 0.3, 3000), ("en", "code"): (7.0, 2.5, 2000), ("de", None): (6.0, 0.0, 40)}
    rows = [
        (lang, source, rng.uniform(0, 2 * symbols), rng.gauss(chars, 0.4), 0.0, 0.0)
        for (lang, source), (chars, symbols, n) in groups.items() for _ in range(n)
    ]
    stats = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{r} double" for r in quality_rules.RULES))
    found = {(r.lang, r.source): r.most for r in quality_rules.thresholds(quality_rules.quantile_sketches(stats)).collect()}

    def plain(column, lang=None, **source):
        values = sorted(r[column] for r in rows if (lang is None or r[0] == lang) and (not source or r[1] == source["source"]))
        low, high = (values[math.ceil(q * len(values)) - 1] for q in (0.2, 0.8))
        least = list(quality_rules.RULES.values())[column - 2]
        return max(high + 3 * (high - low), least), len(values)

    for lang, source in groups:
        for column, rule in ((2, "symbols_per_word"), (3, "mean_word_chars"), (4, "dup_line_share")):
            expected = plain(column)[0]
            for most, n in (plain(column, lang), plain(column, lang, source=source)):
                expected = (most * n + expected * 200) / (n + 200)
            assert found[lang, source][rule] == pytest.approx(expected, rel=0.08)
    assert found["en", "code"]["symbols_per_word"] > 4 * found["en", "web"]["symbols_per_word"]


def test_quality_rules_keep_good_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality_rules.judged(spark.read.parquet(f"{tables}/documents.parquet")).join(labels, "doc_id").where("not base_failed")
    rate = {r.quality: r.kept for r in rows.groupBy("quality").agg({"kept": "count_if"}).toDF("quality", "kept").collect()}
    total = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    assert rate[1] > 0.99 * total[1] and rate[0] < 0.05 * total[0]


def test_items_are_found_with_other_numbers_names_and_units(spark):
    item = "if Anna buys 12 apples and 12 pears for 30 dollars how much does she pay for 5 apples at the same price today"
    same = item.replace("12", "7").replace("Anna", "Robert").replace("dollars", "euros")
    other = item.replace("12 apples", "7 apples").replace("12 pears", "9 pears").replace("for 5", "for 30")
    docs = [(1, f"Some text before. {item} And after."), (2, f"x {same} y"), (3, other[:60]), (4, None), (5, ""), (6, "words " * 40), (None, item)]
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, "too short"), (7, None), (None, item)], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 9), (2, 9)]
    assert sorted(str(r.doc_id) for r in decontamination.without_benchmark(docs, benchmark).collect()) == ["3", "4", "5", "6", "None"]
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_and_number_heavy_items_are_found_word_for_word(spark):
    series, capital = "What comes next: 2, 4, 8, 16, 32, 64?", "What is the capital of France?"
    mixed = "Please add up all of these numbers for me now: 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12"
    docs = [
        (1, f"A quiz. {series} Think."), (2, f"They asked, {capital.lower()}"), (3, series.replace("8", "9")), (4, capital.replace("France", "Spain")),
        (5, mixed.replace("1, 2, 3", "7, 5, 3")),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, series), (2, capital), (5, mixed), (6, " ")], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (5, 5)]


def test_copies_with_other_line_breaks_and_capitals_are_found(spark):
    item = "one day Anna, Robert, Maria, Peter and Laura met Oscar, Emma and Felix, so how many friends of Anna were there"
    docs = [(1, f"So: {item}."), (2, item.replace(" ", "\n")), (3, item.replace(", ", ",\r\n  ")), (4, item.lower()), (5, item.upper())]
    docs = spark.createDataFrame([*docs, (6, item.replace("met", "then saw").replace("friends of", "of the"))], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {1, 2, 3, 4, 5} <= {r.doc_id for r in found}


def test_items_of_a_few_words_count_only_where_they_stand_alone(spark):
    docs = spark.createDataFrame([(1, "Yes, it rains."), (2, "yes"), (3, "Say yes or no"), (4, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "Yes or no?"), (3, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()] == [(2, 1)]


def test_all_planted_items_are_found_and_nothing_else(spark, small):
    docs, benchmark = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))
    plain = lambda text: " ".join(text.split()).lower()
    items = {r.item_id: plain(r.text) for r in benchmark.collect()}
    expected = {(d.doc_id, i) for d in docs.collect() for text in [plain(d.text)] for i, t in items.items() if t in text}
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == expected
