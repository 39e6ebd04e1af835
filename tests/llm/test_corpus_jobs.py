"""Archives, mixing, the learnt models and the whole pipeline."""

import base64
import gzip
import hashlib
import io
import pathlib
import random
import time
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from hitmeter.llm import languages, mixing, quality_model, warc


def test_archives_give_every_page_back_from_small_ranges(spark, scratch):
    rng = random.Random(2)
    body = lambda n: "".join(chr(rng.randrange(32, 300)) for _ in range(n))
    twice, small = body(1500), body(999 // 2)
    pages = [(i, f"http://h/{i} x", body(rng.choice([0, 10, 5000]))) for i in range(60)]
    pages += [(100, "u", twice), (103, None, twice), (101, "u", twice), (104, "u", small), (105, "u", small), (106, None, None), (107, "u", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(df, f"{scratch}/archives")
    for split in (700, 1 << 20):
        read = {r.page_id: r for r in warc.read_archives(archives, split).collect()}
        assert len(read) == len(pages)
        for page, _, html in pages:
            data, r = (html or "").encode(), read[page]
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
            assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == data
        assert {p: r.refers_to for p, r in read.items() if r.record_type == "revisit"} == {100: 103, 101: 103}
    assert warc.read_archives(warc.write_archives(df.limit(0), f"{scratch}/none")).count() == 0


def test_damaged_records_and_false_magic_are_passed_over():
    record = lambda i: warc.encode_record(i, None, b"x" * 50, "d", None)
    data = warc.MAGIC + b"junk" + record(1) + warc.MAGIC + record(2)[:-9] + record(3)
    assert [r[0] for r in warc.records_between(io.BytesIO(data), 0, len(data))] == [1, 3]


def test_archives_from_elsewhere_are_read(spark, scratch):
    # Made-up records in the form that web crawlers write.
    def record(kind, name, body, *more):
        head = ["WARC/1.0", f"warc-type:{kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *more, f"Content-Length: {len(body)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")

    http, sha1 = "Content-Type: application/http; msgtype=response", hashlib.sha1(b"<p>hi</p>")
    data = record("warcinfo", "a", b"software: x") + record("response", "b", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n<p>hi</p>", http)
    data += record("revisit", "c", b"", "WARC-Refers-To: <urn:uuid:b>", f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1.digest()).decode()}")
    path = pathlib.Path(scratch, "crawl.warc.gz")
    path.write_bytes(data)
    rows = warc.read_archives(spark.createDataFrame([(str(path), len(data))], "path string, bytes long"), split=100).collect()
    found = {r.record_id: r for r in rows}
    assert sorted(found) == [f"<urn:uuid:{x}>" for x in "abc"] and all(r.page_id is None for r in rows)
    page, again = found["<urn:uuid:b>"], found["<urn:uuid:c>"]
    assert bytes(page.payload) == b"<p>hi</p>" and page.payload_digest == again.payload_digest == sha1.hexdigest()
    assert (again.refers_to_record, again.payload_bytes, again.payload) == ("<urn:uuid:b>", None, None)


def test_pages_without_an_id_are_archived_too(spark, scratch):
    large = 2**60 + 1
    pages = [(None, None, "x" * 2000), (large, "u", "x" * 2000), (None, "u", "y" * 2000), (None, "u", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(df, f"{scratch}/no-ids")).collect()
    assert sorted((str(r.page_id), r.payload_bytes, str(r.refers_to)) for r in rows) == sorted(
        [("None", 2000, str(large)), (str(large), 2000, "None"), ("None", 2000, "None"), ("None", 0, "None")]
    )


def test_schedule_stays_within_one_block_of_the_targets():
    for weights in ({"a": 1}, {"a": 5, "b": 3, "c": 1.7}, {str(i): 1 + i % 7 for i in range(40)}, dict.fromkeys("abcdefghijklmnopqrst", 1)):
        total = sum(weights.values())
        blocks = {k: int(20_000 * w / total) + 9 for k, w in weights.items()}
        slots = mixing.schedule(blocks, weights)
        assert {k: len(own) for k, own in slots.items()} == blocks
        order = {int(slot): name for name, own in slots.items() for slot in own}
        assert sorted(order) == list(range(sum(blocks.values())))
        done = Counter()
        for now in range(20_000):
            done[order[now]] += 1
            assert all(abs(done[k] * total - (now + 1) * w) < total for k, w in weights.items())


def test_share_of_a_used_up_source_goes_to_the_others():
    slots = mixing.schedule({"a": 10, "b": 100, "c": 100, "last": 5}, {"a": 2, "b": 1, "c": 1})
    assert max(slots["a"]) < 20 and min(slots["last"]) == 210
    assert all(abs(sum(slots["b"] < now) - (now - 10) / 2) <= 1 for now in range(20, 211))


def test_mixing_keeps_every_row_and_fills_every_slot(spark):
    rows = [(i, "ab"[i % 3 == 0], i) for i in range(1000)] + [(5, None, 1), (None, None, 2), (5, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot long")
    mixed = mixing.mixed(docs, {"a": 1, "b": 3}).collect()
    assert Counter((r.doc_id, r.source) for r in mixed) == Counter((d, s) for d, s, _ in rows)
    blocks = {}
    for r in mixed:
        blocks.setdefault(r.mix_slot, set()).add(r.source)
    assert sorted(blocks) == list(range(len(blocks))) and all(len(s) == 1 for s in blocks.values())
    assert len({(r.mix_slot, r.mix_place) for r in mixed}) == len(mixed)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_every_one_of_many_sources_keeps_its_weight(spark):
    docs = spark.range(100 * 96).selectExpr("id as doc_id", "cast(id % 100 as string) as source")
    weights = {str(i): 3 if i == 99 else 1 for i in range(100)}
    rows = mixing.mixed(docs, weights).where("mix_place = 0 and mix_slot < 102").collect()
    assert Counter(r.source for r in rows) == weights


def test_quality_scores_hold_on_unseen_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").withColumn("unseen", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    docs = quality_model.vectors(spark.read.parquet(f"{tables}/documents.parquet"))
    model = quality_model.fit(docs.join(labels.where("not unseen"), "doc_id"))
    rows = quality_model.scored(docs, model).join(labels.where("unseen"), "doc_id").collect()
    assert sum((r.score >= 0.3) == r.quality for r in rows) > 0.97 * len(rows)
    odd = quality_model.scored(quality_model.vectors(spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")), model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


def test_page_languages_weigh_all_evidence(spark, small):
    model = languages.fit_text_model(spark.read.parquet(f"{small}/documents.parquet"))
    pages = spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url", "html")
    odd = [(-1, None, None), (-2, "http://x.example.com/", ""), (-3, "nonsense", "<html lang=fr><body></body></html>")]
    found = {r.page_id: r for r in languages.page_languages(pages.union(spark.createDataFrame(odd, pages.schema)), model).collect()}
    assert len(found) == pages.count() + 3
    assert found[-3].language == "fr"
    assert sum(r.language == r.declared for p, r in found.items() if p >= 0) > 0.98 * pages.count()


def test_every_language_is_learnt_however_rare(spark):
    rows = [(i, f"the cat and the dog number {i}", "en") for i in range(3000)] + [(-1, "der Hund und die Katze", "de"), (-2, None, "fr"), (-3, "x", None)]
    model = languages.fit_text_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=100)
    assert model.languages == ("de", "en")
    pages = spark.createDataFrame([(1, None, "<p>die Katze und der Hund</p>" * 9), (2, None, "the dog and the cat " * 9)], "page_id long, url string, html string")
    assert {r.page_id: r.language for r in languages.page_languages(pages, model).collect()} == {1: "de", 2: "en"}
    assert languages.page_languages(pages.limit(0), model).count() == 0


def test_without_labelled_text_no_page_has_a_language(spark):
    model = languages.fit_text_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    pages = spark.createDataFrame([(1, "http://a.b", "text")], "page_id long, url string, html string")
    assert [(r.page_id, r.language) for r in languages.page_languages(pages, model).collect()] == [(1, None)]


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    for tag in ("<", "<!--", "<script>", "<nav>", "<html "):
        languages.visible_text(tag * (1_000_000 // len(tag)))
    assert time.process_time() - start < 5


def test_domains_end_at_what_their_owner_registered():
    hosts = {"www.example.co.uk": "example.co.uk", "a.example.com": "example.com", "example.de": "example.de", "": ""}
    assert {h: languages.domain(h) for h in hosts} == hosts


def test_pipeline_stages_take_effect(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    out = corpus_pipeline.run(spark, tiny)
    assert out.columns == [*docs.columns, "mix_phase", "mix_slot", "mix_place"]
    assert 0 < out.count() < docs.count() and out.select("doc_id").distinct().count() == out.count()
    assert out.where(F.col("text").rlike(r"@mail\d")).count() == 0
