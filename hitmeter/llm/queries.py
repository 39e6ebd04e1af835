"""The corpus operators as named queries over the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmeter.llm import (
    decontamination, languages, licenses, mixing, near_copies, personal_data, quality_model, quality_rules, ranked_search,
    token_alignment, token_counts, vector_copies, warc,
)
from hitmeter.llm.tables import read_corpus, saved
from hitmeter.sources.workspace import run_folder

GOOD_SCORE = 0.3


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page; the text model is learnt from labelled documents."""
    model = languages.fit_text_model(read_corpus(spark, tables_dir, "documents"))
    return languages.page_languages(read_corpus(spark, tables_dir, "pages"), model)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its place in a mix of sources by tempered weights."""
    return mixing.mixed(read_corpus(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = quality_model.vectors(read_corpus(spark, tables_dir, "documents"))
    labels = read_corpus(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out)
    scores = quality_model.scored(docs, quality_model.fit(docs.join(labels, "doc_id")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies.near_copy_groups(read_corpus(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and their coverage."""
    return decontamination.contaminated(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))


def license_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License texts and notices in every document, with their coverage and place."""
    return licenses.license_scan(read_corpus(spark, tables_dir, "documents"))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back, without their payloads."""
    archives = warc.write_archives(read_corpus(spark, tables_dir, "pages"), run_folder(spark, "llm-warc"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document by the pieces of the model in the folder ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(read_corpus(spark, tables_dir, "documents"), model)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.judged(read_corpus(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document: counts, positions and a digest of the basic kinds."""
    found = personal_data.personal_data(read_corpus(spark, tables_dir, "documents"))
    basic = ("email", "ip", "card", "phone")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(F.array_compact(F.transform("spans", lambda s: F.when(s["kind"] == kind, 1)))).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies in the folder ``TOKENIZER_DIR`` line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_alignment.aligned(read_corpus(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = saved(found.select("row", "doc_id", "n_a", "n_b", "n_overlaps", "n_groups", "n_links", digest, "links"), "alignment")
    return found.join(token_alignment.link_strength(found), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256", "n_overlaps",
    )


def lexical_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_matches(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))


def vector_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every vector."""
    return vector_copies.vector_copy_groups(read_corpus(spark, tables_dir, "embeddings"))
