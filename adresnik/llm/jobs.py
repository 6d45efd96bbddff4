"""Corpus jobs: each takes (spark, tables folder), applies one operation to a whole table and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresnik.llm import (
    boosted_quality, compression_model, decontamination, host_rules, license_scan, minhash_forest, packing, personal_data, repeated_lines, simhash, toxicity,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it stays, after its own rules and its source's verdict."""
    return host_rules.judge_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_rejected",
    )


def id_remainder(modulus: int) -> F.Column:
    """Remainder of a checksum of the document id, by which labels are split into training and held out."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from boosted trees, learned from four fifths of the labels."""
    scores = boosted_quality.score_quality(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), id_remainder(5) != 0
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document: counts by kind, a digest of the main kinds' spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    main = F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.sha2(listed(main), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, and where the license phrases stand in it."""
    found = license_scan.scan_licenses(table(spark, tables_dir, "documents"))
    phrases = F.filter("places", lambda p: p["phrase"])

    def labels(places: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(phrases, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["containment"])), F.lit(0.0)).alias("score"),
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it is over its language's threshold.

    The network learns from three quarters of the labels.
    """
    scores = toxicity.score_documents(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), id_remainder(4) != 2, keep=["doc_id"]
    ).select("row.doc_id", "score", "threshold")
    return scores.select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "threshold",
        (F.col("score") >= F.col("threshold")).alias("toxic"),
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by four fifths of their word pairs, and the one that stays of each."""
    found = minhash_forest.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier place, already has."""
    return repeated_lines.remove_repeated_lines(table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document come from benchmark items, and a digest of those items."""
    found = decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of token sequences that mix the sources evenly.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer, end_id=2)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a byte model and under word counts, from six sevenths of the texts."""
    scores = compression_model.score_texts(table(spark, tables_dir, "documents"), id_remainder(7) != 2)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
