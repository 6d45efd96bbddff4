"""Prepares a document table for training: filters and deduplicates it, then packs it into token sequences.

Each stage takes (spark, documents, tables folder) and returns a table with the same columns, except
the last, which returns token sequences. A stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresnik.llm import decontamination, packing, repeated_lines, simhash, toxicity
from adresnik.llm.jobs import id_remainder, table
from adresnik.llm.storage import stored


def with_keys(documents: DataFrame) -> DataFrame:
    """Each row as a struct beside 96 bits of hashes that stand for its id and text."""
    identity = [F.col("doc_id"), F.col("text")]
    return documents.select(F.struct("*").alias("row"), F.xxhash64(*identity).alias("key"), F.hash(*identity).alias("check"))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, text) where the id also holds the row's key, so that it names the row even if ids repeat or are null."""
    rows = with_keys(documents)
    return rows.select(F.struct("row.doc_id", "key", "check").alias("doc_id"), "row.text")


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold of their language."""
    scored = toxicity.score_documents(documents, table(spark, tables_dir, "labels"), id_remainder(4) != 2)
    return scored.filter("score < threshold").select("row.*")


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that stand in an earlier one."""
    shortened = repeated_lines.remove_repeated_lines(documents)
    return shortened.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(keyed_texts(documents), shingle_words=3, distance=3)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id.key", "doc_id.check").distinct()
    kept = with_keys(documents).join(first, ["key", "check"], "leftsemi")
    return kept.dropDuplicates(["key", "check"]).select("row.*")


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage from a benchmark item."""
    found = decontamination.contamination(keyed_texts(documents), table(spark, tables_dir, "benchmark"))
    hit = found.filter("n_hit > 0").select("doc_id.key", "doc_id.check")
    return with_keys(documents).join(hit, ["key", "check"], "leftanti").select("row.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences that mix the sources evenly."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(documents, tokenizer, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    result = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        result = stored(stage(spark, result, tables_dir), name.replace(" ", "-"))
    return result
