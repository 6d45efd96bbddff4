"""Benchmark passages in documents, found by a prefix-filtered set join of word shingles.

Each benchmark item is cut into windows of consecutive words, each window into shingles. A document
can only contain a window if it contains the window's rarest shingle, so only that one is joined.
Where it matches, the window's length and the shingle's position in it fix the words to compare.

Documents first drop shingles that no item has: a bitmap of fixed size answers that without a join.
What remains are short passages, and the exact join runs on those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adresnik.llm.storage import stored
from adresnik.llm.words import NOT_ALPHANUMERIC, Runs, chunks, covered, mixed, runs, word_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BITMAP_BITS = 24

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGES_TYPE = "struct<n_words:bigint,passages:array<struct<start:int,words:array<string>>>>"


def item_windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Each different window of all items: its words and its shingles with their positions."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select("item_id", F.regexp_extract_all(lowered, F.lit(WORDS), 0).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.filter(F.size("words") > 0).select(
        "item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, window))).alias("window")
    )


def shingles(words: F.Column, length: int) -> F.Column:
    """(position, shingle) for each shingle of an array of words; fewer words are one shingle."""
    positions = F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0)))
    return F.transform(
        positions, lambda p: F.struct(p.alias("position"), F.array_join(F.slice(words, p + 1, length), " ").alias("shingle"))
    )


def placed_shingles(words: F.Column, length: int, window: int) -> F.Column:
    """Each shingle of a passage with its position ``at`` and the words near it, from position ``near_start`` on.

    A window that holds the shingle reaches no further than these words, so a copied passage
    costs in proportion to its length.
    """
    before = window - length

    def near(p: F.Column) -> F.Column:
        start = F.greatest(p - before, F.lit(0))
        return F.struct(
            p.alias("at"), F.array_join(F.slice(words, p + 1, length), " ").alias("shingle"),
            start.alias("near_start"), F.slice(words, start + 1, p - start + window).alias("near"),
        )

    return F.transform(F.sequence(F.lit(0), F.size(words) - length), near)


def shingle_buckets(words: Runs, length: int) -> np.ndarray:
    """The bitmap position of the shingle that starts at each word, as far as ``length`` words follow."""
    hashes = word_hashes(words.distinct)[words.codes]
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(total)]
    return (mixed(total) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def shingle_bitmap(shingle_texts: DataFrame) -> np.ndarray:
    """Which bitmap positions the given shingles take; 2 MB, however many shingles there are."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                words = runs(chunk, NOT_ALPHANUMERIC)
                for length in np.unique(words.per_text):
                    own = words.first[:-1][words.per_text == length]
                    taken = np.unique(shingle_buckets(words, int(length))[own])
                    words_and_bits = [pa.array(taken >> 6), pa.array(np.left_shift(1, taken & 63))]
                    yield pa.RecordBatch.from_arrays(words_and_bits, ["word", "bits"])

    parts = shingle_texts.mapInArrow(buckets, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    taken = parts.toPandas()
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    bitmap[taken["word"].to_numpy(np.int64)] = taken["bits"].to_numpy(np.int64)
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool) if len(taken) else np.zeros(1 << BITMAP_BITS, bool)


def matching_windows(
    documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS,
    id_column: str = "doc_id", text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """All documents with their number of words, and every place where a window of an item occurs.

    The first table has ``row``, ``doc_id`` and ``n_words``, one row per input row. The second has
    ``row``, the ``start`` and ``length`` of each occurrence in words, and its ``item_id``. An item
    shorter than a window is one window; items and documents without words match nothing.
    """
    windows = stored(item_windows(items, window, shingle), "item-windows")
    different = windows.select("window").distinct().select("window", F.explode(shingles(F.col("window"), shingle)).alias("s"))
    different = stored(different.select("window", "s.*"), "item-shingles")
    lengths = [n for (n,) in different.select(F.least(F.size("window"), F.lit(shingle))).distinct().collect()]
    packed = np.packbits(shingle_bitmap(different.select("shingle").distinct()))

    def passages(text: pa.Array) -> pa.Array:
        bitmap = np.unpackbits(packed).view(bool)
        n_words, per_text, starts, sizes, found = [], [np.zeros(1, np.int64)], [], [0], []
        for chunk in chunks(text):
            words = runs(chunk.lowered(), NOT_ALPHANUMERIC)
            inside = np.zeros(len(words), bool)
            for length in lengths:
                if len(words) >= length:
                    hits = np.flatnonzero(bitmap[shingle_buckets(words, length)])
                    hits = hits[words.text_of[hits] == words.text_of[hits + length - 1]]
                    inside |= covered(hits, length, len(words))
            opens = inside & ~np.concatenate([[False], inside[:-1]])
            opens[words.first[:-1][words.per_text > 0]] = inside[words.first[:-1][words.per_text > 0]]
            begins = np.flatnonzero(opens)
            held = np.flatnonzero(inside)
            ends = np.append(np.searchsorted(held, begins[1:]), len(held)) if len(begins) else np.zeros(0, np.int64)
            sizes += (len(found) + ends).tolist()
            found += words.distinct.take(pa.array(words.codes[held])).to_pylist()
            starts.append(begins - words.first[words.text_of[begins]])
            per_text.append(np.bincount(words.text_of[begins], minlength=len(chunk)))
            n_words.append(words.per_text)
        strings = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array([w.decode() for w in found], pa.string()))
        place = pa.array(np.concatenate(starts) if starts else [], pa.int32())
        rows = pa.StructArray.from_arrays([place, strings], ["start", "words"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(per_text)), pa.int32()), rows)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), lists], ["n_words", "passages"])

    scanned = documents.select(F.col(id_column).alias("doc_id"), arrow_udf(passages, PASSAGES_TYPE)(F.col(text_column)).alias("p"))
    rows = stored(scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "p.*"), "document-passages")

    passage = rows.select("row", F.explode("passages").alias("p")).select("row", "p.*")
    parts = [
        passage.filter(F.size("words") >= n).select("row", F.col("start").alias("passage"), F.explode(placed_shingles(F.col("words"), n, window)).alias("s"))
        for n in lengths or [shingle]
    ]
    places = parts[0]
    for part in parts[1:]:
        places = places.unionAll(part)
    places = places.select("row", "passage", "s.*")
    frequency = places.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = different.join(frequency, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    prefix = ranked.groupBy("window").agg(F.min(F.struct("n", "shingle", "position")).alias("rarest"))
    prefix = prefix.filter("rarest.n > 0").select("window", "rarest.shingle", "rarest.position")

    start, length = F.col("at") - F.col("position"), F.size("window")
    offset = start - F.col("near_start")
    candidates = places.join(prefix, "shingle").filter(offset >= 0)
    exact = candidates.filter(F.slice("near", offset + 1, length) == F.col("window"))
    occurrences = exact.select("row", (F.col("passage") + start).alias("start"), length.alias("length"), "window")
    return rows.select("row", "doc_id", "n_words"), occurrences.join(windows.distinct(), "window").drop("window")


def contamination(documents: DataFrame, items: DataFrame, **options: object) -> DataFrame:
    """Per document its words, how many lie in an occurrence of an item's window, and the items found.

    One row per input row, with ``doc_id``, ``n_words``, ``n_hit`` and the sorted array ``items``.
    Null and empty texts have no words and no hits.
    """
    rows, occurrences = matching_windows(documents, items, **options)
    words = F.flatten(F.transform(F.collect_set(F.struct("start", "length")), lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)))
    hits = occurrences.groupBy("row").agg(
        F.size(F.array_distinct(words)).cast("long").alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("items")
    )
    return rows.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.array_sort(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
    )
