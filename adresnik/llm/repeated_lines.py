"""Passages repeated across documents, found as windows of three consecutive lines.

One or two lines of over 50 words are a window too, so that a long passage is also found between
differing lines and in short texts. Every window of the corpus is hashed. Where a window occurs more than once, all but its first
occurrence, in the order of document id and line number, are removed; overlapping removals merge.
Blank lines neither fill a window nor part one; those inside a removed window go with it.
The first occurrence of every filled line always stays. Only DataFrame functions run on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresnik.llm.storage import stored

WINDOW_LINES = 3
#: Fewer lines than that are a window if they hold more words than this.
LONG_WORDS = 50


def line_windows(lines: str, window: int, long_words: int) -> F.Column:
    """Each window of consecutive filled lines: its first and last line's position and 96 bits of hashes.

    ``lines`` names an array column of filled lines with their position, hash and number of words.
    Blank lines between them are passed over. Fewer lines than ``window`` are one if they hold more than
    ``long_words`` words.
    """

    def starting(i: F.Column) -> F.Column:
        ahead = [F.get(F.col(lines), i + k) for k in range(window)]
        windows = []
        for n in range(1, window + 1):
            inside = ahead[:n]
            hashes = [x["hash"] for x in inside]
            found = F.struct(
                inside[0]["line"].alias("line"), inside[-1]["line"].alias("last"),
                F.xxhash64(*hashes).alias("hash"), F.hash(*hashes).alias("check"),
            )
            fits = inside[-1].isNotNull()
            windows.append(F.when(fits if n == window else fits & (sum(x["words"] for x in inside) > long_words), found))
        return F.filter(F.array(*windows), lambda w: w.isNotNull())

    return F.flatten(F.transform(F.when(F.size(lines) > 0, F.sequence(F.lit(0), F.size(lines) - 1)), starting))


def remove_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_LINES,
    long_words: int = LONG_WORDS,
) -> DataFrame:
    """The documents with the same columns, their text without lines of windows that occurred before.

    Lines are compared without the spaces around them.
    Documents without any window stay as they are, as do null and empty texts. Rows that repeat both id
    and text are one document and lose the same lines. A document whose lines are all repeated keeps
    an empty text. Documents without an id come first in the order.
    """
    key = [F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text_hash")]
    lines = F.transform(
        F.split(F.col(text_column), "\n", -1),
        lambda line, i: F.struct(
            i.alias("line"), F.xxhash64(F.trim(line)).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words")
        ),
    )
    lines = F.filter(lines, lambda line: line["words"] > 0)
    windows = documents.select(*key, lines.alias("lines"))  # a column of its own, so that it is computed once
    windows = windows.select("id", "text_hash", F.explode_outer(line_windows("lines", window, long_words)).alias("w"))
    windows = windows.select("id", "text_hash", "w.*").filter("line IS NOT NULL")
    windows = stored(windows, "line-windows").withColumn("place", F.struct("id", "text_hash", "line"))
    first = windows.groupBy("hash", "check").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = windows.join(first, ["hash", "check"]).filter(F.col("place") > F.col("first"))
    later = later.groupBy("id", "text_hash").agg(F.collect_set(F.struct("line", "last")).alias("repeated"))

    rows = documents.select(F.struct("*").alias("row"), *key).alias("d")
    joined = rows.join(
        later.alias("l"), F.col("d.id").eqNullSafe(F.col("l.id")) & (F.col("d.text_hash") == F.col("l.text_hash")), "left"
    )
    text = F.col("row")[text_column]
    split = joined.select("row", "repeated", F.when(F.col("repeated").isNotNull(), F.split(text, "\n", -1)).alias("lines"))
    covered = F.flatten(F.transform("repeated", lambda w: F.sequence(w["line"], w["last"])))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), covered)
    shortened = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("repeated").isNull(), text).otherwise(shortened)
    return split.select(*[(text if c == text_column else F.col("row")[c]).alias(c) for c in documents.columns])
