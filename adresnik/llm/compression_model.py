"""Probability of texts under a byte model that predicts each byte from the four before it (PPM).

The trie of contexts is counted over all training texts and lives in tables, never in one process.
A byte that did not follow its context in training is reached by escapes to shorter contexts, whose
symbols already offered by the longer one are excluded. Every byte that followed a context also
followed all its endings, so what an escape excludes is a fixed sum for each context and the price of
a byte can be computed with joins.

Texts are scored in blocks of bounded size. Each block asks for the prices of its different byte
sequences and the counts of its different words, and receives just those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresnik.llm.storage import stored
from adresnik.llm.words import WHITESPACE, Runs, Texts, chunks, runs

ORDER = 4
SYMBOLS = 256
#: Ends every text and stands for what is before its first byte; UTF-8 text never has this byte.
END = 0xFF
BLOCK_BYTES = 16_000_000
#: Bytes worked on at once; a byte takes about a hundred bytes of arrays.
CHUNK_BYTES = 1 << 20


def byte_sequences(texts: Texts) -> np.ndarray:
    """For each byte of each text, and for its end, the byte with the ORDER bytes before it as one number."""
    n = len(texts)
    pads = texts.offsets + ORDER * np.arange(n + 1)
    padded = np.full(len(texts.data) + ORDER * (n + 1), END, np.uint64)
    is_text = np.ones(len(padded), bool)
    is_text[(pads[:, None] + np.arange(ORDER)).ravel()] = False
    padded[is_text] = texts.data
    out = padded.copy()
    for k in range(1, ORDER + 1):
        out[k:] |= padded[:-k] << np.uint64(8 * k)
    is_text[pads[1:]] = True
    return out[is_text].view(np.int64)


def encoded(texts: Texts) -> tuple[pa.DictionaryArray, Runs]:
    return pa.array(byte_sequences(texts)).dictionary_encode(), runs(texts.lowered(), WHITESPACE)


COUNTS = "block bigint, sequence bigint, word binary, n bigint"


def count_block(documents: pa.Table) -> pa.Table:
    """A block's different byte sequences and words with their counts in its training texts.

    The end of a text is a word without letters.
    """
    training, at, parts = documents["training"].to_numpy(), 0, []
    for chunk in chunks(documents["text"].combine_chunks(), CHUNK_BYTES):
        own = training[at : at + len(chunk)].astype(float)
        at += len(chunk)
        sequences, words = encoded(chunk)
        per_byte = np.repeat(own, np.diff(chunk.offsets) + 1)
        n_sequences = np.bincount(sequences.indices, per_byte, len(sequences.dictionary))
        n_words = np.bincount(words.codes, own[words.text_of], len(words.distinct))
        spelled = pa.concat_arrays([words.distinct.cast(pa.binary()), pa.array([b""], pa.binary())])
        parts.append((
            pa.table([sequences.dictionary, pa.array(n_sequences.astype(np.int64))], ["key", "n"]),
            pa.table([spelled, pa.array(np.append(n_words, own.sum()).astype(np.int64))], ["key", "n"]),
        ))
    sequences, words = (pa.concat_tables(p).group_by("key").aggregate([("n", "sum")]) for p in zip(*parts))
    size = len(sequences) + len(words)
    return pa.table({
        "block": pa.repeat(documents["block"][0], size),
        "sequence": pa.concat_arrays([*sequences["key"].chunks, pa.nulls(len(words), pa.int64())]),
        "word": pa.concat_arrays([pa.nulls(len(sequences), pa.binary()), *words["key"].chunks]),
        "n": pa.concat_arrays([*sequences["n_sum"].chunks, *words["n_sum"].chunks]),
    })


def ending(sequence: str | F.Column, order: F.Column | int) -> F.Column:
    """The last byte of a sequence with the ``order`` bytes before it."""
    masks = F.array(*[F.lit((1 << 8 * (k + 1)) - 1) for k in range(ORDER + 1)])
    column = F.col(sequence) if isinstance(sequence, str) else sequence
    return column.bitwiseAND(F.get(masks, order if isinstance(order, F.Column) else F.lit(order)))


def sequence_prices(counts: DataFrame) -> DataFrame:
    """log10 of each sequence's last byte's probability after the bytes before it, as (sequence, price).

    ``counts`` has every different sequence with its count in training, which may be 0.
    """
    orders = F.explode(F.array(*[F.lit(k) for k in range(ORDER + 1)])).alias("order")
    seen = counts.filter("n > 0").select("sequence", "n", orders)
    seen = seen.groupBy("order", ending("sequence", F.col("order")).alias("sequence")).agg(F.sum("n").alias("n"))
    seen = stored(seen, "byte-sequences")
    shorter = seen.select((F.col("order") + 1).alias("order"), F.col("sequence").alias("rest"), F.col("n").alias("n_shorter"))
    contexts = seen.withColumn("rest", ending("sequence", F.greatest(F.col("order") - 1, F.lit(0))))
    contexts = contexts.join(shorter, ["order", "rest"], "left").groupBy(
        "order", F.shiftright("sequence", 8).alias("context")
    ).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("n_shorter").alias("total_shorter"))
    contexts = stored(contexts, "byte-contexts")

    known = counts.filter("n > 0").withColumn("context", F.shiftright("sequence", 8))
    known = known.join(contexts.filter(F.col("order") == ORDER), "context").select(
        "sequence", F.log10(F.col("n") / (F.col("total") + F.col("kinds"))).alias("price")
    )
    new = counts.filter("n = 0").select(
        "sequence", F.lit(0.0).alias("price"), F.lit(False).alias("found"),
        F.lit(0).cast("long").alias("out_total"), F.lit(0).cast("long").alias("out_kinds"),
    )
    for order in range(ORDER, -1, -1):
        own = contexts.filter(F.col("order") == order).drop("order")
        counted = seen.filter(F.col("order") == order).select(F.col("sequence").alias("last"), "n")
        new = new.withColumn("last", ending("sequence", order)).withColumn("context", F.shiftright("last", 8))
        new = new.join(own, "context", "left").join(counted, "last", "left")
        kinds = F.col("kinds") - F.col("out_kinds")
        everything = F.col("total") - F.col("out_total") + kinds
        step = F.when(F.col("found") | F.col("total").isNull(), 0.0).when(
            F.col("n").isNotNull(), F.log10(F.col("n") / everything)
        ).when(kinds > 0, F.log10(kinds / everything)).otherwise(0.0)
        new = new.select(
            "sequence", (F.col("price") + step).alias("price"), (F.col("found") | F.col("n").isNotNull()).alias("found"),
            F.coalesce("total_shorter", F.lit(0)).alias("out_total"), F.coalesce("kinds", F.lit(0)).alias("out_kinds"),
        )
    unseen = F.when(F.col("found"), 0.0).otherwise(F.log10(F.lit(1.0) / (SYMBOLS - F.col("out_kinds"))))
    return known.unionByName(new.select("sequence", (F.col("price") + unseen).alias("price")))


def score_texts(
    documents: DataFrame, in_training: F.Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's log10 probability under the byte model, beside that under single word counts.

    ``in_training`` is a condition on the documents' columns; the models learn from all documents for
    which it holds. ``n_tokens`` counts a text's words and its end, ``n_known`` those that training
    texts have, ``train_tokens`` all of these. ``base_score`` gives each token its smoothed relative
    frequency. One row per input row; a null text is an empty one, which consists of its end alone.
    """
    size = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    training = F.coalesce(in_training, F.lit(False)).alias("training")
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), training)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    needed = stored(rows.groupBy("block").applyInArrow(count_block, COUNTS), "block-counts")

    words = stored(needed.filter("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    sequences = stored(needed.filter("sequence IS NOT NULL").groupBy("sequence").agg(F.sum("n").alias("n")), "sequence-counts")
    prices = stored(sequence_prices(sequences), "byte-prices")
    answers = needed.filter("sequence IS NOT NULL").select("block", "sequence").join(prices, "sequence").select(
        "block", "sequence", F.lit(None).cast("binary").alias("word"), F.col("price").alias("value")
    ).unionByName(
        needed.filter("word IS NOT NULL").select("block", "word").join(words, "word").select(
            "block", F.lit(None).cast("bigint").alias("sequence"), "word", F.col("n").cast("double").alias("value")
        )
    )

    def score_block(texts: pa.Table, known: pa.Table) -> pa.Table:
        by_sequence, by_word = known.filter(pc.is_valid(known["sequence"])), known.filter(pc.is_valid(known["word"]))
        order = np.argsort(by_sequence["sequence"].to_numpy())
        keys, price = by_sequence["sequence"].to_numpy()[order], by_sequence["value"].to_numpy()[order]
        spelled, count = by_word["word"].combine_chunks(), by_word["value"].to_numpy()
        end_count = count[pc.index(spelled, b"").as_py()] if len(texts) else 0
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for chunk in chunks(texts["text"].combine_chunks(), CHUNK_BYTES):
            sequences, words = encoded(chunk)
            priced = price[np.searchsorted(keys, sequences.dictionary.to_numpy())][sequences.indices.to_numpy()]
            counts = count[pc.index_in(words.distinct.cast(pa.binary()), spelled).to_numpy()][words.codes]
            counts = np.insert(counts, words.first[1:], end_count)
            first = words.first[:-1] + np.arange(len(chunk))
            columns[0].append(words.per_text + 1)
            columns[1].append(np.add.reduceat((counts > 0).astype(np.int64), first))
            columns[2].append(np.add.reduceat(np.log10((counts + 1) / (tokens + kinds + 1)), first))
            columns[3].append(np.add.reduceat(priced, chunk.offsets[:-1] + np.arange(len(chunk))))
        results = [pa.array(np.concatenate(c)) for c in columns]
        return pa.table([texts["doc_id"], pc.invert(texts["training"]), *results], RESULT)

    schema = f"doc_id {documents.schema[id_column].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score_block, schema)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


RESULT = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
