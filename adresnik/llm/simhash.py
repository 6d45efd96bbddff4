"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Copies share a fingerprint, so only different fingerprints are compared. Two that differ in at most
d bits agree on some choice of blocks when the 64 bits are cut into d + 2 blocks; fingerprints that
agree on a choice meet in one group. Large groups are cut into tiles that meet pair by pair. Within a
task, distances are counted for 64 fingerprints at a time on vertically stored bit planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adresnik.operators.components import connected_components
from adresnik.llm.storage import stored
from adresnik.llm.words import WHITESPACE, Texts, chunks, runs

BITS = 64
TILE = 2048
SEED = 42


def fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    """A bit is set if it is set in over half of the text's shingle hashes; repeated shingles count again."""
    words = runs(texts.lowered(), WHITESPACE)
    letters = np.cumsum(words.ends - words.starts + 1)
    data = np.full(letters[-1] if len(words) else 0, 0x20, np.uint8)
    gaps = np.ones(len(data), bool)
    gaps[letters - 1] = False
    data[gaps] = words.texts.data[words.inside]
    spaced, starts = data.tobytes(), letters - (words.ends - words.starts + 1)
    n = words.per_text
    shingles = np.where(n > 0, np.maximum(n - shingle_words + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(words.first[:-1] - bounds[:-1], shingles) + np.arange(bounds[-1])
    last = np.minimum(first + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[first].tolist(), (letters[last] - 1).tolist())
    hashes = np.fromiter((digest(spaced[a:b], SEED) for a, b in spans), np.uint64, bounds[-1])
    out = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        for bit in range(BITS):
            ones = (hashes >> np.uint64(bit)) & np.uint64(1)
            majority = 2 * np.add.reduceat(ones, bounds[filled]) > shingles[filled].astype(np.uint64)
            out[filled] |= majority.astype(np.uint64) << np.uint64(bit)
    return out


def near_pairs(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of values that differ in at most ``distance`` bits.

    Bit plane b holds bit b of 64 values in each word. Adding the planes' differences with carries
    counts the distances of 64 pairs at once; counters stop at the first power of two above the
    radius. Words in which every pair is beyond the radius are dropped on the way.
    """
    n = len(values)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    row, word = (x.ravel() for x in np.indices((n, planes.shape[1])))
    upper = 64 * word + 63 > row
    row, word = row[upper], word[upper]
    size = distance.bit_length()
    counters = [np.zeros(len(row), np.uint64) for _ in range(size)]
    beyond = np.zeros(len(row), np.uint64)
    flipped = (np.uint64(0) - bits.T.astype(np.uint64))
    for bit in range(BITS):
        carry = planes[bit][word] ^ flipped[bit][row]
        for k in range(size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if bit % 8 == 7:
            over = beyond
            if distance + 1 < 1 << size:
                over = beyond | exceeds(counters, distance)
            live = over != np.uint64(0xFFFFFFFFFFFFFFFF)
            row, word, beyond, counters = row[live], word[live], beyond[live], [c[live] for c in counters]
    near = ~(beyond | exceeds(counters, distance))
    a, b = [], []
    for bit in range(64):
        hit = (near >> np.uint64(bit)) & np.uint64(1) == 1
        a.append(row[hit])
        b.append(64 * word[hit] + bit)
    left, right = np.concatenate(a), np.concatenate(b)
    real = (left < right) & (right < n)
    return left[real], right[real]


def exceeds(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """In which lanes the binary counters, lowest digit first, are over the limit."""
    over, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for k in reversed(range(len(counters))):
        if limit >> k & 1:
            equal = equal & counters[k]
        else:
            over = over | (equal & counters[k])
            equal = equal & ~counters[k]
    return over


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n positions the smallest one that the links connect it to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def linked_fingerprints(different: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``different`` has each fingerprint once. Each tile of a group returns as many links as it
    takes to connect its members, not all its pairs.
    """
    cuts = [BITS * k // (distance + 2) for k in range(distance + 3)]
    masks = [((1 << b) - 1) & ~((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, 2)):
        mask = sum(chosen)
        keys.append(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("bits")))
    keyed = different.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("choice", "bits").count().filter("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    tiled = keyed.join(sizes, ["choice", "bits"]).withColumn("tiles", tiles)
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    group = F.struct("choice", "bits", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    grouped = tiled.select(F.xxhash64(group).alias("group"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in [*batches_with_end(batches)]:
            last = batch is None
            if not last:
                rest = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            while rest.shape[1] and (last or rest.shape[1] > 2 * TILE):
                ends = np.flatnonzero(np.diff(rest[0])) + 1
                ends = np.append(ends, rest.shape[1]) if last else ends
                if not len(ends):
                    break
                end = ends[max(0, np.searchsorted(ends, TILE, "right") - 1)]
                values, rest = np.unique(rest[1, :end]), rest[:, end:]
                root = spanning_links(len(values), *near_pairs(values.view(np.uint64), distance))
                linked = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], ["a", "b"])

    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a bigint, b bigint")


def batches_with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint(text: F.Column, shingle_words: int) -> F.Column:
    """SimHash of a text column as a signed 64-bit number; a text without words has fingerprint 0."""

    def compute(column: pa.Array) -> pa.Array:
        parts = [fingerprints(chunk, shingle_words) for chunk in chunks(column)]
        return pa.array((np.concatenate(parts) if parts else np.zeros(0, np.uint64)).view(np.int64))

    return arrow_udf(compute, "bigint")(text)


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 3, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id that links reach from it.

    Documents whose fingerprints differ in at most ``distance`` bits are linked. One row per input
    row; null and empty texts have fingerprint 0 and are linked like any others. Ids may be of any
    type that can be ordered; a null id never names a component while another id can.
    """
    rows = stored(
        documents.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    different = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "different-fingerprints")
    components = connected_components(linked_fingerprints(different.select("fingerprint"), distance))
    placed = different.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("component", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
