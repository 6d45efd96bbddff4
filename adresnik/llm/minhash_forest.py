"""Near-duplicate documents by a forest of sorted MinHash signatures.

Each document's set of word shingles has one signature per tree. In a tree's sorted order, the sets
whose signatures share a long prefix are neighbours and may be near duplicates. A region of the order
that is crowded at the usual depth is read one value deeper. Neighbours whose signatures also agree
over all trees form candidate groups; within these, full sets are compared, and only pairs that are
similar enough become links.

Equal sets are compared once, however many documents share them. No step emits all pairs of a
group: each task returns just as many links as it takes to connect what it found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adresnik.operators.components import connected_components
from adresnik.llm.sorted_groups import group_bounds, whole_groups, with_tile_pairs
from adresnik.llm.storage import stored
from adresnik.llm.words import WHITESPACE, Texts, chunks, mixed, runs, word_hashes

#: Trees, and the signature values that neighbours share: ``DEPTH`` usually, one more where it is crowded.
#: Two sets of similarity 0.8 miss each other in every tree once in 2e7 cases, in crowded regions once in 3e5.
TREES, DEPTH = 32, 4
VALUES = TREES * (DEPTH + 1)
#: Signature values, of all 160, on which candidates agree. Sets of similarity 0.8 agree on fewer once in 1e7 cases.
LEAST_AGREEING = 100
CROWDED = 1024
TILE_SHINGLES = 1 << 17
CHUNK_BYTES = 1 << 20

MULTIPLIERS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
PROFILE_TYPE = "struct<n_shingles:bigint,low:bigint,high:bigint,signature:binary>"


def shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's begin.

    A text of fewer words than a shingle has all its words as its only one.
    """
    words = runs(texts.lowered(), WHITESPACE)
    hashes = word_hashes(words.distinct)[words.codes]
    n = words.per_text
    count = np.where(n > 0, np.maximum(n - length + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), count)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + words.first[text]
    total = np.zeros(len(text), np.uint64)
    for k in range(length):
        inside = begin + k < words.first[text + 1]
        total[inside] = total[inside] * np.uint64(0x9E3779B97F4A7C15) + hashes[begin[inside] + k] + np.uint64(1)
    total = mixed(total)
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    first = np.ones(len(total), bool)
    first[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[first], np.searchsorted(text[first], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each non-empty set, 16 bits of the element that comes first in each of ``VALUES`` random orders."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(starts), VALUES), np.uint16)
    if len(starts):
        for k, multiplier in enumerate(MULTIPLIERS):
            out[:, k] = mixed(np.minimum.reduceat(hashes * multiplier, starts)) >> np.uint64(48)
    return out


def profile(text: F.Column, length: int) -> F.Column:
    """A text's number of distinct shingles, a 128-bit digest of their set, and its signature."""

    def compute(column: pa.Array) -> pa.Array:
        sizes, low, high, signed = [], [], [], []
        for chunk in chunks(column, CHUNK_BYTES):
            hashes, bounds = shingle_sets(chunk, length)
            size = np.diff(bounds)
            for sums, values in ((low, mixed(hashes)), (high, mixed(~hashes))):
                part = np.zeros(len(size), np.uint64)
                if len(hashes):
                    part[size > 0] = np.add.reduceat(values, bounds[:-1][size > 0])
                sums.append(part.view(np.int64))
            rows = iter(signatures(hashes, bounds))
            signed += [next(rows).tobytes() if s else None for s in size]
            sizes.append(size)
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (sizes, low, high)]
        arrays = [*map(pa.array, columns), pa.array(signed, pa.binary())]
        return pa.StructArray.from_arrays(arrays, ["n_shingles", "low", "high", "signature"])

    return arrow_udf(compute, PROFILE_TYPE)(text)


def shingle_hashes(text: F.Column, length: int) -> F.Column:
    """The distinct shingle hashes of a text as bytes."""

    def compute(column: pa.Array) -> pa.Array:
        out = []
        for chunk in chunks(column, CHUNK_BYTES):
            hashes, bounds = shingle_sets(chunk, length)
            out += [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        return pa.array(out, pa.binary())

    return arrow_udf(compute, "binary")(text)


def connecting_links(n: int, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of n members the smallest one that chains of near members lead to.

    ``near(i)`` gives the members near to i. Two members of different groups can't both lie in the
    largest group, so only members outside it are asked: a group of thousands of near copies costs
    few comparisons.
    """
    root = np.arange(n)
    open_members = np.ones(n, bool)
    largest = 0
    while True:
        left = np.flatnonzero(open_members & (root != largest))
        if not len(left):
            return root
        i = left[0]
        open_members[i] = False
        joined = np.unique(root[near(i)])
        joined = joined[joined != root[i]]
        if len(joined):
            low = min(joined[0], root[i])
            root[np.isin(root, joined) | (root == root[i])] = low
            largest = np.bincount(root).argmax()


def tree_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each set stands in each tree: the region that its prefix leads to, and the one a value deeper."""
    tree = np.arange(TREES, dtype=np.uint64)
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, TREES, DEPTH + 1)
        region = tree + np.uint64(1)
        columns = []
        for k in range(DEPTH + 1):
            region = mixed(region * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
            if k >= DEPTH - 1:
                columns.append(pa.array(region.ravel().view(np.int64)))
        columns.append(pa.array(np.repeat(batch.column("node").to_numpy(), TREES)))
        yield pa.RecordBatch.from_arrays(columns, ["region", "deeper", "node"])


def with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by ``region``, that share theirs with the row before or after."""
    last, shares = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        region = table["region"].to_numpy()
        equal = np.concatenate([[shares], region[1:] == region[:-1]])
        yield from table.take(pa.array(np.flatnonzero(equal[:-1] | equal[1:]))).to_batches()
        # Only the next batch shows whether the last row has a neighbour there.
        last, shares = table.slice(len(region) - 1).combine_chunks().to_batches()[0], bool(equal[-1])
    if shares:
        yield last


def neighbour_groups(different: DataFrame) -> DataFrame:
    """Links (a, b) that connect the sets whose signatures are neighbours in a tree and agree overall."""
    places = different.select("node", "signature").mapInArrow(tree_places, "region bigint, deeper bigint, node bigint")
    shared = places.repartition("region").sortWithinPartitions("region").mapInArrow(with_neighbours, places.schema)
    shared = stored(shared, "tree-neighbours")
    crowded = shared.groupBy("region").count().filter(F.col("count") > CROWDED)
    members = shared.join(crowded, "region", "left").select("node", F.when(F.col("count").isNull(), F.col("region")).otherwise(F.col("deeper")).alias("region"))
    pairs = with_tile_pairs(members, "region", "node", F.lit(1), CROWDED)
    signed = pairs.select("tile_pair", "node").join(different.select("node", "signature"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile_pair"):
            nodes = table["node"].to_numpy()
            values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(nodes), VALUES)
            bounds = np.array(group_bounds(table["tile_pair"].to_numpy()))
            pair = bounds[bounds[:, 1] - bounds[:, 0] == 2, 0]
            near = pair[(values[pair] == values[pair + 1]).sum(axis=1) >= LEAST_AGREEING]
            a, b = [nodes[near + 1]], [nodes[near]]
            for start, end in bounds[bounds[:, 1] - bounds[:, 0] > 2]:
                own = values[start:end]
                root = connecting_links(end - start, lambda i: np.flatnonzero((own == own[i]).sum(axis=1) >= LEAST_AGREEING))
                linked = np.flatnonzero(root != np.arange(len(root)))
                a.append(nodes[start + linked])
                b.append(nodes[start + root[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return signed.repartition("tile_pair").sortWithinPartitions("tile_pair").mapInArrow(compare, "a bigint, b bigint")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets of each candidate ``cluster`` with a Jaccard similarity of ``percent`` or more."""
    pairs = with_tile_pairs(sets, "cluster", "node", F.length("hashes") / 8, TILE_SHINGLES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile_pair"):
            nodes, hashes = table["node"].to_numpy(), table["hashes"].to_pylist()
            for start, end in group_bounds(table["tile_pair"].to_numpy()):
                root = connecting_links(end - start, similar_to(hashes[start:end], percent))
                linked = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[start + linked]), pa.array(nodes[start + root[linked]])], ["a", "b"]
                )

    dealt = pairs.select("tile_pair", "node", "hashes").repartition("tile_pair").sortWithinPartitions("tile_pair")
    return dealt.mapInArrow(compare, "a bigint, b bigint")


def similar_to(sets: list[bytes], percent: int) -> Callable[[int], np.ndarray]:
    """A function that gives, for set i, all sets similar to it, by counting shared elements through an inverted index."""
    sizes = np.array([len(s) // 8 for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, codes = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    begins = np.searchsorted(codes[order], np.arange(codes.max(initial=-1) + 2))

    def near(i: int) -> np.ndarray:
        own = codes[bounds[i] : bounds[i + 1]]
        length = begins[own + 1] - begins[own]
        at = np.repeat(begins[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        return np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))

    return near


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest id that links reach from it.

    Documents are linked if their sets of word shingles have a Jaccard similarity of ``percent`` or
    more. One row per input row. Null texts and texts without words have no shingles and are linked
    with nothing, not even each other. Rows that repeat, in full or but for their ids, have equal sets
    and are linked. Ids may be of any type that can be ordered; a null id never names a component while another id can.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = stored(
        texts.select("doc_id", F.xxhash64("text").alias("text_key"), profile(F.col("text"), shingle_words).alias("p"))
        .select("doc_id", "text_key", "p.*"), "shingle-profiles",
    )
    different = rows.filter("n_shingles > 0").groupBy("low", "high").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("example"), F.max("signature").alias("signature")
    )
    different = stored(different.select(F.monotonically_increasing_id().alias("node"), "*"), "different-sets")
    clusters = connected_components(neighbour_groups(different)).withColumnRenamed("component", "cluster")
    examples = clusters.join(different, "node").select("node", "cluster", "example.*")
    sources = texts.withColumn("text_key", F.xxhash64("text")).withColumnRenamed("doc_id", "source_id")
    match = F.col("doc_id").eqNullSafe(F.col("source_id")) & (examples["text_key"] == sources["text_key"])
    sets = stored(
        examples.join(sources, match).select("node", "cluster", shingle_hashes(F.col("text"), shingle_words).alias("hashes")), "shingle-sets"
    )
    components = connected_components(similar_sets(sets, percent)).withColumnRenamed("node", "linked")
    placed = different.join(components, F.col("node") == F.col("linked"), "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "component").select("low", "high", "component_id", F.lit(True).alias("filled"))
    joined = rows.drop("signature", "text_key").join(named, ["low", "high"], "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("filled"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
