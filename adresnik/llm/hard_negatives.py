"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Anchors are clustered. For each cluster, a task sorts its candidates once by an upper bound of their
inner product with any member, from the angle between candidate and cluster centre. All members walk
down that shared list, and each stops as soon as nothing further down can enter its results, so the
results are exact. Candidates are cut into blocks of fixed size, and the anchors visit every block.

Scores are inner products of whole numbers, so equal scores are found on every machine alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adresnik.llm.sorted_groups import whole_groups
from adresnik.llm.storage import stored

BLOCK_ROWS = 1 << 13
#: Anchors that walk a list together.
WALKERS = 1 << 11
#: Candidates scored between two looks at the bound.
STRIDE = 512
CLUSTERS = 64


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """(id, label, vector) with whole-number components, for rows whose id, label and vector are known and finite."""
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    known = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & x.isNotNull()
    rows = vectors.filter(known & finite).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
    )
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; a shorter one has zeros at its end."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy().astype(np.float64)
    if len(lengths) and (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def cluster_centres(sample: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Directions around which the sample's vectors gather."""
    points, _ = directions(sample)
    centres = points[np.linspace(0, len(points) - 1, min(clusters, len(points))).astype(int)]
    for _ in range(steps):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        moved, lengths = directions(sums)
        centres = np.where(lengths[:, None] > 0, moved, centres)
    return centres


def best_in_range(
    ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, queries: dict[str, np.ndarray], walkers: np.ndarray, k: int, same_label: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the k candidates with the highest scores in its range, ties by smaller id.

    ``walkers`` holds each different anchor's vector, and ``queries`` its number, label and id as well as
    the least and greatest score of each query. Returns query numbers, ids and scores.
    """
    ways, lengths = directions(vectors)
    members, reach = directions(walkers)
    centre = directions(members.sum(axis=0, keepdims=True))[0][0]
    spread = np.arccos(np.clip((members @ centre).min(initial=1.0), -1, 1))
    angle = np.arccos(np.clip(ways @ centre, -1, 1))
    # The added parts outweigh the rounding errors of angles and products.
    bound = lengths * (np.cos(np.clip(angle - spread, 0, np.pi)) + 1e-6)
    order = np.argsort(-bound, kind="stable")
    bound = bound[order]
    anchor, low, high = queries["anchor"], queries["low"], queries["high"]
    walking = np.arange(len(anchor))
    least = low.astype(np.float64)
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float64)]
    for at in range(0, len(order), STRIDE):
        walking = walking[bound[at] * reach[anchor[walking]] + 1 >= least[walking]]
        if not len(walking):
            break
        here = order[at : at + STRIDE]
        used, own = np.unique(anchor[walking], return_inverse=True)
        scores = (walkers[used] @ vectors[here].T)[own]
        fits = (labels[here] == queries["label"][walking, None]) == same_label
        fits &= (ids[here] != queries["id"][walking, None]) & (scores <= high[walking, None]) & (scores >= least[walking, None])
        query, candidate = np.nonzero(fits)
        new = [walking[query], ids[here][candidate], scores[query, candidate]]
        query, candidate, score = (np.concatenate(c) for c in zip(found, new))
        ranked = np.lexsort((candidate, -score, query))
        query = query[ranked]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = ranked[rank < k]
        full = rank == k - 1
        least[query[full]] = score[ranked][full]
        found = [np.concatenate(c)[kept] for c in zip(found, new)]
    return found[0], found[1], found[2]


def search(candidates: DataFrame, queries: DataFrame, centres: np.ndarray, width: int, k: int, same_label: bool) -> DataFrame:
    """The k best candidates of each query (``id``, ``slot``, ``label``, ``vector``, ``low``, ``high``), as (id, slot, other, score, rank)."""
    blocks = max(1, -(-candidates.count() // BLOCK_ROWS))

    def nearest(column: pa.Array) -> pa.Array:
        return pa.array((matrix(pa.chunked_array([column]), width) @ centres.T).argmax(axis=1) if len(column) else [], pa.int64())

    clustered = queries.withColumn("cluster", arrow_udf(nearest, "bigint")("vector"))
    sizes = clustered.groupBy("cluster").agg(F.ceil(F.count_distinct("id") / WALKERS).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    lists = clustered.join(sizes, "cluster").withColumn("walk", 1 + F.col("cluster") + len(centres) * part).drop("cluster", "parts")
    visits = lists.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    none = F.lit(None).cast("bigint")
    rows = candidates.select(
        "id", none.cast("int").alias("slot"), F.xxhash64("label").alias("label"), "vector", none.alias("low"), none.alias("high"),
        F.lit(0).cast("long").alias("walk"), block.alias("block"),
    ).unionByName(visits.withColumn("label", F.xxhash64("label")))
    # Block and walk in one number: within a block its candidates come first, then one cluster after another.
    rows = rows.withColumn("key", F.col("block") * F.lit(1 << 40) + F.col("walk"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = vectors = labels = None
        for table in whole_groups(batches, "key"):
            keys = table["key"].to_numpy()
            starts = np.flatnonzero(np.append(True, np.diff(keys) != 0))
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                group = table.slice(start, end - start)
                own, names = matrix(group["vector"], width), group["label"].to_numpy()
                if keys[start] % (1 << 40) == 0:
                    ids, vectors, labels, block = group["id"].to_numpy(), own, names, keys[start] >> 40
                    continue
                if ids is None or keys[start] >> 40 != block:
                    continue
                anchor_ids, first, anchor = np.unique(group["id"].to_numpy(), return_index=True, return_inverse=True)
                given = {"anchor": anchor, "id": anchor_ids[anchor], "label": names, "low": group["low"].to_numpy(), "high": group["high"].to_numpy()}
                query, other, score = best_in_range(ids, vectors, labels, given, own[first], k, same_label)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(given["id"][query]), pa.array(group["slot"].to_numpy()[query], pa.int32()), pa.array(other), pa.array(score.astype(np.int64))],
                    ["id", "slot", "other", "score"],
                )

    dealt = rows.repartition(blocks, "block").sortWithinPartitions("key")
    found = dealt.select("key", "id", "slot", "label", "vector", "low", "high").mapInArrow(walk, "id bigint, slot int, other bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("id", "slot").orderBy(F.desc("score"), "other"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: F.Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
    scale: int = 256, max_cluster_rows: int = 20_000, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """The hard negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition on ``id`` that chooses the anchors; all rows are searched. An anchor's
    positives are the ``positives`` best other rows of its label. A negative is a row of another label whose
    score lies between ``low_percent`` and ``high_percent`` of the positive's; the best ``negatives`` of them are returned.
    Scores are inner products of the components times ``scale``, rounded down; ties go to the smaller id.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. Of rows that
    share an id, the one with the smallest label and vector counts. A shorter vector counts as filled with zeros.
    Clusters are fitted to about ``max_cluster_rows`` anchors; they affect only the speed. Ids are whole numbers.
    """
    rows = stored(usable_vectors(vectors, id_column, vector_column, label_column, scale), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = rows.filter(anchors)
    share = min(1.0, max_cluster_rows / max(1, chosen.count()))
    sample = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toArrow()["vector"]
    centres = cluster_centres(matrix(sample, width), CLUSTERS) if len(sample) else np.zeros((1, width))
    everything = [F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")]
    queries = chosen.select("id", F.lit(0).alias("slot"), "label", "vector", *everything)
    near = stored(search(rows, queries, centres, width, positives, same_label=True), "positives")
    # For a score p, 100 n lies between low p and high p exactly if n lies between these whole numbers.
    p = F.col("score")
    least, most = F.ceil(p * low_percent / F.lit(100).cast("decimal(3,0)")), F.floor(p * high_percent / F.lit(100).cast("decimal(3,0)"))
    ranges = near.select("id", F.col("rank").alias("slot"), least.cast("long").alias("low"), most.cast("long").alias("high")).filter("low <= high")
    hard = search(rows, ranges.join(chosen, "id").select("id", "slot", "label", "vector", "low", "high"), centres, width, negatives, same_label=False)
    positive = near.select("id", F.col("rank").alias("slot"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["id", "slot"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
