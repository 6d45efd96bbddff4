"""Near duplicates, the manifest and hard negatives against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adresnik.llm import hard_negatives, jobs, merkle_manifest, minhash_forest

DOCUMENTS = "doc_id bigint, text string, low string, node string, row string"


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))) if words else frozenset()


def similar_groups(texts, length, percent):
    """(id, set size, smallest id reachable) of each text, comparing all pairs."""
    sets = [shingles(t, length) for _, t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    first = {r: min((i for (i, _), x in zip(texts, root) if x == r and i is not None), default=None) for r in root}
    return Counter((i, len(s), first[r]) for (i, _), s, r in zip(texts, sets, root))


def near_copies(seed):
    """Made-up texts: one large family of near copies, smaller ones, a common passage, and odd rows."""
    random.seed(seed)
    word = [f"w{k}" for k in range(4000)]
    texts = []
    for family, size in ((0, 150), (1, 12), (2, 5), (3, 2)):
        base = random.choices(word, k=random.choice((40, 90, 400)))
        for _ in range(size):
            copy = list(base)
            for _ in range(random.randrange(0, len(base) // 6)):
                copy[random.randrange(len(copy))] = random.choice(word)
            texts.append(" ".join(copy))
    passage = " ".join(random.choices(word, k=60))
    texts += [f"{passage} {' '.join(random.choices(word, k=40))}" for _ in range(40)]
    texts += [None, None, "", " \n", "one", "ONE", "one two", "one  two", "é ü", "word " * 30_000, texts[0], texts[0]]
    rows = list(enumerate(texts, 1))
    return rows + [rows[0], rows[-1], (None, "one two"), (None, None)]


@pytest.mark.parametrize("length, seed", [(2, 1), (5, 2)])
def test_similar_documents_equal_a_comparison_of_all_pairs(spark, length, seed):
    texts = near_copies(seed)
    documents = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], DOCUMENTS).repartition(3)
    found = minhash_forest.near_duplicates(documents, shingle_words=length)
    got = Counter(tuple(r) for r in found.select("doc_id", "n_shingles", "component_id").collect())
    want = similar_groups(texts, length, 80)
    # A text without words is linked with nothing, so its own id names it.
    assert got == Counter({(i, n, c if n else i): k for (i, n, c), k in want.items()})
    assert minhash_forest.near_duplicates(documents.limit(0)).count() == 0


def test_crowded_regions_and_large_groups_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(minhash_forest, "CROWDED", 20)
    monkeypatch.setattr(minhash_forest, "TILE_SHINGLES", 900)
    texts = near_copies(3)
    found = minhash_forest.near_duplicates(spark.createDataFrame([(i, t, "", "", "") for i, t in texts], DOCUMENTS), shingle_words=2)
    got = Counter(r.component_id for r in found.filter("n_shingles > 0").collect())
    want = Counter()
    for (_, n, c), k in similar_groups(texts, 2, 80).items():
        want[c] += k if n else 0
    assert got == +want


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over the nodes, and each node's siblings as (left, right) level by level."""
    witness, spans = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, wider = [], []
        for a in range(0, len(nodes), 3):
            run = nodes[a : a + 3]
            for j in range(len(run)):
                for k in spans[a + j]:
                    witness[k].append(("".join(run[:j]), "".join(run[j + 1 :])))
            parents.append(digest(*run))
            wider.append(sum(spans[a : a + 3], []))
        nodes, spans = parents, wider
    return nodes[0], witness


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "c": 28, "é": 95}
    rows = [(k, source, f"text {k}") for source, n in sizes.items() for k in range(n)]
    rows += [(None, "c", None), (5, "c", "text 5")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id bigint, source string, text string, root string").repartition(4)
    leaves = table.withColumn("leaf", merkle_manifest.record_hash(F.col("doc_id"), F.col("text")))
    found = merkle_manifest.build_manifest(leaves, group="source", order="doc_id")
    found = found.withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("witness"))).collect()

    def leaf(doc_id, text):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)])

    groups = {}
    for doc_id, source, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(source, []).append((doc_id, leaf(doc_id, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([d for _, d in groups[s]]) for s in names]
    root, upper = plain_tree([t[0] for t in trees])
    want = Counter()
    for source, (subroot, witness), above in zip(names, trees, upper):
        for (doc_id, own), steps in zip(groups[source], witness):
            want[(doc_id, source, own, subroot, root, tuple(steps + above))] += 1
    assert Counter((r.doc_id, r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.witness))) for r in found) == want
    assert all(r.folded == r.root for r in found)
    assert merkle_manifest.build_manifest(leaves.limit(0), group="source", order="doc_id").count() == 0


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "WALKERS", 3)
    monkeypatch.setattr(hard_negatives, "STRIDE", 7)
    random_state = np.random.default_rng(4)
    centres = random_state.normal(size=(6, 5))
    vectors = [(k, (centres[k % 6] + random_state.normal(size=5) / 3).round(1).tolist(), k % 4) for k in range(400)]
    vectors += [(400, [0.0] * 5, 1), (401, vectors[0][1], 0), (402, vectors[0][1], 1)]
    odd = [(500, None, 1), (501, [1.0, None, 1.0, 1.0, 1.0], 1), (502, [float("nan")] * 5, 1), (503, [float("inf")] * 5, 1), (504, [9.0] * 5, None), (None, [9.0] * 5, 1)]
    table = spark.createDataFrame([(*r, "x", 0.0) for r in vectors + odd], "vec_id bigint, embedding array<float>, label int, id string, score double")
    found = hard_negatives.mine_hard_negatives(table.unionAll(table.filter("vec_id = 7")), anchors=F.col("id") % 10 == 0)
    ids, labels = np.array([v[0] for v in vectors]), np.array([v[2] for v in vectors])
    whole = np.floor(np.array([v[1] for v in vectors], np.float32).astype(float) * 256).astype(int)
    want = set()
    for i in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:5]:
            fitting = [n for n in order if labels[n] != labels[i] and 50 * score[p] <= 100 * score[n] <= 95 * score[p]][:3]
            want |= {(ids[i], ids[p], k, ids[n], score[p], score[n]) for k, n in enumerate(fitting, 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), anchors=F.lit(True)).count() == 0


def test_similar_document_job_keeps_one_of_each_group(spark, sf0001):
    found = jobs.find_similar_documents(spark, sf0001).collect()
    documents = jobs.table(spark, sf0001, "documents").select("doc_id", "text").collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter(
        {(i, n, c if n else i): k for (i, n, c), k in similar_groups([tuple(d) for d in documents], 2, 80).items()}
    )
    assert {r.doc_id for r in found if r.kept} == {r.component_id for r in found}
