"""Corpus operations against brute-force versions, on small made-up texts with nulls, repeats and odd columns."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from adresnik.llm import (
    boosted_quality, compression_model, decontamination, host_rules, license_scan, packing, personal_data, repeated_lines,
    simhash, toxicity,
)
from adresnik.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, host string, fingerprint string, row string"
PASSAGE = "the quick brown fox jumps over a lazy dog near the old river bank today"
LINES = "first line here\nsecond line here\nthird line here\nfourth line here"
TEXTS = [
    (1, LINES), (2, f"intro\n{LINES}\nend"), (3, LINES), (4, None), (5, ""), (6, " \n\t "), (7, f"We saw {PASSAGE.upper()}, truly."),
    (8, "word " * 3000), (9, "Één çà ü 漢字 x"), (9, "Één çà ü 漢字 x"), (None, "no id here at all"), (10, "a\na\na\na\na\na"),
    (11, "Released under the MIT License. CC BY-NC 4.0"), (12, "one two three"), (13, "one two three"),
]


def rows_of(texts):
    """Rows with further columns whose names the operations use themselves."""
    return [(i, t, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, len(t or ""), "h", "f", "r") for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows_of(TEXTS), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def test_host_rules_measure_whole_texts(documents, nothing):
    result = host_rules.judge_documents(documents).collect()
    assert len(result) == len(TEXTS)
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in result)
    want = Counter()
    for i, text in TEXTS:
        words = spaced_words(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times, lines = Counter(windows), [x for x in (text or "").split("\n") if spaced_words(x)]
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        letters = "".join(words)
        want[(i, len(words), len(letters), len(re.findall(r"[#*$%&|<>]", letters)), len(lines) - len(set(lines)), len(repeated))] += 1
    assert found == want
    assert host_rules.judge_documents(nothing).count() == 0


def test_a_failing_host_takes_its_good_documents_along(spark):
    good = " ".join(f"word{k}" for k in range(30))
    rows = [(k, "too short" if k < 95 else good, "en", "bad" if k < 100 else f"good{k % 5}", 0, "", "", "") for k in range(100)]
    rows += [(k, good, "en", f"good{k % 5}", 0, "", "", "") for k in range(100, 300)]
    kept = {r.doc_id for r in host_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect() if r.kept}
    assert kept == set(range(100, 300))


def test_repeated_windows_of_lines_go_but_every_line_stays_somewhere(documents, nothing):
    result = repeated_lines.remove_repeated_lines(documents)
    assert result.columns == documents.columns
    texts = Counter((r.doc_id, r.text) for r in result.collect())
    want = Counter(TEXTS)
    for old, new in (((2, f"intro\n{LINES}\nend"), (2, "intro\nend")), ((3, LINES), (3, "")), ((10, "a\na\na\na\na\na"), (10, "a"))):
        want[old] -= 1
        want[new] += 1
    assert texts == +want
    assert repeated_lines.remove_repeated_lines(nothing).count() == 0


def test_blank_lines_do_not_make_a_heading_a_repeated_passage(spark):
    texts = [(1, "One\n\nReferences\n\nTwo"), (2, "Three\n\nReferences\n \nFour"), (3, "a b\n\nc d\n\ne f\n\ng"), (4, "x\n\na b\nc d\n\t\ne f\n\ny")]
    result = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows_of(texts), SCHEMA))
    assert {r.doc_id: r.text for r in result.collect()} == {**dict(texts), 4: "x\n\n\ny"}


def test_long_passages_of_one_or_two_lines_go_too(spark):
    long, half, other = (" ".join(f"{x}{k}" for k in range(n)) for x, n in (("a", 51), ("b", 26), ("c", 25)))
    texts = [(1, f"x\n{long}\ny"), (2, long), (3, f"p\n{long}\nq"), (4, f"{half}\n{other}"), (5, f"r\n{half}\n\n{other}\ns"), (6, other), (7, other)]
    result = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows_of(texts), SCHEMA))
    assert {r.doc_id: r.text for r in result.collect()} == {**dict(texts), 2: "", 3: "p\nq", 5: "r\ns"}


def test_personal_data_checks_and_positions():
    text = "Mail a@b.c_d@e.fr é card 4111 1111 1111 1111, 4111 1111 1111 1112; IP 1.2.3.4 999.1.1.1 +1 (319) 555-5132 iban GB82 WEST 1234 5698 7654 32"
    spans = [(personal_data.KINDS[k], text[a:b]) for a, k, b, _ in personal_data.find_spans(text)]
    assert spans == [
        ("email", "a@b.c"), ("email", "_d@e.fr"), ("card", "4111 1111 1111 1111"), ("ip", "1.2.3.4"),
        ("phone", "+1 (319) 555-5132"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert personal_data.find_spans("a" * 200_000 + "@" + "1" * 200_000) == []


def test_bank_accounts_end_where_their_country_says():
    # Published example accounts and one made up so that its digits also pass as a card number.
    bic = "IBAN DE89370400440532013000 BIC COBADEFFXXX, GB82 WEST 1234 5698 7654 32 BE68 5390 0754 7034 12"
    spans = [bic[a:b] for a, k, b, _ in personal_data.find_spans(bic) if personal_data.KINDS[k] == "iban"]
    assert spans == ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034"]
    made = (f"BE{98 - int(f'{n:012d}111400') % 97:02d}{n:012d}" for n in range(539007547034, 539007548034))
    account = next(a for a in made if personal_data.passes_luhn(a[2:]))
    assert {personal_data.KINDS[k] for _, k, _, _ in personal_data.find_spans(f"Konto {account}")} == {"card", "iban"}


def test_personal_data_rows(documents, nothing):
    assert Counter(r.doc_id for r in personal_data.find_personal_data(documents).collect()) == Counter(i for i, _ in TEXTS)
    assert personal_data.find_personal_data(nothing).count() == 0


def test_benchmark_windows_match_brute_force(spark, documents, nothing):
    items = [(1, PASSAGE), (2, "One, two three"), (3, None), (4, "..."), (5, "mit"), (6, PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in decontamination.contamination(documents, benchmark).collect())
    want = Counter()
    for i, text in TEXTS:
        words, hit, named = plain_words(text), set(), set()
        for item, passage in items:
            item_words = plain_words(passage)
            windows = [item_words[k : k + 10] for k in range(max(1, len(item_words) - 9))] if item_words else []
            for window in windows:
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        named.add(str(item))
        want[(i, len(words), len(hit), tuple(sorted(named)))] += 1
    assert found == want
    assert decontamination.contamination(nothing, benchmark).count() == 0
    assert decontamination.contamination(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_license_phrases_and_notices(documents, nothing):
    found = {r.doc_id: r for r in license_scan.scan_licenses(documents).collect()}
    assert {(p.label, p.start) for p in found[11].places if p.phrase} == {("mit", 1), ("cc-by-nc", 5)}
    assert found[4].n_words == 0 and found[7].places == []
    assert license_scan.scan_licenses(nothing).count() == 0


def test_similar_license_notices_are_told_apart(spark):
    cc, gnu = "This work is licensed under a Creative Commons Attribution", "This work is licensed under the GNU"
    notices = [
        (f"{cc} license.", "cc-by"), (f"{cc} 4.0 International license.", "cc-by"), (f"{cc}-NonCommercial license.", "cc-by-nc"),
        (f"{cc}-ShareAlike 4.0 International license.", "cc-by-sa"), (f"{cc}-Non-Commercial-Share Alike license", "cc-by-nc-sa"),
        (f"{cc}-NonCommercial-NoDerivatives 4.0 license", "cc-by-nc-nd"), (f"{gnu} General Public License version 2.", "gpl-2"),
        (f"{gnu} General Public License version 3.", "gpl-3"), (f"{gnu} Lesser General Public License version 3.", "lgpl-3"),
        (f"{gnu} General Public License.", "gpl"), (f"{cc}-NonCommercial license. {cc} license.", "cc-by,cc-by-nc"),
    ]
    texts = spark.createDataFrame([(i, f"Some words. {t} More words.") for i, (t, _) in enumerate(notices)], "doc_id long, text string")
    found = {r.doc_id: ",".join(sorted({p.label for p in r.places})) for r in license_scan.scan_licenses(texts).collect()}
    assert found == {i: label for i, (_, label) in enumerate(notices)}


def test_near_pairs_and_components(spark):
    random = np.random.default_rng(3)
    values = random.integers(0, 2**62, 150).astype(np.uint64)
    values = np.concatenate([values, values[:70] ^ np.uint64(0b111), values[:40] ^ np.uint64(0b11110)])
    for distance in (1, 3, 4):
        pairs = set(zip(*(x.tolist() for x in simhash.near_pairs(values, distance))))
        n = len(values)
        assert pairs == {(i, j) for i in range(n) for j in range(i + 1, n) if int(values[i] ^ values[j]).bit_count() <= distance}
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (95, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(41)}, 90: 90, 95: 90, 100: 90}


def test_near_duplicates_match_brute_force(documents, nothing):
    def fingerprint(text):
        words = spaced_words(lowered(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    result = simhash.near_duplicates(documents).collect()
    prints = [(i, fingerprint(t)) for i, t in TEXTS]
    assert Counter((r.doc_id, r.fingerprint & (1 << 64) - 1) for r in result) == Counter(prints)
    component = {r.doc_id: r.component_id for r in result}
    assert component[12] == component[13] == 12 and component[3] == 1 and component[4] == component[5] == component[6] == 4
    assert simhash.near_duplicates(nothing).count() == 0


def test_packing_is_an_exact_round_trip(documents, nothing, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "LANE_CHARS", 4000)
    rows = packing.pack_documents(documents, path, end_id=2, window=64).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = {(i, len(x)): x for i, t in TEXTS for x in [tokenizer.encode(t or "", add_special_tokens=False).ids + [2]]}
    covered = Counter()
    for r in rows:
        part = ids[r.doc_id, r.doc_tokens][r.start : r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        covered.update((r.doc_id, k) for k in range(r.start, r.start + r.length))
    repeats = Counter(i for i, _ in TEXTS)
    assert covered == Counter({(i, k): repeats[i] for (i, n) in ids for k in range(n)})
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_documents(nothing, path, end_id=2).count() == 0


def test_lanes_keep_the_mix_of_the_corpus_until_a_source_runs_out(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "LANE_CHARS", 20_000)
    sources = ["a"] * 5 + ["b"] * 3 + [None] * 2
    texts = [(i, "the house " * 20, sources[i * 7 % 10]) for i in range(1000)]
    rows = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string, source string"), path, end_id=2, window=200).collect()
    left, windows = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        windows[r.sequence_id][r.source] += r.length
        left[r.sequence_id >> 32][r.source] += r.length
    lanes, checked = len(left) - 1, 0
    assert lanes >= 10
    for sequence, taken in sorted(windows.items()):
        lane = left[sequence >> 32]
        if sequence >> 32 < lanes and min(lane[s] for s in ("a", "b", None)) > 200:
            assert abs(taken["a"] - 100) <= 2 and abs(taken["b"] - 60) <= 2 and abs(taken[None] - 40) <= 2
            checked += 1
        lane.subtract(taken)
    assert checked > len(windows) / 3


def test_windows_keep_the_given_shares():
    left, weights, credit = np.array([5000, 5000, 5000]), np.array([0.5, 0.3, 0.2]), np.zeros(3)
    for _ in range(20):
        taken = packing.fill_window(101, left, weights, credit)
        assert taken.sum() == 101 and np.abs(taken - 101 * weights).max() <= 1.5
        left -= taken
    assert np.abs(credit).max() < 2


def test_byte_model_is_a_distribution_and_knows_its_words(spark, documents, nothing):
    rows = compression_model.score_texts(documents, documents["doc_id"] % 2 == 1).collect()
    training = [t for i, t in TEXTS if i is not None and i % 2]
    counts = Counter(w for t in training for w in [*spaced_words(lowered(t)), ""])
    total = sum(counts.values())
    found = Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows)
    want = Counter()
    for i, t in TEXTS:
        words = [*spaced_words(lowered(t)), ""]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        want[(i, i is None or i % 2 == 0, len(words), sum(w in counts for w in words), total, round(float(base), 6))] += 1
    assert found == want and all(r.score < 0 for r in rows)
    assert compression_model.score_texts(nothing, nothing["doc_id"] > 0).count() == 0

    trained = [tuple(b"abra" + bytes([c])) for c in b"ccdk"] + [tuple(b"xbra" + bytes([c])) for c in b"zzd"]
    every = {int.from_bytes(bytes(t), "big"): n for t, n in Counter(trained).items()}
    asked = [int.from_bytes(b"abra" + bytes([c]), "big") for c in range(256)]
    table = spark.createDataFrame([(s, every.get(s, 0)) for s in {*every, *asked}], "sequence long, n long")
    prices = {r.sequence: r.price for r in compression_model.sequence_prices(table).collect()}
    assert sum(10 ** prices[s] for s in asked) == pytest.approx(1)


def labelled_texts(n: int):
    """Made-up documents, a third of them with one of a few abusive words, and half of them shouted junk."""
    random = np.random.default_rng(5)
    out = []
    for k in range(n):
        words = [f"w{x}" for x in random.integers(0, 300, 40)]
        toxic, good = int(k % 3 == 0), int(k % 2 == 0)
        if toxic:
            words[int(random.integers(40))] = str(random.choice(["idiot", "scumbag", "moronic"]))
        out.append((k, " ".join(words) if good else "!! ".join(words).upper(), toxic, good))
    return out


def test_learned_scores_hold_out_of_training(spark, documents, nothing):
    made = labelled_texts(900)
    texts = spark.createDataFrame(rows_of([(i, t) for i, t, _, _ in made]), SCHEMA)
    labels = spark.createDataFrame([(i, x, g) for i, _, x, g in made] + [(None, 1, 1), (3, None, None)], "doc_id long, toxic int, quality int")
    from pyspark.sql import functions as F

    training = F.col("doc_id") % 4 != 2
    truth = {i: (x, g) for i, _, x, g in made}
    quality = boosted_quality.score_quality(texts, labels, training).filter("held_out").collect()
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id][1] for r in quality]) > 0.95
    model = toxicity.train_toxicity(texts, labels, training)
    scores = texts.filter("doc_id % 4 = 2").select("doc_id", model.score(F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id][0] for r in scores]) > 0.9
    odd = documents.select(model.score(F.col("text")).alias("s"), model.threshold(F.col("lang")).alias("t")).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r.s <= 1 and 0 < r.t < 1 for r in odd)
    assert boosted_quality.score_quality(documents, labels.limit(0), training).filter("score = 0.5").count() == len(TEXTS)
    assert boosted_quality.score_quality(nothing, labels, training).count() == 0
    assert toxicity.train_toxicity(nothing, labels, training).thresholds == {None: 0.5}
    known = {r.doc_id: r for r in texts.select("doc_id", model.score(F.col("text")).alias("s"), model.threshold(F.col("lang")).alias("t")).collect()}
    once = toxicity.score_documents(texts.withColumn("score", F.lit("own")), labels, training).select("row.*", F.col("score").alias("s"), "threshold").collect()
    assert len(once) == len(made) and all((r.s, r.threshold, r.score) == (known[r.doc_id].s, known[r.doc_id].t, "own") for r in once)
    assert toxicity.score_documents(nothing, labels, training, keep=["doc_id"]).count() == 0


def test_thresholds_count_every_labelled_text_outside_the_network_sample(spark):
    from pyspark.sql import functions as F

    made = labelled_texts(900)
    texts = spark.createDataFrame([(i, t, "es" if i % 9 == 0 else "en") for i, t, _, _ in made], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, x) for i, _, x, _ in made], "doc_id long, toxic int")
    model = toxicity.train_toxicity(texts, labels, F.lit(True), max_training_rows=200)
    assert set(model.thresholds) == {None, "en", "es"}


def test_thresholds_have_the_best_f1_value(spark):
    random = np.random.default_rng(2)
    rows = [(x, int(k % 3 == 0), float(np.clip(random.normal(0.4 + 0.2 * (k % 3 == 0), 0.15), 0, 1))) for k in range(600) for x in [["en", "fr", None][k % 7 % 3]]]
    found = toxicity.calibrate(spark.createDataFrame(rows, "language string, label int, score double"))
    assert set(found) == {None, "en", "fr"}
    for language, threshold in found.items():
        own = [(y, s) for x, y, s in rows if language in (None, x)]
        f1 = {t: 2 * sum(y for y, s in own if s >= t) / (sum(s >= t for _, s in own) + sum(y for y, _ in own)) for t in np.linspace(0.2, 0.8, 13)}
        assert threshold == pytest.approx(np.median([t for t, v in f1.items() if v == max(f1.values())]))


def test_tokenizer_parts_equal_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, own = Tokenizer.from_file(path), packing.WordTokenizer(path, remembered=50)
    texts = ["It's 'RE.'s don't...", "É,é×÷≮ «a». 12,3", "x<|endoftext|>y <|ENDOFTEXT|>", "İstanbul 漢字!  _-", "", "\x00\x7f'll ll"]
    [chunk] = packing.chunks(pa.array(texts))
    assert [x.tolist() for x in own.encode(chunk, 2)] == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
