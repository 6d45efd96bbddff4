"""Inputs that cost far more than their length in a careless implementation, and hosts with few documents."""

from __future__ import annotations

import random
import re
import time

import pytest

from adresnik.llm import decontamination, host_rules, personal_data

DOCUMENTS = "doc_id bigint, text string, source string"


def test_long_copied_items_cost_in_proportion(spark):
    random.seed(1)
    item = [f"w{random.randrange(5000)}" for _ in range(50_000)]
    texts = [(k, f"before {k} " + " ".join(item) + " after", "s") for k in range(4)]
    texts += [(4, " ".join(item[100:109]), "s"), (5, " ".join(item[100:110]), "s"), (6, " ".join(item[:5] + item[-5:]), "s")]
    found = decontamination.contamination(
        spark.createDataFrame(texts, DOCUMENTS), spark.createDataFrame([("a", " ".join(item)), ("b", "only three words")], "item_id string, text string")
    )
    hits = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert hits == {k: (50_003, 50_000, ["a"]) for k in range(4)} | {4: (9, 0, []), 5: (10, 10, ["a"]), 6: (10, 0, [])}


@pytest.mark.parametrize("run", ["0" + "123456789" * 7 + " ", "01 ", "0", "+0", "0-", "1.", "(0)"])
def test_runs_of_digits_take_no_longer_than_other_texts(run):
    text = run * (1_000_000 // len(run))
    start = time.process_time()
    personal_data.find_spans(text)
    assert time.process_time() - start < 10


def test_main_kinds_equal_their_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, span):
        number = [int(c) for c in span if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in span.split("."))
        if kind == "card":
            doubled = [d if k % 2 == 0 else (2 * d) % 10 + (2 * d) // 10 for k, d in enumerate(reversed(number))]
            return 14 <= len(number) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 10 <= len(number) <= 15

    random.seed(2)
    for _ in range(20_000):
        text = "".join(random.choice("0123456789" * 3 + " .-+()@aé") for _ in range(random.randrange(40)))
        want = sorted((m.start(), k, m.end()) for k, p in plain.items() for m in re.finditer(p, text) if passes(k, m.group()))
        found = [(a, personal_data.KINDS[k], b) for a, k, b, _ in personal_data.find_spans(text)]
        assert sorted(s for s in found if s[1] in plain) == want, text


def test_one_failing_document_does_not_condemn_its_host(spark):
    good = " ".join(f"word{k}" for k in range(30))
    single = [(k, "too short" if k % 10 < 3 else good, f"host{k}") for k in range(2000)]
    judged = host_rules.judge_documents(spark.createDataFrame(single, DOCUMENTS)).collect()
    assert not any(r.host_rejected for r in judged) and sum(r.kept for r in judged) == 1400
    large = [(k, "too short" if k % 20 else good, "bad") for k in range(5000, 5400)]
    judged = host_rules.judge_documents(spark.createDataFrame(single + large, DOCUMENTS)).collect()
    assert {r.host for r in judged if r.host_rejected} == {"bad"}


def test_prior_weighs_what_hosts_have_in_common():
    # Ten hosts of 100 documents, whose rates differ as much as chance makes them, then far more.
    assert host_rules.prior_weight(0.3, 0.21 * 9, hosts=10, documents=1000, squares=1e5) == 1000
    assert host_rules.prior_weight(0.5, 1000 * 0.25, hosts=10, documents=1000, squares=1e5) == 10
    assert host_rules.prior_weight(0.0, 0.0, hosts=0, documents=0, squares=0.0) == 1000
