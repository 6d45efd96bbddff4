"""Column functions on small made-up values, including the odd ones a lenient loader must survive."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adresnik.functions.codes import first_attribute, last_text, strip_id_prefix, to_code
from adresnik.functions.coerce import lenient_coordinate, lenient_int, lenient_mediumint, lenient_text, lenient_time
from adresnik.functions.streets import deletion_variants, normal_form, street_key
from adresnik.functions.versions import basis_points, pct_from_bp, target_version
from adresnik.plans.address_sync import truncated_bp


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = ["12a", "2.5", "-2.5", "123 45", "", None, "  7", "+3", "x", "99999999999999999999", "-99999999999", "0.49"]
    assert one_column(spark, values, lenient_int) == [12, 3, -3, 123, 0, 0, 7, 3, 0, 2147483647, -2147483648, 0]


def test_lenient_mediumint_clamps_postcodes(spark):
    assert one_column(spark, ["99999999", "-99999999", "12000"], lenient_mediumint) == [8388607, -8388608, 12000]


def test_lenient_coordinate(spark):
    values = ["1.005", "x", "742000.10", "", "-1.005", "12345678901234", "7.994"]
    expected = ["1.01", "0.00", "742000.10", "0.00", "-1.01", "9999999999.99", "7.99"]
    assert one_column(spark, values, lenient_coordinate) == [Decimal(e) for e in expected]


def test_lenient_text_cuts_and_fills(spark):
    assert one_column(spark, ["abcde", None, " a "], lambda c: lenient_text(c, 4)) == ["abcd", "", " a "]


def test_lenient_time(spark):
    values = ["2011-07-01T00:00:00", "2011-07-01 10:11:12", "bad", "", None, "2021-02-30 00:00:00", "2021-02-03 24:00:00"]
    expected = [dt.datetime(2011, 7, 1), dt.datetime(2011, 7, 1, 10, 11, 12), None, None, None, None, None]
    assert one_column(spark, values, lenient_time) == expected


def test_codes_from_xml(spark):
    # Made-up records for the test.
    records = [
        '<vf:AdresniMisto gml:id="AD.12"><x><soi:Kod>7</soi:Kod></x><soi:Kod></soi:Kod></vf:AdresniMisto>',
        "<vf:AdresniMisto id='AD.13'><soi:Kod>1</soi:Kod><soi:Kod> 2 </soi:Kod></vf:AdresniMisto>",
        "<vf:AdresniMisto><uli:Kod>5</uli:Kod></vf:AdresniMisto>",
    ]
    df = spark.createDataFrame([(r,) for r in records], "xml string")
    rows = df.select(
        first_attribute(F.col("xml")).alias("raw"),
        to_code(strip_id_prefix(first_attribute(F.col("xml")), "AD.")).alias("code"),
        to_code(last_text(F.col("xml"), "soi:Kod", ignore_blank=False)).alias("building"),
    ).collect()
    assert [tuple(r) for r in rows] == [("AD.12", 12, 7), ("AD.13", 13, 2), (None, 0, 0)]


def test_to_code_caps(spark):
    assert one_column(spark, ["99999999999", "0042", "-5", " 12x"], to_code) == [2147483647, 42, 0, 12]


# The gate's examples: (before, after, pct, off limit).
GATE_CASES = [
    (100000, 105000, "5.00", False),
    (100000, 105009, "5.00", False),
    (100000, 105010, "5.01", True),
    (100000, 94991, "-5.00", False),
    (100000, 94990, "-5.01", True),
    (0, 7, "0.00", False),
    (7, 0, "-100.00", True),
    (3, 4, "33.33", True),
]


def test_drift_gate_truncates_then_compares_strictly(spark):
    df = spark.createDataFrame([(b, a) for b, a, _, _ in GATE_CASES], "b long, a long")
    bp = basis_points(F.col("b"), F.col("a"))
    rows = df.select(pct_from_bp(bp).alias("pct"), (F.abs(bp) > 500).alias("off")).collect()
    assert [(str(r["pct"]), r["off"]) for r in rows] == [(p, o) for _, _, p, o in GATE_CASES]
    assert [abs(truncated_bp(b, a)) > 500 for b, a, _, _ in GATE_CASES] == [o for *_, o in GATE_CASES]


def test_target_version(spark):
    days = [dt.date(2024, 3, 1), dt.date(2023, 3, 31), dt.date(2024, 1, 15)]
    assert one_column(spark, days, target_version, "date") == ["20240229", "20230228", "20231231"]


def test_street_key(spark):
    names = ["LÍPOVÁ ", "lipova", "Lípová", "Lípová", " Lípová", None]
    keys = one_column(spark, names, street_key)
    assert keys == ["lipova", "lipova", "lipova", "lipova", " lipova", None]
    assert keys[:4] == [normal_form(n) for n in names[:4]]


def _within_one(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1] <= 1


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text("abčř", max_size=5), st.text("abčř", max_size=5)), min_size=1, max_size=20))
def test_deletion_variants_find_every_pair_within_one_edit(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(
        "a",
        "b",
        F.size(F.array_intersect(deletion_variants(F.col("a")), deletion_variants(F.col("b")))).alias("shared"),
        F.levenshtein("a", "b", 1).alias("d"),
    ).collect()
    for r in rows:
        close = _within_one(r["a"], r["b"])
        assert (r["d"] >= 0) == close
        if close:
            assert r["shared"] > 0


def test_every_module_imports_without_a_session():
    import subprocess
    import sys

    code = (
        "import importlib, pkgutil, adresnik\n"
        "for m in pkgutil.walk_packages(adresnik.__path__, 'adresnik.'):\n"
        "    importlib.import_module(m.name)\n"
    )
    root = __file__.rsplit("/tests/", 1)[0]
    result = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
