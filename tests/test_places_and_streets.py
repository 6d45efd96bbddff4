"""Municipality hulls, groups of addresses, street suggestions and matched archives against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adresnik import jobs
from adresnik.functions.streets import normal_form
from adresnik.operators import hulls
from adresnik.operators import normalize as N
from adresnik.schemas import ADDRESS_COLUMNS
from adresnik.streaming.arrival import ArchiveMatches


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def live(spark, tables):
    version = jobs.sync_addresses(spark, tables).orderBy(F.desc("step")).first()["live_after"]
    return jobs.normalize_addresses(spark, tables).filter(F.col("delivery") == version).collect()


def is_inside(p, places):
    """Whether a point lies in the smallest convex area around the places."""
    # Outside means that some line through the point has all places strictly on one side.
    around = sorted({(q[0] - p[0], q[1] - p[1]) for q in places})
    if (0, 0) in around:
        return True
    angles = sorted(math.atan2(float(y), float(x)) for x, y in around)
    gaps = [b - a for a, b in zip(angles, angles[1:] + [angles[0] + 2 * math.pi])]
    return max(gaps) <= math.pi + 1e-12


def to_segment(p, a, b):
    (px, py), (ax, ay), (bx, by) = p, a, b
    square = (bx - ax) ** 2 + (by - ay) ** 2
    t = min(1, max(0, ((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / square)) if square else 0
    return math.hypot(px - ax - t * (bx - ax), py - ay - t * (by - ay))


def test_building_points_outside_their_municipality(spark, tables, live):
    places = defaultdict(set)
    for r in live:
        if r.souradnice_y and r.souradnice_x:
            places[r.obec_kod].add((Fraction(r.souradnice_x), Fraction(r.souradnice_y)))
    want = {}
    for r in pd.read_parquet(f"{tables}/next_xml_records.parquet").itertuples():
        obec = int(re.search(r"_OB_([0-9]+)", r.file_name)[1])
        position = re.search(r"<gml:pos[^>]*>([^<]*)<", r.xml)
        numbers = re.fullmatch(r"\s*[+-]?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s+[+-]?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*", position[1]) if position else None
        if numbers and places[obec]:
            point = Fraction(numbers[2]), Fraction(numbers[1])
            if not is_inside(point, places[obec]):
                corners = [tuple(map(float, c)) for c in hulls.corners([(int(x * 100), int(y * 100)) for x, y in places[obec]])]
                corners = [(x / 100, y / 100) for x, y in corners]
                want[r.file_name, r.record_no] = min(to_segment(tuple(map(float, point)), a, b) for a, b in zip(corners, corners[1:] + corners[:1]))
    found = jobs.building_points_outside_municipality(spark, tables).collect()
    assert len(found) == len({(r.delivery, r.file_name, r.record_no) for r in found})
    assert {(r.file_name, r.record_no): r.distance_m for r in found} == pytest.approx(want) and want


def test_hulls_of_points_and_lines(spark):
    rows = [(1, "5.00", "5.00"), (1, "5.00", "5.00"), (2, "0.01", "0.01"), (2, "9.01", "9.01"), (2, "4.01", "4.01")]
    rows += [(3, f"{y}.00", f"{x}.00") for x in range(0, 90_000, 3000) for y in (x % 7 + 1, 500 - x % 11)]
    located = spark.createDataFrame(rows, "obec_kod int, y string, x string").select(
        "obec_kod", *[F.col(c).cast("decimal(12,2)").alias(f"souradnice_{c}") for c in ("y", "x")]
    )
    found = {r.obec_kod: [(int(c.x * 100), int(c.y * 100)) for c in r.hull] for r in hulls.municipality_hulls(located).collect()}
    whole = defaultdict(list)
    for obec, y, x in rows:
        whole[obec].append((int(x.replace(".", "")), int(y.replace(".", ""))))
    assert found == {obec: hulls.corners(points) for obec, points in whole.items()}
    assert found[1] == [(500, 500)] and found[2] == [(1, 1), (901, 901)]
    hull = F.array(*[F.struct(F.lit(x).cast("decimal(14,2)").alias("x"), F.lit(y).cast("decimal(14,2)").alias("y")) for x, y in ((0, 0), (10, 10))])
    points = spark.createDataFrame([(5.0, 5.0), (5.0, 5.000001), (11.0, 11.0), (10.0, 10.0)], "x double, y double").select(
        *[F.col(c).cast("decimal(18,6)").alias(c) for c in ("x", "y")]
    )
    assert [r[0] for r in points.select(hulls.is_outside(F.col("x"), F.col("y"), hull)).collect()] == [False, True, True, False]


def test_groups_of_codes_that_state_one_place(spark, tables, live):
    root = {r.adresa_kod: r.adresa_kod for r in live}

    def find(code):
        while root[code] != code:
            code = root[code]
        return code

    places = defaultdict(list)
    for r in live:
        if r.cislo_domovni:
            key = (r.obec_kod, r.typ_so, r.cislo_domovni, r.cislo_orientacni, r.znak_cisla_orientacniho, normal_form(r.nazev_ulice))
            places[key].append(r.adresa_kod)
    described = {r.code for r in jobs.xml_record_ids(spark, tables).collect() if r.element == "vf:StavebniObjekt"}
    last = {}
    for r in sorted(jobs.scan_address_xml(spark, tables).collect(), key=lambda r: (r.file_name, r.record_no)):
        last[r.adresa_kod] = r.objekt_kod
    for code, building in last.items():
        if building and building in described and code in root:
            places[building].append(code)
    for codes in places.values():
        for code in codes[1:]:
            a, b = sorted((find(codes[0]), find(code)))
            root[b] = a
    sizes = Counter(find(code) for code in root)
    found = [tuple(r) for r in jobs.same_place_groups(spark, tables).collect()]
    assert sorted(found) == sorted((code, find(code), sizes[find(code)]) for code in root)


def test_suggestions_for_every_beginning(spark, tables, live):
    streets = defaultdict(Counter)
    for r in live:
        if r.ulice_kod > 0:
            streets[normal_form(r.nazev_ulice), r.obec_kod][r.nazev_ulice] += 1
    by_prefix = defaultdict(list)
    for (street, obec), names in streets.items():
        name = min(names, key=lambda n: (-names[n], n.encode()))
        for k in range(1, len(street) + 1):
            by_prefix[street[:k]].append((-names.total(), street.encode(), obec, name))
    want = {(p, k, obec, name, -n) for p, found in by_prefix.items() for k, (n, _, obec, name) in enumerate(sorted(found)[:10], 1)}
    found = [tuple(r) for r in jobs.street_suggestions(spark, tables).collect()]
    assert set(found) == want and len(found) == len(want)


def plain_matches(archives, latest):
    week, want = pd.Timedelta(days=7), set()
    for r in archives:
        partners = [o for o in archives if o.kind != r.kind and o.version == r.version and abs(o.arrived - r.arrived) <= week]
        for o in partners or [None]:
            pair = {r.kind: r, o.kind: o} if o else {r.kind: r}
            if o or latest - r.arrived > week:
                a, f = pair.get("address"), pair.get("flats")
                want.add((r.version, a and a.archive, f and f.archive, f and f.obec_kod))
    return want


def test_archives_find_their_partners(spark, tables):
    archives = jobs.select_deliveries(spark, tables).collect()
    latest = jobs.table(spark, tables, "archive_members").agg(F.max("archive_modified")).first()[0]
    found = [tuple(r) for r in jobs.matched_deliveries(spark, tables).collect()]
    assert set(found) == plain_matches(archives, latest) and len(found) == len(set(found))


def test_matches_are_reported_once_over_several_runs(spark, sf0001, tmp_path):
    listing = jobs.table(spark, sf0001, "archive_members")
    half = listing.filter(F.xxhash64("archive") % 2 == 0)
    for part in (half, half, listing, listing):
        ArchiveMatches(spark, f"{tmp_path}/matches").handle(part)
    rows = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/matches/*").collect()]
    assert len(rows) == len(set(rows))
    found = ArchiveMatches(spark, f"{tmp_path}/matches").reported().collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, jobs.matched_deliveries(spark, sf0001).collect()))


def test_one_row_per_street_gives_the_tables_of_all_addresses(spark, odd):
    addresses = jobs.dedup_addresses(spark, odd).cache()
    per_street = N.lowest_per_street(addresses)
    assert per_street.count() < addresses.count()
    for derive in (N.derive_municipalities, N.derive_neighbourhoods, lambda a: N.derive_streets(N.normalize_addresses(a))):
        assert sorted(map(str, derive(per_street).collect())) == sorted(map(str, derive(addresses).collect()))
    addresses.unpersist()


def test_municipality_summary_takes_all_its_parts_from_one_pass(spark, tmp_path):
    # Made up for the test: a repeated address code, fields that are null or empty, and a line without a delivery.
    fields = ["delivery", "line_no", "adresa_kod", "obec_kod", "nazev_obce", "cobce_kod", "nazev_cobce", "ulice_kod", "nazev_ulice"]
    rows = [
        ("20260331", 1, "3", "7", "Ves", "70", "Horní", "5", "Dlouhá"),
        ("20260331", 2, "3", "8", "Jiná", "80", "Jiná", "6", "Jiná"),
        ("20260331", 3, "4", "7", "Ves II", "70", "Horní", "5", ""),
        ("20260331", 4, "5", "7", "Ves", "71", "Dolní", "0", None),
        ("20260331", 5, "2", None, "", None, None, None, None),
        (None, 6, "9", "7", "Ves", "70", "Horní", "5", "Dlouhá"),
    ]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in fields))
    missing = {c: F.lit(None).cast("string") for c in ADDRESS_COLUMNS if c not in fields}
    lines.withColumns({"file_name": F.lit("a.csv"), **missing}).write.parquet(f"{tmp_path}/address_lines.parquet")
    summary = jobs.municipality_summary(spark, str(tmp_path))
    assert sorted(map(tuple, summary.collect()), key=str) == [
        ("20260331", 0, "", 1, 1, 0, 1),
        ("20260331", 7, "Ves", 3, 2, 2, 1),
        (None, 7, "Ves", 0, 0, 0, 0),
    ]
    assert not any("address_lines" in name for name in summary.inputFiles())
