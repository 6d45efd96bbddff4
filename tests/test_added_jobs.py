"""Scheduled syncs, rollback, gated flat counts, geocoding and nearest addresses."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from adresnik import jobs
from adresnik.operators import nearest
from adresnik.plans import address_sync as S
from adresnik.plans import flat_sync as FS
from adresnik.plans.store import Store
from adresnik.schemas import SNAPSHOT_TABLES
from adresnik.session import new_run_folder


def test_scheduled_runs_try_last_months_version(spark, sf0001):
    runs = [tuple(r) for r in jobs.sync_scheduled_runs(spark, sf0001).orderBy("day").collect()]
    listing = pd.read_parquet(f"{sf0001}/archive_members.parquet")
    assert [r[0] for r in runs] == sorted(set(listing["archive_modified"].dt.date))
    live = "20260131"
    for day, version, archive, status, live_after in runs:
        assert version == (day.replace(day=1) - dt.timedelta(days=1)).strftime("%Y%m%d")
        assert (archive is None) == (status in ("skipped", "missing"))
        assert (status == "skipped") == (version == live)
        live = version if status == "published" else live
        assert live_after == live
    assert live == "20260331"


def test_scheduled_runs_take_a_named_version(spark, sf0001):
    store = Store(spark, new_run_folder(spark, "test-named-version"), SNAPSHOT_TABLES)
    tables = [jobs.table(spark, sf0001, name) for name in ("address_lines", "archive_members", "publish_log")]
    runs = S.run_scheduled_syncs(store, *tables, version="20260228")
    assert {r[1] for r in runs} == {"20260228"} and {r[4] for r in runs} == {"20260131"}
    assert {r[3] for r in runs} <= {"missing", "empty", "rejected"}


def test_rollback_twice_restores_the_withdrawn_snapshot(spark, sf0001):
    store, _ = jobs._run_sync(spark, sf0001)
    before = store.log_rows()
    folders = store.fs.list_dirs(f"{store.root}/generations")
    lines = jobs.table(spark, sf0001, "address_lines")
    assert S.roll_back(store, lines) == before[-1]["seq"] + 1
    assert store.live()["generation"] == before[-2]["generation"] and store.read_live("adresa").count() > 0
    assert store.has_table(before[-1]["generation"], "adresa")
    roles = [r["role"] for r in jobs.with_roles(store.read_log()).orderBy("seq").collect()]
    assert roles == ["retired"] * (len(roles) - 2) + ["previous", "live"]
    S.roll_back(store, lines)
    assert store.live()["generation"] == before[-1]["generation"]
    assert store.fs.list_dirs(f"{store.root}/generations") == folders


def test_rollback_needs_a_readable_previous_snapshot(spark, sf0001):
    store = Store(spark, new_run_folder(spark, "test-no-rollback"), SNAPSHOT_TABLES)
    store.seed(jobs.table(spark, sf0001, "publish_log"))
    assert S.roll_back(store, jobs.table(spark, sf0001, "address_lines")) is None
    assert len(store.log_rows()) == 3


def test_off_limit_municipalities_keep_their_flat_counts(spark, sf0001):
    records, initial = jobs.table(spark, sf0001, "xml_records"), jobs.table(spark, sf0001, "flat_counts")
    store = FS.flat_store(spark, new_run_folder(spark, "test-gated-flats"))
    result, drift = FS.run_gated_flat_sync(store, records, jobs.table(spark, sf0001, "previous_building_counts"), initial)
    stopped = {r["obec_kod"] for r in drift.filter("off_limit").collect()}
    assert stopped
    old = {r["adresa_kod"]: r["pocet_bytu"] for r in initial.collect()}
    got = {r["adresa_kod"]: r["pocet_bytu"] for r in result.collect()}
    incoming = FS.located_flat_counts(jobs.scan_address_xml(spark, sf0001), jobs.scan_building_xml(spark, sf0001)).collect()
    want = old | {r["adresa_kod"]: r["pocet_bytu"] for r in incoming if r["obec_kod"] not in stopped}
    assert got == want


def _text_key(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", bare.lower()).strip()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_geocoded_texts(spark, folder, request):
    tables = request.getfixturevalue(folder)
    found = jobs.geocode_address_list(spark, tables).toPandas()
    typed = jobs.dedup_addresses(spark, tables).toPandas()
    assert len(found) == len(typed)
    street = typed["nazev_ulice"].where(typed["nazev_ulice"] != "", typed["nazev_cobce"])
    within = [f"/{n}{c}" if n else "" for n, c in zip(typed["cislo_orientacni"], typed["znak_cisla_orientacniho"])]
    typed["text"] = [
        f"{s} {n}{w}, {p} {m}" for s, n, w, p, m in zip(street, typed["cislo_domovni"], within, typed["psc"], typed["nazev_obce"])
    ]
    typed["key"] = typed["text"].map(_text_key)
    live = typed[typed["delivery"] == jobs._plan(spark, tables).live_after].groupby("key")["adresa_kod"].agg(["size", "min"])
    want = {
        (d, a): (t, live["size"].get(k, 0), live["min"].get(k))
        for d, a, t, k in zip(typed["delivery"], typed["adresa_kod"], typed["text"], typed["key"])
    }
    for row in found.itertuples():
        text, size, first = want[row.delivery, row.adresa_kod]
        assert (row.address_text, row.n_matches) == (text, size)
        assert row.match_kod == first if size else pd.isna(row.match_kod)


def test_nearest_addresses_near_and_far(spark):
    rng = np.random.default_rng(5)
    spots = [(round(float(y), 2), round(float(x), 2)) for y, x in rng.uniform(700_000, 704_000, (400, 2))]
    spots += [(700_000.0, 700_000.0)] * 2 + [(700_010.0, 700_000.0)]
    points = [(round(float(y), 2), round(float(x), 2)) for y, x in rng.uniform(690_000, 710_000, (60, 2))]
    points += spots[:50] + [(700_005.0, 700_000.0), (0.0, 0.0), (9_000_000.5, 12.25)]
    coordinates = "souradnice_y decimal(12,2), souradnice_x decimal(12,2)"
    located = [(i, Decimal(str(y)), Decimal(str(x))) for i, (y, x) in enumerate(spots)]
    asked = [(Decimal(str(y)), Decimal(str(x))) for y, x in points]
    got = nearest.nearest_addresses(
        spark.createDataFrame(asked, "y decimal(16,4), x decimal(16,4)"),
        spark.createDataFrame(located, f"adresa_kod int, {coordinates}"),
    ).collect()
    want = {p: min(((p[0] - y) ** 2 + (p[1] - x) ** 2, i) for i, y, x in located) for p in asked}
    assert {(r["y"], r["x"]): (r["square"], r["adresa_kod"]) for r in got} == want and len(got) == len(want)


def test_buildings_and_their_nearest_address(spark, sf0001):
    live = jobs._live_adresa(spark, sf0001).toPandas()
    live = live[(live["souradnice_y"] != 0) & (live["souradnice_x"] != 0)].sort_values("adresa_kod")
    spots = live[["souradnice_y", "souradnice_x"]].astype(float).to_numpy()
    points = {r["objekt_kod"]: r for r in nearest.building_points(jobs.table(spark, sf0001, "xml_records")).collect()}
    rows = jobs.nearest_address_per_building(spark, sf0001).collect()
    assert {r["objekt_kod"] for r in rows} == set(points) and len(rows) == len(points)
    for row in rows:
        y, x = float(points[row["objekt_kod"]]["y"]), float(points[row["objekt_kod"]]["x"])
        assert abs(row["distance_m"] - np.hypot(spots[:, 0] - y, spots[:, 1] - x).min()) < 1e-6
    assert any(r["linked"] for r in rows) and not all(r["linked"] for r in rows)


def test_archives_listed_again_merge_nothing(spark, sf0001):
    from adresnik.streaming.arrival import FlatArrivals

    store = FS.flat_store(spark, new_run_folder(spark, "test-arrivals"))
    records, initial = jobs.table(spark, sf0001, "xml_records"), jobs.table(spark, sf0001, "flat_counts")
    listing = jobs.table(spark, sf0001, "archive_members")
    FlatArrivals(store, records, initial).handle(listing)
    merged = store.log_rows()
    FlatArrivals(store, records, initial).handle(listing)
    assert store.log_rows() == merged and len(merged) == 1
