"""Queries without reference SQL, checked against brute-force versions computed in pandas."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adresnik import jobs
from adresnik.plans import address_sync as S


@pytest.fixture(scope="module")
def live_adresa(spark, sf001):
    return jobs._live_adresa(spark, sf001).toPandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    """Both the regular tables and the odd-rows copy (nulls, repeats, duplicate keys)."""
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def flats(spark, sf001):
    return jobs._flats(spark, sf001).toPandas()


def _requests(sf001):
    return pd.read_parquet(f"{sf001}/lookup_requests.parquet")


def test_sync_decisions(spark, sf001):
    steps = jobs.sync_addresses(spark, sf001).orderBy("step").collect()
    assert [(r["version"], r["status"], r["live_after"]) for r in steps] == [
        ("20260131", "skipped", "20260131"),
        ("20260228", "rejected", "20260131"),
        ("20260331", "published", "20260331"),
    ]
    plan = jobs._plan(spark, sf001)
    assert [tuple(s) for s in plan.steps] == [tuple(r) for r in steps]


def test_previous_snapshot_stays_readable(spark, sf001):
    store, outcome = jobs._run_sync(spark, sf001)
    live, previous = store.log_rows()[-1], store.log_rows()[-2]
    assert (live["version"], previous["version"]) == ("20260331", "20260131")
    counts = {(r["delivery"], r["table_name"]): r["n_rows"] for r in jobs.count_tables(spark, sf001).collect()}
    for row in (live, previous):
        assert store.count_table(row["generation"], "adresa") == counts[(row["version"], "adresa")]
        assert store.count_table(row["generation"], "ulice") == counts[(row["version"], "ulice")]


def test_publish_history_roles(spark, sf001):
    log = jobs.publish_history(spark, sf001).orderBy("seq").collect()
    assert [r["seq"] for r in log] == [1, 2, 3, 4]
    assert [r["role"] for r in log] == ["retired", "retired", "previous", "live"]
    assert log[-1]["version"] == "20260331" and log[-1]["imported_at"] is not None
    assert len({r["generation"] for r in log}) == 4


def test_drift_verdict_follows_report(spark, sf001):
    report = jobs.drift_report(spark, sf001).toPandas()
    verdict = {r["version"]: r for r in jobs.drift_verdict(spark, sf001).collect()}
    for version, group in report.groupby("version"):
        assert verdict[version]["rejected"] == bool(group["off_limit"].any())
        assert verdict[version]["n_off"] == int(group["off_limit"].sum())
        worst = group.assign(a=group["pct"].abs()).sort_values(["a", "table_name"], ascending=[False, True])
        assert verdict[version]["worst_table"] == worst["table_name"].iloc[0]


def test_stage_snapshot_counts(spark, sf001):
    staged = {(r["delivery"], r["table_name"]): r["n_rows"] for r in jobs.stage_snapshot(spark, sf001).collect()}
    counts = {(r["delivery"], r["table_name"]): r["n_rows"] for r in jobs.count_tables(spark, sf001).collect()}
    for key, n in counts.items():
        assert staged[key] == n
    assert all(n == 1 for (d, t), n in staged.items() if t == "version")


def test_listing_positions_match_a_full_sort(spark, tables):
    live_adresa = jobs._live_adresa(spark, tables).toPandas()
    flats = jobs._flats(spark, tables).toPandas()
    got = jobs.list_municipality_addresses(spark, tables).toPandas()
    assert len(got) == len(live_adresa)
    expected = live_adresa.copy()
    expected["key"] = expected["nazev_ulice"].map(lambda s: s.encode("utf-8"))
    expected = expected.sort_values(["obec_kod", "key", "cislo_domovni", "cislo_orientacni", "adresa_kod"])
    expected["position"] = expected.groupby("obec_kod").cumcount() + 1
    merged = got.merge(expected[["adresa_kod", "position"]], on="adresa_kod", suffixes=("", "_want"))
    assert (merged["position"] == merged["position_want"]).all()
    counts = dict(zip(flats["adresa_kod"], flats["pocet_bytu"]))
    for a, p in zip(got["adresa_kod"], got["pocet_bytu"]):
        want = counts.get(a)
        assert (pd.isna(p) and (want is None or pd.isna(want))) or p == want


def _norm(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M")).lower().rstrip()


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_force(requests, adresa, match):
    out = {}
    by_obec = {k: g for k, g in adresa.groupby("obec_kod")}
    for r in requests.itertuples(index=False):
        if r.nazev_ulice is None or r.cisla_domovni is None or len(r.cisla_domovni) == 0:
            continue
        group = by_obec.get(r.obec_kod)
        if group is None:
            continue
        numbers = {int(n) for n in r.cisla_domovni if n is not None}
        for a in group.itertuples(index=False):
            d = match(r.nazev_ulice, a.nazev_ulice)
            if d is not None and a.cislo_domovni in numbers:
                key = (r.request_id, a.adresa_kod)
                out[key] = min(out.get(key, d), d)
    return out


@pytest.mark.parametrize(
    "name,match",
    [
        ("search_addresses", lambda q, s: 0 if q == s else None),
        ("normalized_street_search", lambda q, s: 0 if _norm(q) == _norm(s) else None),
        ("fuzzy_street_search", lambda q, s: (lambda d: d if d <= 1 else None)(_lev(_norm(q), _norm(s)))),
    ],
)
def test_searches_match_brute_force(spark, tables, name, match):
    got = getattr(jobs, name)(spark, tables).toPandas()
    want = _brute_force(_requests(tables), jobs._live_adresa(spark, tables).toPandas(), match)
    assert set(zip(got["request_id"], got["adresa_kod"])) == set(want)
    if name == "fuzzy_street_search":
        assert {(r, a): d for r, a, d in zip(got["request_id"], got["adresa_kod"], got["distance"])} == want
    for _, group in got.groupby("request_id"):
        assert sorted(group["position"]) == list(range(1, len(group) + 1))


def test_stream_search_equals_batch_search(spark, sf001):
    batch = jobs.search_addresses(spark, sf001).toPandas()
    stream = jobs.stream_address_search(spark, sf001).toPandas()
    cols = ["request_id", "adresa_kod", "position", "pocet_bytu"]
    left = batch[cols].sort_values(cols[:2]).reset_index(drop=True)
    right = stream[cols].sort_values(cols[:2]).reset_index(drop=True)
    pd.testing.assert_frame_equal(left, right, check_dtype=False)
    assert stream["requested_at"].notna().all()


def test_search_volume_by_hour(spark, sf001):
    got = jobs.search_volume_by_hour(spark, sf001).toPandas()
    raw = _requests(sf001)
    raw["hour"] = pd.to_datetime(raw["requested_at"], utc=True).dt.floor("h")
    want = raw.groupby(["hour", "obec_kod"]).agg(n_requests=("request_id", "nunique"), n_rows=("request_id", "size"))
    got["hour"] = pd.to_datetime(got["hour"]).dt.tz_localize(None)
    want = want.reset_index()
    want["hour"] = want["hour"].dt.tz_localize(None)
    key = ["hour", "obec_kod", "n_requests", "n_rows"]
    left = sorted(map(tuple, got[key].astype({"obec_kod": "int64", "n_requests": "int64", "n_rows": "int64"}).values.tolist()))
    right = sorted(map(tuple, want[key].astype({"obec_kod": "int64", "n_requests": "int64", "n_rows": "int64"}).values.tolist()))
    assert left == right


def test_arrival_sync_and_recovery(spark, sf001):
    expected = [
        ("20260131", "skipped", "20260131"),
        ("20260228", "empty", "20260131"),
        ("20260228", "rejected", "20260131"),
        ("20260331", "published", "20260331"),
        ("20260131", "skipped", "20260331"),
    ]
    ledger = jobs.sync_on_arrival(spark, sf001).orderBy("step").collect()
    assert [(r["version"], r["status"], r["live_after"]) for r in ledger] == expected
    resumed = jobs.resume_after_stop(spark, sf001).orderBy("step").collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in ledger]


def test_arrival_monitor(spark, sf001):
    got = {r["version"]: r for r in jobs.delivery_arrival_monitor(spark, sf001).collect()}
    assert got["20260228"]["n_archives"] == 2
    assert got["20260131"]["days_late"] == (pd.Timestamp("2026-02-02") - pd.Timestamp("2026-02-01")).days
    assert all(r["late"] == (r["days_late"] > 1) for r in got.values())


def test_samples_are_whole_and_distinct(spark, sf001, live_adresa):
    got = jobs.sample_addresses_for_audit(spark, sf001).toPandas()
    sizes = live_adresa.groupby("obec_kod").size()
    per = got.groupby("obec_kod")["adresa_kod"].nunique()
    assert (per == sizes.clip(upper=5).loc[per.index]).all() and set(per.index) == set(sizes.index)
    assert set(got["adresa_kod"]) <= set(live_adresa["adresa_kod"])


def test_approx_distinct_streets_error(spark, sf001):
    got = jobs.approx_distinct_streets(spark, sf001).toPandas()
    published = jobs.normalize_addresses(spark, sf001).filter(F.col("ulice_kod") > 0).toPandas()
    exact = published.groupby(["delivery", "obec_kod"])["nazev_ulice"].nunique().rename("exact").reset_index()
    both = got.merge(exact, on=["delivery", "obec_kod"])
    err = (both["n_streets_est"] - both["exact"]).abs()
    assert len(both) == len(exact)
    assert (err <= (0.05 * both["exact"]).clip(lower=1)).mean() >= 0.95
    assert (err <= 0.15 * both["exact"] + 1).all()


def test_approx_flat_quantiles_ranks(spark, sf001):
    got = jobs.approx_flat_quantiles(spark, sf001).toPandas()
    buildings = jobs.scan_building_xml(spark, sf001).toPandas().sort_values(["file_name", "record_no"])
    last = buildings.groupby("objekt_kod").tail(1).copy()
    last["obec_kod"] = last["file_name"].str.extract(r"_OB_([0-9]+)")[0].astype(int)
    for row in got.itertuples(index=False):
        values = sorted(last.loc[last["obec_kod"] == row.obec_kod, "pocet_bytu"])
        assert row.n_counted == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            best = min(abs(i / len(values) - q) for i in range(1, len(values) + 1))
            assert any(abs(r / len(values) - q) <= max(0.01, best + 1e-9) for r in ranks)


def test_address_history_replays_the_snapshots(spark, sf001):
    hist = jobs.address_history(spark, sf001).toPandas()
    published = jobs.normalize_addresses(spark, sf001).toPandas()
    versions = ["20260131", "20260331"]
    assert set(hist["valid_from"]) <= set(versions)
    for version in versions:
        snap = published[published["delivery"] == version]
        alive = hist[
            (hist["valid_from"] <= version) & (hist["valid_to"].isna() | (hist["valid_to"] > version))
        ]
        assert set(alive["adresa_kod"]) == set(snap["adresa_kod"])
        merged = alive.merge(snap, on="adresa_kod", suffixes=("", "_s"))
        assert (merged["nazev_ulice"] == merged["nazev_ulice_s"]).all()
        assert (merged["psc"] == merged["psc_s"]).all()


def test_orphans_are_flat_rows_outside_the_live_register(spark, sf001, live_adresa, flats):
    got = jobs.orphan_flat_counts(spark, sf001).toPandas()
    want = set(flats["adresa_kod"]) - set(live_adresa["adresa_kod"])
    assert set(got["adresa_kod"]) == want


def test_flat_counts_on_arrival_merge_in_arrival_order(spark, sf001):
    got = jobs.sync_flat_counts_on_arrival(spark, sf001).toPandas()
    members = pd.read_parquet(f"{sf001}/archive_members.parquet")
    xml = members[members["member"].fillna("").str.endswith(".xml")]
    arrivals = xml.groupby(["archive", "member"], as_index=False)["archive_modified"].max()
    links = jobs.scan_address_xml(spark, sf001).toPandas()
    buildings = jobs.scan_building_xml(spark, sf001).toPandas()
    table = dict(zip(pd.read_parquet(f"{sf001}/flat_counts.parquet")["adresa_kod"], pd.read_parquet(f"{sf001}/flat_counts.parquet")["pocet_bytu"]))
    for _, group in sorted(arrivals.groupby("archive"), key=lambda kv: (kv[1]["archive_modified"].max(), kv[0])):
        files = set(group["member"])
        own_links = links[links["file_name"].isin(files)].sort_values(["file_name", "record_no"])
        own_buildings = buildings[buildings["file_name"].isin(files)].sort_values(["file_name", "record_no"])
        counts = dict(zip(own_buildings["objekt_kod"], own_buildings["pocet_bytu"]))
        last = own_links.groupby("adresa_kod").tail(1)
        for a, o in zip(last["adresa_kod"], last["objekt_kod"]):
            table[int(a)] = None if o == 0 else counts.get(o)
    want = {k: (None if v is None or pd.isna(v) else int(v)) for k, v in table.items()}
    have = {int(k): (None if pd.isna(v) else int(v)) for k, v in zip(got["adresa_kod"], got["pocet_bytu"])}
    assert have == want


def test_imputation_beats_municipality_median(spark, sf001):
    predictions, holdout = jobs.impute_missing_flat_counts_with_holdout(spark, sf001)
    p = predictions.toPandas()
    assert p["objekt_kod"].is_unique and p["pocet_bytu_pred"].between(0, 32767).all()
    h = holdout.toPandas()
    mae = (h["pocet_bytu"] - h["pocet_bytu_pred"]).abs().mean()
    base = (h["pocet_bytu"] - h["baseline"]).abs().mean()
    assert mae <= 0.9 * base


def test_gate_examples():
    rows = S.drift_rows("v", {"adresa": 100000, "ulice": 100000, "cobce": 3, "obec": 0}, {"adresa": 105009, "ulice": 94990, "cobce": 4, "obec": 7})
    assert [(str(r[5]), r[6]) for r in rows] == [("5.00", False), ("-5.01", True), ("33.33", True), ("0.00", False)]


def test_incremental_history_equals_batch_history(spark, sf001):
    from adresnik.operators import changes as C

    published = jobs.normalize_addresses(spark, sf001)
    versions = ["20260131", "20260228", "20260331"]
    states = None
    history = C.empty_history(published.drop("delivery"))
    for i, v in enumerate(versions):
        snap = published.filter(F.col("delivery") == v)
        part = snap.select(F.lit(i).alias("_i"), F.col("delivery").alias("version"), *[c for c in snap.columns if c != "delivery"])
        states = part if states is None else states.unionByName(part)
        history = C.append_to_history(history, snap.drop("delivery"), v)
    batch = C.address_history(states, versions).select(*C.HISTORY_COLUMNS)
    assert history.select(*C.HISTORY_COLUMNS).exceptAll(batch).count() == 0
    assert batch.exceptAll(history.select(*C.HISTORY_COLUMNS)).count() == 0


def test_flat_counts_for_some_addresses_equal_the_full_merge(spark, tables):
    from adresnik.plans import flat_sync as FS

    records = jobs.table(spark, tables, "xml_records")
    existing = jobs.table(spark, tables, "flat_counts")
    full = FS.merged_flat_counts(records, existing)
    keys = full.select("adresa_kod").filter(F.col("adresa_kod") % 7 == 3).union(spark.createDataFrame([(-1,)], "adresa_kod long"))
    part = FS.flat_counts_for(keys, records, existing)
    want = full.join(keys, "adresa_kod", "left_semi")
    assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0
