"""Jobs that depend on which snapshot was live, on split archives and on listings in several files."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adresnik import jobs
from adresnik.operators import quality
from adresnik.plans.address_sync import live_intervals
from adresnik.plans.buckets import BucketTable
from adresnik.schemas import FLAT_COUNTS
from adresnik.session import new_run_folder


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def baselines(spark, tables):
    """Each delivery's baseline, read off the steps of the sync."""
    steps = sorted((r.version, r.live_after) for r in jobs.sync_addresses(spark, tables).collect())
    log = pd.read_parquet(f"{tables}/publish_log.parquet")
    live = log.loc[log["seq"].idxmax(), "version"]
    out = {}
    for delivery in sorted(pd.read_parquet(f"{tables}/address_lines.parquet", columns=["delivery"])["delivery"].unique()):
        out[delivery] = ([live] + [after for version, after in steps if version < delivery])[-1]
    return out


def codes_by_municipality(spark, tables):
    codes = defaultdict(set)
    for r in jobs.normalize_addresses(spark, tables).select("delivery", "obec_kod", "adresa_kod").collect():
        codes[r.delivery, r.obec_kod].add(r.adresa_kod)
    return codes


def test_drift_and_turnover_compare_with_the_live_snapshot(spark, tables):
    live, codes = baselines(spark, tables), codes_by_municipality(spark, tables)
    drift = {(r.delivery, r.obec_kod): r for r in jobs.municipality_drift(spark, tables).collect()}
    turnover = {(r.delivery, r.obec_kod): r for r in jobs.address_turnover(spark, tables).collect()}
    places = {(d, obec) for d, base in live.items() for version, obec in codes if version in (d, base)}
    assert set(drift) == set(turnover) == places
    for d, obec in places:
        before, after = codes.get((live[d], obec), set()), codes.get((d, obec), set())
        row = drift[d, obec]
        change = 10000 * (len(after) - len(before))
        points = int(abs(change) // len(before)) * (1 if change > 0 else -1) if before else 0
        assert (row.n_before, row.n_after, row.off_limit) == (len(before), len(after), abs(points) > 500)
        assert row.pct is None or int(row.pct * 100) == points
        gone = len(before - after) / len(before) if before else 0
        new = len(after - before) / len(after) if after else 0
        assert (turnover[d, obec].gone_share, turnover[d, obec].new_share) == pytest.approx((gone, new))


def test_turnover_of_a_large_municipality_is_close(spark):
    rows = spark.range(200_000).select(F.lit("1").alias("delivery"), F.lit(1).alias("obec_kod"), F.col("id").cast("int").alias("adresa_kod"))
    later = rows.select(F.lit("2").alias("delivery"), "obec_kod", (F.col("adresa_kod") + 60_000).alias("adresa_kod"))
    order = spark.createDataFrame([("1", "1"), ("2", "1")], "delivery string, baseline string")
    found = {r.delivery: r for r in quality.address_turnover(quality.code_summaries(rows.union(later)), order).collect()}
    assert (found["1"].gone_share, found["1"].new_share) == (0, 0)
    assert (found["2"].gone_share, found["2"].new_share) == pytest.approx((0.3, 0.3), abs=0.02)


def test_numbered_parts_of_a_municipality_are_deliveries(spark, tables):
    listing = pd.read_parquet(f"{tables}/archive_members.parquet")
    want = {}
    for archive in listing["archive"]:
        named = re.fullmatch(r"([0-9]{8})_OB_(ADR_csv|([0-9]+)_UKSH(_[0-9]+)?\.xml)\.zip", archive.split("/")[-1])
        if named:
            want[archive] = ("flats" if named[3] else "address", named[1], int(named[3]) if named[3] else None)
    found = jobs.select_deliveries(spark, tables).collect()
    assert {r.archive: (r.kind, r.version, r.obec_kod) for r in found} == want and len(found) == len(want)
    assert any("UKSH_" in archive for archive in want)


def test_requests_are_answered_from_the_snapshot_of_their_time(spark, tables):
    log = pd.read_parquet(f"{tables}/publish_log.parquet").sort_values("seq")
    listing = pd.read_parquet(f"{tables}/archive_members.parquet").groupby("archive")["archive_modified"].max()
    order = list(zip(log["version"], log["imported_at"]))
    order += [(r.version, listing[r.archive]) for r in jobs.sync_addresses(spark, tables).orderBy("step").collect() if r.status == "published"]
    at = defaultdict(list)
    for r in jobs.normalize_addresses(spark, tables).collect():
        at[r.delivery, r.obec_kod, r.nazev_ulice, r.cislo_domovni].append((r.adresa_kod, r.nazev_ulice, r.cislo_domovni, r.cislo_orientacni))
    want = set()
    for r in pd.read_parquet(f"{tables}/lookup_requests.parquet").itertuples():
        live = [version for version, time in order if time <= r.requested_at]
        for number in r.cisla_domovni if live and r.cisla_domovni is not None else ():
            want |= {(r.request_id, live[-1], *found) for found in at.get((live[-1], r.obec_kod, r.nazev_ulice, number), ())}
    found = [tuple(r) for r in jobs.search_as_of_request(spark, tables).collect()]
    assert set(found) == want and len(found) == len(want)
    assert len({version for _, version, *_ in want}) > 1


def test_a_publication_stamped_too_early_takes_over_at_once():
    assert live_intervals([("a", 10), ("b", 30), ("c", 20), ("d", 40)]) == [("a", 10, 20), ("c", 20, 30), ("c", 30, 40), ("d", 40, None)]
    assert live_intervals([]) == []


def test_listings_in_several_files_give_the_same_arrivals(spark, sf0001, tmp_path):
    for name in ("address_lines", "publish_log", "xml_records", "flat_counts"):
        jobs.table(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    # Dealt by a hash of the row: one archive's members end up in different files.
    listing = jobs.table(spark, sf0001, "archive_members")
    listing.repartition(3, F.xxhash64("archive", "member")).write.parquet(f"{tmp_path}/archive_members.parquet")
    for job in (jobs.sync_on_arrival, jobs.resume_after_stop, jobs.sync_flat_counts_on_arrival):
        single = Counter(map(tuple, job(spark, sf0001).collect()))
        assert single and single == Counter(map(tuple, job(spark, str(tmp_path)).collect()))


def test_known_flat_counts_of_live_addresses(spark, tables):
    flats = pd.read_parquet(f"{tables}/flat_counts.parquet").dropna()
    known, want = set(flats["adresa_kod"]), defaultdict(list)
    live = jobs.sync_addresses(spark, tables).orderBy(F.desc("step")).first()["live_after"]
    for (delivery, obec), codes in codes_by_municipality(spark, tables).items():
        if delivery == live:
            want[obec] = [len(codes), len(codes & known), len(codes & known) / len(codes)]
    assert {r.obec_kod: [r.n_addresses, r.n_known, r.share] for r in jobs.live_flat_coverage(spark, tables).collect()} == want


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark):
    flats = BucketTable(spark, new_run_folder(spark, "test-buckets"), FLAT_COUNTS, "adresa_kod", width=10)
    assert flats.read().count() == 0

    def rows(counts):
        return spark.createDataFrame(list(counts.items()), FLAT_COUNTS)

    first = {k: k % 7 for k in range(100)}
    flats.upsert(rows(first))
    before = {r.bucket: r.write for r in flats.contents().collect()}
    changes = {12: None, 15: 99, 205: 1}
    flats.upsert(rows(changes))
    after = {r.bucket: r.write for r in flats.contents().collect()}
    assert {b for b in after if after[b] != before.get(b)} == {1, 20}
    assert dict(map(tuple, flats.read().collect())) == first | changes
    assert dict(map(tuple, flats.read(version=1).collect())) == first
    flats.upsert(rows({}))
    assert dict(map(tuple, flats.read().collect())) == first | changes


def test_loading_one_municipality_leaves_most_buckets(spark, sf001):
    report = jobs.rewrite_touched_flat_counts(spark, sf001).collect()
    assert 0 < sum(r.rewritten for r in report) < len(report)
