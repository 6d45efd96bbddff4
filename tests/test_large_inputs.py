"""Steps whose work must not pile up in one task or be repeated, on small made-up inputs."""

from __future__ import annotations

import zipfile
from unittest.mock import MagicMock

from adresnik import jobs
from adresnik.operators import impute
from adresnik.operators import nearest as NA
from adresnik.operators import reconcile as R
from adresnik.plans import address_sync, flat_sync
from adresnik.plans.address_sync import SyncOutcome
from adresnik.streaming import requests, sources


def test_points_in_a_dense_town_meet_few_addresses(spark, monkeypatch):
    side, pairs, nearest = 60, [], NA._nearest
    monkeypatch.setattr(NA, "_nearest", lambda found: pairs.append(found.count()) or nearest(found))
    grid = spark.range(side * side).selectExpr("int(id) AS adresa_kod", f"id div {side} AS row", f"id % {side} AS place")
    located = grid.selectExpr(
        "adresa_kod", "cast(1000 + row AS decimal(16,2)) AS souradnice_y", "cast(1000 + place AS decimal(16,2)) AS souradnice_x"
    )
    points = located.selectExpr("cast(souradnice_y + 0.3 AS decimal(16,4)) AS y", "cast(souradnice_x AS decimal(16,4)) AS x")
    found = NA.nearest_addresses(points, located).collect()
    assert {(float(r.y), float(r.x), r.adresa_kod) for r in found} == {
        (1000.3 + i // side, 1000.0 + i % side, i) for i in range(side * side)
    }
    assert sum(pairs) < 50 * side * side


def test_exported_addresses_are_sorted_after_the_shuffle(spark):
    records = spark.createDataFrame([], "delivery string, file_name string, record_no long, xml string")
    plan = R.exported_addresses(records.repartition(2))._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("RepartitionByExpression" if "RepartitionByExpression" in plan else "Exchange") > plan.rindex("SortAggregate")


RECORDS = "delivery string, file_name string, record_no long, xml string"


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_flat_counts_parse_records_once(spark):
    # Made-up records: one address point in a building with two flats.
    texts = [
        '<vf:AdresniMisto gml:id="AD.1"><soi:Kod>7</soi:Kod></vf:AdresniMisto>',
        '<vf:StavebniObjekt gml:id="SO.7"><soi:PocetBytu>2</soi:PocetBytu></vf:StavebniObjekt>',
    ]
    records = spark.createDataFrame([("20260131", "a.xml", i, text) for i, text in enumerate(texts)], RECORDS)
    incoming = flat_sync.incoming_from_records(records)
    assert [tuple(r) for r in incoming.collect()] == [(1, 2)]
    assert "regexp" not in plan_of(incoming)


def test_building_features_use_parsed_records(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs, "_records", lambda *_: spark.createDataFrame([], RECORDS))
    monkeypatch.setattr(jobs, "table", lambda *_: None)
    monkeypatch.setattr(jobs, "_live_adresa", lambda *_: None)
    monkeypatch.setattr(impute, "building_features", lambda ids, links, buildings, *_: seen.extend([links, buildings]) or links)
    jobs._building_features(spark, "")
    assert not any("regexp" in plan_of(frame) for frame in seen)


def test_streamed_searches_read_the_live_addresses_where_they_lie(spark, monkeypatch):
    live = spark.range(1)
    monkeypatch.setattr(jobs, "_live_adresa", lambda *_: live)
    monkeypatch.setattr(jobs, "_flats", lambda *_: spark.range(1))
    monkeypatch.setattr(jobs, "_request_stream", lambda *_: MagicMock())
    monkeypatch.setattr(sources, "run_available", lambda *_: None)
    monkeypatch.setattr(requests, "answered_requests", lambda spark, root, adresa, flats: adresa)
    assert jobs.stream_address_search(spark, "") is live
