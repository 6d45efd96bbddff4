"""Hand-written deliveries through the whole pipeline: load, normalise, flat counts, lookups, publishing.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from adresnik.operators import flats as FL
from adresnik.sources.xml_records import scan_address_xml, scan_building_xml

A_CSV = [
    "1;100;Žďárov;11;Sever;21;Obvod 1;1001;Střed;501;Lípová;č.p.;136;4;a;12000;742000.10;1044000.20;2011-07-01T00:00:00",
    "2;100;Žďárov;12;Jih;22;Obvod 2;1001;Střed;502;Lípová;č.p.;137;6;;12000;742010.00;1044010.00;2011-07-01T00:00:00",
    "3;100;Žďárov;12;Jih;22;Obvod 2;1002;Zálesí;501;Lípová;č.p.;20;;;12000;742020.00;1044020.00;2015-02-03T00:00:00",
    "4;100;Žďárov;12;Jih;22;Obvod 2;1002;Zálesí;503;;č.p.;21;;;12000;742030.00;1044030.00;2015-02-03T00:00:00",
]
B_CSV = [
    "5;200;Lhotka;;;;;2001;Lhotka;;;č.ev.;7;;;29001;;;2011-07-01T00:00:00",
    "1;300;Kopie;;;;;3001;Kopie;;;č.p.;1;;;29001;;;2011-07-01T00:00:00",
    '6;200;Lhotka;;;;;2001;Lhotka;601;"U Mlýna;č.p.;12a;2.5;abcde;99999999;1.005;x;bad',
    "7;200;Lhotka;;;;;2001;Lhotka",
]


def write_csv(root: str, version: str, name: str, lines: list[str]) -> None:
    path = os.path.join(root, version, "CSV", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(("KOD;stand-in header\r\n" + "\r\n".join(lines) + "\r\n").encode("cp1250"))


# Made-up XML records; the namespace prefixes are declared on the file root in real exports.
XML = [
    '<vf:StavebniObjekt gml:id="SO.10"><soi:Kod>10</soi:Kod><soi:PocetBytu>12</soi:PocetBytu></vf:StavebniObjekt>',
    '<vf:StavebniObjekt gml:id="SO.11"><soi:Kod>11</soi:Kod></vf:StavebniObjekt>',
    '<vf:StavebniObjekt gml:id="SO.12"><soi:PocetBytu/></vf:StavebniObjekt>',
    '<vf:StavebniObjekt gml:id="SO.13"><soi:PocetBytu>0</soi:PocetBytu></vf:StavebniObjekt>',
    '<vf:StavebniObjekt gml:id="SO.14"><soi:PocetBytu>1</soi:PocetBytu><soi:PocetBytu>2</soi:PocetBytu></vf:StavebniObjekt>',
    '<vf:AdresniMisto gml:id="AD.1"><ref><soi:Kod>10</soi:Kod></ref><ref><uli:Kod>501</uli:Kod></ref></vf:AdresniMisto>',
    '<vf:AdresniMisto gml:id="AD.2"><ref><ref><soi:Kod>10</soi:Kod></ref></ref></vf:AdresniMisto>',
    '<vf:AdresniMisto gml:id="AD.3"><ref><soi:Kod>11</soi:Kod></ref></vf:AdresniMisto>',
    '<vf:AdresniMisto gml:id="AD.4"><soi:Kod>13</soi:Kod></vf:AdresniMisto>',
    '<vf:AdresniMisto gml:id="AD.5"></vf:AdresniMisto>',
    '<vf:AdresniMisto gml:id="AD.6"><ref><soi:Kod>10</soi:Kod><soi:Kod>14</soi:Kod></ref></vf:AdresniMisto>',
    '<vf:AdresniMisto gml:id="AD.7"><ref><soi:Kod>12</soi:Kod></ref></vf:AdresniMisto>',
]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame([("f.xml", i + 1, x) for i, x in enumerate(XML)], "file_name string, record_no long, xml string")


def test_xml_scans(records):
    links = {(r["adresa_kod"], r["objekt_kod"]) for r in scan_address_xml(records).collect()}
    assert links == {(1, 10), (2, 10), (3, 11), (4, 13), (5, 0), (6, 14), (7, 12)}
    buildings = {(r["objekt_kod"], r["pocet_bytu"]) for r in scan_building_xml(records).collect()}
    assert buildings == {(10, 12), (13, 0), (14, 2)}


def test_upsert_overwrites_with_null_and_keeps_the_rest(spark, records):
    incoming = FL.incoming_flat_counts(scan_address_xml(records), scan_building_xml(records))
    existing = spark.createDataFrame([(1, 5), (3, 8), (99, 4)], "adresa_kod long, pocet_bytu smallint")
    merged = FL.upsert_flat_counts(existing, incoming)
    got = {r["adresa_kod"]: (r["pocet_bytu"], r["change"]) for r in merged.collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 12, 2: 12, 3: None, 4: 0, 5: None, 6: 2, 7: None, 99: 4}
    assert got[1][1] == "updated" and got[2][1] == "inserted" and got[99][1] == "kept"
    again = FL.upsert_flat_counts(merged.select("adresa_kod", "pocet_bytu"), incoming)
    assert {r["change"] for r in again.collect()} <= {"same", "kept"}
