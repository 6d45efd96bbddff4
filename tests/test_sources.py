"""Reading export files: splitting XML into records and refusing cut files."""

from __future__ import annotations

import pytest


def test_cut_xml_files_fail_the_read(spark, tmp_path):
    from adresnik.sources.xml_records import read_xml_records

    head = '<?xml version="1.0"?>\n<vf:Root xmlns:vf="urn:vf">\n'
    # Made-up export files for the test: one whole, one cut inside a record, one cut between records.
    whole = head + '<vf:AdresniMisto gml:id="AD.1"><soi:Kod>7</soi:Kod></vf:AdresniMisto>\n</vf:Root>\n'
    cut_inside = head + '<vf:AdresniMisto gml:id="AD.1"><soi:Kod>7</soi:K'
    cut_between = head + '<vf:AdresniMisto gml:id="AD.1"><soi:Kod>7</soi:Kod></vf:AdresniMisto>\n'
    for name, text in (("whole.xml", whole), ("inside.xml", cut_inside), ("between.xml", cut_between)):
        (tmp_path / name).write_text(text)
    ok = read_xml_records(spark, str(tmp_path / "whole.xml")).collect()
    assert [(r["record_no"], r["xml"]) for r in ok] == [
        (1, '<vf:AdresniMisto gml:id="AD.1"><soi:Kod>7</soi:Kod></vf:AdresniMisto>')
    ]
    for name in ("inside.xml", "between.xml"):
        with pytest.raises(ValueError, match=name):
            read_xml_records(spark, str(tmp_path / name))
