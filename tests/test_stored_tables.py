"""Jobs that keep tables in parts: file splits, ended history runs, clustered files, quarantine folders."""

from __future__ import annotations

from adresnik import jobs
from adresnik.operators import quality as Q
from adresnik.sources.xml_records import links_and_buildings, parse_records, scan_address_xml, scan_building_xml


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_one_pass_over_the_xml_equals_both_scans(spark, sf001, odd):
    for tables in (sf001, odd):
        records = jobs.table(spark, tables, "xml_records")
        links, buildings = links_and_buildings(parse_records(records))
        assert same_rows(links, scan_address_xml(records))
        assert same_rows(buildings, scan_building_xml(records).select(buildings.columns))


def test_quarantine_is_read_back_whole(spark, odd):
    stored = jobs.quarantine_bad_lines(spark, odd)
    assert same_rows(stored, Q.quarantine_bad_lines(jobs.table(spark, odd, "address_lines")))


def test_files_of_the_published_tables_hold_few_municipalities(spark, sf001):
    layout = jobs.cluster_for_lookup(spark, sf001).toPandas()
    assert set(layout["table_name"]) == {"adresa", "ulice"}
    for _, files in layout.groupby("table_name"):
        ranges = files.groupby("file_name")["obec_kod"].agg(["min", "max"]).sort_values(["min", "max"])
        assert (ranges["max"].to_numpy()[:-1] <= ranges["min"].to_numpy()[1:]).all()


def test_hit_rates_count_the_answers_of_each_search(spark, sf001):
    rates = jobs.request_hit_rates(spark, sf001)
    assert "xml" not in rates._jdf.queryExecution().optimizedPlan().toString()
    for column, job in (("n_exact", jobs.search_addresses), ("n_fuzzy", jobs.fuzzy_street_search)):
        answers = job(spark, sf001).groupBy("request_id").count()
        assert same_rows(rates.filter(f"{column} > 0").select("request_id", column), answers)
