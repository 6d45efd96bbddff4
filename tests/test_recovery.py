"""Tables stored as folders, interrupted rebuilds and the columns that reports read."""

from __future__ import annotations

import shutil

import pytest

from adresnik import jobs
from adresnik.operators import normalize
from adresnik.plans.address_sync import PUBLISHED, REJECTED, plan_address_sync, run_address_sync, stage_snapshot
from adresnik.plans.store import Store
from adresnik.schemas import SNAPSHOT_TABLES


@pytest.mark.parametrize("job", ["search_volume_by_hour", "delivery_arrival_monitor"])
def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path, job):
    for name in ("lookup_requests", "archive_members"):
        jobs.table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    single = sorted(map(str, getattr(jobs, job)(spark, sf0001).collect()))
    assert single and single == sorted(map(str, getattr(jobs, job)(spark, str(tmp_path)).collect()))


def test_gate_stays_on_after_an_interrupted_rebuild(spark, sf0001, tmp_path, monkeypatch):
    tables = [jobs.table(spark, sf0001, t) for t in ("address_lines", "archive_members", "publish_log")]
    expected = run_address_sync(Store(spark, f"{tmp_path}/whole", SNAPSHOT_TABLES), *tables).steps
    store = Store(spark, f"{tmp_path}/cut", SNAPSHOT_TABLES)
    write = Store.write_table

    def stop_at_cobce(self, generation, table, df):
        if table == "cobce":
            raise KeyboardInterrupt
        write(self, generation, table, df)

    monkeypatch.setattr(Store, "write_table", stop_at_cobce)
    with pytest.raises(KeyboardInterrupt):
        run_address_sync(store, *tables)
    monkeypatch.setattr(Store, "write_table", write)
    assert run_address_sync(Store(spark, f"{tmp_path}/cut", SNAPSHOT_TABLES), *tables).steps == expected


def test_only_deliveries_that_are_stored_are_converted_in_full(spark, sf0001, monkeypatch):
    converted, dedup = set(), normalize.dedup_addresses

    def spy(typed, columns=None):
        if columns is None:
            converted.update(r["delivery"] for r in typed.select("delivery").distinct().collect())
        return dedup(typed, columns)

    monkeypatch.setattr(normalize, "dedup_addresses", spy)
    _, outcome = jobs._run_sync(spark, sf0001)
    versions = {status: {s[1] for s in outcome.steps if s[3] == status} for status in (PUBLISHED, REJECTED)}
    assert versions[PUBLISHED] and versions[PUBLISHED] <= converted
    assert versions[REJECTED] and not versions[REJECTED] & converted


def test_stored_live_snapshot_counts_like_its_lines(spark, odd, tmp_path):
    tables = [jobs.table(spark, odd, t) for t in ("address_lines", "archive_members", "publish_log")]
    planned = plan_address_sync(*tables)
    outcome = run_address_sync(Store(spark, str(tmp_path), SNAPSHOT_TABLES), *tables)
    assert planned.drift and (outcome.steps, outcome.drift) == (planned.steps, planned.drift)


def test_sync_counts_tables_while_writing_them(spark, sf0001, monkeypatch):
    monkeypatch.setattr(Store, "count_table", lambda *_: pytest.fail("a table just written was read again"))
    runs = jobs.sync_scheduled_runs(spark, sf0001).collect()
    assert PUBLISHED in {r["status"] for r in runs}


def test_first_publication_may_have_no_lines(spark, sf0001, tmp_path):
    lines, listing, log = (jobs.table(spark, sf0001, t) for t in ("address_lines", "archive_members", "publish_log"))
    store = Store(spark, str(tmp_path), SNAPSHOT_TABLES)
    outcome = run_address_sync(store, lines.limit(0), listing, log.limit(0))
    assert PUBLISHED in {s[3] for s in outcome.steps} and store.read_live("adresa").count() == 0


def test_missing_table_of_a_complete_generation_is_an_error(spark, sf0001, tmp_path):
    store = Store(spark, str(tmp_path), SNAPSHOT_TABLES)
    generation = stage_snapshot(store, jobs.table(spark, sf0001, "address_lines"), "20260331")
    shutil.rmtree(store.generation_path(generation, "obec"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        store.read_table(generation, "obec").count()
    assert store.read_table("unknown", "obec").count() == 0


@pytest.mark.parametrize("job", ["postcode_summary", "derive_municipalities", "count_tables"])
def test_reports_read_only_the_columns_they_need(spark, sf0001, job):
    plan = getattr(jobs, job)(spark, sf0001)._jdf.queryExecution().toString()
    for unused in ("souradnice_x", "plati_od", "nazev_mop"):
        assert all(unused not in line for line in plan.split("== Physical Plan ==")[1].splitlines() if "ReadSchema" in line)
