"""Streaming jobs fed in several arrivals and restarted between them."""

from __future__ import annotations

import os
import tempfile
import time

import pandas as pd

from adresnik import jobs
from adresnik.plans.store import Store
from adresnik.schemas import ARCHIVE_MEMBERS, SNAPSHOT_TABLES
from adresnik.streaming.arrival import ArrivalSync, arrived_listing


def test_arrivals_in_several_files_and_runs(spark, sf001):
    listing = pd.read_parquet(os.path.join(sf001, "archive_members.parquet"))
    days = sorted(listing["archive_modified"].dt.date.unique())
    landing = tempfile.mkdtemp(prefix="listing-")
    run = tempfile.mkdtemp(prefix="arrivals-")
    store = Store(spark, f"{run}/store", SNAPSHOT_TABLES)
    store.seed(jobs.table(spark, sf001, "publish_log"))
    lines = jobs.table(spark, sf001, "address_lines")

    def drop_day(i, day):
        part = listing[listing["archive_modified"].dt.date == day]
        rows = [
            (r.archive, r.archive_modified.to_pydatetime(), None if pd.isna(r.member) else r.member,
             None if pd.isna(r.member_size) else int(r.member_size))
            for r in part.itertuples(index=False)
        ]
        spark.createDataFrame(rows, ARCHIVE_MEMBERS).coalesce(1).write.parquet(f"{landing}/tmp-{i}")
        name = next(f for f in os.listdir(f"{landing}/tmp-{i}") if f.endswith(".parquet"))
        os.replace(f"{landing}/tmp-{i}/{name}", f"{landing}/archive_members-{i:03d}.parquet")
        time.sleep(0.05)

    def run_stream():
        sync = ArrivalSync(store, lines, f"{run}/ledger")
        sync.handle(arrived_listing(spark, landing, run))
        return sync

    half = len(days) // 2
    for i, day in enumerate(days[:half]):
        drop_day(i, day)
    run_stream()
    for i, day in enumerate(days[half:], start=half):
        drop_day(i, day)
    sync = run_stream()
    got = [(r["version"], r["status"], r["live_after"]) for r in sync.ledger().orderBy("step").collect()]
    whole = [(r["version"], r["status"], r["live_after"]) for r in jobs.sync_on_arrival(spark, sf001).orderBy("step").collect()]
    assert got == whole
    assert [r["version"] for r in store.log_rows()][-1] == "20260331"
    assert sum(1 for r in store.log_rows() if r["version"] == "20260331") == 1
