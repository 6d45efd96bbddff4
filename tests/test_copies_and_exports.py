"""Updated copies of the address table, addresses in a rectangle and text exports against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from adresnik import jobs
from adresnik.plans.buckets import BucketTable
from adresnik.plans.load_files import LoadFiles
from adresnik.plans.place_files import PlaceFiles, Rectangle
from adresnik.session import new_run_folder


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def live_version(spark, tables):
    return jobs.sync_addresses(spark, tables).orderBy(F.desc("step")).first()["live_after"]


def ranges(rows):
    found = defaultdict(set)
    for r in rows:
        found[r.obec_kod, r.nazev_ulice].add(tuple(r))
    return found


def test_changed_streets_between_two_snapshots(spark, tables, live_version):
    log = pd.read_parquet(f"{tables}/publish_log.parquet")
    published = jobs.normalize_addresses(spark, tables)
    old, new = [
        ranges(published.filter(F.col("delivery") == v).drop("delivery").collect())
        for v in (log.loc[log["seq"].idxmax(), "version"], live_version)
    ]
    want = {(*k, len(old[k]), len(new[k])) for k in old.keys() | new.keys() if old[k] != new[k]}
    found = [tuple(r) for r in jobs.changed_ranges(spark, tables).collect()]
    assert set(found) == want and len(found) == len(want)


def test_a_copy_is_updated_by_its_differing_buckets(spark):
    schema = spark.createDataFrame([], "town int, street string, code int, note string").schema

    def stored(name, rows):
        table = BucketTable(spark, new_run_folder(spark, f"test-{name}"), schema, "town", width=1)
        rows = spark.createDataFrame(rows, schema)
        table.replace(0, rows.select(table.bucket().alias("bucket")).distinct(), rows)
        return table

    same = [(1, "a", i, None) for i in range(50)]
    before = [*same, (2, "a", 100, None), (2, "b", 101, "x"), (2, "c", 102, "y"), (3, "a", 103, "gone"), (5, "", 105, "")]
    after = [*same, (2, "a", 100, ""), (2, "b", 101, "x"), (2, "d", 102, "y"), (4, "a", 104, "new"), (5, "", 105, "")]
    copy, source = stored("copy", before), stored("source", after)
    writes = {r.bucket: r.write for r in copy.contents().collect()}
    changed = copy.bring_up_to_date(source, ["town", "street"])
    assert {tuple(r) for r in changed.collect()} == {(2, "a", 1, 1), (2, "c", 1, 0), (2, "d", 0, 1), (3, "a", 1, 0), (4, "a", 0, 1)}
    assert Counter(map(tuple, copy.read().collect())) == Counter(after)
    assert Counter(map(tuple, copy.read(version=1).collect())) == Counter(before)
    now = {r.bucket: r.write for r in copy.contents().collect()}
    assert {b for b in now if now[b] == writes.get(b)} == {1, 5} and set(now) == {1, 2, 4, 5}
    assert copy.bring_up_to_date(source, ["town", "street"]).count() == 0 and copy.newest() == 2


def test_a_write_does_not_open_its_many_files_again(spark, monkeypatch):
    table = BucketTable(spark, new_run_folder(spark, "test-writes"), spark.range(0).schema, "id", width=1)
    rows, opened = spark.range(20), []
    read = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **kw: opened.extend(paths) or read(self, *paths, **kw))
    table.replace(0, rows.select(table.bucket().alias("bucket")), rows)
    assert not [p for p in opened if "/data/" in p]
    assert {(r.bucket, r.n_rows) for r in table.contents().collect()} == {(i, 1) for i in range(20)}


def test_a_write_based_on_an_older_version_fails(spark):
    table = BucketTable(spark, new_run_folder(spark, "test-race"), spark.range(0).schema, "id", width=10)
    rows = spark.range(5)
    buckets = rows.select(table.bucket().alias("bucket")).distinct()
    table.replace(0, buckets, rows)
    with pytest.raises(Exception, match="(?i)exists"):
        table.replace(0, buckets, rows)
    assert table.read().count() == 5


def test_addresses_around_the_municipality_searched_most(spark, tables, live_version):
    requests = pd.read_parquet(f"{tables}/lookup_requests.parquet").groupby("obec_kod")["request_id"].nunique()
    chosen = min(requests.index, key=lambda k: (-requests[k], k))
    rows = jobs.normalize_addresses(spark, tables).filter(F.col("delivery") == live_version).collect()
    rows = [(r.adresa_kod, r.obec_kod, r.souradnice_y, r.souradnice_x) for r in rows if r.souradnice_y and r.souradnice_x]
    ys, xs = [r[2] for r in rows if r[1] == chosen], [r[3] for r in rows if r[1] == chosen]
    want = {r for r in rows if ys and min(ys) <= r[2] <= max(ys) and min(xs) <= r[3] <= max(xs)}
    found = [tuple(r) for r in jobs.addresses_in_rectangle(spark, tables).collect()]
    assert set(found) == want and len(found) == len(want)


def test_any_rectangle_gives_its_places_from_few_files(spark):
    rng = random.Random(3)
    cents = [(rng.randrange(-5_000_000, 90_000_000), rng.randrange(40_000_000, 120_000_000)) for _ in range(3000)]
    cents += [(10_000_000, 50_000_000)] * 1000 + [(999_999_999_999, -999_999_999_999)]
    rows = [(i, Decimal(y) / 100, Decimal(x) / 100) for i, (y, x) in enumerate(cents)] + [(-1, None, Decimal(1))]
    frame = spark.createDataFrame(rows, "id int, y decimal(12,2), x decimal(12,2)")
    places = PlaceFiles(spark, new_run_folder(spark, "test-places"), frame.schema, "id", y="y", x="x")
    places.store(frame, rows_per_file=100)
    n_files = spark.read.parquet(f"{places.root}/areas").count()
    assert n_files > 30
    corners = [rows[i][1:] for i in rng.sample(range(3000), 8)] + [rows[3500][1:]]
    for y, x in corners:
        for size in (0, 20_000):
            area = Rectangle(y, y + size, x, x + size)
            found = places.within(area)
            want = {i for i, b, a in rows if b is not None and y <= b <= y + size and x <= a <= x + size}
            assert {r.id for r in found.collect()} == want and want
            assert len(found.inputFiles()) < n_files / 2
    far = Decimal(10_000_000_000)
    assert places.within(Rectangle(-far, far, -far, far)).count() == len(rows) - 1
    assert places.within(Rectangle(far, far, far, far)).count() == 0


def parsed(data: str) -> list[list[str | None]]:
    """Rows of fields of a load file, by the rules for its loader."""
    rows, fields, text, null, at = [], [], "", False, 0
    while at < len(data):
        c = data[at]
        if c == "\\":
            at += 1
            null = data[at] == "N"
            text += "" if null else data[at]
        elif c in ";\n":
            fields.append(None if null else text)
            text, null = "", False
            if c == "\n":
                rows.append(fields)
                fields = []
        else:
            text += c
        at += 1
    assert not fields and not text
    return rows


def read_files(folder: str) -> tuple[list[list[str]], list[list[str | None]]]:
    """First rows and other rows of all files of a table."""
    files = [parsed(p.read_bytes().decode()) for p in Path(folder.removeprefix("file:")).glob("part=*/part-*")]
    return [f[0] for f in files], [row for f in files for row in f[1:]]


def test_load_files_read_back_as_the_table(spark):
    texts = ["a;b", "\\", "\\N", "line\nfeed", "", None, ' "quoted" ', "Žďár", ";\\\n", "N"]
    rows = [(i, t, Decimal(i - 3) / 4) for i, t in enumerate(texts * 20)]
    frame = spark.createDataFrame(rows, "code int, name string, place decimal(12,2)")
    files = LoadFiles(spark, new_run_folder(spark, "test-load-files"))
    assert files.current() is None
    lines = files.export({"streets": frame, "none": frame.limit(0)}, rows_per_file=30)
    first = files.current()
    headers, found = read_files(f"{first}/streets")
    assert len(headers) == 7 and all(h == ["code", "name", "place"] for h in headers)
    assert Counter((int(c), n, Decimal(p)) for c, n, p in found) == Counter(rows)
    assert read_files(f"{first}/none") == ([["code", "name", "place"]], [])
    assert lines.count() == len(rows) and {r.table_name for r in lines.collect()} == {"streets"}
    files.export({"streets": frame.limit(1)})
    assert files.current() != first and len(read_files(f"{files.current()}/streets")[1]) == 1
    assert len(read_files(f"{first}/streets")[1]) == len(rows)


def test_exported_lines_hold_the_live_tables(spark, tables, live_version):
    found = defaultdict(Counter)
    for r in jobs.export_load_files(spark, tables).collect():
        found[r.table_name][tuple(parsed(r.line + "\n")[0])] += 1
    sources = {
        "adresa": jobs.normalize_addresses, "obec": jobs.derive_municipalities,
        "cobce": jobs.derive_neighbourhoods, "ulice": jobs.derive_streets,
    }
    want = {n: job(spark, tables).filter(F.col("delivery") == live_version).drop("delivery") for n, job in sources.items()}
    want["adresa_pocet_bytu"] = jobs.sync_flat_counts(spark, tables)
    assert set(found) == set(want)
    for name, table in want.items():
        rows = [tuple(None if v is None else str(v) for v in r) for r in table.collect()]
        assert found[name] == Counter(rows)
