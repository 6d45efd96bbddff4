"""Arrival-driven jobs over the landing listing, as Structured Streaming queries.

The listing (``archive, archive_modified, member, member_size``) is read as a file stream. One archive's
members may stand in several listing files, and files come in any order, so nothing is decided
on a part of them: a run first keeps all rows that have arrived, then handles the archives that no
earlier run has handled, in order of arrival. Three guarantees make a restart safe:

- the stream's checkpoint records which listing files were consumed, and their rows are kept by batch;
- every decision is recorded in a ledger, one committed file per archive, and an archive already
  in the ledger is not handled again;
- publishing is one atomic log append carrying the archive as its source, so a replay that finds
  the append already done records the outcome instead of publishing twice. A generation staged
  before a stop but never logged is never live.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from adresnik.functions.versions import ADDRESS_ARCHIVE, base_name
from adresnik.operators.flats import NO_BUILDING, upsert_flat_counts
from adresnik.plans.address_sync import (
    EMPTY,
    PUBLISHED,
    REJECTED,
    SKIPPED,
    _counts_from_lines,
    drift_rows,
    snapshot_counts,
    stage_snapshot,
)
from adresnik.plans.flat_sync import FLATS_TABLE
from adresnik.plans.store import Store
from adresnik.schemas import ARCHIVE_MEMBERS, GATED_TABLES
from adresnik.session import HadoopFS
from adresnik.sources.landing import CSV_FOLDER, select_deliveries, utc_date
from adresnik.sources.xml_records import scan_address_xml, scan_building_xml
from adresnik.streaming.sources import read_batches, read_table_stream, run_available, write_batch

LEDGER = StructType(
    [
        StructField("step", IntegerType()),
        StructField("archive", StringType()),
        StructField("version", StringType()),
        StructField("arrived", TimestampType()),
        StructField("status", StringType()),
        StructField("live_after", StringType()),
    ]
)


def arrived_listing(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Read the listing files that are new in ``folder``, and return the rows of all files read so far.

    ``run`` holds the stream's checkpoint and the rows kept by earlier runs.
    """
    stream = read_table_stream(spark, folder, "archive_members", ARCHIVE_MEMBERS, files_per_batch=1000)
    kept = f"{run}/listing"
    run_available(stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, kept, batch_id)), f"{run}/checkpoint")
    return read_batches(spark, kept, ARCHIVE_MEMBERS).drop("batch")


def address_archive_arrivals(listing: DataFrame) -> DataFrame:
    """Per address archive in a listing: version, arrival and number of CSV files."""
    name = base_name(F.col("archive"))
    is_file = F.col("member").startswith(CSV_FOLDER) & ~F.col("member").endswith("/")
    return (
        listing.filter(name.rlike(ADDRESS_ARCHIVE))
        .groupBy("archive")
        .agg(
            F.max("archive_modified").alias("arrived"),
            F.count_distinct(F.when(is_file, F.col("member"))).alias("n_files"),
        )
        .select("archive", F.regexp_extract(base_name(F.col("archive")), ADDRESS_ARCHIVE, 1).alias("version"), "arrived", "n_files")
    )


class ArrivalSync:
    """Handles each address archive once, in arrival order, against the live version of the moment."""

    def __init__(
        self,
        store: Store,
        lines: DataFrame,
        ledger_root: str,
        on_phase: Callable[[str, str], None] | None = None,
    ):
        self.store = store
        self.spark = store.spark
        self.lines = lines
        self.ledger_root = ledger_root.rstrip("/")
        self.on_phase = on_phase or (lambda phase, archive: None)
        self._counts: dict[str, dict[str, int]] = {}

    def ledger(self) -> DataFrame:
        if not self.store.fs.list_dirs(self.ledger_root):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(f"{self.ledger_root}/*")

    def _record(self, step: int, row, status: str, live_after: str | None) -> None:
        entry = self.spark.createDataFrame([(step, row["archive"], row["version"], row["arrived"], status, live_after)], LEDGER)
        entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.ledger_root}/{step:08d}-{uuid.uuid4().hex[:8]}")

    def _line_counts(self, version: str) -> dict[str, int]:
        if version not in self._counts:
            self._counts.update(_counts_from_lines(self.lines, {version}))
            self._counts.setdefault(version, {})
        return self._counts[version]

    def _live_counts(self, live) -> dict[str, int]:
        if live is None:
            return {}
        if self.store.has_table(live["generation"], "adresa"):
            return snapshot_counts(self.store, live["generation"])
        return self._line_counts(live["version"])

    def _decide(self, row) -> str:
        log = self.store.log_rows()
        if any(r["source"] == row["archive"] for r in log):
            return PUBLISHED
        live = log[-1] if log else None
        if live is not None and row["version"] <= live["version"]:
            return SKIPPED
        if row["n_files"] == 0:
            return EMPTY
        after = self._line_counts(row["version"])
        if any(r[-1] for r in drift_rows(row["version"], self._live_counts(live), after)):
            return REJECTED
        generation = stage_snapshot(self.store, self.lines, row["version"])
        if snapshot_counts(self.store, generation) != {t: after.get(t, 0) for t in GATED_TABLES}:
            raise RuntimeError(f"staged {row['version']} does not hold the counted rows")
        self.on_phase("staged", row["archive"])
        self.store.append_log(row["version"], generation, source=row["archive"])
        self.on_phase("logged", row["archive"])
        return PUBLISHED

    def handle(self, listing: DataFrame) -> None:
        """Handle the address archives of a listing that are not in the ledger yet."""
        arrivals = sorted(address_archive_arrivals(listing).collect(), key=lambda r: (r["arrived"], r["archive"]))
        if not arrivals:
            return
        done = {r["archive"] for r in self.ledger().select("archive").collect()}
        for row in arrivals:
            if row["archive"] in done:
                continue
            status = self._decide(row)
            live = self.store.live()
            step = self.ledger().count() + 1
            self._record(step, row, status, live["version"] if live else None)
            self.on_phase("recorded", row["archive"])
            done.add(row["archive"])


def flat_incoming_by_archive(records: DataFrame) -> DataFrame:
    """Incoming (adresa_kod, pocet_bytu) where a later archive (higher ``_rank``) wins.

    Links and buildings resolve within their own archive; each address takes its last link in
    its latest archive, and that link's building's last count there.
    """
    links = scan_address_xml(records, carry=("_rank",))
    buildings = scan_building_xml(records, carry=("_rank",))
    last_link = links.groupBy("_rank", "adresa_kod").agg(
        F.max(F.struct("file_name", "record_no", "objekt_kod")).getField("objekt_kod").alias("objekt_kod")
    )
    last_building = buildings.groupBy("_rank", "objekt_kod").agg(
        F.max(F.struct("file_name", "record_no", "pocet_bytu")).getField("pocet_bytu").alias("pocet_bytu")
    )
    resolved = last_link.filter(F.col("objekt_kod") != NO_BUILDING).join(last_building, ["_rank", "objekt_kod"], "left")
    unresolved = last_link.filter(F.col("objekt_kod") == NO_BUILDING).withColumn(
        "pocet_bytu", F.lit(None).cast("smallint")
    )
    cols = ["_rank", "adresa_kod", "pocet_bytu"]
    per_archive = resolved.select(*cols).unionByName(unresolved.select(*cols))
    latest = per_archive.groupBy("adresa_kod").agg(F.max(F.struct("_rank", "pocet_bytu")).alias("_l"))
    return latest.select(F.col("adresa_kod").cast("long").alias("adresa_kod"), F.col("_l.pocet_bytu").alias("pocet_bytu"))


#: Names the versions of the flat-count table that arrivals made.
ARRIVALS = "arrivals"


class FlatArrivals:
    """Merges the XML records of arrived archives into the flat-count table, each archive member once."""

    def __init__(self, store: Store, records: DataFrame, initial: DataFrame):
        self.store = store
        self.records = records
        self.initial = initial

    def _files_path(self, generation: str) -> str:
        return f"{self.store.root}/merged/{generation}"

    def _merged_files(self) -> DataFrame:
        """Archive members merged by logged versions: one listed again must not undo later counts."""
        schema = "archive string, member string"
        paths = [self._files_path(r["generation"]) for r in self.store.log_rows() if r["source"] == ARRIVALS]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def handle(self, listing: DataFrame) -> None:
        """Merge the archives of a listing that no logged version holds yet, as one new version."""
        arrived = listing.filter(F.col("member").endswith(".xml")).groupBy("archive", "member").agg(
            F.max("archive_modified").alias("arrived")
        )
        arrived = arrived.join(self._merged_files(), ["archive", "member"], "left_anti")
        if arrived.isEmpty():
            return
        # Archives merge in arrival order: a later archive wins for an address.
        ranked = arrived.select(
            "member", F.dense_rank().over(arrival_order()).alias("_rank")
        )
        # One row per arrived XML member: broadcast, since one municipality's file can hold a large
        # share of all records and must not meet in one task on its file name.
        ranked = F.broadcast(ranked)
        records = self.records.join(ranked, self.records["file_name"] == ranked["member"]).drop("member")
        live = self.store.live()
        existing = self.store.read_table(live["generation"], FLATS_TABLE) if live else self.initial
        merged = upsert_flat_counts(existing, flat_incoming_by_archive(records)).select("adresa_kod", "pocet_bytu")
        generation = self.store.new_generation()
        self.store.write_table(generation, FLATS_TABLE, merged)
        arrived.select("archive", "member").write.mode("errorifexists").parquet(self._files_path(generation))
        self.store.append_log(ARRIVALS, generation, source=ARRIVALS)
        self.store.retire()


def arrival_order():
    """Arrival order of archives; the window runs over the list of members that arrived since the last run."""
    return Window.orderBy("arrived", "archive")


MATCHES = "version string, address_archive string, flats_archive string, obec_kod int"


def matched_archives(listing: DataFrame, max_hours: int = 168) -> DataFrame:
    """Pairs of address and flat-count archives of one version that arrived at most ``max_hours`` apart.

    An archive without a partner has a row of its own once something has arrived so long after it that
    none can come any more.
    """
    archives = select_deliveries(listing).withColumn("at", F.unix_micros("arrived"))
    address = archives.filter("kind = 'address'").select("version", F.col("archive").alias("address_archive"), F.col("at").alias("address_at"))
    flats = archives.filter("kind = 'flats'").select("version", F.col("archive").alias("flats_archive"), "obec_kod", F.col("at").alias("flats_at"))
    longest = max_hours * 3_600_000_000
    pairs = address.join(flats, "version").filter(F.abs(F.col("address_at") - F.col("flats_at")) <= longest)
    names = ["version", "address_archive", "flats_archive", "obec_kod"]
    latest = listing.agg(F.max(F.unix_micros("archive_modified"))).first()[0]
    alone = address.join(pairs, "address_archive", "left_anti").filter(latest - F.col("address_at") > longest).select("version", "address_archive")
    missed = flats.join(pairs, "flats_archive", "left_anti").filter(latest - F.col("flats_at") > longest).select("version", "flats_archive", "obec_kod")
    return pairs.select(names).unionByName(alone, allowMissingColumns=True).unionByName(missed, allowMissingColumns=True)


class ArchiveMatches:
    """Reports each pair of archives, and each archive without a partner, once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.fs = spark, root.rstrip("/"), HadoopFS(spark)

    def reported(self) -> DataFrame:
        """All rows reported so far, but for archives whose partner was only listed after they were reported alone."""
        if not self.fs.list_dirs(self.root):
            return self.spark.createDataFrame([], MATCHES)
        rows = self.spark.read.schema(MATCHES).parquet(f"{self.root}/*")
        pairs = rows.filter("address_archive IS NOT NULL AND flats_archive IS NOT NULL")
        alone = rows.filter("address_archive IS NULL OR flats_archive IS NULL")
        alone = alone.join(pairs.select("address_archive"), "address_archive", "left_anti").join(pairs.select("flats_archive"), "flats_archive", "left_anti")
        return pairs.unionByName(alone)

    def handle(self, listing: DataFrame) -> None:
        """Report what the listing shows and no earlier run has reported, as one committed file."""
        found, known = matched_archives(listing), self.reported()
        same = [found[c].eqNullSafe(known[c]) for c in ("address_archive", "flats_archive")]
        new = found.join(known, same, "left_anti")
        new.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{uuid.uuid4().hex[:12]}")


MONITOR_ROWS = StructType(
    [
        StructField("archive", StringType()),
        StructField("version", StringType()),
        StructField("arrived", TimestampType()),
        StructField("member", StringType()),
    ]
)


def monitor_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Record each address archive's arrival and CSV files seen in one micro-batch."""
    name = base_name(F.col("archive"))
    is_file = F.col("member").startswith(CSV_FOLDER) & ~F.col("member").endswith("/")
    rows = batch.filter(name.rlike(ADDRESS_ARCHIVE)).select(
        "archive",
        F.regexp_extract(name, ADDRESS_ARCHIVE, 1).alias("version"),
        F.col("archive_modified").alias("arrived"),
        F.when(is_file, F.col("member")).alias("member"),
    )
    write_batch(rows.distinct(), root, batch_id)


def arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per address version: archives, first and last arrival, most files in one archive, lateness."""
    seen = read_batches(spark, root, MONITOR_ROWS)
    archives = seen.groupBy("archive", "version").agg(
        F.max("arrived").alias("arrived"), F.count_distinct("member").alias("n_files")
    )
    versions = archives.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_archives"),
        F.min("arrived").alias("first_arrival"),
        F.max("arrived").alias("last_arrival"),
        F.max("n_files").alias("max_files"),
    )
    due = F.date_add(F.to_date(F.col("version"), "yyyyMMdd"), 1)
    days_late = F.datediff(utc_date(F.col("first_arrival")), due)
    return versions.select(
        "version",
        F.col("n_archives").cast("long"),
        "first_arrival",
        "last_arrival",
        F.col("max_files").cast("long"),
        days_late.cast("int").alias("days_late"),
        (days_late > 1).alias("late"),
    )
