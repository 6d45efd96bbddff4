"""The monthly address sync: load each delivery, gate it on row-count drift, publish or reject.

The heavy work (coercing, deduplicating and deriving four tables from every line of a delivery)
runs as Spark jobs. What reaches the driver is metadata: one row per delivery archive and four row
counts per version, from which the gate decides in version order, as the live snapshot changes
after each publication.

``plan_address_sync`` decides without writing anything (counts come straight from the lines);
``run_address_sync`` stages each candidate as a generation, counts what it wrote, and publishes
through the store's log. Both use the same gate, ``gate_versions``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adresnik.functions.versions import DRIFT_LIMIT_BP, target_version
from adresnik.operators import normalize as N
from adresnik.operators.quality import count_snapshot_tables, count_tables, quarantine_bad_lines
from adresnik.plans.store import Store
from adresnik.schemas import DRIFT_REPORT, GATED_TABLES, SNAPSHOT_TABLES, SYNC_STEPS
from adresnik.sources.landing import csv_member_counts, select_deliveries, target_versions, utc_date

SKIPPED, MISSING, EMPTY, REJECTED, PUBLISHED = "skipped", "missing", "empty", "rejected", "published"


@dataclass
class Candidate:
    version: str
    archive: str
    n_files: int


@dataclass
class SyncOutcome:
    steps: list[tuple] = field(default_factory=list)
    drift: list[tuple] = field(default_factory=list)
    live_after: str | None = None


def delivery_candidates(listing: DataFrame) -> list[Candidate]:
    """Per address version, its latest-arriving archive (ties: larger path) and its CSV file count."""
    address = select_deliveries(listing).filter(F.col("kind") == F.lit("address"))
    latest = address.groupBy("version").agg(F.max(F.struct("arrived", "archive")).getField("archive").alias("archive"))
    with_files = latest.join(csv_member_counts(listing), "archive", "left")
    rows = with_files.select("version", "archive", F.coalesce("n_files", F.lit(0)).alias("n_files")).collect()
    return sorted((Candidate(r["version"], r["archive"], r["n_files"]) for r in rows), key=lambda c: c.version)


def truncated_bp(n_before: int, n_after: int) -> int:
    """The gate's basis points: 10000 * delta / before, truncated toward zero; 0 when before is 0."""
    if n_before == 0:
        return 0
    q = abs(10000 * (n_after - n_before)) // n_before
    return q if n_after >= n_before else -q


#: The largest change a report can show, 99,999.99 percent; a larger one is off limit without a figure.
MAX_REPORTED_BP = 9_999_999


def drift_rows(version: str, before: dict[str, int], after: dict[str, int]) -> list[tuple]:
    from decimal import Decimal

    rows = []
    for name in GATED_TABLES:
        b, a = int(before.get(name, 0)), int(after.get(name, 0))
        bp = truncated_bp(b, a)
        pct = (Decimal(bp) / Decimal(100)).quantize(Decimal("0.01")) if abs(bp) <= MAX_REPORTED_BP else None
        rows.append((version, name, b, a, a - b, pct, abs(bp) > DRIFT_LIMIT_BP))
    return rows


def gate_versions(candidates, live: str | None, counts_of, publish=None, visit=None) -> SyncOutcome:
    """Visit versions in ascending order against the live snapshot of the moment.

    ``counts_of(version)`` gives the four table counts of a version's snapshot (zeros when it has
    none); ``publish(candidate)`` makes a version live; ``visit(candidate)`` prepares it first.
    """
    out = SyncOutcome(live_after=live)
    live_counts = counts_of(live) if live is not None else {}
    for step, cand in enumerate(candidates, start=1):
        if cand.version == out.live_after:
            status = SKIPPED
        elif cand.n_files == 0:
            status = EMPTY
        else:
            if visit is not None:
                visit(cand)
            after = counts_of(cand.version)
            rows = drift_rows(cand.version, live_counts, after)
            out.drift.extend(rows)
            if any(r[-1] for r in rows):
                status = REJECTED
            else:
                status = PUBLISHED
                if publish is not None:
                    publish(cand)
                out.live_after = cand.version
                live_counts = after
        out.steps.append((step, cand.version, cand.archive, status, out.live_after))
    return out


def _counts_from_lines(
    lines: DataFrame, versions: set[str], addresses: DataFrame | None = None
) -> dict[str, dict[str, int]]:
    """Gate counts of the given versions; from already deduplicated addresses when supplied."""
    if not versions:
        return {}
    if addresses is not None:
        counts = count_snapshot_tables(addresses.filter(F.col("delivery").isin(sorted(versions)))).collect()
    else:
        counts = count_tables(lines.filter(F.col("delivery").isin(sorted(versions)))).collect()
    out: dict[str, dict[str, int]] = {}
    for r in counts:
        out.setdefault(r["delivery"], {})[r["table_name"]] = r["n_rows"]
    return out


def plan_address_sync(
    lines: DataFrame, listing: DataFrame, publish_log: DataFrame, addresses: DataFrame | None = None
) -> SyncOutcome:
    """The sync's decisions without writing: every snapshot is counted straight from its lines."""
    candidates = delivery_candidates(listing)
    live_row = publish_log.select(F.max_by("version", "seq").alias("v")).first()
    live = live_row["v"] if live_row else None
    needed = {c.version for c in candidates if c.n_files > 0} | ({live} if live else set())
    counts = _counts_from_lines(lines, needed, addresses)
    return gate_versions(candidates, live, lambda v: counts.get(v, {}))


def baseline_of(delivery: str, outcome: SyncOutcome, live_at_start: str | None) -> str | None:
    """The version live when the sync comes to a delivery: what the last step before it left, so never a rejected one."""
    earlier = [step for step in outcome.steps if step[1] < delivery]
    return max(earlier, key=lambda step: step[1])[4] if earlier else live_at_start


def live_intervals(publications: list[tuple[str, int]]) -> list[tuple[str, int, int | None]]:
    """(version, from, until) for each span of time in which one version was live; the last has no end.

    ``publications`` lists (version, time) in the order of publication. At any time the last of them whose
    time has come is live, so one that was stamped earlier than its predecessor takes over at once.
    """
    moments = sorted({at for _, at in publications})
    live = [[version for version, at in publications if at <= moment][-1] for moment in moments]
    return [(version, start, end) for version, start, end in zip(live, moments, [*moments[1:], None])]


def steps_frame(spark: SparkSession, outcome: SyncOutcome) -> DataFrame:
    return spark.createDataFrame(outcome.steps, SYNC_STEPS)


def drift_frame(spark: SparkSession, outcome: SyncOutcome) -> DataFrame:
    return spark.createDataFrame(outcome.drift, DRIFT_REPORT)


# --- writing --------------------------------------------------------------------------------

# Lookups filter by municipality and street name and list in (street, house number) order, so the
# published tables are laid out in that order: Parquet min/max statistics then skip the row
# groups of other municipalities and streets.
ADDRESS_LAYOUT = ["obec_kod", "nazev_ulice", "cislo_domovni", "cislo_orientacni", "adresa_kod"]
STREET_LAYOUT = ["obec_kod", "cobce_kod", "nazev"]


def cluster_for_lookup(df: DataFrame, columns: list[str]) -> DataFrame:
    """Range-partition and sort a table on its lookup columns before it is written."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)



def stage_snapshot(
    store: Store, lines: DataFrame, version: str, deduplicated: DataFrame | None = None
) -> str:
    """Write a version's five tables (and its quarantined lines) into a fresh generation.

    The deduplicated addresses feed all four tables, so they are persisted once; if an executor
    is lost, Spark recomputes the missing blocks from their lineage. A caller that already holds
    the deduplicated addresses of several versions passes them in.
    """
    return _stage_counted(store, lines, version, deduplicated)[0]


def _stage_counted(
    store: Store, lines: DataFrame, version: str, deduplicated: DataFrame | None = None
) -> tuple[str, dict[str, int]]:
    """Stage a version (see ``stage_snapshot``): its generation, and the rows of each gated table counted as they are written."""
    own = lines.filter(F.col("delivery") == F.lit(version))
    source = N.dedup_addresses(N.coerce_address_lines(own)) if deduplicated is None else deduplicated
    addresses = source.filter(F.col("delivery") == F.lit(version)).persist()
    generation = store.new_generation()
    counts = {}

    def write(table: str, df: DataFrame) -> None:
        rows = Observation()
        store.write_table(generation, table, df.observe(rows, F.count(F.lit(1)).alias("n_rows")))
        counts[table] = rows.get["n_rows"]

    try:
        published = N.normalize_addresses(addresses)
        write("adresa", cluster_for_lookup(published.drop("delivery"), ADDRESS_LAYOUT))
        write("obec", N.derive_municipalities(addresses))
        write("cobce", N.derive_neighbourhoods(addresses))
        write("ulice", cluster_for_lookup(N.derive_streets(published), STREET_LAYOUT))
        stamp = store.spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("importedAt"))
        store.write_table(generation, "version", stamp)
    finally:
        addresses.unpersist()
    quarantine_bad_lines(own).write.mode("errorifexists").parquet(store.generation_path(generation, "_quarantine"))
    store.mark_complete(generation)
    return generation, counts


def snapshot_counts(store: Store, generation: str | None) -> dict[str, int]:
    return {t: store.count_table(generation, t) for t in GATED_TABLES}


def _rebuild(store: Store, lines: DataFrame, published) -> dict[str, int]:
    """Store the snapshot of a log row that predates the store anew, if ``lines`` has its delivery; its table counts.

    The generation that the log names stands for the new folder once that is complete.
    """
    version = published["version"]
    if lines.filter(F.col("delivery") == F.lit(version)).isEmpty():
        return {}
    generation, counts = _stage_counted(store, lines, version)
    store.mark_complete(published["generation"], generation)
    return counts


def _prepare_sync(store: Store, lines: DataFrame, versions: set[str]):
    """The live version, the gate's counts for it and for ``versions``, and the step that publishes one.

    The gate needs only the few columns that make up the tables' keys. A delivery's other fields are read and
    converted when it is staged, so a rejected one costs little.
    """
    live = store.live()
    live_version = live["version"] if live else None
    counts = _counts_from_lines(lines, versions - {live_version})
    if live is not None and store.has_table(live["generation"], "adresa"):
        counts[live_version] = snapshot_counts(store, live["generation"])
    elif live is not None:
        # Rebuilt, it stays readable as the previous snapshot after a publish.
        counts[live_version] = _rebuild(store, lines, live)

    def publish(cand):
        generation, staged = _stage_counted(store, lines, cand.version)
        expected = {t: counts.get(cand.version, {}).get(t, 0) for t in GATED_TABLES}
        if staged != expected:
            raise RuntimeError(f"staged {cand.version} holds {staged}, the gate counted {expected}")
        store.append_log(cand.version, generation, source=cand.archive)

    return live_version, counts, publish


def run_address_sync(store: Store, lines: DataFrame, listing: DataFrame, publish_log: DataFrame) -> SyncOutcome:
    """The sync with its writes.

    The gate's counts for every candidate come from one aggregation over the lines. A version
    that passes is staged as a new generation, its written row counts are checked against the
    gate's, and only then is it published by one log append. Rejected and empty versions write
    nothing to the log, so the published tables stay as they were.
    """
    store.seed(publish_log)
    candidates = delivery_candidates(listing)
    live_version, counts, publish = _prepare_sync(store, lines, {c.version for c in candidates if c.n_files > 0})
    outcome = gate_versions(candidates, live_version, lambda v: counts.get(v, {}), publish=publish)
    store.retire()
    return outcome


def run_scheduled_syncs(
    store: Store, lines: DataFrame, listing: DataFrame, publish_log: DataFrame, version: str | None = None
) -> list[tuple]:
    """One sync at the end of each day on which archives arrived: (day, version, archive, status, live version after).

    Each run tries one version, last month's unless another is named, from the latest archive that had
    arrived by then. It is ``missing`` until one has; other archives are left alone. A version that
    was missing, empty or rejected is tried again by the next run. The driver handles one row per day
    and per address archive.
    """
    store.seed(publish_log)
    override = F.lit(version) if version is not None else None
    day = F.col("day")
    days = sorted(target_versions(listing).select(day, target_version(day, override).alias("version")).collect())
    address = select_deliveries(listing).filter(F.col("kind") == F.lit("address"))
    arrivals = address.join(csv_member_counts(listing), "archive").select("*", utc_date(F.col("arrived")).alias("day")).collect()
    targets = {target for _, target in days}
    with_files = {a["version"] for a in arrivals if a["version"] in targets and a["n_files"] > 0}
    live, counts, publish = _prepare_sync(store, lines, with_files)
    runs = []
    for today, target in days:
        arrived = [a for a in arrivals if a["version"] == target and a["day"] <= today]
        if target == live:
            runs.append((today, target, None, SKIPPED, live))
        elif not arrived:
            runs.append((today, target, None, MISSING, live))
        else:
            latest = max(arrived, key=lambda a: (a["arrived"], a["archive"]))
            candidate = Candidate(target, latest["archive"], latest["n_files"])
            outcome = gate_versions([candidate], live, lambda v: counts.get(v, {}), publish=publish)
            live = outcome.live_after
            runs.append((today, target, candidate.archive, outcome.steps[0][3], live))
    store.retire()
    return runs


def roll_back(store: Store, lines: DataFrame) -> int | None:
    """Withdraw the newest publication: the previous snapshot is live again.

    A previous snapshot that predates the store is first rebuilt from its delivery, if ``lines`` has it.
    """
    rows = store.log_rows()
    if len(rows) > 1 and store.folder_of(rows[-2]["generation"]) is None:
        _rebuild(store, lines, rows[-2])
    return store.rollback()
