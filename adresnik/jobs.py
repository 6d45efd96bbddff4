"""One function per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the register's raw tables as Parquet (``address_lines``, ``xml_records``,
``flat_counts``, ``archive_members``, ``publish_log``, ``lookup_requests``). Each job reads what
it needs, lets Spark prune columns and push filters into the scans, and returns a lazy DataFrame.
Jobs that write (staging, publishing, syncing, streaming) work in a fresh folder under the
session's checkpoint directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adresnik.operators import changes as C
from adresnik.operators import flats as FL
from adresnik.operators import groups as G
from adresnik.operators import hulls as H
from adresnik.operators import lookup as L
from adresnik.operators import nearest as NA
from adresnik.operators import normalize as N
from adresnik.operators import profiles as P
from adresnik.operators import quality as Q
from adresnik.operators import reconcile as R
from adresnik.plans import address_sync as S
from adresnik.plans import flat_sync as FS
from adresnik.plans.buckets import BucketTable
from adresnik.plans.export import FLATS_EXPORT_NAME
from adresnik.plans.load_files import LoadFiles
from adresnik.plans.place_files import PlaceFiles, Rectangle
from adresnik.plans.store import Store, with_roles
from adresnik.schemas import FLAT_COUNTS, GATED_TABLES, SNAPSHOT_TABLES
from adresnik.session import new_run_folder, written
from adresnik.sources import landing as LD
from adresnik.sources import xml_records as X


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _lines(spark, tables_dir):
    return table(spark, tables_dir, "address_lines")


def _addresses(spark, tables_dir, *columns: str):
    """Deduplicated addresses with the given columns beside their key, or with all."""
    return N.dedup_addresses(N.coerce_address_lines(_lines(spark, tables_dir)), list(columns) or None)


def _published(spark, tables_dir, *columns: str):
    return N.normalize_addresses(_addresses(spark, tables_dir, *columns))


# --- normalisation ------------------------------------------------------------------------------


def coerce_address_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address line's 19 text fields as typed register columns, converted leniently."""
    return N.coerce_address_lines(_lines(spark, tables_dir))


def dedup_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per (delivery, adresa_kod): the first by file name, then line number."""
    return _addresses(spark, tables_dir)


def fill_street_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street names after the neighbourhood-name fallback, flagged where it applied."""
    return N.fill_street_name(_addresses(spark, tables_dir, "ulice_kod", "nazev_ulice", "nazev_cobce"))


def normalize_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published address table of every delivery."""
    return _published(spark, tables_dir)


def derive_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipality table of every delivery."""
    return N.derive_municipalities(_addresses(spark, tables_dir, "obec_kod", "nazev_obce"))


def derive_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighbourhood table of every delivery."""
    return N.derive_neighbourhoods(
        _addresses(spark, tables_dir, "cobce_kod", "obec_kod", "nazev_cobce", "nazev_momc", "nazev_mop")
    )


def derive_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The street table of every delivery."""
    return N.derive_streets(
        _published(spark, tables_dir, "ulice_kod", "obec_kod", "cobce_kod", "nazev_ulice", "nazev_cobce")
    )


# --- quality and drift --------------------------------------------------------------------------


def count_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four gated tables per delivery."""
    return Q.count_tables(_lines(spark, tables_dir))


def percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's truncated change of each table between consecutive deliveries."""
    return Q.percent_change(Q.count_tables(_lines(spark, tables_dir)))


def municipality_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality, address counts per delivery and the change from the snapshot then live."""
    return Q.municipality_drift(_published(spark, tables_dir, "obec_kod"), _baselines(spark, tables_dir))


def address_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality, the shares of address codes that a delivery dropped and added.

    A summary of fixed size is stored for each municipality and delivery; only these are compared.
    """
    path = f"{new_run_folder(spark, 'address-turnover')}/codes"
    summaries = Q.code_summaries(_published(spark, tables_dir, "obec_kod"))
    summaries.write.partitionBy("delivery").parquet(path)
    return Q.address_turnover(spark.read.schema(summaries.schema).parquet(path), _baselines(spark, tables_dir))


def _baselines(spark, tables_dir) -> DataFrame:
    """(delivery, baseline): the version live when the address sync comes to each delivery."""
    plan, live = _plan(spark, tables_dir), _initial_live(spark, tables_dir)
    rows = [(d, S.baseline_of(d, plan, live)) for d in _deliveries(_lines(spark, tables_dir))]
    return spark.createDataFrame(rows, "delivery string, baseline string")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that needed repair, with the reasons, written to one folder per delivery and read back."""
    bad = Q.quarantine_bad_lines(_lines(spark, tables_dir))
    path = f"{new_run_folder(spark, 'quarantine')}/quarantine"
    bad.write.partitionBy("delivery").parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select(bad.columns)


def quarantine_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per delivery and municipality file, with the commonest problem."""
    return Q.quarantine_by_municipality(_lines(spark, tables_dir))


def reconcile_address_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that the CSV delivery and the XML exports of one version don't state alike."""
    lines, records = _lines(spark, tables_dir), _records(spark, tables_dir)
    deliveries = lines.select("delivery").intersect(records.select("delivery"))
    return R.reconcile_address_sources(_published(spark, tables_dir, *R.SHARED_FIELDS), records, deliveries)


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty, repaired and distinct values per delivery and raw column."""
    return Q.column_quality_profile(_lines(spark, tables_dir))


def duplicate_address_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address codes written on several lines of a delivery, and the line kept."""
    return Q.duplicate_address_keys(N.coerce_address_lines(_lines(spark, tables_dir)))




# --- XML records and flat counts ----------------------------------------------------------------


def _records(spark, tables_dir):
    return table(spark, tables_dir, "xml_records")


def _links(spark, tables_dir):
    return X.scan_address_xml(_records(spark, tables_dir))


def _buildings(spark, tables_dir):
    return X.scan_building_xml(_records(spark, tables_dir))


def scan_address_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address point records as (adresa_kod, objekt_kod) links."""
    return _links(spark, tables_dir)


def scan_building_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building records that state a flat count."""
    return _buildings(spark, tables_dir)


def xml_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element name, raw id and code of every XML record."""
    return X.xml_record_ids(_records(spark, tables_dir))


def count_parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and counted buildings per XML file."""
    return X.count_parsed_records(_records(spark, tables_dir))


def join_address_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address point link with the flat count of its building."""
    return FL.join_address_building(_links(spark, tables_dir), _buildings(spark, tables_dir))


def _flats(spark, tables_dir):
    """The flat-count table after merging all XML records (computed, not written)."""
    return FS.merged_flat_counts(_records(spark, tables_dir), table(spark, tables_dir, "flat_counts"))


def upsert_flat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged flat-count table with each row's change, written as a new version and read back."""
    records = _records(spark, tables_dir)
    merged = FL.upsert_flat_counts(table(spark, tables_dir, "flat_counts"), FS.incoming_from_records(records))
    path = f"{new_run_folder(spark, 'upsert-flat-counts')}/flat_counts"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def sync_flat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all XML records into the flat-count table as a new version; returns that version."""
    store = FS.flat_store(spark, new_run_folder(spark, "flat-counts"))
    result, _ = FS.run_flat_sync(
        store, _records(spark, tables_dir), table(spark, tables_dir, "flat_counts"), label="xml_records"
    )
    return result


def flat_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load flat counts behind a gate per municipality; returns the gate's report."""
    store = FS.flat_store(spark, new_run_folder(spark, "gated-flat-counts"))
    previous = table(spark, tables_dir, "previous_building_counts")
    _, drift = FS.run_gated_flat_sync(store, _records(spark, tables_dir), previous, table(spark, tables_dir, "flat_counts"))
    return drift


def sync_municipality_flat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the flat counts of the municipalities that people search; the others stay as they are."""
    store = Store(spark, new_run_folder(spark, "municipality-flat-counts"), FS.LOCATED_SCHEMAS)
    chosen = _requests(spark, tables_dir).select("obec_kod")
    initial = table(spark, tables_dir, "flat_counts")
    return FS.run_municipality_flat_sync(store, _records(spark, tables_dir), chosen, initial)


def flats_per_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings and flats per municipality, each building counted once."""
    return FL.flats_per_municipality(X.xml_record_ids(_records(spark, tables_dir)), _buildings(spark, tables_dir))


def building_address_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses per building, its flat count and flats per address."""
    return FL.building_address_counts(_links(spark, tables_dir), _buildings(spark, tables_dir))


def addresses_without_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address points naming no building, or one no record describes."""
    records = _records(spark, tables_dir)
    return FL.addresses_without_building(X.scan_address_xml(records), X.xml_record_ids(records))


def duplicate_address_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address points recorded more than once, with the winning building."""
    return FL.duplicate_address_points(_links(spark, tables_dir))


def approx_flat_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of flats per building, per municipality."""
    return FL.approx_flat_quantiles(_buildings(spark, tables_dir))


# --- landing folder and versions ----------------------------------------------------------------


def _listing(spark, tables_dir):
    return table(spark, tables_dir, "archive_members")


def _log(spark, tables_dir):
    return table(spark, tables_dir, "publish_log")


def select_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher archives in the landing folder with kind, version and municipality."""
    return LD.select_deliveries(_listing(spark, tables_dir))


def pending_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address archives whose version is not the live one."""
    return LD.pending_deliveries(_listing(spark, tables_dir), _log(spark, tables_dir))


def count_delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files per address archive, flagging empty deliveries."""
    return LD.count_delivery_files(_listing(spark, tables_dir))


def current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live and previous versions of the publish log."""
    return LD.current_version(_log(spark, tables_dir))


def target_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default version for each arrival date in the landing folder."""
    return LD.target_versions(_listing(spark, tables_dir))


def delivery_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive names for each delivery and municipality."""
    return LD.delivery_names(N.coerce_address_lines(_lines(spark, tables_dir)))


# --- the address sync ---------------------------------------------------------------------------


def _plan(spark, tables_dir, addresses: DataFrame | None = None) -> S.SyncOutcome:
    return S.plan_address_sync(
        _lines(spark, tables_dir), _listing(spark, tables_dir), _log(spark, tables_dir), addresses=addresses
    )


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count drift of each compared delivery against the snapshot live at that moment."""
    return S.drift_frame(spark, _plan(spark, tables_dir))


def drift_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per compared delivery: rejected or not, tables off limit, worst table."""
    return Q.drift_verdict(drift_report(spark, tables_dir))


def _run_sync(spark, tables_dir) -> tuple[Store, S.SyncOutcome]:
    store = Store(spark, new_run_folder(spark, "address-sync"), SNAPSHOT_TABLES)
    outcome = S.run_address_sync(store, _lines(spark, tables_dir), _listing(spark, tables_dir), _log(spark, tables_dir))
    return store, outcome


def sync_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly address sync over every delivery; one row per version visited."""
    _, outcome = _run_sync(spark, tables_dir)
    return S.steps_frame(spark, outcome)


def publish_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publish log after the address sync, with live, previous and retired roles."""
    store, _ = _run_sync(spark, tables_dir)
    return with_roles(store.read_log())


def publish_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publish log after the address sync's newest publication was withdrawn again."""
    store, _ = _run_sync(spark, tables_dir)
    S.roll_back(store, _lines(spark, tables_dir))
    return with_roles(store.read_log())


def sync_scheduled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address sync as scheduled: each day's run tries last month's version only."""
    store = Store(spark, new_run_folder(spark, "scheduled-syncs"), SNAPSHOT_TABLES)
    runs = S.run_scheduled_syncs(store, _lines(spark, tables_dir), _listing(spark, tables_dir), _log(spark, tables_dir))
    return spark.createDataFrame(runs, "day date, version string, archive string, status string, live_after string")


def export_load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the live tables and flat counts as delimited text files for a database's own loader; their lines."""
    store, _ = _run_sync(spark, tables_dir)
    tables = {name: store.read_live(name) for name in GATED_TABLES} | {FLATS_EXPORT_NAME: _flats(spark, tables_dir)}
    return LoadFiles(spark, new_run_folder(spark, "load-files")).export(tables)


def stage_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every delivery as a generation and report the row counts read back from it."""
    store = Store(spark, new_run_folder(spark, "stage"), SNAPSHOT_TABLES)
    lines = _lines(spark, tables_dir)
    addresses = _written_addresses(spark, tables_dir)
    rows = []
    for delivery in _deliveries(lines):
        generation = S.stage_snapshot(store, lines, delivery, addresses)
        rows.extend((delivery, t, store.count_table(generation, t)) for t in SNAPSHOT_TABLES)
    return spark.createDataFrame(rows, "delivery string, table_name string, n_rows bigint")


def _written_addresses(spark, tables_dir) -> DataFrame:
    """Deduplicated addresses of every delivery, written once to the shared checkpoint folder."""
    return written(_addresses(spark, tables_dir), "addresses")


def _deliveries(lines: DataFrame) -> list[str]:
    """Delivery versions present in the lines: one per month, a short list."""
    return sorted(r["delivery"] for r in lines.select("delivery").distinct().collect())


def stamp_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version table row of each loaded delivery."""
    return _lines(spark, tables_dir).select(F.col("delivery").alias("version")).distinct().select(
        "version", F.current_timestamp().alias("importedAt")
    )


def publish_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage and publish, without a gate, every delivery newer than the live version."""
    store = Store(spark, new_run_folder(spark, "publish"), SNAPSHOT_TABLES)
    store.seed(_log(spark, tables_dir))
    lines = _lines(spark, tables_dir)
    addresses = _written_addresses(spark, tables_dir)
    live = store.live()
    for delivery in _deliveries(lines):
        if live is None or delivery > live["version"]:
            store.append_log(delivery, S.stage_snapshot(store, lines, delivery, addresses))
    store.retire()
    return with_roles(store.read_log())


def _live_adresa(spark, tables_dir) -> DataFrame:
    """The address table live after the sync's decisions, computed without writing a snapshot.

    The live version is decided on the few columns that the gate counts; only that delivery's lines
    are then read in full. They are written once because searches use them several times, each time
    with few columns.
    """
    live = _plan(spark, tables_dir).live_after
    own = N.spread_lines(_lines(spark, tables_dir).filter(F.col("delivery") == F.lit(live)))
    return written(N.normalize_addresses(N.dedup_addresses(N.coerce_address_lines(own))).drop("delivery"), "live-addresses")


def cluster_for_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the live address and street tables lie in their files once the sync has clustered them.

    One row per table, file and municipality, with the neighbourhoods and streets found there: a
    lookup opens only the files that list its municipality.
    """
    store, _ = _run_sync(spark, tables_dir)
    addresses = store.read_live("adresa").select(
        F.lit("adresa").alias("table_name"), "obec_kod", "cobce_kod", F.col("nazev_ulice").alias("street"), "_metadata.file_name"
    )
    streets = store.read_live("ulice").select(
        F.lit("ulice").alias("table_name"), "obec_kod", "cobce_kod", F.col("nazev").alias("street"), "_metadata.file_name"
    )
    return addresses.unionByName(streets).groupBy("table_name", "file_name", "obec_kod").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("cobce_kod").alias("n_neighbourhoods"),
        F.min("street").alias("first_street"), F.max("street").alias("last_street"),
    )


# --- lookups ------------------------------------------------------------------------------------


def _requests(spark, tables_dir):
    return table(spark, tables_dir, "lookup_requests")


def _flats_of_matches(spark, tables_dir):
    """Flat counts computed for the matched addresses only (see ``flat_counts_for``)."""
    records = _records(spark, tables_dir)
    existing = table(spark, tables_dir, "flat_counts")
    return lambda keys: FS.flat_counts_for(keys, records, existing)


def list_municipality_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live address with its flat count and position in its municipality."""
    return L.list_municipality_addresses(_live_adresa(spark, tables_dir), _flats(spark, tables_dir))


def search_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every lookup request by exact street name."""
    return L.search_addresses(
        _requests(spark, tables_dir), _live_adresa(spark, tables_dir), _flats_of_matches(spark, tables_dir)
    )


def search_as_of_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to past lookup requests from the snapshot that was live when each was sent."""
    plan = _plan(spark, tables_dir)
    log = _log(spark, tables_dir).select("seq", "version", F.unix_micros("imported_at").alias("at")).collect()
    address = LD.select_deliveries(_listing(spark, tables_dir)).filter("kind = 'address'")
    arrived = {r["archive"]: r["at"] for r in address.select("archive", F.unix_micros("arrived").alias("at")).collect()}
    publications = [(r["version"], r["at"]) for r in sorted(log, key=lambda r: r["seq"])]
    publications += [(version, arrived[archive]) for _, version, archive, status, _ in plan.steps if status == S.PUBLISHED]
    intervals = S.live_intervals(publications)
    versions = sorted({version for version, _, _ in intervals})
    own = _lines(spark, tables_dir).filter(F.col("delivery").isin(versions))
    columns = ["obec_kod", "nazev_ulice", "nazev_cobce", "cislo_domovni", "cislo_orientacni"]
    return L.search_as_of_request(
        _requests(spark, tables_dir), N.normalize_addresses(N.dedup_addresses(N.coerce_address_lines(own), columns)),
        spark.createDataFrame(intervals, "version string, valid_from bigint, valid_to bigint"),
    )


def live_flat_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality, the share of live addresses whose flat count is known."""
    return FL.flat_coverage(_live_adresa(spark, tables_dir), table(spark, tables_dir, "flat_counts"))


def _most_searched(spark, tables_dir) -> int | None:
    """The municipality with the most lookup requests, the smallest code of several."""
    searched = _requests(spark, tables_dir).groupBy("obec_kod").agg(F.count_distinct("request_id").alias("n"))
    return searched.select(F.max_by("obec_kod", F.struct("n", -F.col("obec_kod"))).alias("obec_kod")).first()["obec_kod"]


def addresses_in_rectangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live addresses inside a rectangle of the map: here the one around the municipality searched most.

    They are first stored by place, so that any rectangle opens only the files near it.
    """
    located = P.located(_live_adresa(spark, tables_dir)).select("adresa_kod", "obec_kod", "souradnice_y", "souradnice_x")
    places = PlaceFiles(
        spark, new_run_folder(spark, "address-places"), located.schema, "adresa_kod", y="souradnice_y", x="souradnice_x"
    )
    places.store(located)
    chosen = located.filter(F.col("obec_kod") == F.lit(_most_searched(spark, tables_dir)))
    bounds = chosen.agg(F.min("souradnice_y"), F.max("souradnice_y"), F.min("souradnice_x"), F.max("souradnice_x")).first()
    return places.within(Rectangle(*bounds)) if bounds[0] is not None else spark.createDataFrame([], located.schema)


def rewrite_touched_flat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the flat counts of the municipality searched most, and report which stored buckets that rewrote.

    One row per bucket of neighbouring address codes: its first code, its rows, whether the load wrote it.
    """
    width = 4096
    flats = BucketTable(spark, new_run_folder(spark, "flat-buckets"), FLAT_COUNTS, "adresa_kod", width)
    flats.upsert(table(spark, tables_dir, "flat_counts"))
    chosen = _most_searched(spark, tables_dir)
    records = _records(spark, tables_dir).filter(X.municipality_of_file(F.col("file_name")) == F.lit(chosen))
    before = flats.contents()
    flats.upsert(FS.incoming_from_records(records))
    after = flats.contents().join(before.select("bucket", F.col("write").alias("earlier")), "bucket", "left")
    return after.select(
        (F.col("bucket") * width).alias("first_code"), "n_rows", (~F.col("write").eqNullSafe(F.col("earlier"))).alias("rewritten")
    )


def normalized_street_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers comparing street names without case, accents, Unicode form or trailing spaces."""
    return L.normalized_street_search(
        _requests(spark, tables_dir), _live_adresa(spark, tables_dir), _flats_of_matches(spark, tables_dir)
    )


def fuzzy_street_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers tolerating one typing error in the street name."""
    return L.fuzzy_street_search(
        _requests(spark, tables_dir), _live_adresa(spark, tables_dir), _flats_of_matches(spark, tables_dir)
    )


def geocode_address_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses written as plain text, here those of every delivery, matched to the live register.

    The texts are written with their keys: the live delivery's are the register they are matched to.
    """
    names = ["nazev_ulice", "nazev_cobce", "nazev_obce", "cislo_domovni", "cislo_orientacni", "znak_cisla_orientacniho", "psc"]
    texts = written(L.with_text_key(_addresses(spark, tables_dir, *names, "souradnice_y", "souradnice_x")), "address-texts")
    live = _plan(spark, tables_dir).live_after
    return L.geocode(texts, texts.filter(F.col("delivery") == F.lit(live)))


def nearest_address_per_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live address nearest to each building's point, and whether it is one of the building's own."""
    located = _live_adresa(spark, tables_dir).filter("souradnice_y != 0 AND souradnice_x != 0")
    return NA.nearest_address_per_building(NA.building_points(_records(spark, tables_dir)), located, _links(spark, tables_dir))


def building_points_outside_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings of exports not yet loaded whose point lies outside their municipality's addresses."""
    located = _live_adresa(spark, tables_dir).filter("souradnice_y != 0 AND souradnice_x != 0")
    return H.building_points_outside(table(spark, tables_dir, "next_xml_records"), located)


def same_place_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live address codes grouped by the place they state, directly or through other codes."""
    records = _records(spark, tables_dir)
    buildings = X.xml_record_ids(records).filter(F.col("element") == X.BUILDING).select(F.col("code").alias("objekt_kod"))
    return G.same_place_groups(_live_adresa(spark, tables_dir), _links(spark, tables_dir), buildings)


def street_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every beginning of a street name, the ten live streets with most addresses."""
    return L.street_suggestions(_live_adresa(spark, tables_dir))


def request_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: pairs asked and hits of the exact, normalised and tolerant searches."""
    requests = _requests(spark, tables_dir)
    adresa = _live_adresa(spark, tables_dir)
    return L.request_hit_rates(
        requests, L.exact_matches(requests, adresa), L.normalized_matches(requests, adresa), L.fuzzy_matches(requests, adresa)
    )


def orphan_flat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-count rows whose address is not in the live register after the syncs."""
    incoming = FS.incoming_from_records(_records(spark, tables_dir))
    flats = FL.upsert_flat_counts(table(spark, tables_dir, "flat_counts"), incoming)
    live = _live_adresa(spark, tables_dir).select(F.col("adresa_kod").cast("long").alias("adresa_kod"))
    orphans = flats.join(live, "adresa_kod", "left_anti")
    return orphans.select("adresa_kod", "pocet_bytu", (F.col("change") != "kept").alias("from_xml"))


# --- reports over the published tables ----------------------------------------------------------


def municipality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per municipality and delivery.

    All its parts come from one row per street, written once, so the lines are read and deduplicated once.
    """
    per_street = written(N.lowest_per_street(_addresses(spark, tables_dir, *N.DIMENSION_COLUMNS)), "streets")
    return P.municipality_summary(
        N.derive_municipalities(per_street),
        per_street,
        N.derive_neighbourhoods(per_street),
        N.derive_streets(N.normalize_addresses(per_street)),
    )


def street_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets of the live snapshot with address counts and house number ranges."""
    return P.street_directory(_live_adresa(spark, tables_dir))


def street_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street codes spread over several street rows, and rows absorbing several codes."""
    return P.street_code_conflicts(_published(spark, tables_dir))


def neighbourhood_district_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhoods spanning several districts or municipalities."""
    return P.neighbourhood_district_conflicts(_addresses(spark, tables_dir))


def postcode_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose postcode differs from their neighbourhood's usual one."""
    return P.postcode_outliers(_published(spark, tables_dir))


def postcode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, municipalities and neighbourhoods per postcode and delivery."""
    return P.postcode_summary(_published(spark, tables_dir, "psc", "obec_kod", "cobce_kod"))


def municipality_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box and mean position of each municipality's located addresses."""
    return P.municipality_extent(_published(spark, tables_dir, "obec_kod", "souradnice_y", "souradnice_x"))


def future_dated_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses valid only from after their delivery's date."""
    return P.future_dated_addresses(_published(spark, tables_dir))


def approx_distinct_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct street names per municipality and delivery."""
    return P.approx_distinct_streets(_published(spark, tables_dir))


def sample_addresses_for_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five random live addresses per municipality (all of them where there are fewer)."""
    return P.sample_addresses(_live_adresa(spark, tables_dir))


# --- change data --------------------------------------------------------------------------------


def _initial_live(spark, tables_dir) -> str | None:
    row = _log(spark, tables_dir).select(F.max_by("version", "seq").alias("v")).first()
    return row["v"] if row else None


def address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed and changed addresses between the live snapshot and the newest delivery."""
    published = _published(spark, tables_dir)
    live = _initial_live(spark, tables_dir)
    newest = _lines(spark, tables_dir).select(F.max("delivery").alias("d")).first()["d"]
    old = published.filter(F.col("delivery") == F.lit(live)).drop("delivery")
    new = published.filter(F.col("delivery") == F.lit(newest)).drop("delivery")
    return C.address_changes(old, new)


def changed_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a copy of the snapshot that was live before the sync up to date; the streets replaced in it.

    Copy and source are stored by municipality with checksums. Only municipalities that differ are read.
    """
    outdated, live = _initial_live(spark, tables_dir), _plan(spark, tables_dir).live_after
    own = _lines(spark, tables_dir).filter(F.col("delivery").isin(outdated, live))
    published = written(N.normalize_addresses(N.dedup_addresses(N.coerce_address_lines(own))), "two-snapshots")
    tables = []
    for name, version in (("copy", outdated), ("source", live)):
        stored = BucketTable(spark, new_run_folder(spark, f"address-{name}"), SNAPSHOT_TABLES["adresa"], "obec_kod", width=1)
        rows = published.filter(F.col("delivery") == F.lit(version))
        stored.replace(0, rows.select(stored.bucket().alias("bucket")).distinct(), rows)
        tables.append(stored)
    copy, source = tables
    return copy.bring_up_to_date(source, ["obec_kod", "nazev_ulice"])


def address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity runs of every address across the published snapshots.

    The history is kept as a table: each published version's changes are appended to it in
    publication order. Ended runs are written once and never again; only open runs are carried on.
    """
    lines = _lines(spark, tables_dir)
    addresses = _written_addresses(spark, tables_dir)
    plan = _plan(spark, tables_dir, addresses=addresses)
    live = _initial_live(spark, tables_dir)
    present = set(_deliveries(lines))
    versions = ([live] if live in present else []) + [s[1] for s in plan.steps if s[3] == S.PUBLISHED]
    published = N.normalize_addresses(addresses)
    path = f"{new_run_folder(spark, 'address-history')}/history"
    open_runs = C.empty_history(published.drop("delivery"))
    columns, ended = open_runs.columns, open_runs
    stored = StructType(list(open_runs.schema.fields)).add("step", "integer").add("state", "string")
    for step, version in enumerate(versions):
        snapshot = published.filter(F.col("delivery") == F.lit(version)).drop("delivery")
        runs = C.append_to_history(open_runs, snapshot, version)
        state = F.when(F.col("valid_to").isNull(), F.lit("open")).otherwise(F.lit("ended"))
        runs.withColumn("state", state).write.partitionBy("state").parquet(f"{path}/step={step}")
        history = spark.read.schema(stored).parquet(path)
        open_runs = history.filter((F.col("step") == step) & (F.col("state") == "open")).select(columns)
        ended = history.filter("state = 'ended'").select(columns)
    return ended.unionByName(open_runs)


def street_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street rows appearing or disappearing between consecutive deliveries."""
    lines = _lines(spark, tables_dir)
    streets = N.derive_streets(N.normalize_addresses(N.dedup_addresses(N.coerce_address_lines(lines))))
    return C.street_changes(streets, Q.previous_deliveries(lines))


def missing_municipality_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities of the live delivery with no line in a newer delivery."""
    lines = _lines(spark, tables_dir)
    live = _initial_live(spark, tables_dir)
    newer = [d for d in _deliveries(lines) if live is None or d > live]
    return C.missing_municipality_files(N.coerce_address_lines(lines), live, newer)


# --- streaming ----------------------------------------------------------------------------------


def _arrival_sync(spark, tables_dir, run: str, on_phase=None):
    from adresnik.streaming.arrival import ArrivalSync

    store = Store(spark, f"{run}/store", SNAPSHOT_TABLES)
    store.seed(_log(spark, tables_dir))
    return ArrivalSync(store, _lines(spark, tables_dir), f"{run}/ledger", on_phase=on_phase)


def _handle_arrivals(spark, tables_dir, run: str, sync) -> None:
    from adresnik.streaming.arrival import arrived_listing

    sync.handle(arrived_listing(spark, tables_dir, run))


def sync_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing listing and sync each address archive once, as it arrives."""
    run = new_run_folder(spark, "arrival-sync")
    sync = _arrival_sync(spark, tables_dir, run)
    _handle_arrivals(spark, tables_dir, run, sync)
    return sync.ledger()


class _Stop(Exception):
    """An interruption ordered by the recovery drill."""


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery drill: stop the arrival sync at its riskiest moments, restart it, return its ledger.

    The run is stopped between two arrivals, after a snapshot is staged but before it is logged,
    and after the log append but before the ledger records it; each time it restarts from the
    same checkpoint and store. The result must equal an uninterrupted run.
    """
    run = new_run_folder(spark, "resume-drill")
    stops = [("recorded", None), ("staged", None), ("logged", None)]
    pending = list(stops)

    def interrupt(phase, archive):
        if pending and pending[0][0] == phase:
            pending.pop(0)
            raise _Stop(f"stopped at {phase} of {archive}")

    for _ in range(len(stops) + 1):
        sync = _arrival_sync(spark, tables_dir, run, on_phase=interrupt)
        try:
            _handle_arrivals(spark, tables_dir, run, sync)
            break
        except _Stop:
            continue
    return _arrival_sync(spark, tables_dir, run).ledger()


def sync_flat_counts_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing listing and merge each arrived XML archive into the flat-count table."""
    from adresnik.streaming.arrival import FlatArrivals

    run = new_run_folder(spark, "flats-on-arrival")
    store = FS.flat_store(spark, f"{run}/store")
    arrivals = FlatArrivals(store, _records(spark, tables_dir), table(spark, tables_dir, "flat_counts"))
    _handle_arrivals(spark, tables_dir, run, arrivals)
    live = store.live()
    return store.read_table(live["generation"], FS.FLATS_TABLE) if live else table(spark, tables_dir, "flat_counts")


def matched_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing listing; pair address and flat-count archives, and report those left alone for a week."""
    from adresnik.streaming.arrival import ArchiveMatches

    run = new_run_folder(spark, "matched-deliveries")
    matches = ArchiveMatches(spark, f"{run}/matches")
    _handle_arrivals(spark, tables_dir, run, matches)
    return matches.reported()


def delivery_arrival_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing listing; per address version: archives, arrivals, files and lateness."""
    from adresnik.schemas import ARCHIVE_MEMBERS
    from adresnik.streaming.arrival import arrival_report, monitor_batch
    from adresnik.streaming.sources import read_table_stream, run_available

    run = new_run_folder(spark, "arrival-monitor")
    stream = read_table_stream(spark, tables_dir, "archive_members", ARCHIVE_MEMBERS)
    run_available(
        stream.writeStream.foreachBatch(lambda batch, batch_id: monitor_batch(batch, f"{run}/seen", batch_id)),
        f"{run}/checkpoint",
    )
    return arrival_report(spark, f"{run}/seen")


_LOOKUP_REQUESTS = "request_id bigint, requested_at timestamp, obec_kod bigint, nazev_ulice string, cisla_domovni array<int>"


def _request_stream(spark, tables_dir):
    from pyspark.sql.types import StructType

    from adresnik.streaming.sources import read_table_stream

    return read_table_stream(spark, tables_dir, "lookup_requests", StructType.fromDDL(_LOOKUP_REQUESTS))


def stream_address_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer lookup requests as they stream in, against the live addresses and flat counts."""
    from adresnik.streaming.requests import answered_requests, search_batch
    from adresnik.streaming.sources import run_available

    run = new_run_folder(spark, "request-stream")
    # The fixed sides are written once, so every micro-batch reads tables instead of re-deriving them.
    adresa = _live_adresa(spark, tables_dir)
    flats = written(_flats(spark, tables_dir), "flat-counts")
    run_available(
        _request_stream(spark, tables_dir).writeStream.foreachBatch(
            lambda batch, batch_id: search_batch(batch, adresa, f"{run}/matches", batch_id)
        ),
        f"{run}/checkpoint",
    )
    return answered_requests(spark, f"{run}/matches", adresa, flats)


def search_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream lookup requests; distinct searches and rows per municipality and UTC hour."""
    from adresnik.streaming.requests import search_volume, volume_batch
    from adresnik.streaming.sources import run_available

    run = new_run_folder(spark, "search-volume")
    run_available(
        _request_stream(spark, tables_dir).writeStream.foreachBatch(
            lambda batch, batch_id: volume_batch(batch, f"{run}/seen", batch_id)
        ),
        f"{run}/checkpoint",
    )
    return search_volume(spark, f"{run}/seen")


# --- imputation ---------------------------------------------------------------------------------


def _building_features(spark, tables_dir) -> DataFrame:
    from adresnik.operators import impute as IM

    records = _records(spark, tables_dir)
    links, buildings = X.links_and_buildings(written(X.parse_records(records), "parsed-records"))
    features = IM.building_features(
        X.xml_record_ids(records),
        links,
        buildings,
        table(spark, tables_dir, "flat_counts"),
        _live_adresa(spark, tables_dir),
    )
    # Training, prediction and evaluation all read the features, so they are written once.
    path = f"{new_run_folder(spark, 'building-features')}/features"
    features.write.parquet(path)
    return spark.read.parquet(path)


def impute_missing_flat_counts_with_holdout(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Predictions for buildings without a count, and the held-out evaluation rows."""
    from adresnik.operators import impute as IM

    return IM.impute_missing_flat_counts(_building_features(spark, tables_dir))


def impute_missing_flat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted flat counts of linked buildings whose record states none."""
    predictions, _ = impute_missing_flat_counts_with_holdout(spark, tables_dir)
    return predictions
