"""The flat-count load: XML records to per-address counts, merged into a versioned table.

Each run reads all municipality records at once (one scan, no per-municipality loop), builds the
incoming rows, merges them with the live version of the table and writes the result as a new
generation. The old version stays readable until the new one is logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adresnik.operators.flats import flat_count_drift, incoming_flat_counts, located_flat_counts, upsert_flat_counts
from adresnik.plans.store import Store
from adresnik.schemas import FLAT_COUNTS
from adresnik.session import written
from adresnik.sources.xml_records import (
    count_parsed_records,
    links_and_buildings,
    municipality_of_file,
    parse_records,
    scan_address_xml,
    scan_building_xml,
)

LOG = logging.getLogger(__name__)

FLATS_TABLE = "flat_counts"
FLAT_SCHEMAS = {FLATS_TABLE: FLAT_COUNTS}
#: The table with the municipality whose export gave each count.
LOCATED_SCHEMAS = {FLATS_TABLE: StructType(list(FLAT_COUNTS.fields)).add("obec_kod", "integer")}


def flat_store(spark, root: str) -> Store:
    return Store(spark, root, FLAT_SCHEMAS)


def incoming_from_records(records: DataFrame) -> DataFrame:
    """One row per address in ``records``. Their text is parsed once, into a narrow stored table."""
    return incoming_flat_counts(*links_and_buildings(written(parse_records(records), "parsed-records")))


def merged_flat_counts(records: DataFrame, existing: DataFrame) -> DataFrame:
    """The merged table without the change marks: what a sync writes."""
    return upsert_flat_counts(existing, incoming_from_records(records)).select("adresa_kod", "pocet_bytu")


def flat_counts_for(keys: DataFrame, records: DataFrame, existing: DataFrame) -> DataFrame:
    """The merged flat counts of just the addresses in ``keys`` (a column ``adresa_kod``).

    Equal to the full merge restricted to those addresses: links are kept for those addresses
    only, buildings for the buildings their links name, and the kept table for those addresses,
    each by a semi-join, so a lookup touches work in proportion to its answer.
    """
    wanted = keys.select(F.col("adresa_kod").cast("long").alias("_k")).distinct()
    links = scan_address_xml(records)
    links = links.join(wanted, links["adresa_kod"].cast("long") == wanted["_k"], "left_semi")
    named = links.select(F.col("objekt_kod").alias("_o")).distinct()
    buildings = scan_building_xml(records)
    buildings = buildings.join(named, buildings["objekt_kod"] == named["_o"], "left_semi")
    kept = existing.join(wanted, existing["adresa_kod"].cast("long") == wanted["_k"], "left_semi")
    return upsert_flat_counts(kept, incoming_flat_counts(links, buildings)).select("adresa_kod", "pocet_bytu")


def run_flat_sync(store: Store, records: DataFrame, initial: DataFrame, label: str) -> tuple[DataFrame, dict]:
    """Merge ``records`` into the live flat-count version (``initial`` when the store is new).

    The records' text is parsed once, into a narrow table beside the new version. Returns the new
    version read back from storage and the parsed record counts.
    """
    live = store.live()
    existing = store.read_table(live["generation"], FLATS_TABLE) if live else initial
    generation = store.new_generation()
    links, buildings = links_and_buildings(_written(parse_records(records), store.generation_path(generation, "_parsed")))
    totals = {"links": links.count(), "buildings": buildings.count()}
    LOG.info("parsed %d links and %d counted buildings", totals["links"], totals["buildings"])
    store.write_table(generation, FLATS_TABLE, upsert_flat_counts(existing, incoming_flat_counts(links, buildings)))
    store.append_log(label, generation, source=label)
    store.retire()
    return store.read_table(generation, FLATS_TABLE), totals


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_gated_flat_sync(store: Store, records: DataFrame, previous: DataFrame, initial: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The flat-count load behind a drift gate per municipality.

    The gate compares this load's buildings with ``previous``, those of the preceding one, before
    any count is written. Addresses whose winning link comes from an off-limit municipality keep
    the counts they had. Returns the new version and the gate's report.
    """
    live = store.live()
    existing = store.read_table(live["generation"], FLATS_TABLE) if live else initial
    generation = store.new_generation()
    links, buildings = links_and_buildings(_written(parse_records(records), store.generation_path(generation, "_parsed")))
    drift = _written(flat_count_drift(previous, buildings), store.generation_path(generation, "_drift"))
    # One row per municipality, small whatever the load's size.
    stopped = F.broadcast(drift.filter("off_limit").select("obec_kod"))
    incoming = located_flat_counts(links, buildings).join(stopped, "obec_kod", "left_anti")
    store.write_table(generation, FLATS_TABLE, upsert_flat_counts(existing, incoming))
    store.append_log("gated", generation)
    store.retire()
    return store.read_table(generation, FLATS_TABLE), drift


def run_municipality_flat_sync(store: Store, records: DataFrame, chosen: DataFrame, initial: DataFrame) -> DataFrame:
    """Load the flat counts of the municipalities in ``chosen`` (``obec_kod``); all others stay as they are.

    Only the chosen municipalities' exports are parsed. Beside the new version of the table stand
    two reports: ``_parsed``, records by kind and municipality, and ``_without_export``, the chosen
    municipalities that have no export.
    """
    live = store.live()
    existing = store.read_table(live["generation"], FLATS_TABLE) if live else initial
    generation = store.new_generation()
    wanted = chosen.select(F.col("obec_kod").cast("long").alias("obec_kod")).distinct()
    exported = records.select("file_name").distinct().withColumn("obec_kod", municipality_of_file(F.col("file_name")).cast("long"))
    without = wanted.join(exported, "obec_kod", "left_anti")
    _written(without, store.generation_path(generation, "_without_export"))
    # The names of export files: a few for each municipality.
    files = F.broadcast(exported.join(wanted, "obec_kod", "left_semi").select("file_name"))
    own = records.join(files, "file_name", "left_semi")
    parsed = count_parsed_records(own).groupBy(municipality_of_file(F.col("file_name")).alias("obec_kod"), "kind")
    _written(parsed.agg(F.sum("n_records").alias("n_records")), store.generation_path(generation, "_parsed"))
    incoming = located_flat_counts(scan_address_xml(own), scan_building_xml(own))
    store.write_table(generation, FLATS_TABLE, upsert_flat_counts(existing, incoming, carry=("obec_kod",)))
    store.append_log("municipalities", generation)
    store.retire()
    return store.read_table(generation, FLATS_TABLE)
