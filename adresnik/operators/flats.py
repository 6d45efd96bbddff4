"""Flat counts: address points joined to their buildings, merged into the accumulating table.

A flat count belongs to a building; every address point of the building gets the full count.
"Last record wins" is decided by (file_name, record_no), with ``max`` over a struct led by those
two fields, which Spark aggregates partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adresnik.functions.versions import basis_points, off_limit
from adresnik.sources.xml_records import BUILDING, municipality_of_file

NO_BUILDING = 0


def last_per_key(df: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """One row per ``key``: the last by (file_name, record_no), with its ``carry`` columns."""
    best = F.max(F.struct("file_name", "record_no", *carry)).alias("_last")
    return df.groupBy(key).agg(best).select(
        key, F.col("_last.file_name").alias("file_name"), F.col("_last.record_no").alias("record_no"), *[
            F.col(f"_last.{c}").alias(c) for c in carry
        ]
    )


def join_address_building(links: DataFrame, buildings: DataFrame) -> DataFrame:
    """Left join of links to counted buildings on objekt_kod; no match gives NULL.

    Links naming no building (code 0) can match nothing, and there may be very many of them, so
    they bypass the join instead of all hashing to one shuffle partition.
    """
    left = links.select(
        F.col("file_name").alias("link_file"), F.col("record_no").alias("link_record"), "adresa_kod", "objekt_kod"
    )
    right = buildings.select(
        "objekt_kod", "pocet_bytu", F.col("file_name").alias("building_file"), F.col("record_no").alias("building_record")
    )
    joined = left.filter(F.col("objekt_kod") != NO_BUILDING).join(right, "objekt_kod", "left")
    unmatched = left.filter(F.col("objekt_kod") == NO_BUILDING).select(
        "objekt_kod",
        "link_file",
        "link_record",
        "adresa_kod",
        F.lit(None).cast("smallint").alias("pocet_bytu"),
        F.lit(None).cast("string").alias("building_file"),
        F.lit(None).cast("long").alias("building_record"),
    )
    cols = ["link_file", "link_record", "adresa_kod", "objekt_kod", "pocet_bytu", "building_file", "building_record"]
    return joined.select(*cols).unionByName(unmatched.select(*cols))


def located_flat_counts(links: DataFrame, buildings: DataFrame) -> DataFrame:
    """One row per address: the last count of its last link's building (or NULL), and that link's municipality."""
    last_link = last_per_key(links, "adresa_kod", ["objekt_kod"])
    last_building = last_per_key(buildings, "objekt_kod", ["pocet_bytu"]).select("objekt_kod", "pocet_bytu")
    coded = last_link.filter(F.col("objekt_kod") != NO_BUILDING).join(last_building, "objekt_kod", "left")
    uncoded = last_link.filter(F.col("objekt_kod") == NO_BUILDING).withColumn(
        "pocet_bytu", F.lit(None).cast("smallint")
    )
    cols = [
        F.col("adresa_kod").cast("long").alias("adresa_kod"),
        F.col("pocet_bytu").cast("smallint"),
        municipality_of_file(F.col("file_name")).alias("obec_kod"),
    ]
    return coded.select(*cols).unionByName(uncoded.select(*cols))


def incoming_flat_counts(links: DataFrame, buildings: DataFrame) -> DataFrame:
    """One row per address: its last link's building and that building's last count (or NULL)."""
    return located_flat_counts(links, buildings).select("adresa_kod", "pocet_bytu")


def flat_coverage(adresa: DataFrame, flats: DataFrame) -> DataFrame:
    """Per municipality: addresses, those with a known flat count (0 is known), and their share."""
    known = flats.filter(F.col("pocet_bytu").isNotNull()).select(F.col("adresa_kod").alias("_k"), F.lit(1).alias("known"))
    joined = adresa.select("obec_kod", "adresa_kod").join(known, F.col("adresa_kod").cast("long") == F.col("_k"), "left")
    counts = joined.groupBy("obec_kod").agg(F.count("*").alias("n_addresses"), F.count("known").alias("n_known"))
    return counts.withColumn("share", F.col("n_known") / F.col("n_addresses"))


def upsert_flat_counts(existing: DataFrame, incoming: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Existing rows without an incoming row are kept; incoming rows win, NULL included.

    One full outer join on the unique key; ``change`` tells what happened to each row. Columns of
    ``incoming`` named in ``carry`` come along, NULL on kept rows.
    """
    old = existing.select(
        F.col("adresa_kod").cast("long").alias("adresa_kod"), F.col("pocet_bytu").alias("_old"), F.lit(True).alias("_had")
    )
    new = incoming.select("adresa_kod", F.col("pocet_bytu").alias("_new"), F.lit(True).alias("_in"), *carry)
    merged = old.join(new, "adresa_kod", "full")
    was_there = F.col("_had")
    change = (
        F.when(F.col("_in").isNull(), F.lit("kept"))
        .when(was_there.isNull(), F.lit("inserted"))
        .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("same"))
        .otherwise(F.lit("updated"))
    )
    value = F.when(F.col("_in"), F.col("_new")).otherwise(F.col("_old")).cast("smallint")
    return merged.select("adresa_kod", value.alias("pocet_bytu"), change.alias("change"), *carry)


def building_codes(ids: DataFrame) -> DataFrame:
    """Distinct codes of building records, counted or not, with the municipality of each file."""
    return ids.filter(F.col("element") == F.lit(BUILDING)).select(
        municipality_of_file(F.col("file_name")).alias("obec_kod"), F.col("code").alias("objekt_kod")
    )


def flats_per_municipality(ids: DataFrame, buildings: DataFrame) -> DataFrame:
    """Buildings, counted buildings, zero counts and total flats per municipality, each building once."""
    all_buildings = building_codes(ids).groupBy("obec_kod").agg(F.count_distinct("objekt_kod").alias("n_buildings"))
    last = last_per_key(buildings, "objekt_kod", ["pocet_bytu"]).withColumn(
        "obec_kod", municipality_of_file(F.col("file_name"))
    )
    counted = last.groupBy("obec_kod").agg(
        F.count(F.lit(1)).alias("n_counted"),
        F.count_if(F.col("pocet_bytu") == 0).alias("n_zero"),
        F.sum("pocet_bytu").cast("long").alias("n_flats"),
    )
    out = all_buildings.join(counted, "obec_kod", "left")
    return out.select(
        "obec_kod",
        F.col("n_buildings").cast("long"),
        F.coalesce("n_counted", F.lit(0)).cast("long").alias("n_counted"),
        F.coalesce("n_zero", F.lit(0)).cast("long").alias("n_zero"),
        F.coalesce("n_flats", F.lit(0)).cast("long").alias("n_flats"),
    )


def building_address_counts(links: DataFrame, buildings: DataFrame) -> DataFrame:
    """Per linked building: distinct addresses, its flat count and flats per address."""
    last_link = last_per_key(links, "adresa_kod", ["objekt_kod"]).filter(F.col("objekt_kod") != NO_BUILDING)
    per_building = last_link.groupBy("objekt_kod").agg(F.count_distinct("adresa_kod").alias("n_addresses"))
    last_building = last_per_key(buildings, "objekt_kod", ["pocet_bytu"]).select("objekt_kod", "pocet_bytu")
    out = per_building.join(last_building, "objekt_kod", "left")
    return out.select(
        "objekt_kod",
        "n_addresses",
        "pocet_bytu",
        (F.col("pocet_bytu").cast("double") / F.col("n_addresses")).alias("flats_per_address"),
    )


def addresses_without_building(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Address points whose last record names no building, or a building no record describes."""
    last_link = last_per_key(links, "adresa_kod", ["objekt_kod"])
    known = building_codes(ids).select("objekt_kod").distinct()
    none = last_link.filter(F.col("objekt_kod") == NO_BUILDING).withColumn("reason", F.lit("no_building"))
    unknown = (
        last_link.filter(F.col("objekt_kod") != NO_BUILDING)
        .join(known, "objekt_kod", "left_anti")
        .withColumn("reason", F.lit("unknown_building"))
    )
    cols = ["adresa_kod", "objekt_kod", "file_name", "reason"]
    return none.select(*cols).unionByName(unknown.select(*cols))


def duplicate_address_points(links: DataFrame) -> DataFrame:
    """Address points with several records: how many, how many buildings, and the winning one."""
    grouped = links.groupBy("adresa_kod").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("objekt_kod").alias("n_buildings"),
        F.max(F.struct("file_name", "record_no", "objekt_kod")).getField("objekt_kod").alias("winner_objekt_kod"),
    )
    return grouped.filter(F.col("n_rows") > 1)


def approx_flat_quantiles(buildings: DataFrame) -> DataFrame:
    """Median and 90th percentile of flats per counted building, per municipality, by nearest rank.

    Flat counts take at most 32,768 values, so a municipality's buildings are counted by value
    first; the running totals over those few rows give the ranks exactly.
    """
    last = last_per_key(buildings, "objekt_kod", ["pocet_bytu"]).withColumn(
        "obec_kod", municipality_of_file(F.col("file_name"))
    )
    values = last.groupBy("obec_kod", F.col("pocet_bytu").cast("int").alias("flats")).agg(F.count(F.lit(1)).alias("n"))
    municipality = Window.partitionBy("obec_kod")
    ranked = values.select(
        "obec_kod", "flats", "n", F.sum("n").over(municipality.orderBy("flats")).alias("up_to"), F.sum("n").over(municipality).alias("all")
    )
    return ranked.groupBy("obec_kod").agg(
        F.sum("n").alias("n_counted"),
        F.min(F.when(2 * F.col("up_to") >= F.col("all"), F.col("flats"))).alias("p50"),
        F.min(F.when(10 * F.col("up_to") >= 9 * F.col("all"), F.col("flats"))).alias("p90"),
    )


def flat_count_drift(previous: DataFrame, buildings: DataFrame) -> DataFrame:
    """Per municipality, counted buildings and flats of the preceding load and of this one.

    The changes are truncated and limited as in the address sync's gate. A municipality that was
    never loaded before passes; one that vanished from the exports is off limit.
    """
    sides = {
        "before": previous.filter(F.col("pocet_bytu").isNotNull()),
        "after": last_per_key(buildings, "objekt_kod", ["pocet_bytu"]),
    }
    totals = [
        rows.groupBy(municipality_of_file(F.col("file_name")).alias("obec_kod")).agg(
            F.count(F.lit(1)).alias(f"n_buildings_{side}"), F.sum("pocet_bytu").cast("long").alias(f"n_flats_{side}")
        )
        for side, rows in sides.items()
    ]
    counts = [f"{what}_{side}" for what in ("n_buildings", "n_flats") for side in sides]
    both = totals[0].join(totals[1], "obec_kod", "full").select("obec_kod", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    changes = [basis_points(F.col(f"{what}_before"), F.col(f"{what}_after")) for what in ("n_buildings", "n_flats")]
    percent = [(bp.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)") for bp in changes]
    return both.select(
        "obec_kod",
        *counts,
        percent[0].alias("buildings_pct"),
        percent[1].alias("flats_pct"),
        (off_limit(changes[0]) | off_limit(changes[1])).alias("off_limit"),
    )
