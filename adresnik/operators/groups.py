"""Address codes that state the same place, directly or through other codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresnik.functions.streets import street_key
from adresnik.operators.components import connected_components
from adresnik.operators.flats import NO_BUILDING, last_per_key


def same_place_groups(adresa: DataFrame, links: DataFrame, buildings: DataFrame) -> DataFrame:
    """(adresa_kod, place_kod, n_codes): addresses that state one place, through any chain of matches.

    Two addresses match if their last links name the same building, out of ``buildings``, or if municipality,
    number type, numbers and letter are equal and so are the street names but for case, accents and spaces at
    the end. Addresses without a house number match only by building. ``place_kod`` is the group's smallest code.
    """
    known = buildings.select("objekt_kod").distinct()
    by_building = last_per_key(links, "adresa_kod", ["objekt_kod"]).filter(F.col("objekt_kod") != NO_BUILDING).join(known, "objekt_kod", "left_semi")
    by_building = by_building.join(adresa.select("adresa_kod"), "adresa_kod", "left_semi").select("adresa_kod", F.struct("objekt_kod").alias("place"))
    names = adresa.select("nazev_ulice").distinct().withColumn("street", street_key(F.col("nazev_ulice")))
    parts = ["obec_kod", "typ_so", "cislo_domovni", "cislo_orientacni", "znak_cisla_orientacniho", "street"]
    by_text = adresa.filter("cislo_domovni != 0").join(names, "nazev_ulice").select("adresa_kod", F.struct(*parts).alias("place"))
    # Within a place every address is linked to the smallest code, so a place of n addresses has n links.
    stars = []
    for places in (by_building, by_text):
        first = places.groupBy("place").agg(F.min("adresa_kod").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
        stars.append(places.join(first, "place").select(F.col("adresa_kod").alias("a"), "b"))
    groups = connected_components(stars[0].unionByName(stars[1]))
    placed = adresa.select("adresa_kod").join(groups, F.col("adresa_kod") == F.col("node"), "left")
    placed = placed.select("adresa_kod", F.coalesce("component", "adresa_kod").alias("place_kod"))
    return placed.join(placed.groupBy("place_kod").agg(F.count("*").alias("n_codes")), "place_kod").select("adresa_kod", "place_kod", "n_codes")
