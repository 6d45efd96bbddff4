"""Reports over published address tables: summaries, directories, conflicts, outliers, samples.

All are grouped aggregations with partial (map-side) aggregation, so a municipality or postcode
holding a large share of the addresses is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adresnik.functions.versions import version_date


def municipality_summary(
    municipalities: DataFrame, per_street: DataFrame, neighbourhoods: DataFrame, streets: DataFrame
) -> DataFrame:
    """Per (delivery, municipality): name, addresses, neighbourhoods, street rows, addresses without street.

    ``per_street`` has the number of addresses, ``n_addresses``, of each street code.
    """
    keys = ["delivery", "obec_kod"]
    addresses = per_street.groupBy(*keys).agg(
        F.sum("n_addresses").alias("n_addresses"),
        F.sum(F.when(F.col("ulice_kod") == 0, F.col("n_addresses"))).alias("n_without_street"),
    )
    hoods = neighbourhoods.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_neighbourhoods"))
    street_rows = streets.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_street_rows"))
    out = municipalities.join(addresses, keys, "left").join(hoods, keys, "left").join(street_rows, keys, "left")
    counts = ["n_addresses", "n_neighbourhoods", "n_street_rows", "n_without_street"]
    return out.select(*keys, "nazev", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def street_directory(adresa: DataFrame) -> DataFrame:
    """Per (municipality, street name) of coded streets: addresses, codes, neighbourhoods, number range."""
    coded = adresa.filter(F.col("ulice_kod") > 0)
    return coded.groupBy("obec_kod", "nazev_ulice").agg(
        F.count(F.lit(1)).alias("n_addresses"),
        F.count_distinct("ulice_kod").alias("n_codes"),
        F.count_distinct("cobce_kod").alias("n_neighbourhoods"),
        F.min("cislo_domovni").alias("min_cislo_domovni"),
        F.max("cislo_domovni").alias("max_cislo_domovni"),
    )


def street_code_conflicts(published: DataFrame) -> DataFrame:
    """Codes split over several street rows, and street rows that absorb several codes."""
    coded = published.filter(F.col("ulice_kod") > 0)
    row_key = F.struct("obec_kod", "cobce_kod", "nazev_ulice")
    many_rows = (
        coded.groupBy("delivery", "ulice_kod")
        .agg(F.count_distinct(row_key).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            "delivery",
            F.lit("code_many_rows").alias("kind"),
            "ulice_kod",
            F.lit(None).cast("int").alias("obec_kod"),
            F.lit(None).cast("int").alias("cobce_kod"),
            F.lit(None).cast("string").alias("nazev"),
            "n",
        )
    )
    many_codes = (
        coded.groupBy("delivery", "obec_kod", "cobce_kod", "nazev_ulice")
        .agg(F.count_distinct("ulice_kod").alias("n"))
        .filter(F.col("n") > 1)
        .select(
            "delivery",
            F.lit("name_many_codes").alias("kind"),
            F.lit(None).cast("int").alias("ulice_kod"),
            "obec_kod",
            "cobce_kod",
            F.col("nazev_ulice").alias("nazev"),
            "n",
        )
    )
    return many_rows.unionByName(many_codes)


def neighbourhood_district_conflicts(addresses: DataFrame) -> DataFrame:
    """Neighbourhoods whose addresses name several districts or municipalities, with what is kept."""
    grouped = addresses.groupBy("delivery", "cobce_kod").agg(
        F.count_distinct("momc_kod").alias("n_districts"),
        F.count_distinct("obec_kod").alias("n_municipalities"),
        F.min(F.struct("adresa_kod", "momc_kod", "obec_kod")).alias("k"),
    )
    return grouped.filter((F.col("n_districts") > 1) | (F.col("n_municipalities") > 1)).select(
        "delivery",
        "cobce_kod",
        "n_districts",
        "n_municipalities",
        F.col("k.momc_kod").alias("kept_momc_kod"),
        F.col("k.obec_kod").alias("kept_obec_kod"),
    )


def postcode_outliers(published: DataFrame) -> DataFrame:
    """Addresses whose postcode is not the most frequent one of their neighbourhood."""
    hood = ["delivery", "cobce_kod"]
    per_psc = published.groupBy(*hood, "psc").agg(F.count(F.lit(1)).alias("n"))
    usual = per_psc.groupBy(*hood).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("psc"))).alias("u"), F.sum("n").alias("total")
    )
    usual = usual.select(
        *hood, F.col("u.psc").alias("usual_psc"), (-F.col("u.neg") / F.col("total")).cast("double").alias("share")
    )
    out = published.join(usual, hood).filter(F.col("psc") != F.col("usual_psc"))
    return out.select("delivery", "adresa_kod", "cobce_kod", "psc", "usual_psc", "share")


def postcode_summary(published: DataFrame) -> DataFrame:
    return published.groupBy("delivery", "psc").agg(
        F.count(F.lit(1)).alias("n_addresses"),
        F.count_distinct("obec_kod").alias("n_municipalities"),
        F.count_distinct("cobce_kod").alias("n_neighbourhoods"),
    )


def located(addresses: DataFrame) -> DataFrame:
    """Addresses that state a position: both coordinates are known and not zero."""
    return addresses.filter((F.col("souradnice_y") != 0) & (F.col("souradnice_x") != 0))


def municipality_extent(published: DataFrame) -> DataFrame:
    """Bounding box and mean position of located addresses (both coordinates non-zero)."""
    located = (F.col("souradnice_y") != 0) & (F.col("souradnice_x") != 0)

    def when_located(c):
        return F.when(located, F.col(c))

    return published.groupBy("delivery", "obec_kod").agg(
        F.count_if(located).alias("n_located"),
        F.min(when_located("souradnice_y")).alias("min_y"),
        F.max(when_located("souradnice_y")).alias("max_y"),
        F.min(when_located("souradnice_x")).alias("min_x"),
        F.max(when_located("souradnice_x")).alias("max_x"),
        # The exact decimal sum, divided once as doubles: independent of the order of summation.
        (F.sum(when_located("souradnice_y")).cast("double") / F.count(when_located("souradnice_y"))).alias("mean_y"),
        (F.sum(when_located("souradnice_x")).cast("double") / F.count(when_located("souradnice_x"))).alias("mean_x"),
    )


def future_dated_addresses(published: DataFrame) -> DataFrame:
    """Addresses valid only from a day after their delivery's version date."""
    days = F.datediff(F.to_date(F.col("plati_od")), version_date(F.col("delivery")))
    return published.filter(days > 0).select("delivery", "adresa_kod", "plati_od", days.alias("days_ahead"))


def approx_distinct_streets(published: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct coded street names per (delivery, municipality)."""
    coded = published.filter(F.col("ulice_kod") > 0)
    return coded.groupBy("delivery", "obec_kod").agg(
        F.approx_count_distinct("nazev_ulice", relative_sd).cast("long").alias("n_streets_est")
    )


def sample_addresses(adresa: DataFrame, per_group: int = 5, seed: int = 20260401) -> DataFrame:
    """Up to ``per_group`` addresses per municipality, each equally likely.

    Every address gets a pseudo-random rank from a seeded hash of its code, so a retried task
    draws the same sample. The top-k filter lets Spark keep only k rows per municipality in every
    task before the shuffle, so a huge municipality never travels whole.
    """
    w = Window.partitionBy("obec_kod").orderBy(F.xxhash64(F.col("adresa_kod"), F.lit(seed)), "adresa_kod")
    ranked = adresa.select(
        "obec_kod", "adresa_kod", "nazev_ulice", "cislo_domovni", "cislo_orientacni", F.row_number().over(w).alias("_r")
    )
    return ranked.filter(F.col("_r") <= per_group).drop("_r")
