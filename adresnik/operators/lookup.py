"""Address lookups: list a municipality, or search it by street name and house numbers.

The three search flavours differ only in how a request's street name meets the register's:
exactly (bytes), in a normal form (case, accents, Unicode form and trailing space ignored), or in
that normal form within one edit. All are equi-joins; the tolerant one joins on deletion variants
so it never pairs every request with every street of a municipality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresnik.functions.streets import deletion_variants, street_key, text_key
from adresnik.operators.normalize import filled_street_name
from adresnik.operators.ranking import rank_within

LOOKUP_ORDER = ["nazev_ulice", "cislo_domovni", "cislo_orientacni", "adresa_kod"]
RESULT_COLUMNS = ["adresa_kod", "nazev_ulice", "cislo_domovni", "cislo_orientacni", "pocet_bytu"]


def filter_municipality(adresa: DataFrame, obec_kod: int) -> DataFrame:
    return adresa.filter(F.col("obec_kod") == F.lit(obec_kod))


def filter_street_numbers(adresa: DataFrame, pairs: list[tuple[str, list[int]]]) -> DataFrame:
    """Addresses on any of the (street, house numbers) pairs, for a hand-written search."""
    cond = F.lit(False)
    for street, numbers in pairs:
        cond = cond | ((F.col("nazev_ulice") == F.lit(street)) & F.col("cislo_domovni").isin(list(numbers)))
    return adresa.filter(cond)


def with_flat_counts(adresa: DataFrame, flats: DataFrame) -> DataFrame:
    """Every address, with the flat count of its row in ``flats`` or NULL."""
    counts = flats.select(F.col("adresa_kod").alias("_k"), "pocet_bytu")
    joined = adresa.join(counts, F.col("adresa_kod").cast("long") == F.col("_k"), "left")
    return joined.drop("_k")


def sort_addresses(df: DataFrame) -> DataFrame:
    """Lookup order: street name (bytes), house number, number within the street, then code."""
    return df.orderBy(*LOOKUP_ORDER)


def lookup_addresses(
    adresa: DataFrame, flats: DataFrame, obec_kod: int, street_numbers: list[tuple[str, list[int]]] | None = None
) -> DataFrame:
    """List one municipality, or search it for (street, house numbers) pairs, with flat counts, sorted.

    The municipality filter reaches the Parquet scan of a published address table, whose layout
    keeps each municipality's rows together.
    """
    rows = filter_municipality(adresa, obec_kod)
    if street_numbers:
        rows = filter_street_numbers(rows, street_numbers)
    return sort_addresses(with_flat_counts(rows, flats).select(*RESULT_COLUMNS))


def list_municipality_addresses(adresa: DataFrame, flats: DataFrame) -> DataFrame:
    """All addresses with flat counts, positioned within their municipality in lookup order."""
    rows = with_flat_counts(adresa, flats).select("obec_kod", *RESULT_COLUMNS)
    return rank_within(rows, ["obec_kod"], LOOKUP_ORDER)


def _request_numbers(requests: DataFrame, name_col: str) -> DataFrame:
    """(request_id, obec_kod, name, cislo_domovni) for every requested house number."""
    return (
        requests.filter(F.col(name_col).isNotNull() & (F.size("cisla_domovni") > 0))
        .select(
            "request_id",
            F.col("obec_kod").cast("long").alias("obec_kod"),
            F.col(name_col).alias("_name"),
            F.explode("cisla_domovni").alias("cislo_domovni"),
        )
        .filter(F.col("cislo_domovni").isNotNull())
        .distinct()
    )


def rank_in_request(rows: DataFrame) -> DataFrame:
    """Positions within each request in lookup order.

    A request's matches are bounded by what it names (a few streets and house numbers), so a
    window per request is small; listings of whole municipalities use ``rank_within`` instead.
    """
    order = Window.partitionBy("request_id").orderBy(*LOOKUP_ORDER)
    return rows.withColumn("position", F.row_number().over(order))


def flats_of(flats, keys: DataFrame) -> DataFrame:
    """``flats`` is a flat-count table, or a function giving the flat counts of the addresses in ``keys``."""
    return flats(keys) if callable(flats) else flats


def _answer(matches: DataFrame, adresa: DataFrame, flats, extra: list[str]) -> DataFrame:
    found = matches.join(adresa, "adresa_kod")
    rows = with_flat_counts(found, flats_of(flats, matches.select("adresa_kod")))
    return rank_in_request(rows.select("request_id", *RESULT_COLUMNS, *extra))


def exact_matches(requests: DataFrame, adresa: DataFrame) -> DataFrame:
    """(request_id, adresa_kod) where municipality, exact street name and house number agree."""
    wanted = _request_numbers(requests, "nazev_ulice")
    keys = adresa.select("adresa_kod", "obec_kod", F.col("nazev_ulice").alias("_name"), "cislo_domovni")
    return wanted.join(keys, ["obec_kod", "_name", "cislo_domovni"]).select("request_id", "adresa_kod").distinct()


def street_suggestions(adresa: DataFrame, limit: int = 10) -> DataFrame:
    """For every beginning of a street name, the streets with most addresses: (prefix, position, obec_kod, nazev_ulice, n_addresses).

    A street is all coded addresses of a municipality whose street names agree but for case, accents and spaces
    at the end; it shows its most frequent name. Ties go to the first street in binary order, then to the smallest
    municipality code. Each task keeps only the best streets of a prefix, so prefixes of one letter stay cheap.
    """
    named = adresa.filter("ulice_kod > 0").groupBy("obec_kod", "nazev_ulice").agg(F.count("*").alias("n"))
    keys = named.select("nazev_ulice").distinct().withColumn("street", street_key(F.col("nazev_ulice")))
    streets = named.join(keys, "nazev_ulice").groupBy("obec_kod", "street").agg(
        F.sum("n").alias("n_addresses"), F.min(F.struct(-F.col("n"), "nazev_ulice")).getField("nazev_ulice").alias("nazev_ulice")
    )
    lengths = F.sequence(F.lit(1), F.length("street"))
    prefixes = streets.filter(F.length("street") > 0).select(
        F.explode(F.transform(lengths, lambda n: F.substring(F.col("street"), F.lit(1), n))).alias("prefix"), "*"
    )
    best = Window.partitionBy("prefix").orderBy(F.desc("n_addresses"), "street", "obec_kod")
    ranked = prefixes.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= limit)
    return ranked.select("prefix", "position", "obec_kod", "nazev_ulice", "n_addresses")


def search_as_of_request(requests: DataFrame, snapshots: DataFrame, intervals: DataFrame) -> DataFrame:
    """Addresses that each request matched in the snapshot live when it was sent.

    ``snapshots`` holds the published addresses of several versions (``delivery``), ``intervals`` the time from
    and until which each was live, in microseconds: a few rows a month, so they are broadcast.
    """
    sent = F.unix_micros("requested_at")
    live = (sent >= F.col("valid_from")) & (F.col("valid_to").isNull() | (sent < F.col("valid_to")))
    dated = requests.join(F.broadcast(intervals), live)
    wanted = _request_numbers(dated.withColumn("request_id", F.struct("request_id", "version")), "nazev_ulice")
    wanted = wanted.select("request_id.*", "obec_kod", "_name", "cislo_domovni")
    keys = snapshots.select(
        F.col("delivery").alias("version"), "obec_kod", F.col("nazev_ulice").alias("_name"), "cislo_domovni", "adresa_kod", "cislo_orientacni"
    )
    found = wanted.join(keys, ["version", "obec_kod", "_name", "cislo_domovni"])
    return found.select("request_id", "version", "adresa_kod", F.col("_name").alias("nazev_ulice"), "cislo_domovni", "cislo_orientacni").distinct()


def search_addresses(requests: DataFrame, adresa: DataFrame, flats: DataFrame) -> DataFrame:
    """Addresses whose municipality, exact street name and house number a request asks for."""
    return _answer(exact_matches(requests, adresa), adresa, flats, [])


def street_keys(adresa: DataFrame) -> DataFrame:
    """Normal-form key of each distinct (municipality, street name); the UDF sees each name once."""
    names = adresa.select("obec_kod", "nazev_ulice").distinct()
    return names.select("obec_kod", "nazev_ulice", street_key(F.col("nazev_ulice")).alias("_key"))


def _keyed_requests(requests: DataFrame) -> DataFrame:
    names = requests.select(F.col("nazev_ulice").alias("_raw")).filter(F.col("_raw").isNotNull()).distinct()
    keyed = names.select("_raw", street_key(F.col("_raw")).alias("_req_key"))
    return requests.join(keyed, requests["nazev_ulice"] == keyed["_raw"]).drop("_raw")


def normalized_matches(requests: DataFrame, adresa: DataFrame) -> DataFrame:
    """As ``exact_matches``, comparing street names in their normal form."""
    wanted = _request_numbers(_keyed_requests(requests), "_req_key")
    streets = street_keys(adresa)
    keyed = adresa.select("adresa_kod", "obec_kod", "nazev_ulice", "cislo_domovni").join(
        streets, ["obec_kod", "nazev_ulice"]
    )
    return (
        wanted.join(keyed.withColumnRenamed("_key", "_name"), ["obec_kod", "_name", "cislo_domovni"])
        .select("request_id", "adresa_kod")
        .distinct()
    )


def normalized_street_search(requests: DataFrame, adresa: DataFrame, flats: DataFrame) -> DataFrame:
    """As the exact search, comparing street names in their normal form."""
    return _answer(normalized_matches(requests, adresa), adresa, flats, [])


def fuzzy_matches(requests: DataFrame, adresa: DataFrame) -> DataFrame:
    """As ``normalized_matches``, within one edit of the street name, with the smallest ``distance``."""
    keyed = _keyed_requests(requests)
    req_names = keyed.select(F.col("obec_kod").cast("long").alias("obec_kod"), "_req_key").distinct()
    streets = street_keys(adresa)
    req_variants = req_names.select("obec_kod", "_req_key", F.explode(deletion_variants(F.col("_req_key"))).alias("_v"))
    street_variants = streets.select(
        "obec_kod", "nazev_ulice", "_key", F.explode(deletion_variants(F.col("_key"))).alias("_v")
    )
    pairs = req_variants.join(street_variants, ["obec_kod", "_v"]).select("obec_kod", "_req_key", "nazev_ulice", "_key")
    pairs = pairs.distinct().withColumn("distance", F.levenshtein("_req_key", "_key", 1))
    close = pairs.filter(F.col("distance") >= 0).select("obec_kod", "_req_key", "nazev_ulice", "distance")
    wanted = _request_numbers(keyed, "_req_key")
    candidates = wanted.join(close.withColumnRenamed("_req_key", "_name"), ["obec_kod", "_name"])
    located = adresa.select("adresa_kod", "obec_kod", "nazev_ulice", "cislo_domovni")
    return (
        candidates.join(located, ["obec_kod", "nazev_ulice", "cislo_domovni"])
        .groupBy("request_id", "adresa_kod")
        .agg(F.min("distance").cast("int").alias("distance"))
    )


def fuzzy_street_search(requests: DataFrame, adresa: DataFrame, flats: DataFrame) -> DataFrame:
    """As the normalised search, tolerating one inserted, deleted or substituted character."""
    return _answer(fuzzy_matches(requests, adresa), adresa, flats, ["distance"])


def request_hit_rates(requests: DataFrame, exact: DataFrame, normalized: DataFrame, fuzzy: DataFrame) -> DataFrame:
    """Per request: rows, distinct (street, number) pairs asked, and the matches of each search."""
    pairs = (
        requests.filter(F.col("nazev_ulice").isNotNull())
        .select("request_id", "nazev_ulice", F.explode("cisla_domovni").alias("n"))
        .filter(F.col("n").isNotNull())
        .groupBy("request_id")
        .agg(F.count_distinct("nazev_ulice", "n").alias("n_pairs"))
    )
    base = requests.groupBy("request_id").agg(
        F.min("requested_at").alias("requested_at"), F.min("obec_kod").alias("obec_kod"), F.count(F.lit(1)).alias("n_rows")
    )
    out = base.join(pairs, "request_id", "left")
    for name, df in (("n_exact", exact), ("n_normalized", normalized), ("n_fuzzy", fuzzy)):
        out = out.join(df.groupBy("request_id").agg(F.count(F.lit(1)).alias(name)), "request_id", "left")
    return out.select(
        "request_id",
        "requested_at",
        "obec_kod",
        "n_rows",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_pairs", "n_exact", "n_normalized", "n_fuzzy")],
    )


def address_text() -> Column:
    """An address as people write it: street, house number, postcode and municipality."""
    within_street = F.when(
        F.col("cislo_orientacni") != 0, F.concat(F.lit("/"), "cislo_orientacni", "znak_cisla_orientacniho")
    ).otherwise(F.lit(""))
    return F.concat(
        filled_street_name(), F.lit(" "), "cislo_domovni", within_street, F.lit(", "), "psc", F.lit(" "), "nazev_obce"
    )


def geocode(listed: DataFrame, register: DataFrame) -> DataFrame:
    """Each row of ``listed`` with the number of register addresses whose text matches, and the first one.

    Both sides have the key that ``text_key`` makes of an ``address_text``. The register is reduced to
    one row per key first, so that a text shared by very many rows joins a single one.
    """
    first = F.min(F.struct("adresa_kod", "souradnice_y", "souradnice_x"))
    known = register.groupBy("key").agg(F.count(F.lit(1)).alias("n"), first.alias("first"))
    return listed.join(known, "key", "left").select(
        *[c for c in ("delivery", "adresa_kod", "address_text") if c in listed.columns],
        F.coalesce("n", F.lit(0)).alias("n_matches"),
        F.col("first.adresa_kod").alias("match_kod"),
        "first.souradnice_y",
        "first.souradnice_x",
    )


def with_text_key(addresses: DataFrame) -> DataFrame:
    """Deduplicated addresses with their text and its key; both names and numbers must be present."""
    texts = addresses.select("delivery", "adresa_kod", "souradnice_y", "souradnice_x", address_text().alias("address_text"))
    return texts.withColumn("key", text_key(F.col("address_text")))
