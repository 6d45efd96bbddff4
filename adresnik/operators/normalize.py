"""From raw address lines to the published address table and its three dimensions.

Every function is a DataFrame transformation over all deliveries at once, keyed by ``delivery``.
"First row" and "lowest address" choices are made with ``min`` over a struct whose leading fields
are the ordering, which Spark aggregates partially on the map side before the shuffle, so a hot
key (a capital city, or the code 0 of unreadable lines) is reduced locally instead of landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresnik.functions.coerce import NUMERIC_KINDS, coerce_field, convert_parts, number_parts, number_text
from adresnik.schemas import ADDRESS_COLUMNS, ADDRESS_FIELDS, PUBLISHED_ADDRESS_COLUMNS

LINE_POSITION = ["delivery", "file_name", "line_no"]


def coerce_address_lines(lines: DataFrame) -> DataFrame:
    """Typed columns from the 19 text fields; every value converts, none fails the load.

    Three projections: one regular expression per numeric field isolates its leading number,
    cheap string functions split it into sign, digits and rounding digits, and integer arithmetic
    builds the value. Spark keeps the projections apart because each step uses the previous
    one's results several times, so nothing is computed twice.
    """
    position = [F.col(c) for c in LINE_POSITION]
    first = []
    for name, kind in ADDRESS_FIELDS:
        expr = number_text(F.col(name)) if kind in NUMERIC_KINDS else coerce_field(name, kind, F.col(name))
        first.append(expr.alias(name))
    numbers = lines.select(*position, *first)
    second = []
    for name, kind in ADDRESS_FIELDS:
        if kind in NUMERIC_KINDS:
            second.extend(part.alias(f"{name}__{key}") for key, part in number_parts(F.col(name)).items())
        else:
            second.append(F.col(name))
    parts = numbers.select(*position, *second)
    third = [
        convert_parts(k, *[F.col(f"{n}__{key}") for key in ("sign", "digits", "fraction")]).alias(n)
        if k in NUMERIC_KINDS
        else F.col(n)
        for n, k in ADDRESS_FIELDS
    ]
    return parts.select(*position, *third)


def spread_lines(lines: DataFrame) -> DataFrame:
    """The same lines dealt evenly to tasks.

    A delivery's lines lie together in few files, so without this few tasks convert them all. Moving the
    short texts costs much less than converting them.
    """
    return lines.hint("rebalance")


def _first_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per ``keys``: the one smallest by ``order``; ``carry`` columns come from that row."""
    fields = order + [c for c in carry if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])


def dedup_addresses(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep, per (delivery, adresa_kod), the first line by file_name then line_no.

    ``columns`` names the fields that the caller needs beside the key (default: all). Only those are
    read, converted and shuffled: Spark can't tell which parts of the compared struct go unused.
    """
    wanted = ADDRESS_COLUMNS if columns is None else [c for c in ADDRESS_COLUMNS if c in columns or c == "adresa_kod"]
    carry = [c for c in wanted if c != "adresa_kod"]
    best = F.min(F.struct("file_name", "line_no", *carry)).alias("_best")
    return typed.groupBy("delivery", "adresa_kod").agg(best).select(
        "delivery", *[F.col(f"_best.{c}").alias(c) if c != "adresa_kod" else F.col(c) for c in wanted]
    )


def filled_street_name():
    """An empty street name takes the neighbourhood's name; a name of spaces is kept."""
    return F.when(F.col("nazev_ulice") == F.lit(""), F.col("nazev_cobce")).otherwise(F.col("nazev_ulice"))


def fill_street_name(addresses: DataFrame) -> DataFrame:
    return addresses.select(
        "delivery",
        "adresa_kod",
        "ulice_kod",
        filled_street_name().alias("nazev_ulice"),
        (F.col("nazev_ulice") == F.lit("")).alias("filled"),
    )


def normalize_addresses(addresses: DataFrame) -> DataFrame:
    """The published address table: street names filled, the four dimension names dropped.

    Addresses that carry only some of the columns keep those.
    """
    present = [c for c in PUBLISHED_ADDRESS_COLUMNS if c in addresses.columns]
    cols = [filled_street_name().alias(c) if c == "nazev_ulice" else F.col(c) for c in present]
    return addresses.select("delivery", *cols)


#: What the municipality, neighbourhood and street tables are made of.
DIMENSION_COLUMNS = ["obec_kod", "nazev_obce", "cobce_kod", "nazev_cobce", "nazev_momc", "nazev_mop", "ulice_kod", "nazev_ulice"]


def lowest_per_street(addresses: DataFrame) -> DataFrame:
    """One row per street of a neighbourhood, with its lowest address and how many addresses it has.

    Addresses stand together where all of ``DIMENSION_COLUMNS`` agree. Municipalities, neighbourhoods and streets
    are each described by their lowest address, so these few rows give the same three tables as all addresses.
    """
    return addresses.groupBy("delivery", *DIMENSION_COLUMNS).agg(
        F.min("adresa_kod").alias("adresa_kod"), F.count(F.lit(1)).alias("n_addresses")
    )


def derive_municipalities(addresses: DataFrame) -> DataFrame:
    """One row per (delivery, obec_kod), named after its lowest address."""
    out = _first_per_key(addresses, ["delivery", "obec_kod"], ["adresa_kod"], ["nazev_obce"])
    return out.select("delivery", "obec_kod", F.col("nazev_obce").alias("nazev"))


def derive_neighbourhoods(addresses: DataFrame) -> DataFrame:
    """One row per (delivery, cobce_kod); every attribute from its lowest address, never mixed."""
    carry = ["obec_kod", "nazev_cobce", "nazev_momc", "nazev_mop"]
    out = _first_per_key(addresses, ["delivery", "cobce_kod"], ["adresa_kod"], carry)
    return out.select("delivery", "cobce_kod", "obec_kod", F.col("nazev_cobce").alias("nazev"), "nazev_momc", "nazev_mop")


def derive_streets(published: DataFrame) -> DataFrame:
    """One row per (delivery, obec_kod, cobce_kod, street name) among coded streets.

    Streets are keyed by their name, not their code: a code crossing two neighbourhoods gives two
    rows, two codes sharing a name in one neighbourhood give one, which carries the code of the
    group's lowest address.
    """
    coded = published.filter(F.col("ulice_kod") > 0)
    out = _first_per_key(coded, ["delivery", "obec_kod", "cobce_kod", "nazev_ulice"], ["adresa_kod"], ["ulice_kod"])
    return out.select("delivery", "ulice_kod", "cobce_kod", "obec_kod", F.col("nazev_ulice").alias("nazev"))
