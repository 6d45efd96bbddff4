"""Scans of the municipality XML exports, one row per top-level record.

Input is a DataFrame of records ``(file_name, record_no, xml)`` where ``xml`` is the whole text
of one ``vf:AdresniMisto`` (address point) or ``vf:StavebniObjekt`` (building) element. Every
extraction is a JVM regular expression over that text, so a scan is one narrow stage with no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresnik.functions.codes import SMALLINT_MAX, element_name, first_attribute, last_text, strip_id_prefix, to_code
from adresnik.session import written
from adresnik.sources.places import numbered_in_file

ADDRESS_POINT = "vf:AdresniMisto"
BUILDING = "vf:StavebniObjekt"

# The record id (first attribute) carries one of these prefixes before the numeric code.
ADDRESS_ID_PREFIX = "AD."
BUILDING_ID_PREFIX = "SO."
# Descendant elements read from the records: a building's code and its number of flats.
BUILDING_CODE = "soi:Kod"
FLAT_COUNT = "soi:PocetBytu"


def _of_element(records: DataFrame, name: str) -> DataFrame:
    # A prefix test first lets Spark skip the other record kind before any regex runs on it.
    return records.filter(F.col("xml").contains(f"<{name}") & (element_name(F.col("xml")) == F.lit(name)))


def xml_record_ids(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Element name, raw first-attribute id and numeric code of every record."""
    raw_id = first_attribute(F.col("xml"))
    return records.select(
        "file_name",
        "record_no",
        element_name(F.col("xml")).alias("element"),
        raw_id.alias("raw_id"),
        to_code(strip_id_prefix(raw_id, ADDRESS_ID_PREFIX, BUILDING_ID_PREFIX)).cast("int").alias("code"),
        *carry,
    )


def scan_address_xml(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Links (adresa_kod, objekt_kod) of address points; no building gives objekt_kod 0."""
    points = _of_element(records, ADDRESS_POINT)
    adresa = to_code(strip_id_prefix(first_attribute(F.col("xml")), ADDRESS_ID_PREFIX))
    objekt = to_code(last_text(F.col("xml"), BUILDING_CODE, ignore_blank=False))
    return points.select(
        "file_name", "record_no", adresa.cast("int").alias("adresa_kod"), objekt.cast("int").alias("objekt_kod"), *carry
    )


def scan_building_xml(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Buildings (objekt_kod, pocet_bytu) that state a flat count; 0 is a count, blank is not."""
    buildings = _of_element(records, BUILDING)
    count_text = last_text(F.col("xml"), FLAT_COUNT, ignore_blank=True)
    objekt = to_code(strip_id_prefix(first_attribute(F.col("xml")), BUILDING_ID_PREFIX))
    return (
        buildings.select(
            "file_name",
            "record_no",
            objekt.cast("int").alias("objekt_kod"),
            to_code(count_text, SMALLINT_MAX).cast("smallint").alias("pocet_bytu"),
            count_text.isNotNull().alias("_counted"),
            *carry,
        )
        .filter("_counted")
        .drop("_counted")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Links and counted buildings from one pass over the records' text.

    A link has ``adresa_kod`` and ``objekt_kod``; a building has no ``adresa_kod``, and a ``pocet_bytu``.
    """
    xml, element = F.col("xml"), element_name(F.col("xml"))
    texts = records.select(
        "file_name",
        "record_no",
        (element == F.lit(ADDRESS_POINT)).alias("_link"),
        first_attribute(xml).alias("_id"),
        F.when(element == F.lit(ADDRESS_POINT), last_text(xml, BUILDING_CODE, ignore_blank=False)).alias("_building"),
        F.when(element == F.lit(BUILDING), last_text(xml, FLAT_COUNT, ignore_blank=True)).alias("_flats"),
    )
    address_code = to_code(strip_id_prefix(F.col("_id"), ADDRESS_ID_PREFIX))
    building_code = to_code(strip_id_prefix(F.col("_id"), BUILDING_ID_PREFIX))
    return texts.filter(F.col("_link") | F.col("_flats").isNotNull()).select(
        "file_name",
        "record_no",
        F.when(F.col("_link"), address_code).cast("int").alias("adresa_kod"),
        F.when(F.col("_link"), to_code(F.col("_building"))).otherwise(building_code).cast("int").alias("objekt_kod"),
        F.when(~F.col("_link"), to_code(F.col("_flats"), SMALLINT_MAX)).cast("smallint").alias("pocet_bytu"),
    )


def links_and_buildings(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``parse_records`` as the two tables that ``scan_address_xml`` and ``scan_building_xml`` give."""
    is_link = F.col("adresa_kod").isNotNull()
    return parsed.filter(is_link).drop("pocet_bytu"), parsed.filter(~is_link).drop("adresa_kod")


def count_parsed_records(records: DataFrame) -> DataFrame:
    """Links and counted buildings extracted from each file, 0 where a file yields none."""
    element = element_name(F.col("xml"))
    counted = (element == F.lit(BUILDING)) & last_text(F.col("xml"), FLAT_COUNT, ignore_blank=True).isNotNull()
    per_file = records.groupBy("file_name").agg(
        F.count_if(element == F.lit(ADDRESS_POINT)).alias("links"), F.count_if(counted).alias("buildings")
    )
    return per_file.unpivot("file_name", ["links", "buildings"], "kind", "n_records")


def municipality_of_file(file_name):
    """The municipality code written after '_OB_' in an export's file name."""
    return F.regexp_extract(file_name, r"_OB_([0-9]+)", 1).try_cast("int")


# Every record, and every wrapper around records, is an element of the 'vf' namespace, and no
# record nests another 'vf' element, so the closing-tag prefix splits a file between records.
RECORD_DELIMITER = "</vf:"
_LAST_OPENING = r"(?s)^.*(<vf:[^\s/>]+(?:\s[^>]*)?>.*)$"


def read_xml_records(
    spark, paths, elements: tuple[str, ...] = (ADDRESS_POINT, BUILDING), check_complete: bool = True, names: str = "*"
) -> DataFrame:
    """Top-level records of XML export files as (file_name, record_no, xml); of folders, the files called like ``names``.

    The text source splits each file at ``</vf:`` (a split boundary inside a record is handled by
    the reader), so a large file is parsed by many tasks. Each piece holds the opening part of at
    most one record, which is completed with its closing tag. The records are stored once in the
    order read; how many the earlier splits of a file hold then gives each its number.

    With ``check_complete`` a cut file fails the read instead of loading silently: every piece
    that opens an element must be followed by a piece that starts by closing that element, and
    the last piece of a file must close its root.
    """
    opened = F.regexp_extract(F.col("value"), _LAST_OPENING, 1)
    pieces = spark.read.option("lineSep", RECORD_DELIMITER).option("pathGlobFilter", names).text(paths).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        opened.alias("_open"),
        F.regexp_extract(F.col("value"), r"^([^\s/>]+)>", 1).alias("_closes"),
    )
    pieces = pieces.withColumn("_el", F.regexp_extract("_open", r"^<([^\s/>]+)", 1))
    at = F.monotonically_increasing_id().alias("at")
    if check_complete:
        tags = written(pieces.select("file_name", "split", at, "_el", "_closes"), "xml-tags")
        _check_complete(numbered_in_file(tags, "file_name", "_piece"), elements)
    xml = F.concat("_open", F.lit("</"), "_el", F.lit(">")).alias("xml")
    records = written(pieces.filter(F.col("_el").isin(list(elements))).select("file_name", "split", at, xml), "xml-records")
    return numbered_in_file(records, "file_name", "record_no").select("file_name", "record_no", "xml")


def _check_complete(pieces: DataFrame, elements: tuple[str, ...]) -> None:
    """Raise when a record or a file was cut: compares each piece with the next one of its file."""
    following = pieces.select(
        "file_name", (F.col("_piece") - 1).alias("_piece"), F.col("_closes").alias("_next_closes")
    )
    paired = pieces.join(following, ["file_name", "_piece"], "left")
    unclosed = paired.filter(
        (F.col("_el") != F.lit(""))
        & (F.col("_next_closes").isNull() | (F.concat(F.lit("vf:"), F.col("_next_closes")) != F.col("_el")))
    )
    last = pieces.groupBy("file_name").agg(F.max("_piece").alias("_piece"))
    ends_early = pieces.join(last, ["file_name", "_piece"]).filter(
        (F.col("_el") != F.lit(""))
        | (F.col("_closes") == F.lit(""))
        | F.concat(F.lit("vf:"), F.col("_closes")).isin(list(elements))
    )
    # One name per damaged file: the list is as long as the number of files, not of records.
    bad = sorted(r["file_name"] for r in unclosed.select("file_name").union(ends_early.select("file_name")).distinct().collect())
    if bad:
        raise ValueError("XML export cut short: " + ", ".join(bad))
