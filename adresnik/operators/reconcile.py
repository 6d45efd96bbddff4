"""The register's CSV deliveries against the municipality XML exports of the same version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresnik.functions.codes import last_text, to_code
from adresnik.sources.xml_records import scan_address_xml

#: Compared columns and the XML elements that hold the same values, in the order they are reported.
SHARED_FIELDS = {
    "cislo_domovni": "ami:CisloDomovni",
    "cislo_orientacni": "ami:CisloOrientacni",
    "psc": "ami:Psc",
    "ulice_kod": "uli:Kod",
}


def exported_addresses(records: DataFrame) -> DataFrame:
    """Per delivery and address point, the last stated value of each shared field; 0 where none is."""
    stated = records.withColumns({c: last_text(F.col("xml"), element, ignore_blank=True) for c, element in SHARED_FIELDS.items()})
    points = scan_address_xml(stated, carry=("delivery", *SHARED_FIELDS))
    codes = [F.when(F.col(c).isNotNull(), to_code(F.col(c))).alias(c) for c in SHARED_FIELDS]
    # The latest position is a text, which Spark finds by sorting. Shuffled first, the rows are sorted in
    # parts of limited size, not in those of the input files.
    points = points.select("delivery", "adresa_kod", "file_name", "record_no", *codes).repartition("delivery", "adresa_kod")
    position = F.struct("file_name", "record_no")
    last = [F.coalesce(F.max_by(c, F.when(F.col(c).isNotNull(), position)), F.lit(0)).alias(c) for c in SHARED_FIELDS]
    return points.groupBy("delivery", "adresa_kod").agg(*last)


def reconcile_address_sources(published: DataFrame, records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Addresses that only one source has, and those whose shared fields disagree.

    ``deliveries`` lists the versions that both sources hold, one row for each.
    """
    both = F.broadcast(deliveries)
    listed = published.join(both, "delivery", "left_semi").select("delivery", "adresa_kod", F.struct(*SHARED_FIELDS).alias("csv"))
    exported = exported_addresses(records.join(both, "delivery", "left_semi"))
    exported = exported.select("delivery", "adresa_kod", F.struct(*SHARED_FIELDS).alias("xml"))
    matched = listed.join(exported, ["delivery", "adresa_kod"], "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"csv.{c}").eqNullSafe(F.col(f"xml.{c}")), F.lit(c)) for c in SHARED_FIELDS]))
    status = F.when(F.col("xml").isNull(), "csv_only").when(F.col("csv").isNull(), "xml_only").when(F.size(differing) > 0, "differs")
    columns = F.when(status == "differs", differing).otherwise(F.array().cast("array<string>"))
    return matched.select("delivery", "adresa_kod", status.alias("status"), columns.alias("differing_columns")).filter(
        F.col("status").isNotNull()
    )
