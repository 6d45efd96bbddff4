"""The landing folder: which publisher archives arrived, what they hold, and what is pending.

A listing has one row per archive entry: ``(archive, archive_modified, member, member_size)``,
with a NULL member for a file that is not a ZIP. ``list_landing`` builds such a listing from
real files; the other functions only need the listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresnik.functions.versions import (
    ADDRESS_ARCHIVE,
    FLATS_ARCHIVE,
    address_archive_name,
    base_name,
    flats_archive_name,
    target_version,
)

CSV_FOLDER = "CSV/"


def select_deliveries(listing: DataFrame) -> DataFrame:
    """Publisher archives with kind ('address' or 'flats'), version, municipality and arrival."""
    name = base_name(F.col("archive"))
    is_address = name.rlike(ADDRESS_ARCHIVE)
    is_flats = name.rlike(FLATS_ARCHIVE)
    archives = listing.filter(is_address | is_flats).groupBy("archive").agg(F.max("archive_modified").alias("arrived"))
    name = base_name(F.col("archive"))
    address = name.rlike(ADDRESS_ARCHIVE)
    return archives.select(
        "archive",
        F.when(address, F.lit("address")).otherwise(F.lit("flats")).alias("kind"),
        F.when(address, F.regexp_extract(name, ADDRESS_ARCHIVE, 1))
        .otherwise(F.regexp_extract(name, FLATS_ARCHIVE, 1))
        .alias("version"),
        F.when(~address, F.regexp_extract(name, FLATS_ARCHIVE, 2).try_cast("int")).alias("obec_kod"),
        "arrived",
    )


def live_version(publish_log: DataFrame) -> DataFrame:
    """One row (version) of the log's largest seq; no row for an empty log."""
    return publish_log.select(F.max_by("version", "seq").alias("live")).filter(F.col("live").isNotNull())


def pending_deliveries(listing: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Address archives whose version is not the live one (equality only: older ones are pending)."""
    address = select_deliveries(listing).filter(F.col("kind") == F.lit("address"))
    live = live_version(publish_log)
    # The live version is one row, so this is a broadcast anti-join against a single value.
    pending = address.join(F.broadcast(live), address["version"] == live["live"], "left_anti")
    return pending.select("archive", "version", "arrived")


def csv_member_counts(listing: DataFrame) -> DataFrame:
    """Per archive: distinct files under CSV/ (directory entries excluded, empty files counted)."""
    is_file = F.col("member").startswith(CSV_FOLDER) & ~F.col("member").endswith("/")
    return listing.groupBy("archive").agg(F.count_distinct(F.when(is_file, F.col("member"))).alias("n_files"))


def count_delivery_files(listing: DataFrame) -> DataFrame:
    """Files under CSV/ in each address archive; an archive without any is an empty delivery."""
    address = select_deliveries(listing).filter(F.col("kind") == F.lit("address"))
    counts = address.join(csv_member_counts(listing), "archive", "left")
    n_files = F.coalesce(F.col("n_files"), F.lit(0)).cast("long")
    return counts.select("archive", "version", n_files.alias("n_files"), (n_files == 0).alias("is_empty"))


def current_version(publish_log: DataFrame) -> DataFrame:
    """The live (largest seq) and previous (second largest) log rows with their roles."""
    ranked = publish_log.select(
        "seq", "version", "imported_at", F.row_number().over(Window.orderBy(F.desc("seq"))).alias("r")
    )
    # The window runs over the publish log, a table of one row per monthly publication.
    top = ranked.filter(F.col("r") <= 2)
    role = F.when(F.col("r") == 1, F.lit("live")).otherwise(F.lit("previous"))
    return top.select(role.alias("role"), "seq", "version", "imported_at")


def utc_date(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def target_versions(listing: DataFrame) -> DataFrame:
    """For each UTC arrival date, the default version a run on that day fetches."""
    days = listing.select(utc_date(F.col("archive_modified")).alias("day")).distinct()
    return days.select("day", target_version(F.col("day")).alias("version"))


def delivery_names(typed_lines: DataFrame) -> DataFrame:
    """The address and municipality archive names for each (delivery, obec_kod)."""
    pairs = typed_lines.select("delivery", "obec_kod").distinct()
    return pairs.select(
        "delivery",
        "obec_kod",
        address_archive_name(F.col("delivery")).alias("address_name"),
        flats_archive_name(F.col("delivery"), F.col("obec_kod")).alias("flats_name"),
    )


def list_landing(spark: SparkSession, landing: str) -> DataFrame:
    """A listing of real files in a landing folder, one row per file, members left NULL.

    Reads only file metadata (path, modification time, length), never the content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    return files.select(
        F.col("path").alias("archive"),
        F.col("modificationTime").alias("archive_modified"),
        F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("long").alias("member_size"),
    )
