"""Version labels, archive names and the drift gate's truncated percentage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The gate's limit in basis points: more than 5.00% change in either direction rejects.
DRIFT_LIMIT_BP = 500

# Publisher archive names: the national address export, and one municipality's XML export, which a
# large municipality has in numbered parts.
ADDRESS_ARCHIVE = r"^([0-9]{8})_OB_ADR_csv\.zip$"
FLATS_ARCHIVE = r"^([0-9]{8})_OB_([0-9]+)_UKSH(?:_[0-9]+)?\.xml\.zip$"


def target_version(day: Column, override: Column | None = None) -> Column:
    """Last day of the month before ``day`` as yyyyMMdd, unless an override is given."""
    default = F.date_format(F.date_sub(F.trunc(day, "MM"), 1), "yyyyMMdd")
    return default if override is None else F.coalesce(override, default)


def version_date(version: Column) -> Column:
    return F.to_date(version, "yyyyMMdd")


def address_archive_name(version: Column) -> Column:
    return F.concat(version, F.lit("_OB_ADR_csv.zip"))


def flats_archive_name(version: Column, obec_kod: Column) -> Column:
    return F.concat(version, F.lit("_OB_"), obec_kod.cast("string"), F.lit("_UKSH.xml.zip"))


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def basis_points(n_before: Column, n_after: Column) -> Column:
    """10000 * (after - before) / before in exact integers, truncated toward zero; 0 when before is 0."""
    delta = n_after.cast("long") - n_before.cast("long")
    return F.when(n_before == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("div", delta * 10000, n_before.cast("long"))
    )


def pct_from_bp(bp: Column) -> Column:
    """Basis points as a percentage with two decimals; NULL if beyond DECIMAL(7,2)."""
    return (bp.cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(7,2)")


def off_limit(bp: Column) -> Column:
    return F.abs(bp) > F.lit(DRIFT_LIMIT_BP)
