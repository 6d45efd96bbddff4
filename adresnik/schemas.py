"""Fixed schemas of the register's raw and published tables.

Fields of the address CSV bind by position, so the order of ``ADDRESS_FIELDS`` is the file order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 19 fields of an address line, in file order, with their register types.
ADDRESS_FIELDS: list[tuple[str, str]] = [
    ("adresa_kod", "int"),
    ("obec_kod", "int"),
    ("nazev_obce", "text64"),
    ("momc_kod", "int"),
    ("nazev_momc", "text64"),
    ("mop_kod", "int"),
    ("nazev_mop", "text64"),
    ("cobce_kod", "int"),
    ("nazev_cobce", "text64"),
    ("ulice_kod", "int"),
    ("nazev_ulice", "text64"),
    ("typ_so", "text16"),
    ("cislo_domovni", "int"),
    ("cislo_orientacni", "int"),
    ("znak_cisla_orientacniho", "text4"),
    ("psc", "mediumint"),
    ("souradnice_y", "coord"),
    ("souradnice_x", "coord"),
    ("plati_od", "time"),
]

ADDRESS_COLUMNS = [name for name, _ in ADDRESS_FIELDS]

# Text field lengths (characters) of the register's VARCHAR columns.
TEXT_LIMITS = {"text64": 64, "text16": 16, "text4": 4}

# Signed ranges of the integer column types: INT and MEDIUMINT.
INT_RANGE = (-2147483648, 2147483647)
MEDIUMINT_RANGE = (-8388608, 8388607)
# Largest magnitude of DECIMAL(12,2), in hundredths.
COORD_MAX_CENTS = 999999999999

# The four name columns that move to the dimensions and leave the published address table.
DIMENSION_NAMES = ["nazev_obce", "nazev_momc", "nazev_mop", "nazev_cobce"]
PUBLISHED_ADDRESS_COLUMNS = [c for c in ADDRESS_COLUMNS if c not in DIMENSION_NAMES]
# Published address columns other than the key, the ones compared between versions.
ADDRESS_VALUE_COLUMNS = [c for c in PUBLISHED_ADDRESS_COLUMNS if c != "adresa_kod"]

_SPARK_TYPES = {
    "int": IntegerType(),
    "mediumint": IntegerType(),
    "text64": StringType(),
    "text16": StringType(),
    "text4": StringType(),
    "coord": DecimalType(12, 2),
    "time": TimestampNTZType(),
}


def _typed(name: str) -> StructField:
    kind = dict(ADDRESS_FIELDS)[name]
    return StructField(name, _SPARK_TYPES[kind], True)


RAW_ADDRESS_LINE = StructType([StructField(c, StringType(), True) for c in ADDRESS_COLUMNS])

TYPED_ADDRESS = StructType([_typed(c) for c in ADDRESS_COLUMNS])

ADRESA = StructType([_typed(c) for c in PUBLISHED_ADDRESS_COLUMNS])

OBEC = StructType([StructField("obec_kod", IntegerType()), StructField("nazev", StringType())])

COBCE = StructType(
    [
        StructField("cobce_kod", IntegerType()),
        StructField("obec_kod", IntegerType()),
        StructField("nazev", StringType()),
        StructField("nazev_momc", StringType()),
        StructField("nazev_mop", StringType()),
    ]
)

ULICE = StructType(
    [
        StructField("ulice_kod", IntegerType()),
        StructField("cobce_kod", IntegerType()),
        StructField("obec_kod", IntegerType()),
        StructField("nazev", StringType()),
    ]
)

VERSION = StructType([StructField("version", StringType()), StructField("importedAt", TimestampType())])

SNAPSHOT_TABLES = {"adresa": ADRESA, "obec": OBEC, "cobce": COBCE, "ulice": ULICE, "version": VERSION}
# Tables whose row counts the drift gate compares, in report order.
GATED_TABLES = ["adresa", "ulice", "cobce", "obec"]

LINKS = StructType([StructField("adresa_kod", IntegerType()), StructField("objekt_kod", IntegerType())])
BUILDINGS = StructType([StructField("objekt_kod", IntegerType()), StructField("pocet_bytu", ShortType())])

FLAT_COUNTS = StructType([StructField("adresa_kod", LongType()), StructField("pocet_bytu", ShortType())])

PUBLISH_LOG = StructType(
    [
        StructField("seq", LongType()),
        StructField("version", StringType()),
        StructField("imported_at", TimestampType()),
        StructField("generation", StringType()),
    ]
)

ARCHIVE_MEMBERS = StructType(
    [
        StructField("archive", StringType()),
        StructField("archive_modified", TimestampType()),
        StructField("member", StringType()),
        StructField("member_size", LongType()),
    ]
)

SYNC_STEPS = StructType(
    [
        StructField("step", IntegerType()),
        StructField("version", StringType()),
        StructField("archive", StringType()),
        StructField("status", StringType()),
        StructField("live_after", StringType()),
    ]
)

DRIFT_REPORT = StructType(
    [
        StructField("version", StringType()),
        StructField("table_name", StringType()),
        StructField("n_before", LongType()),
        StructField("n_after", LongType()),
        StructField("delta", LongType()),
        StructField("pct", DecimalType(7, 2)),
        StructField("off_limit", BooleanType()),
    ]
)
