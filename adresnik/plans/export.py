"""Delivering the published tables to a relational database for existing SQL users.

Spark's JDBC writer sends each partition over its own connection, so the copy runs in parallel;
``num_partitions`` caps how many connections the database sees at once. The target tables are
replaced; the database's own indexes are up to its owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adresnik.plans.flat_sync import FLATS_TABLE
from adresnik.plans.store import Store

# Names the tables carry in the database, as SQL users of the register know them.
EXPORTED = ["adresa", "obec", "cobce", "ulice", "version"]
FLATS_EXPORT_NAME = "adresa_pocet_bytu"


def export_jdbc(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    mode: str = "overwrite",
    num_partitions: int = 8,
    batch_size: int = 10000,
) -> dict[str, int]:
    """Write each named DataFrame to ``url``; returns the rows written per table."""
    written = {}
    for name, df in tables.items():
        options = dict(properties, numPartitions=str(num_partitions), batchsize=str(batch_size))
        df.write.jdbc(url, name, mode=mode, properties=options)
        written[name] = df.count()
    return written


def published_tables(snapshots: Store, flats: Store | None = None) -> dict[str, DataFrame]:
    """The live snapshot's five tables, plus the live flat counts when a flat store is given."""
    tables = {name: snapshots.read_live(name) for name in EXPORTED}
    if flats is not None:
        tables[FLATS_EXPORT_NAME] = flats.read_live(FLATS_TABLE)
    return tables
