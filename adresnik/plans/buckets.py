"""A table in buckets of neighbouring keys, of which a write replaces only those it touches.

Layout under ``root``::

    data/<write>/bucket=<number>/   the rows of one bucket as one write left them
    versions/<number>/              one file that lists each bucket with the write holding it and its checksums

Address codes of one municipality lie close together, so loading its counts touches few buckets and all
other files stay as they are. A version is published by committing its list, a single file: readers
that opened an older version keep reading it, and a write that was never listed is never read. The
checksums tell which buckets of two tables differ without reading their rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adresnik.operators.changes import changed_ranges, set_checksums
from adresnik.session import HadoopFS, written

CONTENTS = "bucket bigint, write string, n_rows bigint, checksum bigint, second_checksum bigint"


class BucketTable:
    """``width`` is the number of neighbouring keys in a bucket. A bucket too large for one task spans several files."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, width: int):
        self.spark, self.root, self.schema, self.key, self.width = spark, root.rstrip("/"), schema, key, width
        self.fs = HadoopFS(spark)

    def bucket(self) -> Column:
        return F.floor(F.col(self.key) / self.width)

    def versions(self) -> list[int]:
        """Numbers of the committed versions, oldest first."""
        folders = self.fs.list_dirs(f"{self.root}/versions")
        return [int(f) for f in folders if self.fs.exists(f"{self.root}/versions/{f}/_SUCCESS")]

    def newest(self) -> int:
        """Number of the newest version; 0 stands for the empty table before the first write."""
        return max(self.versions(), default=0)

    def contents(self, version: int | None = None) -> DataFrame:
        """Each bucket of a version, the newest if none is named, with the write that holds it, its rows and checksums."""
        version = self.newest() if version is None else version
        if not version:
            return self.spark.createDataFrame([], CONTENTS)
        return self.spark.read.schema(CONTENTS).parquet(f"{self.root}/versions/{version:012d}")

    def rows_of(self, contents: DataFrame) -> DataFrame:
        """The rows of the buckets listed. Their paths pass through the driver, as those of any file listing do."""
        paths = [f"{self.root}/data/{r['write']}/bucket={r['bucket']}" for r in contents.select("write", "bucket").collect()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        return self.rows_of(self.contents(version))

    def upsert(self, incoming: DataFrame) -> int:
        """Insert the rows of ``incoming``, one per key, or put them in the place of those with their keys.

        Returns the new version's number. Of two runs that write at once, the second one to commit fails.
        """
        base = self.newest()
        incoming = written(incoming.select(self.schema.names), "incoming-rows")
        touched = incoming.select(self.bucket().alias("bucket")).distinct()
        kept = self.rows_of(self.contents(base).join(touched, "bucket", "left_semi")).join(incoming, self.key, "left_anti")
        return self.replace(base, touched, kept.unionByName(incoming))

    def replace(self, base: int, touched: DataFrame, rows: DataFrame) -> int:
        """Put ``rows`` in the place of all that the ``touched`` buckets hold in version ``base``, as the version after it.

        All rows must belong to touched buckets. A touched bucket without rows is gone afterwards. Fails
        if that next version exists already. ``rows`` is evaluated twice, the second time for the checksums:
        that needs no listing and opening of the many new files.
        """
        write = uuid.uuid4().hex[:12]
        rows = rows.select(*self.schema.names, self.bucket().alias("bucket"))
        spread = rows.hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", self.key)
        spread.write.partitionBy("bucket").parquet(f"{self.root}/data/{write}")
        new = rows.groupBy("bucket").agg(F.count("*").alias("n_rows"), *set_checksums(self.schema.names))
        now = self.contents(base).join(touched, "bucket", "left_anti").unionByName(new.withColumn("write", F.lit(write)))
        now.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/versions/{base + 1:012d}")
        return base + 1

    def bring_up_to_date(self, source: BucketTable, by: list[str]) -> DataFrame:
        """Make this table equal to ``source`` by replacing only the ranges of rows that differ; returns these.

        A range is all rows with the same values in ``by``. Only buckets whose checksums differ are read,
        from either table. Both tables need the same buckets and columns, and no row may occur twice.
        """
        base = self.newest()
        own, others = self.contents(base), source.contents()
        sums = ["bucket", "n_rows", "checksum", "second_checksum"]
        alike = own.select(sums).intersect(others.select(sums))
        # Stored together, since several steps read them and each bucket has files of its own.
        old, new = [
            written(t.rows_of(c.join(alike, "bucket", "left_anti")), "differing-buckets") for t, c in ((self, own), (source, others))
        ]
        changed = written(changed_ranges(old, new, by), "changed-ranges")
        touched = own.select("bucket").union(others.select("bucket")).distinct().join(alike, "bucket", "left_anti")
        if not changed.isEmpty():
            self.replace(base, touched, old.join(changed, by, "left_anti").unionByName(new.join(changed, by, "left_semi")))
        return changed
