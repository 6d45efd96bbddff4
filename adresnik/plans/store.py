"""Versioned tables on plain Parquet: immutable generations plus an append-only publish log.

Layout under ``root``::

    generations/<generation>/<table>/   one folder of Parquet files per table, written once
    log/<seq>-<token>/                  one committed one-row file per publication

Publishing is one append of one log row, committed by a single file rename, so a reader sees the
old or the new live generation, whole, never a mix. Live is the row with the largest ``seq``,
previous the one before. A generation that was written but never logged is never read as live.
Nothing is overwritten: a rewrite of a table goes to a new generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adresnik.schemas import PUBLISH_LOG
from adresnik.session import HadoopFS

LOG_COLUMNS = [f.name for f in PUBLISH_LOG.fields]


class Store:
    """A folder of table generations and its publish log."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.fs = HadoopFS(spark)
        self._written: set[str] = set()

    # -- paths -------------------------------------------------------------------------------

    def generation_path(self, generation: str, table: str | None = None) -> str:
        base = f"{self.root}/generations/{generation}"
        return base if table is None else f"{base}/{table}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    # -- log ---------------------------------------------------------------------------------

    def read_log(self) -> DataFrame:
        """Every committed log row (seq, version, imported_at, generation, source)."""
        schema = StructType(list(PUBLISH_LOG.fields)).add("source", "string")
        if not self.fs.list_dirs(self.log_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.log_path}/*")

    def log_rows(self) -> list:
        """The log on the driver; it holds one row per monthly publication."""
        return sorted(self.read_log().collect(), key=lambda r: r["seq"])

    def seed(self, publish_log: DataFrame) -> None:
        """Start an empty store's log from an existing publish log."""
        if self.fs.list_dirs(self.log_path):
            return
        rows = publish_log.select(*LOG_COLUMNS, F.lit(None).cast("string").alias("source"))
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.log_path}/seed-{uuid.uuid4().hex[:8]}")

    def live(self):
        rows = self.log_rows()
        return rows[-1] if rows else None

    def published_sources(self) -> set[str]:
        return {r["source"] for r in self.log_rows() if r["source"]}

    def append_log(self, version: str, generation: str, source: str | None = None) -> int:
        """Publish ``generation`` as ``version``: one atomic append of one log row.

        The entry is named by its number alone, so of two runs that publish at once the second fails.
        """
        if self.folder_of(generation) is None:
            self.mark_complete(generation)
        rows = self.log_rows()
        seq = (rows[-1]["seq"] + 1) if rows else 1
        imported_at = F.current_timestamp()
        if rows:
            # Clocks differ between machines; the log's times never run backwards.
            imported_at = F.greatest(imported_at, F.lit(rows[-1]["imported_at"]).cast("timestamp"))
        entry = self.spark.range(1).select(
            F.lit(seq).cast("long").alias("seq"),
            F.lit(version).alias("version"),
            imported_at.alias("imported_at"),
            F.lit(generation).alias("generation"),
            F.lit(source).cast("string").alias("source"),
        )
        entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.log_path}/{seq:012d}")
        return seq

    def rollback(self) -> int | None:
        """Make the previous generation live again by one log append; no table is written.

        The withdrawn generation becomes the previous one, so a second rollback restores it. Returns
        None, and changes nothing, when there is no previous generation or its tables are not here.
        """
        rows = self.log_rows()
        if len(rows) < 2 or self.folder_of(rows[-2]["generation"]) is None:
            return None
        return self.append_log(rows[-2]["version"], rows[-2]["generation"])

    # -- generations -------------------------------------------------------------------------

    def new_generation(self) -> str:
        return f"g-{uuid.uuid4().hex[:12]}"

    def write_table(self, generation: str, table: str, df: DataFrame) -> None:
        """Write one table of a generation with its fixed schema; never overwrites."""
        schema = self.schemas[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out.write.mode("errorifexists").parquet(self.generation_path(generation, table))
        self._written.add(generation)

    def mark_complete(self, generation: str, folder: str | None = None) -> None:
        """State that all tables of a generation are written, in its own folder or in another's."""
        self.fs.write_text(f"{self.root}/complete/{generation}", folder or generation)

    def folder_of(self, generation: str) -> str | None:
        """The folder that holds a complete generation; None while it is unfinished or unknown."""
        marker = f"{self.root}/complete/{generation}"
        return self.spark.read.text(marker).first()[0] if self.fs.exists(marker) else None

    def has_table(self, generation: str, table: str) -> bool:
        folder = self.folder_of(generation)
        return folder is not None and self.fs.exists(self.generation_path(folder, table))

    def read_table(self, generation: str | None, table: str) -> DataFrame:
        """A generation's table, or an empty one when the generation was never completed here.

        A table missing from a complete generation is an error.
        """
        schema = self.schemas[table]
        folder = self.folder_of(generation) if generation is not None else None
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.generation_path(folder, table))

    def count_table(self, generation: str | None, table: str) -> int:
        return self.read_table(generation, table).count()

    def read_live(self, table: str) -> DataFrame:
        """The live generation's table, resolved once from the log."""
        live = self.live()
        return self.read_table(live["generation"] if live else None, table)

    def retire(self) -> None:
        """Drop generations this store wrote in this run that are neither live nor previous."""
        rows = self.log_rows()
        keep = {self.folder_of(r["generation"]) for r in rows[-2:]}
        for generation in sorted(self._written - keep):
            self.fs.delete(self.generation_path(generation))
            self._written.discard(generation)


def with_roles(log: DataFrame) -> DataFrame:
    """Log rows with role 'live' (largest seq), 'previous' (second) or 'retired'."""
    # The publish log has one row per publication, so one window over it is small.
    r = F.row_number().over(Window.orderBy(F.desc("seq")))
    role = F.when(r == 1, F.lit("live")).when(r == 2, F.lit("previous")).otherwise(F.lit("retired"))
    return log.select(*LOG_COLUMNS, role.alias("role"))


def read_or_empty(store: Store, table: str) -> DataFrame:
    """The live generation's table, or an empty one with its schema before the first publication."""
    return store.read_live(table)
