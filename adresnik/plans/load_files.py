"""Tables as delimited text files, for a relational database's own file loader.

Fields are joined by semicolons and never quoted. A backslash precedes each backslash, semicolon and line
feed inside a text; a null is ``\\N``, an empty text is nothing.

Layout under ``root``::

    exports/<name>/<table>/part=<number>/   one UTF-8 file, its first line the column names
    complete/<number>/                      one line with the name of an export that is complete

The export listed last is the current one. An export is listed when all its files are written, so an
earlier one stays current until then, and its files stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from adresnik.session import HadoopFS, written

SEPARATOR = ";"
NULL = "\\N"


def field_text(field: StructField) -> Column:
    """A column as the text that stands for it in a line."""
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        text = F.regexp_replace(text, r"([\\;\n])", r"\\$1")
    elif isinstance(field.dataType, TimestampNTZType):
        text = F.substring(text, 1, len("2000-01-01 00:00:00"))
    return F.coalesce(text, F.lit(NULL))


def table_lines(table: DataFrame) -> DataFrame:
    return table.select(F.concat_ws(SEPARATOR, *[field_text(f) for f in table.schema.fields]).alias("line"))


class LoadFiles:
    """A folder of exports, of which the newest complete one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.fs = spark, root.rstrip("/"), HadoopFS(spark)

    def complete(self) -> list[str]:
        """Numbers of the complete exports, oldest first."""
        listed = self.fs.list_dirs(f"{self.root}/complete")
        return [n for n in listed if self.fs.exists(f"{self.root}/complete/{n}/_SUCCESS")]

    def current(self) -> str | None:
        """Folder of the current export; None before the first."""
        known = self.complete()
        return f"{self.root}/exports/{self.spark.read.text(f'{self.root}/complete/{known[-1]}').first()[0]}" if known else None

    def export(self, tables: dict[str, DataFrame], rows_per_file: int = 1_000_000) -> DataFrame:
        """Write all tables and make this export the current one; returns (table_name, line) of every row.

        Lines are dealt to files by their hash, about ``rows_per_file`` to each. Of two exports that end
        at once, the second one fails.
        """
        number = int(max(self.complete(), default="0")) + 1
        name = uuid.uuid4().hex[:12]
        exported = []
        for table_name, table in tables.items():
            lines = written(table_lines(table), f"{table_name}-lines")
            files = -(-lines.count() // rows_per_file) or 1
            rows = lines.select(F.pmod(F.xxhash64("line"), F.lit(files)).alias("part"), F.lit(1).alias("place"), "line")
            header = self.spark.range(files).select(F.col("id").alias("part"), F.lit(0).alias("place"), F.lit(SEPARATOR.join(table.columns)).alias("line"))
            sorted_rows = header.union(rows).repartition("part").sortWithinPartitions("part", "place", "line")
            sorted_rows.select("part", "line").write.partitionBy("part").text(f"{self.root}/exports/{name}/{table_name}")
            exported.append(lines.select(F.lit(table_name).alias("table_name"), "line"))
        listing = self.spark.createDataFrame([(name,)], "name string").coalesce(1)
        listing.write.mode("errorifexists").text(f"{self.root}/complete/{number:012d}")
        result = exported[0]
        for lines in exported[1:]:
            result = result.union(lines)
        return result
