"""Places stored so that a rectangle of the map opens only the files near it.

Rows are sorted along a curve that visits neighbouring places one after another, and cut into files of
bounded size. A small table beside them holds the rectangle that each file covers.

Layout under ``root``::

    places/   the rows, each file a small area of the map
    areas/    one row per file: its name, and the least and greatest of both coordinates in it
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Coordinates lie within this distance of 0; cells of 16 units then have numbers of 31 bits.
FARTHEST = 10_000_000_000
CELL = 16


class Rectangle(NamedTuple):
    """Part of the map; its borders belong to it."""

    min_y: Decimal
    max_y: Decimal
    min_x: Decimal
    max_x: Decimal


def spaced_bits(number: Column) -> Column:
    """A number of 31 bits with a zero bit put before each of its bits."""
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555),
    ):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def place_on_curve(y: Column, x: Column) -> Column:
    """Position along the curve: the bits of both cell numbers in turn, so that near positions are near places."""
    rows, columns = [F.floor((c + FARTHEST) / CELL).cast("long") for c in (y, x)]
    return F.shiftleft(spaced_bits(rows), 1).bitwiseOR(spaced_bits(columns))


class PlaceFiles:
    """``y`` and ``x`` name the coordinate columns of ``schema``, and ``key`` a column that tells rows of one place apart."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, y: str, x: str):
        self.spark, self.root, self.schema, self.key, self.y, self.x = spark, root.rstrip("/"), schema, key, y, x

    def store(self, places: DataFrame, rows_per_file: int = 100_000) -> None:
        """Write all places that have coordinates. Many rows at one place are spread over several files."""
        places = places.select(self.schema.names).dropna(subset=[self.y, self.x])
        files = -(-places.count() // rows_per_file) or 1
        ordered = places.withColumn("_curve", place_on_curve(F.col(self.y), F.col(self.x)))
        ordered = ordered.repartitionByRange(files, "_curve", self.key).sortWithinPartitions("_curve", self.key)
        ordered.drop("_curve").write.parquet(f"{self.root}/places")
        stored = self.spark.read.schema(self.schema).parquet(f"{self.root}/places")
        areas = stored.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
            F.min(self.y).alias("min_y"), F.max(self.y).alias("max_y"), F.min(self.x).alias("min_x"), F.max(self.x).alias("max_x")
        )
        areas.coalesce(1).write.parquet(f"{self.root}/areas")

    def within(self, area: Rectangle) -> DataFrame:
        """All places in a rectangle. Names of the files near it pass through the driver, as those of any listing do."""
        near = self.spark.read.parquet(f"{self.root}/areas").filter(
            (F.col("max_y") >= area.min_y) & (F.col("min_y") <= area.max_y) & (F.col("max_x") >= area.min_x) & (F.col("min_x") <= area.max_x)
        )
        paths = [f"{self.root}/places/{r['file_name']}" for r in near.select("file_name").collect()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).filter(
            F.col(self.y).between(area.min_y, area.max_y) & F.col(self.x).between(area.min_x, area.max_x)
        )
