"""Headerless two-column extracts of links and buildings, an alternative input to the flat-count join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresnik.schemas import BUILDINGS, LINKS


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lines 'adresa_kod,objekt_kod'."""
    return spark.read.schema(LINKS).option("header", "false").csv(path)


def read_buildings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lines 'objekt_kod,pocet_bytu'."""
    return spark.read.schema(BUILDINGS).option("header", "false").csv(path)


def scan_pair_csv(spark: SparkSession, links_path: str, buildings_path: str) -> DataFrame:
    """Both extracts as (kind, first, second)."""
    links = read_links_csv(spark, links_path).select(
        F.lit("links").alias("kind"), F.col("adresa_kod").alias("first"), F.col("objekt_kod").alias("second")
    )
    buildings = read_buildings_csv(spark, buildings_path).select(
        F.lit("buildings").alias("kind"),
        F.col("objekt_kod").alias("first"),
        F.col("pocet_bytu").cast("int").alias("second"),
    )
    return links.unionByName(buildings)
