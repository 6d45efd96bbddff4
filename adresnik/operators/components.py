"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresnik.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with the smallest node of its component, as (node, component).

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are. Each step is an aggregation and a join, so a node
    with very many neighbours is never gathered in one place. The number of rounds grows with the
    logarithm of the longest path.
    """
    links = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links"
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
        links = written(smaller.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_distinct("b"),
        ).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
