"""Properties that matter at scale: hot groups stay distributed, and failed publishing changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from adresnik.operators.ranking import rank_within
from adresnik.plans.store import Store
from adresnik.schemas import PUBLISH_LOG, SNAPSHOT_TABLES


def test_hot_group_is_ranked_across_partitions(spark):
    # Made-up rows: one municipality holds a third of them, the rest spread over many small ones.
    rows = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).alias("obec_kod"),
        (F.col("id") * 7919 % 30011).alias("k"),
        F.col("id").alias("adresa_kod"),
    )
    ranked = rank_within(rows, ["obec_kod"], ["k", "adresa_kod"], partitions=8)
    hot_partitions = (
        ranked.filter(F.col("obec_kod") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    )
    assert hot_partitions > 1
    expected = rows.withColumn(
        "want", F.row_number().over(Window.partitionBy("obec_kod").orderBy("k", "adresa_kod"))
    )
    wrong = ranked.join(expected, ["obec_kod", "k", "adresa_kod"]).filter(F.col("position") != F.col("want"))
    assert wrong.count() == 0
    assert ranked.count() == rows.count()


def _adresa(spark, n):
    base = spark.range(n).select(F.col("id").cast("int").alias("adresa_kod"), F.lit(100).alias("obec_kod"))
    return base.select(
        *[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in SNAPSHOT_TABLES["adresa"].fields]
    )


def test_staged_but_unlogged_generation_is_never_live(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"), SNAPSHOT_TABLES)
    store.seed(spark.createDataFrame([], PUBLISH_LOG))
    assert store.read_live("adresa").count() == 0
    first = store.new_generation()
    store.write_table(first, "adresa", _adresa(spark, 1))
    store.append_log("20240131", first)
    staged = store.new_generation()
    store.write_table(staged, "adresa", _adresa(spark, 2))
    # A run stopped here has written the new generation but not logged it.
    assert store.live()["generation"] == first
    assert store.read_live("adresa").count() == 1
    store.append_log("20240229", staged)
    assert store.read_live("adresa").count() == 2
    assert [r["seq"] for r in store.log_rows()] == [1, 2]
    store.retire()
    assert store.has_table(first, "adresa") and store.has_table(staged, "adresa")
