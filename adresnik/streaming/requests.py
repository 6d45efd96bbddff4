"""Lookup requests as a stream: answering searches and counting search volume.

Each micro-batch writes what it contributes (matches, or per-request row counts) into its own
batch folder, so a replayed batch replaces its own output. The serving side unites all batches:
a request whose rows arrived in several batches is answered as one request, and a late row
counts like any other; nothing is dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from adresnik.operators.lookup import RESULT_COLUMNS, _request_numbers, rank_in_request, with_flat_counts
from adresnik.streaming.sources import read_batches, write_batch

MATCHES = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("adresa_kod", IntegerType()),
    ]
)

REQUEST_ROWS = StructType(
    [
        StructField("hour", TimestampType()),
        StructField("obec_kod", LongType()),
        StructField("request_id", LongType()),
        StructField("n_rows", LongType()),
    ]
)


def utc_hour(ts):
    """Start of the UTC hour of an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def search_batch(batch: DataFrame, adresa: DataFrame, root: str, batch_id: int) -> None:
    """Exact-name matches of one batch of request rows against the fixed address table."""
    wanted = _request_numbers(batch, "nazev_ulice")
    keys = adresa.select("adresa_kod", "obec_kod", F.col("nazev_ulice").alias("_name"), "cislo_domovni")
    matches = wanted.join(keys, ["obec_kod", "_name", "cislo_domovni"]).select("request_id", "adresa_kod")
    when = batch.groupBy("request_id").agg(F.min("requested_at").alias("requested_at"))
    write_batch(matches.join(when, "request_id").select("request_id", "requested_at", "adresa_kod").distinct(), root, batch_id)


def answered_requests(spark: SparkSession, root: str, adresa: DataFrame, flats: DataFrame) -> DataFrame:
    """All matches so far, once per (request, address), positioned over the whole request."""
    matches = (
        read_batches(spark, root, MATCHES)
        .groupBy("request_id", "adresa_kod")
        .agg(F.min("requested_at").alias("requested_at"))
    )
    rows = with_flat_counts(matches.join(adresa, "adresa_kod"), flats)
    ranked = rank_in_request(rows.select("request_id", "requested_at", *RESULT_COLUMNS))
    return ranked.select("request_id", "requested_at", *RESULT_COLUMNS, "position")


def volume_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Rows per (hour, municipality, request) of one batch."""
    per_request = batch.groupBy(
        utc_hour(F.col("requested_at")).alias("hour"), F.col("obec_kod").cast("long").alias("obec_kod"), "request_id"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    write_batch(per_request, root, batch_id)


def search_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests and rows per (hour, municipality) over every batch so far."""
    seen = read_batches(spark, root, REQUEST_ROWS)
    return seen.groupBy("hour", "obec_kod").agg(
        F.count_distinct("request_id").alias("n_requests"), F.sum("n_rows").cast("long").alias("n_rows")
    )
