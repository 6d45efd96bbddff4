"""Working tables that jobs write once and read several times, and samples small enough for the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresnik.session import new_run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows as Parquet under the cluster's shared checkpoint folder and read them back.

    This cuts the lineage: a lost executor never causes the work before it to run again, and later
    steps read only the columns they need. The folder is new for each call and stays until the
    checkpoint folder is cleaned, because the returned rows are read from it lazily.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """All labels, or about ``max_rows`` of them chosen by a hash of their ``doc_id`` if there are more.

    Whether a label is chosen depends on its id alone, so no task sends more than its share.
    """
    buckets = 1 << 30
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)) < int(share * buckets))


def spread(df: DataFrame, column: str, groups: int, groups_per_task: int) -> DataFrame:
    """The rows, each of the ``groups`` values of a column in one task, in tasks whose number grows with the groups.

    There are at least as many tasks as the session has for shuffles.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-groups // groups_per_task)), column)
