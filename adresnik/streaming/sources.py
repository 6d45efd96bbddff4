"""Streaming reads of the register's tables and exactly-once batch sinks.

A Parquet table in a folder is read as a file stream; each new file is one unit of arrival. The
sinks below write each micro-batch into a folder named after its batch id and overwrite that
folder on replay, so a batch replayed after a failure replaces its own output instead of adding
to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int = 1):
    """Stream the Parquet files ``<name>.parquet`` (or ``<name>*.parquet``) dropped into ``folder``.

    Each may be a single file or a folder of part files; the pattern is part of the path, since a
    filter on file names would skip the parts.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    )


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch id overwrites its own folder only."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batches written so far, with their ``batch`` id as a column."""
    from adresnik.session import HadoopFS

    full = StructType(list(schema.fields)).add("batch", "long")
    if not HadoopFS(spark).list_dirs(root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop; the checkpoint remembers what was read."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
