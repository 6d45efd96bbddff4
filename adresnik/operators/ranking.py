"""1-based positions within groups that stay distributed even when one group is huge.

``row_number().over(Window.partitionBy(group))`` sends a whole group to one task; a capital city
can hold a large share of all addresses. Here rows are range-partitioned on (group, order), so a
hot group spreads over several partitions, and each row's position is its index inside its
partition plus the rows of the same group in earlier partitions. Those offsets come from a small
per-(group, partition) table, which adaptive execution broadcasts when it is small and joins by
shuffle when it is not.

The order must be total (end it with a unique column): ties would make positions depend on the
physical order. The indexed rows are checkpointed, which cuts the lineage and makes the positions
survive a lost executor unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresnik.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33 and the row's index
# within its partition in the low 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def rank_within(
    df: DataFrame, group: list[str], order: list[str | Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    keys = [F.col(c) if isinstance(c, str) else c for c in [*group, *order]]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    # Range bounds come from a sample of the input, whose order after a shuffle can differ from
    # one evaluation to the next; the indexed rows are therefore checkpointed once, to the shared
    # checkpoint folder, so the offsets and the rows they apply to see the same partitions.
    indexed = ranged.select(
        "*", F.shiftright(mid, _ROW_BITS).alias("_pid"), mid.bitwiseAND(F.lit(_ROW_MASK)).alias("_row")
    ).checkpoint(eager=True)
    spans = indexed.groupBy(*group, "_pid").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*group, "_pid", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = indexed.join(spans, [*group, "_pid"])
    position = (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast("int")
    return ranked.select(*df.columns, position.alias(name))
