"""Groups of rows read from a sorted partition, in tasks that must not hold the whole partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold one or more complete groups, from batches sorted by the whole number ``key``."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.concat_tables([*held, table.slice(0, last)])
            held = []
        held.append(table.slice(last))
    if held:
        yield pa.concat_tables(held)


def group_bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Where each group of equal neighbouring keys begins and ends."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]))


def with_tile_pairs(members: DataFrame, group: str, member: str, weight: F.Column, tile_weight: int) -> DataFrame:
    """The members of each group, dealt so that every two of them meet in some ``tile_pair``.

    A group whose weights sum to more than ``tile_weight`` is cut into tiles, and each two tiles meet,
    so one huge group spreads over many tasks. Groups with a single member are left out.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("n"), F.ceil(F.sum(weight) / tile_weight).cast("int").alias("tiles"))
    dealt = members.join(sizes.filter("n > 1").drop("n"), group)
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64(member), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pair = F.xxhash64(group, F.least("tile", "other"), F.greatest("tile", "other"))
    return dealt.withColumn("tile_pair", pair).drop("tiles", "tile", "other")
