"""Change data between snapshots: address changes, validity history, street and file changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresnik.schemas import ADDRESS_VALUE_COLUMNS


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def address_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Added, removed and changed addresses between two address tables, with changed columns."""
    o = old.select("adresa_kod", F.struct(*ADDRESS_VALUE_COLUMNS).alias("o"), F.lit(True).alias("_in_old"))
    n = new.select("adresa_kod", F.struct(*ADDRESS_VALUE_COLUMNS).alias("n"), F.lit(True).alias("_in_new"))
    both = o.join(n, "adresa_kod", "full")
    changed = F.array(*[F.when(_differs(F.col(f"o.{c}"), F.col(f"n.{c}")), F.lit(c)) for c in ADDRESS_VALUE_COLUMNS])
    changed = F.array_sort(F.filter(changed, lambda x: x.isNotNull()))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    out = both.select(
        "adresa_kod",
        change.alias("change"),
        F.when(F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull(), changed)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )
    return out.filter((F.col("change") != F.lit("changed")) | (F.size("changed_columns") > 0))


def address_history(states: DataFrame, versions: list[str]) -> DataFrame:
    """Runs of consecutive published versions in which an address is present and unchanged.

    ``states`` holds (_i, version, adresa_kod, 14 value columns), where ``_i`` is the position of
    the publication in ``versions`` (publication order; a version published twice appears twice).
    A run starts where the address appears or its values change; it ends before the next
    published version without an identical record.
    """
    pairs = [x for i in range(len(versions) - 1) for x in (F.lit(i), F.lit(versions[i + 1]))]
    following = F.create_map(*pairs) if pairs else None
    s = states.withColumn("_v", F.struct(*ADDRESS_VALUE_COLUMNS))
    # Per address the window holds one row per published version, a handful.
    w = Window.partitionBy("adresa_kod").orderBy("_i")
    s = s.withColumn("_prev_i", F.lag("_i").over(w)).withColumn("_prev_v", F.lag("_v").over(w))
    starts = (F.col("_prev_i").isNull()) | (F.col("_prev_i") != F.col("_i") - 1) | ~F.col("_prev_v").eqNullSafe(F.col("_v"))
    s = s.withColumn("_run", F.sum(F.when(starts, 1).otherwise(0)).over(w))
    runs = s.groupBy("adresa_kod", "_run").agg(
        F.min(F.struct("_i", "version", "_v")).alias("first"), F.max("_i").alias("_last_i")
    )
    return runs.select(
        "adresa_kod",
        F.col("first.version").alias("valid_from"),
        (F.try_element_at(following, F.col("_last_i")) if following is not None else F.lit(None).cast("string")).alias(
            "valid_to"
        ),
        *[F.col(f"first._v.{c}").alias(c) for c in ADDRESS_VALUE_COLUMNS],
    )


def street_changes(streets: DataFrame, order: DataFrame) -> DataFrame:
    """Street rows present in exactly one of two consecutive deliveries."""
    key = ["obec_kod", "cobce_kod", "nazev"]
    # One row per delivery: broadcast, so no delivery's streets meet in one task on a join key
    # they all share.
    pairs = F.broadcast(order.filter(F.col("previous").isNotNull()))
    now = pairs.join(streets, "delivery").select("delivery", *key, F.col("ulice_kod").alias("_now"))
    before = pairs.join(streets.withColumnRenamed("delivery", "previous"), "previous").select(
        "delivery", *key, F.col("ulice_kod").alias("_before")
    )
    both = now.join(before, ["delivery", *key], "full")
    out = both.filter(F.col("_now").isNull() | F.col("_before").isNull())
    return out.select(
        "delivery",
        *key,
        F.coalesce("_now", "_before").alias("ulice_kod"),
        F.when(F.col("_now").isNotNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def missing_municipality_files(typed_lines: DataFrame, live: str, newer: list[str]) -> DataFrame:
    """Municipalities with lines in the live delivery but none in a newer one.

    ``newer`` is the short list of delivery versions after the live one (one per month).
    """
    live_stats = (
        typed_lines.filter(F.col("delivery") == F.lit(live))
        .groupBy("obec_kod")
        .agg(F.count(F.lit(1)).alias("n_live_lines"), F.count_distinct("file_name").alias("n_live_files"))
    )
    if not newer:
        return live_stats.select(
            F.lit(None).cast("string").alias("delivery"), "obec_kod", "n_live_lines", "n_live_files"
        ).filter(F.lit(False))
    present = typed_lines.filter(F.col("delivery").isin(newer)).select("delivery", "obec_kod").distinct()
    expanded = live_stats.select(F.explode(F.array(*[F.lit(v) for v in newer])).alias("delivery"), "*")
    return expanded.join(present, ["delivery", "obec_kod"], "left_anti").select(
        "delivery", "obec_kod", "n_live_lines", "n_live_files"
    )


HISTORY_COLUMNS = ["adresa_kod", "valid_from", "valid_to", *ADDRESS_VALUE_COLUMNS]


def empty_history(snapshot: DataFrame) -> DataFrame:
    """A history table with no runs, typed like the address table it follows."""
    return snapshot.select(
        "adresa_kod",
        F.lit(None).cast("string").alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"),
        *ADDRESS_VALUE_COLUMNS,
    ).filter(F.lit(False))


def append_to_history(history: DataFrame, snapshot: DataFrame, version: str) -> DataFrame:
    """Add one newly published snapshot to the validity history.

    Closed runs stay as they are. An open run whose address is unchanged stays open; one whose
    address changed or disappeared ends at ``version``; a changed or new address opens a run
    from ``version``. One full outer join of the open runs with the snapshot, on the address key.
    """
    closed = history.filter(F.col("valid_to").isNotNull())
    open_runs = history.filter(F.col("valid_to").isNull()).select(
        "adresa_kod", "valid_from", F.struct(*ADDRESS_VALUE_COLUMNS).alias("_old")
    )
    now = snapshot.select("adresa_kod", F.struct(*ADDRESS_VALUE_COLUMNS).alias("_new"))
    both = open_runs.join(now, "adresa_kod", "full")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    ended = both.filter(F.col("_old").isNotNull() & ~same).select(
        "adresa_kod", "valid_from", F.lit(version).alias("valid_to"), *[F.col(f"_old.{c}").alias(c) for c in ADDRESS_VALUE_COLUMNS]
    )
    kept = both.filter(F.col("_old").isNotNull() & same).select(
        "adresa_kod", "valid_from", F.lit(None).cast("string").alias("valid_to"),
        *[F.col(f"_old.{c}").alias(c) for c in ADDRESS_VALUE_COLUMNS],
    )
    opened = both.filter(F.col("_new").isNotNull() & (F.col("_old").isNull() | ~same)).select(
        "adresa_kod", F.lit(version).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
        *[F.col(f"_new.{c}").alias(c) for c in ADDRESS_VALUE_COLUMNS],
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(ended).unionByName(kept).unionByName(opened)


def set_checksums(columns: list[str]) -> list[Column]:
    """Aggregates ``checksum`` and ``second_checksum``: 128 bits that tell sets of rows apart, whatever their order.

    Equal rows cancel out in pairs, so the rows of a set must differ from each other.
    """
    nulls = [F.col(c).isNull() for c in columns]  # hashes pass over nulls, so their places are hashed as well
    names = ["checksum", "second_checksum"]
    return [F.bit_xor(F.xxhash64(F.lit(name), *columns, *nulls)).alias(name) for name in names]


def changed_ranges(before: DataFrame, after: DataFrame, by: list[str]) -> DataFrame:
    """Ranges of rows that aren't alike in two tables with the same columns, with their row counts in both.

    A range is all rows with the same values in ``by``. What both tables have cancels out in its
    checksums, so one aggregation finds the ranges that differ. No table may hold a row twice.
    """
    both = before.withColumn("is_after", F.lit(False)).unionByName(after.withColumn("is_after", F.lit(True)))
    ranges = both.groupBy(*by).agg(
        F.count_if(~F.col("is_after")).alias("n_before"), F.count_if("is_after").alias("n_after"), *set_checksums(before.columns)
    )
    return ranges.filter("checksum != 0 OR second_checksum != 0").drop("checksum", "second_checksum")
