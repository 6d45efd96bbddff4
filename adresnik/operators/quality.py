"""Row counts, the drift gate, and line-level quality reports of address deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresnik.functions.codes import to_code
from adresnik.functions.coerce import lenient_time
from adresnik.functions.versions import basis_points, off_limit, pct_from_bp
from adresnik.operators.normalize import coerce_address_lines, dedup_addresses, filled_street_name
from adresnik.schemas import ADDRESS_FIELDS, GATED_TABLES, INT_RANGE, MEDIUMINT_RANGE, TEXT_LIMITS


#: What the keys of the four counted tables consist of.
COUNTED_COLUMNS = ["obec_kod", "cobce_kod", "ulice_kod", "nazev_ulice", "nazev_cobce"]


def count_tables(lines: DataFrame) -> DataFrame:
    """Rows of adresa, ulice, cobce and obec per delivery; a table without rows counts 0.

    Each derived table has one row per distinct key of the deduplicated addresses, so all four
    counts come from one aggregation over them: one shuffle to deduplicate, one to count.
    """
    return count_snapshot_tables(dedup_addresses(coerce_address_lines(lines), COUNTED_COLUMNS))


def count_snapshot_tables(addresses: DataFrame) -> DataFrame:
    """The four gated counts per delivery of already deduplicated addresses."""
    street = F.when(F.col("ulice_kod") > 0, F.struct("obec_kod", "cobce_kod", filled_street_name()))
    counts = addresses.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("adresa"),
        F.count_distinct(street).alias("ulice"),
        F.count_distinct("cobce_kod").alias("cobce"),
        F.count_distinct("obec_kod").alias("obec"),
    )
    entries = [F.struct(F.lit(t).alias("table_name"), F.col(t).cast("long").alias("n_rows")) for t in GATED_TABLES]
    return counts.select("delivery", F.explode(F.array(*entries)).alias("e")).select("delivery", "e.*")


def percent_change(counts: DataFrame) -> DataFrame:
    """Per table, the truncated change of each delivery's count from the preceding delivery's."""
    w = Window.partitionBy("table_name").orderBy("delivery")
    with_prev = counts.select(
        "delivery",
        F.lag("delivery").over(w).alias("previous"),
        "table_name",
        F.lag("n_rows").over(w).alias("n_before"),
        F.col("n_rows").alias("n_after"),
    ).filter(F.col("previous").isNotNull())
    bp = basis_points(F.col("n_before"), F.col("n_after"))
    return with_prev.select(
        "delivery", "previous", "table_name", "n_before", "n_after", pct_from_bp(bp).alias("pct")
    )


def drift_verdict(report: DataFrame) -> DataFrame:
    """Per version: rejected when any table is off limit, how many are, and the worst table."""
    worst = F.min(F.struct((-F.abs(F.col("pct"))).alias("k"), F.col("table_name"))).getField("table_name")
    return report.groupBy("version").agg(
        F.bool_or("off_limit").alias("rejected"),
        F.count_if("off_limit").cast("long").alias("n_off"),
        worst.alias("worst_table"),
    )


def previous_deliveries(lines: DataFrame) -> DataFrame:
    """(delivery, previous): each delivery with the one before it by version (NULL for the first)."""
    deliveries = lines.select("delivery").distinct()
    return deliveries.select("delivery", F.lag("delivery").over(Window.orderBy("delivery")).alias("previous"))


def beside_baseline(per_municipality: DataFrame, baselines: DataFrame, value: str) -> DataFrame:
    """``value`` of each (delivery, obec_kod) as ``after``, and that of the delivery's baseline as ``before``.

    ``baselines`` has one row (delivery, baseline) per monthly delivery. A municipality that only one of
    the two has gets a row too.
    """
    # So short a list is broadcast: the join on a key that all of a delivery's rows share stays map-side.
    own = F.broadcast(baselines.filter(F.col("baseline").isNotNull()))
    after = per_municipality.select("delivery", "obec_kod", F.col(value).alias("after"))
    before = per_municipality.select(F.col("delivery").alias("baseline"), "obec_kod", F.col(value).alias("before"))
    return after.join(before.join(own, "baseline").drop("baseline"), ["delivery", "obec_kod"], "full")


def municipality_drift(published: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per (delivery, obec_kod): addresses now and in the delivery's baseline, with the gate's change."""
    counts = published.groupBy("delivery", "obec_kod").agg(F.count(F.lit(1)).alias("n"))
    both = beside_baseline(counts, baselines, "n").withColumnsRenamed({"before": "n_before", "after": "n_after"})
    n_before = F.coalesce(F.col("n_before"), F.lit(0)).cast("long")
    n_after = F.coalesce(F.col("n_after"), F.lit(0)).cast("long")
    bp = basis_points(n_before, n_after)
    return both.select(
        "delivery",
        "obec_kod",
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        pct_from_bp(bp).alias("pct"),
        off_limit(bp).alias("off_limit"),
    )


#: log2 of the codes that a summary keeps. Up to 16,384 codes a municipality's shares are exact; beyond
#: that their standard error is at most 0.004.
SUMMARY_SIZE = 14


def code_summaries(published: DataFrame) -> DataFrame:
    """Per (delivery, obec_kod) a theta sketch of its address codes: a fixed-size sample chosen by hash."""
    return published.groupBy("delivery", "obec_kod").agg(F.theta_sketch_agg("adresa_kod", F.lit(SUMMARY_SIZE)).alias("codes"))


def address_turnover(summaries: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per (delivery, obec_kod): the shares of address codes gone since the baseline, and new since then.

    Only the summaries are read, not the addresses. A share of no codes is 0.
    """
    both = beside_baseline(summaries, baselines, "codes")

    def missing(of: str, other: str) -> Column:
        left = F.theta_sketch_estimate(F.theta_difference(of, other))
        share = left.cast("double") / F.theta_sketch_estimate(of)
        return F.when(F.col(of).isNull(), 0.0).when(F.col(other).isNull(), 1.0).otherwise(F.least(share, F.lit(1.0)))

    return both.select("delivery", "obec_kod", missing("before", "after").alias("gone_share"), missing("after", "before").alias("new_share"))


# --- line validation -------------------------------------------------------------------------

_DIGITS = r"^[0-9]+$"
_COORDINATE = r"^[0-9]+(\.[0-9]{1,2})?$"


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def _above(c: Column, hi: int) -> Column:
    """An all-digit text's value exceeds ``hi``: compared as digit strings of equal length."""
    significant = F.ltrim(c, F.lit("0"))
    width = len(str(hi))
    return (F.length(significant) > width) | ((F.length(significant) == width) & (significant > F.lit(str(hi))))


def field_problems(name: str, kind: str) -> list[tuple[str, Column]]:
    """(problem code, condition) pairs for one raw field; empty fields have no problem."""
    c = F.col(name)
    if kind in ("int", "mediumint"):
        hi = MEDIUMINT_RANGE[1] if kind == "mediumint" else INT_RANGE[1]
        return [
            (f"bad_number:{name}", _present(c) & ~c.rlike(_DIGITS)),
            (f"out_of_range:{name}", _present(c) & c.rlike(_DIGITS) & _above(c, hi)),
        ]
    if kind == "coord":
        return [(f"bad_number:{name}", _present(c) & ~c.rlike(_COORDINATE))]
    if kind == "time":
        return [("bad_time", _present(c) & lenient_time(c).isNull())]
    return [(f"too_long:{name}", c.isNotNull() & (F.length(c) > TEXT_LIMITS[kind]))]


def line_problems(lines: DataFrame) -> Column:
    """Sorted distinct problem codes of a raw line."""
    any_null = F.lit(False)
    for name, _ in ADDRESS_FIELDS:
        any_null = any_null | F.col(name).isNull()
    checks = [("short_line", any_null)]
    for name, kind in ADDRESS_FIELDS:
        checks.extend(field_problems(name, kind))
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return F.array_sort(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines the lenient load had to repair, with their problem codes; the load still keeps them."""
    checked = lines.select("delivery", "file_name", "line_no", "adresa_kod", line_problems(lines).alias("problems"))
    return checked.filter(F.size("problems") > 0)


def quarantine_by_municipality(lines: DataFrame) -> DataFrame:
    """Per delivery and municipality: lines, quarantined lines, and the problem most of them have.

    The municipality is that of the file, since a broken line may carry a wrong code. Lines are first
    counted by their list of problems, of which there are few, so a large municipality shrinks before
    its problems are taken apart.
    """
    municipality = to_code(F.regexp_extract("file_name", r"(?s)^.*?_OB_(.*)$", 1)).cast("int")
    checked = lines.select("delivery", municipality.alias("obec_kod"), line_problems(lines).alias("problems"))
    lists = checked.groupBy("delivery", "obec_kod", "problems").agg(F.count(F.lit(1)).alias("n"))
    single = lists.select("delivery", "obec_kod", "n", F.posexplode_outer("problems").alias("place", "problem"))
    # Each list counts once for its lines, at its first problem or where it has none.
    by_problem = single.groupBy("delivery", "obec_kod", "problem").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("n")).otherwise(0)).alias("lines")
    )
    has_problem = F.col("problem").isNotNull()
    top = F.min(F.when(has_problem, F.struct((-F.col("n")).alias("n"), "problem")))
    totals = by_problem.groupBy("delivery", "obec_kod").agg(
        F.sum("lines").alias("n_lines"), F.sum(F.when(has_problem, F.col("lines")).otherwise(0)).alias("n_quarantined"), top.alias("top")
    )
    return totals.select(
        "delivery",
        "obec_kod",
        "n_lines",
        "n_quarantined",
        (F.col("n_quarantined").cast("double") / F.col("n_lines")).alias("share"),
        F.col("top.problem").alias("top_problem"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("n_top"),
    )


def column_quality_profile(lines: DataFrame) -> DataFrame:
    """Per delivery and raw column: lines, NULLs, empty values, repaired values, distinct values.

    The 19 fields are unpivoted into (column_name, value) rows so one aggregation with exact
    distinct counts covers every column; its partial aggregation keeps the 57 groups cheap.
    """
    entries = []
    for name, kind in ADDRESS_FIELDS:
        repaired = F.lit(False)
        for _, cond in field_problems(name, kind):
            repaired = repaired | cond
        entries.append(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), repaired.alias("repaired")))
    long_form = lines.select("delivery", F.explode(F.array(*entries)).alias("e")).select("delivery", "e.*")
    return long_form.groupBy("delivery", "column_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.col("value") == F.lit("")).alias("n_empty"),
        F.count_if("repaired").alias("n_repaired"),
        F.count_distinct("value").alias("n_distinct"),
    )


def duplicate_address_keys(typed: DataFrame) -> DataFrame:
    """Address codes on more than one line of a delivery, with the line the load keeps."""
    values = F.struct(*[F.col(name) for name, _ in ADDRESS_FIELDS])
    grouped = typed.groupBy("delivery", "adresa_kod").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(values).alias("n_variants"),
        F.min(F.struct("file_name", "line_no")).alias("w"),
    )
    return grouped.filter(F.col("n_lines") > 1).select(
        "delivery",
        "adresa_kod",
        "n_lines",
        "n_variants",
        F.col("w.file_name").alias("winner_file"),
        F.col("w.line_no").alias("winner_line"),
    )
