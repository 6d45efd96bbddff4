"""Convex hulls of municipalities' addresses, and points that lie outside them.

Hulls are merged from partial ones: of all addresses at one x only the outermost two can be corners,
then each strip of a municipality gives its own hull, and the strips' corners give the municipality's. So
no task holds all addresses of a large municipality. All comparisons are exact.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresnik.functions.codes import xml_unescape
from adresnik.operators.nearest import FIRST_POSITION, TWO_NUMBERS
from adresnik.sources.xml_records import BUILDING, municipality_of_file, xml_record_ids

#: Width in metres of the strips that partial hulls are built for.
STRIP = 2000

_CORNERS = "obec_kod int, x bigint, y bigint, corner int"


def corners(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the smallest convex area around the points, anticlockwise from the leftmost."""
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def chain(ordered):
        kept: list[tuple[int, int]] = []
        for p in ordered:
            while len(kept) > 1 and turn(kept[-2], kept[-1], p) <= 0:
                kept.pop()
            kept.append(p)
        return kept[:-1]

    return chain(points) + chain(points[::-1])


def turn(a: tuple[int, int], b: tuple[int, int], c: tuple[int, int]) -> int:
    """Positive where the way from a over b to c turns left, 0 where it goes straight on."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def municipality_hulls(located: DataFrame) -> DataFrame:
    """(obec_kod, hull): the corners of each municipality's addresses, an array of (x, y) in metres."""

    def hull(frame: pd.DataFrame) -> pd.DataFrame:
        found = corners(list(zip(frame["x"].tolist(), frame["y"].tolist())))
        return pd.DataFrame({"obec_kod": frame["obec_kod"].iloc[0], "x": [x for x, _ in found], "y": [y for _, y in found], "corner": range(len(found))})

    # Whole hundredths of a metre, as the register states them.
    y, x = [(F.col(c) * 100).cast("long") for c in ("souradnice_y", "souradnice_x")]
    outermost = located.select("obec_kod", y.alias("y"), x.alias("x")).groupBy("obec_kod", "x").agg(F.min("y").alias("low"), F.max("y").alias("high"))
    points = outermost.select("obec_kod", "x", F.explode(F.array("low", "high")).alias("y"), F.floor(F.col("x") / (100 * STRIP)).alias("strip"))
    strips = points.groupBy("obec_kod", "strip").applyInPandas(hull, _CORNERS)
    whole = strips.groupBy("obec_kod").applyInPandas(hull, _CORNERS)
    metres = [(F.col(c).cast("decimal(14,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(14,2)").alias(c) for c in ("x", "y")]
    return whole.groupBy("obec_kod").agg(F.array_sort(F.collect_list(F.struct("corner", *metres))).alias("hull"))


def building_records(records: DataFrame) -> DataFrame:
    """Every building record that states a readable point, each on its own: signs are dropped."""
    position = xml_unescape(F.regexp_extract("xml", FIRST_POSITION, 1))
    ids = xml_record_ids(records.withColumn("position", position), carry=("delivery", "position")).filter(F.col("element") == BUILDING)
    numbers = [F.regexp_extract("position", TWO_NUMBERS, i).try_cast("decimal(18,6)") for i in (1, 2)]
    points = ids.select("delivery", "file_name", "record_no", F.col("code").alias("objekt_kod"), numbers[0].alias("y"), numbers[1].alias("x"))
    return points.dropna(subset=["y", "x"]).withColumn("obec_kod", municipality_of_file(F.col("file_name")))


def sides(hull: Column) -> Column:
    """Each side of a hull as (from, to); a single corner has one side of no length."""
    positions = F.sequence(F.lit(1), F.size(hull))
    return F.transform(positions, lambda i: F.struct(hull[i - 1].alias("a"), hull[i % F.size(hull)].alias("b")))


def is_outside(x: Column, y: Column, hull: Column) -> Column:
    """A point is outside if it lies right of a side, or, for hulls without an area, beyond their ends."""

    def right_of(side: Column) -> Column:
        a, b = side["a"], side["b"]
        return (b["x"] - a["x"]) * (y - a["y"]) < (b["y"] - a["y"]) * (x - a["x"])

    beyond = F.lit(False)
    for value, name in ((x, "x"), (y, "y")):
        own = hull.getField(name)
        beyond = beyond | (value < F.array_min(own)) | (value > F.array_max(own))
    return beyond | F.exists(sides(hull), right_of)


def distance(x: Column, y: Column, hull: Column) -> Column:
    """Metres from an outside point to the nearest place of the hull."""

    def to_side(side: Column) -> Column:
        dx, dy = [(side["b"][c] - side["a"][c]).cast("double") for c in ("x", "y")]
        px, py = (x - side["a"]["x"]).cast("double"), (y - side["a"]["y"]).cast("double")
        square = dx * dx + dy * dy
        along = F.when(square > 0, F.least(F.greatest((px * dx + py * dy) / F.greatest(square, F.lit(1e-9)), F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
        return F.hypot(px - along * dx, py - along * dy)

    return F.array_min(F.transform(sides(hull), to_side))


def building_points_outside(records: DataFrame, located: DataFrame) -> DataFrame:
    """Building records whose point lies outside the hull of their municipality's addresses, and how far.

    A point on the border is inside. A municipality without located addresses has no hull, so its buildings
    are not reported.
    """
    found = building_records(records).join(municipality_hulls(located), "obec_kod").filter(is_outside(F.col("x"), F.col("y"), F.col("hull")))
    return found.select(
        "delivery", "file_name", "record_no", "objekt_kod", "obec_kod", distance(F.col("x"), F.col("y"), F.col("hull")).alias("distance_m")
    )
