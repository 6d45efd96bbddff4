"""The register address nearest to a point, whatever the distance.

Nearly every building stands close to some address, so the first searches look at the 3 x 3 grid cells
around each point. An address found within one cell's width is the nearest one. They begin with small
cells and take wider ones for the points left over, so a point in a dense town meets few addresses.
What then remains searches from coarse cells to fine ones, and at each size keeps only the occupied
cells that can still hold the nearest address. No point is ever compared with all addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresnik.functions.codes import xml_unescape
from adresnik.operators.flats import last_per_key
from adresnik.session import written
from adresnik.sources.xml_records import BUILDING, xml_record_ids

#: Widths in metres of the cells around a point that are searched first, one after the other.
NEAR_CELLS = [2.0, 2.0**4, 2.0**7]
#: Width of the finest cells in the search from coarse to fine.
CELL = NEAR_CELLS[-1]
#: Wider cells for the remaining points. The widest covers every coordinate the register can hold.
WIDER_CELLS = [2.0**34, 2.0**23, 2.0**19, 2.0**15, 2.0**11]

FIRST_POSITION = r"<gml:pos(?:\s[^>]*?)?(?:/>|>([^<]*)<)"
TWO_NUMBERS = r"^\s*[+-]?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s+[+-]?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*$"


def building_points(records: DataFrame) -> DataFrame:
    """(objekt_kod, y, x) of each building whose last record states two readable numbers, signs dropped."""
    buildings = records.filter(F.col("xml").contains(f"<{BUILDING}"))
    position = xml_unescape(F.regexp_extract("xml", FIRST_POSITION, 1))
    ids = xml_record_ids(buildings.withColumn("position", position), carry=("position",)).filter(F.col("element") == BUILDING)
    last = last_per_key(ids.withColumnRenamed("code", "objekt_kod"), "objekt_kod", ["position"])
    numbers = [F.regexp_extract("position", TWO_NUMBERS, i).try_cast("decimal(16,4)") for i in (1, 2)]
    return last.select("objekt_kod", numbers[0].alias("y"), numbers[1].alias("x")).dropna()


def cell(width: float, y: str = "y", x: str = "x") -> list[Column]:
    return [F.floor(F.col(c).cast("double") / width) for c in (y, x)]


def _nearest(pairs: DataFrame) -> DataFrame:
    """Of each point's candidate addresses, the nearest; the smallest code among equally near ones."""
    squares = [(F.col(c) - F.col(f"a{c}")) * (F.col(c) - F.col(f"a{c}")) for c in ("y", "x")]
    best = F.min(F.struct((squares[0] + squares[1]).alias("square"), "adresa_kod"))
    return pairs.groupBy("y", "x").agg(best.alias("best")).select("y", "x", "best.*")


def _reach(width: float) -> tuple[Column, Column]:
    """Squared distance from a point to the nearest and to the farthest spot of a cell."""
    near, far = [], []
    for c in ("y", "x"):
        low = F.col(f"c{c}") * width - F.col(c).cast("double")
        high = low + width
        near.append(F.greatest(low, -high, F.lit(0.0)))
        far.append(F.greatest(F.abs(low), F.abs(high)))
    return near[0] * near[0] + near[1] * near[1], far[0] * far[0] + far[1] * far[1]


def _descend(points: DataFrame, addresses: DataFrame) -> DataFrame:
    """(y, x, cy, cx): for each point, the finest cells that can hold its nearest address."""
    sides = F.explode(F.array(F.lit(-1), F.lit(0)))
    found = points.withColumn("py", sides).withColumn("px", sides)
    for parent, width in zip(WIDER_CELLS, [*WIDER_CELLS[1:], CELL]):
        upper, own = cell(parent, "ay", "ax"), cell(width, "ay", "ax")
        occupied = addresses.select(upper[0].alias("py"), upper[1].alias("px"), own[0].alias("cy"), own[1].alias("cx")).distinct()
        near, far = _reach(width)
        inside = found.join(occupied, ["py", "px"]).select("y", "x", "cy", "cx", near.alias("near"), far.alias("far"))
        reach = F.min("far").over(Window.partitionBy("y", "x"))
        # The margin covers rounding of the bounds; the distances themselves are compared exactly.
        kept = inside.withColumn("reach", reach).filter(F.col("near") <= F.col("reach") * (1 + 1e-9) + 1e-3)
        found = kept.select("y", "x", F.col("cy").alias("py"), F.col("cx").alias("px"))
    return found.select("y", "x", F.col("py").alias("cy"), F.col("px").alias("cx"))


def nearest_addresses(points: DataFrame, located: DataFrame) -> DataFrame:
    """(y, x, square, adresa_kod): the nearest address of each distinct point, with the squared distance.

    ``located`` has adresa_kod, souradnice_y and souradnice_x. Addresses at one spot count as their
    smallest code. Each of the first searches is stored, since it also tells which points are left.
    """
    spots = located.groupBy(F.col("souradnice_y").alias("ay"), F.col("souradnice_x").alias("ax")).agg(
        F.min("adresa_kod").alias("adresa_kod")
    )
    spots, remaining, found = written(spots, "address-spots"), points.select("y", "x").distinct(), []
    around = F.explode(F.array(*[F.lit(d) for d in (-1, 0, 1)]))
    for width in NEAR_CELLS:
        own, home = cell(width, "ay", "ax"), cell(width)
        in_cells = spots.select("*", own[0].alias("cy"), own[1].alias("cx"))
        neighbours = remaining.select("y", "x", home[0].alias("hy"), home[1].alias("hx"), around.alias("dy"))
        neighbours = neighbours.select("*", around.alias("dx")).select(
            "y", "x", (F.col("hy") + F.col("dy")).alias("cy"), (F.col("hx") + F.col("dx")).alias("cx")
        )
        near = _nearest(neighbours.join(in_cells, ["cy", "cx"])).filter(F.col("square") <= width * width)
        searched = written(remaining.join(near, ["y", "x"], "left"), "nearest-addresses")
        found.append(searched.filter(F.col("adresa_kod").isNotNull()))
        remaining = searched.filter(F.col("adresa_kod").isNull()).select("y", "x")
    found.append(_nearest(_descend(remaining, spots).join(in_cells, ["cy", "cx"])))
    return reduce(DataFrame.unionByName, found)


def nearest_address_per_building(buildings: DataFrame, located: DataFrame, links: DataFrame) -> DataFrame:
    """Each building's nearest address, its distance, and whether that address links to the building."""
    buildings = written(buildings, "building-points")
    nearest = buildings.join(nearest_addresses(buildings, located), ["y", "x"])
    owners = last_per_key(links, "adresa_kod", ["objekt_kod"]).select("adresa_kod", F.col("objekt_kod").alias("owner"))
    return nearest.join(owners, "adresa_kod", "left").select(
        "objekt_kod",
        "adresa_kod",
        F.sqrt(F.col("square").cast("double")).alias("distance_m"),
        F.coalesce(F.col("owner") == F.col("objekt_kod"), F.lit(False)).alias("linked"),
    )
