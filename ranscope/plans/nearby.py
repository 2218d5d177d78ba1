"""Missing neighbours by distance: the nearest cells around each 2G cell that it has no relation to.

Positions are looked up in cubes of space around the globe, so neither the
poles nor the date line need care. The cubes grow until they surely hold the
nearest cells of a position; in towns that is a kilometre, in the country
more. Cells at one position share one search.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranscope.functions.attrs import try_double
from ranscope.plans import topology as topo
from ranscope.plans.topology import ERICSSON, FILE_KEY, GSM, HUAWEI

EARTH_RADIUS_M = 6_371_000
NEAREST = 10
# Side of the smallest cubes in metres, and how much larger those of the next search are.
FIRST_SIDE, GROWTH = 1_000, 4
SPOT = ["latitude", "longitude"]
CUBE = ["x", "y", "z"]


def located_cells(rows: DataFrame) -> DataFrame:
    """``vendor, cell, latitude, longitude`` in degrees of the 2G cells whose vendor's dumps give a position.

    Of several positions of a cell the smallest latitude, then longitude counts.
    """
    ericsson = (topo.objects(rows, ERICSSON, "INTERNAL_CELL", cell="CELL_NAME", latitude="LATITUDE", longitude="LONGITUDE")
                .select(F.lit(ERICSSON).alias("vendor"), "cell", *[try_double(F.col(c)).alias(c) for c in SPOT]))
    places = topo.objects(rows, HUAWEI, "GCELLLCS", cell_id="CELLID", latitude="LATIINT", longitude="LONGIINT")
    huawei = (topo.objects(rows, HUAWEI, "GCELL", cell_id="CELLID", cell="CELLNAME").join(places, [*FILE_KEY, "cell_id"])
              .select(F.lit(HUAWEI).alias("vendor"), "cell", *[(try_double(F.col(c)) / 1_000_000).alias(c) for c in SPOT]))
    # Neither NaN nor an infinite number lies below this bound.
    known = F.col("cell").isNotNull() & (F.abs("latitude") < F.lit(float("inf"))) & (F.abs("longitude") < F.lit(float("inf")))
    return (ericsson.unionByName(huawei).where(known).groupBy("vendor", "cell").agg(F.min(F.struct(*SPOT)).alias("spot"))
            .select("vendor", "cell", "spot.*"))


def distance_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two positions in whole metres."""
    north = F.sin(F.radians(other_latitude - latitude) / 2)
    east = F.sin(F.radians(other_longitude - longitude) / 2)
    half_chord = F.sqrt(north * north + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * east * east)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))).cast("long")


def _cube(side: int) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * EARTH_RADIUS_M / side).alias(name) for axis, name in zip(axes, CUBE, strict=True)]


def _search(spots: DataFrame, cells: DataFrame, side: int) -> DataFrame:
    """The first cells by distance, vendor and name in the 27 cubes around each spot, as the array ``near``."""
    around = spots.select(*SPOT, *_cube(side))
    for axis in CUBE:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    there = cells.select("vendor", "cell", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *_cube(side))
    found = around.join(there, CUBE).select(*SPOT, distance_m(*map(F.col, (*SPOT, "lat", "lon"))).alias("distance_m"), "vendor", "cell")
    order = Window.partitionBy(*SPOT).orderBy("distance_m", "vendor", "cell")
    return (found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEAREST + 1)
            .groupBy(*SPOT).agg(F.array_sort(F.collect_list(F.struct("distance_m", "vendor", "cell"))).alias("near")))


def nearest_cells(located: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The ``NEAREST`` other cells of each cell: ``vendor, cell, nearby_vendor, nearby_cell, rank, distance_m``.

    ``located`` has the columns of :func:`located_cells` and is read several
    times, so pass a stored table; ``write`` stores a table under a name.
    Ties go by vendor, then name. A cell has fewer rows only if there are fewer other cells.
    """
    # A cell is among the nearest only if it is among the first at its own position.
    first = Window.partitionBy(*SPOT).orderBy("vendor", "cell")
    cells = write(located.withColumn("place", F.row_number().over(first)).where(F.col("place") <= NEAREST + 1).drop("place"), "candidates")
    spots, settled, side = cells.select(*SPOT).distinct(), [], FIRST_SIDE
    while True:
        # Everything within one side of a spot lies in the cubes around it; the widest ones hold the globe.
        within = (F.size("near") > NEAREST) & (F.element_at("near", -1)["distance_m"] < side)
        found = write(_search(spots, cells, side).withColumn("whole", within | F.lit(side > 2 * EARTH_RADIUS_M)), f"within_{side}_m")
        settled.append(found.where("whole").select(*SPOT, "near"))
        spots, side = found.where("not whole").select(*SPOT), side * GROWTH
        if spots.isEmpty():
            break
    others = F.slice(F.filter("near", lambda n: (n["vendor"] != F.col("vendor")) | (n["cell"] != F.col("cell"))), 1, NEAREST)
    return (located.join(topo.union_all(settled), SPOT).select("vendor", "cell", F.posexplode(others).alias("at", "n"))
            .select("vendor", "cell", F.col("n.vendor").alias("nearby_vendor"), F.col("n.cell").alias("nearby_cell"),
                    (F.col("at") + 1).alias("rank"), "n.distance_m"))


def missing_nearby_relations(nearest: DataFrame, relations: DataFrame) -> DataFrame:
    """Those of the nearest cells that the cell has no 2G relation to; a relation in the other direction doesn't count."""
    known = (relations.where((F.col("source_technology") == GSM) & (F.col("target_technology") == GSM))
             .select(F.col("source_vendor").alias("vendor"), F.col("source_cell").alias("cell"), F.col("target_cell").alias("nearby_cell")))
    return nearest.join(known, ["vendor", "cell", "nearby_cell"], "left_anti").select(*nearest.columns)
