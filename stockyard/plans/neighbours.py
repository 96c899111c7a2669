"""Nearest companies, by a join over grid cells that grow until every search is certain.

Places become points on the unit sphere, in three coordinates, so neither the date line
nor a pole is a border. Space is cut into cubes. A place meets the candidates of its own
cube and of the 26 around it, which hold every point within the length of an edge. If
enough companies lie within that distance the search of the place is over; the others
go on with larger cubes. Small cubes come first, so crowded regions are settled before
their cubes hold many places.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import EARTH_RADIUS_MI, haversine_distance
from stockyard.session import shared_root

NEAREST = 5
GROWTH = 4
DIGITS = 6


def _cells(places: DataFrame, edge: float, reach: int) -> DataFrame:
    """``places`` in the cube that holds them, and in those up to ``reach`` cubes away."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    for axis in "xyz":
        cell = F.floor(F.col(axis) / edge)
        places = places.withColumn("_step", F.explode(steps)).withColumn(f"c{axis}", cell + F.col("_step")).drop("_step")
    return places


def _first(rows: DataFrame, key: str, wanted: int) -> DataFrame:
    """``rank`` 1 to ``wanted`` of the rows (``key``, ``neighbour``, ``distance_mi``) of each key, nearest first."""
    nearest = Window.partitionBy(key).orderBy("distance_mi", "neighbour")
    return rows.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= wanted)


def nearest_companies(locations: DataFrame, wanted: int = NEAREST) -> DataFrame:
    """The ``wanted`` nearest other companies of each: symbol, rank, neighbour, distance_mi.

    A company is a symbol with a valid location; with several the shortest distance
    counts. Distances are rounded to 6 decimals and ties go by symbol. Of the
    companies at one place only the first ``wanted`` + 1 by symbol can be a
    neighbour of anyone, so a crowded place costs no more than any other.
    """
    shared_root(locations.sparkSession)
    valid = F.col("lat").between(-90, 90) & F.col("long").between(-180, 180) & F.col("symbol").isNotNull()
    lat, long = F.radians("lat"), F.radians("long")
    homes = locations.where(valid).select("symbol", "lat", "long", F.xxhash64("lat", "long").alias("place")).distinct()
    points = homes.select(
        "*", (F.cos(lat) * F.cos(long)).alias("x"), (F.cos(lat) * F.sin(long)).alias("y"), F.sin(lat).alias("z")
    )
    by_symbol = Window.partitionBy("place").orderBy("symbol")
    known = points.withColumn("_n", F.row_number().over(by_symbol)).where(F.col("_n") <= wanted + 1).drop("_n").checkpoint()
    left = known.drop("symbol").dropDuplicates(["place"]).checkpoint()
    edge = min(2.0, math.sqrt(4 * math.pi / max(left.count(), 1)))
    found = []
    while True:
        theirs = _cells(known, edge, 0).select("cx", "cy", "cz", F.col("symbol").alias("neighbour"), F.col("lat").alias("lat2"), F.col("long").alias("long2"))
        apart = F.round(haversine_distance("lat", "long", "lat2", "long2"), DIGITS)
        met = _cells(left, edge, 1).join(theirs, ["cx", "cy", "cz"]).select("place", "neighbour", apart.alias("distance_mi"))
        top = _first(met.groupBy("place", "neighbour").agg(F.min("distance_mi").alias("distance_mi")), "place", wanted + 1)
        if edge >= 2:
            found.append(top)
            break
        certain = 2 * EARTH_RADIUS_MI * math.asin(edge / 2) - 10.0 ** (1 - DIGITS)
        top = top.checkpoint()
        settled = top.where((F.col("rank") == wanted + 1) & (F.col("distance_mi") < certain)).select("place")
        found.append(top.join(settled, "place", "left_semi"))
        left = left.join(settled, "place", "left_anti").checkpoint()
        if left.isEmpty():
            break
        edge = min(2.0, edge * GROWTH)
    near = reduce(DataFrame.unionByName, found).drop("rank")
    pairs = homes.select("symbol", "place").join(near, "place").where("symbol != neighbour")
    pairs = pairs.groupBy("symbol", "neighbour").agg(F.min("distance_mi").alias("distance_mi"))
    return _first(pairs, "symbol", wanted).select("symbol", F.col("rank").cast("long").alias("rank"), "neighbour", "distance_mi")
