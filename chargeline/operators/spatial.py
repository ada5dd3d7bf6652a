"""Distances between charging locations on the sphere, without comparing all pairs.

Locations become points on a unit sphere in space, where the straight line between two
points grows with their distance on the ground.  Cubic cells then index them alike at the
poles, across the 180th meridian and everywhere else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import job_location
from ..sources import sinks
from .rollups import STATION_COLUMNS

EARTH_RADIUS_KM = 6371.0088
#: Search radius of the first pass in km, and its growth from pass to pass.
FIRST_RADIUS_KM, GROWTH = 0.01, 4.0

#: How far people walk from one charging location to the next.
WALKING_KM = 0.5

AXES = ("x", "y", "z")


def locations(stations: DataFrame) -> DataFrame:
    """Distinct (lat, long) pairs with their number of station rows; 0.0 equals -0.0."""
    return (stations.groupBy((F.col("lat") + F.lit(0.0)).alias("lat"), (F.col("long") + F.lit(0.0)).alias("long"))
            .agg(F.count(F.lit(1)).alias("station_rows")))


def unit_vector(lat: str, long: str) -> tuple[Column, Column, Column]:
    lat, lng = F.radians(lat), F.radians(long)
    return F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)


def with_unit_vector(places: DataFrame) -> DataFrame:
    return places.withColumns(dict(zip(AXES, unit_vector("lat", "long"))))


def chord(km: float) -> float:
    """Straight line through a unit sphere below a distance on the ground, never too short."""
    return min(km / EARTH_RADIUS_KM, 2.0)


def ground_km(chord_length: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(chord_length > 2, 1.0).otherwise(chord_length / 2))


def pairs_within(seekers: DataFrame, places: DataFrame, radius: float) -> DataFrame:
    """Every seeker with each other place at most ``radius`` (a chord) away.

    Cells are twice as wide as the radius, so a seeker's sphere touches two per axis.
    Returns the columns lat, long, other_lat, other_long and chord."""
    width = 2 * radius
    cell = lambda value: F.floor(value / width)
    named = lambda c: F.xxhash64(*[F.col(f"cell_{a}") for a in AXES]).alias(c)
    there = (places.select("lat", "long", *[cell(F.col(a)).alias(f"cell_{a}") for a in AXES])
             .select(F.col("lat").alias("other_lat"), F.col("long").alias("other_long"), named("cell")))
    here = seekers.select("lat", "long", *AXES)
    for a in AXES:
        here = here.withColumn(f"cell_{a}", F.explode(F.sequence(cell(F.col(a) - radius), cell(F.col(a) + radius))))
    # Only positions and a hash of the cell travel.  Cells that share a hash add pairs that are too far apart.
    # Spark does not count the copies, so it is kept from broadcasting them.
    here = here.select("lat", "long", named("cell")).hint("merge")
    square = sum((F.pow(p - q, F.lit(2.0)) for p, q in zip(unit_vector("lat", "long"), unit_vector("other_lat", "other_long"))), F.lit(0.0))
    other = (F.col("lat") != F.col("other_lat")) | (F.col("long") != F.col("other_long"))
    return (here.join(there, "cell").filter(other)
            .select("lat", "long", "other_lat", "other_long", F.sqrt(square).alias("chord"))
            .filter(F.col("chord") <= radius))


def nearest_locations(places: DataFrame) -> DataFrame:
    """Every location with the nearest other one: ``nearest_km``, ``nearest_lat`` and
    ``nearest_long``, null when there is no other location.

    The search radius grows from pass to pass, and only locations that found nothing go
    on.  These lie farther apart than the last radius, so few of them share a cell and
    each pass compares a location with a bounded number of others, however dense the
    cities are.  Each pass is stored, so a lost executor costs no earlier one."""
    spark = places.sparkSession
    base = job_location(spark, "nearest_locations")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        sinks.write_snapshot(frame, f"{base}/{name}")
        return sinks.read_dataset(spark, f"{base}/{name}")

    points = kept(with_unit_vector(places), "points")
    seekers, results, radius_km, step = points, [], FIRST_RADIUS_KM, 0
    while True:
        radius = chord(radius_km)
        nearest = (pairs_within(seekers, points, radius).groupBy("lat", "long")
                   .agg(F.min(F.struct("chord", "other_lat", "other_long")).alias("nearest")))
        looked = kept(seekers.join(nearest, ["lat", "long"], "left"), f"pass_{step}")
        seekers = looked.filter(F.col("nearest").isNull()).drop("nearest")
        if radius >= 2.0 or seekers.isEmpty():
            results.append(looked)
            break
        results.append(looked.filter(F.col("nearest").isNotNull()))
        radius_km, step = radius_km * GROWTH, step + 1
    return sinks.union_by_name(results).select(
        "lat", "long", "station_rows", ground_km(F.col("nearest.chord")).alias("nearest_km"),
        F.col("nearest.other_lat").alias("nearest_lat"), F.col("nearest.other_long").alias("nearest_long"))


CELL = tuple(f"cell_{a}" for a in AXES)
#: Places within reach are at most this many cells apart on each axis.
CELL_REACH = 2
#: Cells along each side of a block, in which cells near each other are looked up.
BLOCK_CELLS = 8


def near_cells(nodes: DataFrame) -> DataFrame:
    """Pairs of cells that may hold places within reach, each pair once: the cells and nodes
    of ``nodes``, the second ones as ``other_cell_x`` and so on and ``b``.

    A cell is sent to the blocks that its surroundings touch, mostly few, and not to every
    cell around it."""
    block = lambda value: F.floor(value / BLOCK_CELLS)
    there = nodes.select(F.col("node").alias("b"), *[F.col(c).alias(f"other_{c}") for c in CELL],
                         *[block(F.col(c)).alias(f"block_{c}") for c in CELL])
    here = nodes.select(F.col("node").alias("a"), *CELL)
    for c in CELL:
        here = here.withColumn(f"block_{c}", F.explode(F.sequence(block(F.col(c) - CELL_REACH), block(F.col(c) + CELL_REACH))))
    near = F.lit(True)
    later = F.lit(False)
    for c in reversed(CELL):
        step = F.col(f"other_{c}") - F.col(c)
        near = near & (F.abs(step) <= CELL_REACH)
        later = (step > 0) | ((step == 0) & later)
    return (here.hint("merge").join(there, [f"block_{c}" for c in CELL]).filter(near & later)
            .select("a", "b", *CELL, *[f"other_{c}" for c in CELL]))


def joined_hubs(links: DataFrame, nodes: DataFrame, base: str) -> DataFrame:
    """Every ``node`` with its ``hub``: the smallest node it reaches over links (``a``, ``b``).

    In each pass both a node and the hub it has so far take over the smaller hub of a linked
    node, then nodes move on to their hub's hub, so long chains take few passes."""
    spark = nodes.sparkSession
    hubs, step = nodes.select("node", F.col("node").alias("hub")), 0
    while True:
        of = lambda end: hubs.select(F.col("node").alias(end), F.col("hub").alias(f"hub_{end}"))
        smaller = (links.join(of("a"), "a").join(of("b"), "b")
                   .select("a", "b", F.least("hub_a", "hub_b").alias("offer"), F.greatest("hub_a", "hub_b").alias("old"))
                   .filter("offer <> old"))
        if smaller.isEmpty():
            return hubs
        offers = (smaller.select(F.explode(F.array("a", "b", "old")).alias("node"), "offer")
                  .groupBy("node").agg(F.min("offer").alias("offer")))
        lowered = hubs.join(offers, "node", "left").select("node", F.least("hub", "offer").alias("hub"))
        sinks.write_snapshot(lowered, f"{base}/lowered_{step}")
        lowered = sinks.read_dataset(spark, f"{base}/lowered_{step}")
        onward = lowered.select(F.col("node").alias("hub"), F.col("hub").alias("next"))
        sinks.write_snapshot(lowered.join(onward, "hub").select("node", F.col("next").alias("hub")), f"{base}/hubs_{step}")
        hubs, step = sinks.read_dataset(spark, f"{base}/hubs_{step}"), step + 1


def charging_hubs(stations: DataFrame, reach_km: float = WALKING_KM) -> DataFrame:
    """Locations at most ``reach_km`` apart, directly or through others, joined into hubs.

    A hub is named by its southernmost, then westernmost location.  Places in one cell are
    always within reach of each other, so the graph has a node per cell and not per place,
    and two cells are linked when any of their places are near enough.  A station repeated
    across exports counts once."""
    spark = stations.sparkSession
    base = job_location(spark, "charging_hubs")
    reach = 2 * math.sin(min(reach_km / EARTH_RADIUS_KM, math.pi) / 2)
    width = max(reach / math.sqrt(3), 1e-12)

    def kept(frame: DataFrame, name: str) -> DataFrame:
        sinks.write_snapshot(frame, f"{base}/{name}")
        return sinks.read_dataset(spark, f"{base}/{name}")

    points = kept(with_unit_vector(locations(stations)).withColumns({c: F.floor(F.col(a) / width) for c, a in zip(CELL, AXES)}), "points")
    nodes = kept(points.groupBy(*CELL).agg(F.min(F.struct("lat", "long")).alias("node")), "nodes")
    others = points.select(*[F.col(c).alias(f"other_{c}") for c in (*CELL, *AXES)])
    square = sum((F.pow(F.col(a) - F.col(f"other_{a}"), F.lit(2.0)) for a in AXES), F.lit(0.0))
    links = kept(near_cells(nodes).join(points, list(CELL)).join(others, [f"other_{c}" for c in CELL])
                 .filter(square <= reach * reach).select("a", "b").distinct(), "links")
    hubs = joined_hubs(links, nodes, base)
    places = (points.join(nodes, list(CELL)).join(hubs, "node").select("lat", "long", "hub"))
    distinct = stations.select(*[(F.col(c) + F.lit(0.0)).alias(c) if c in ("lat", "long") else F.col(c) for c in STATION_COLUMNS]).distinct()
    return (distinct.join(places, ["lat", "long"]).groupBy("hub")
            .agg(F.countDistinct("lat", "long").alias("locations"), F.count(F.lit(1)).alias("stations"),
                 F.sum("total_connector").cast("bigint").alias("connectors"), F.countDistinct("operators").alias("operators"))
            .select(F.col("hub.lat").alias("hub_lat"), F.col("hub.long").alias("hub_long"),
                    "locations", "stations", "connectors", "operators"))
