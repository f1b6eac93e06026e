"""The nearest stations with a free connector, however far away they are.

Free stations are sorted into cubes around the points of a unit sphere, where
neither the poles nor the 180th meridian are special. Every station in need goes
down from large cubes to small ones and keeps only those that may hold one of its
nearest: cubes no farther away than the distance within which enough free stations
are certain to lie. So each is compared with a few small cubes, whatever the
number of stations, and still finds the true nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.mathcols import round_to

EARTH_RADIUS_KM = 6371.0
#: Halvings of the sphere's cube at which cells are numbered; the smallest cells are 12 m wide.
DEPTH = 20
STEP = 2
#: Cells are divided again while one of them holds more stations than this.
CROWDED = 64
# Distances are compared after rounding to a metre, so cells within two metres of the bound are kept.
SLACK = 0.002 / EARTH_RADIUS_KM
AXES = ("x", "y", "z")


def located(stations: DataFrame) -> DataFrame:
    """Stations whose place is known, with their point on the unit sphere; latitude and longitude 0 mean unknown."""
    lat, lon = F.col("latitude"), F.col("longitude")
    known = stations.filter(lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0)))
    a, b = F.radians(lat), F.radians(lon)
    return known.withColumns({"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)})


def _cell(depth: int) -> Column:
    """Number of the cube that holds a point after ``depth`` halvings; depth 0 is one cube around all."""
    number = F.lit(0).cast("long")
    for axis in AXES:
        place = F.least(F.floor((F.col(axis) + 1) * 2 ** (DEPTH - 1)), F.lit(2 ** DEPTH - 1)).cast("long")
        number = number * 2 ** DEPTH + F.shiftright(place, DEPTH - depth)
    return number


def _cells(free: DataFrame, depth: int) -> DataFrame:
    """Cells of one depth with the cell above them, their stations and the box around these."""
    bounds = [f(axis).alias(f"{side}_{axis}") for axis in AXES for f, side in ((F.min, "low"), (F.max, "high"))]
    return free.groupBy(_cell(depth - STEP).alias("cell"), _cell(depth).alias("inner")).agg(F.count("*").alias("held"), *bounds)


def _in_reach(reached: DataFrame, k: int) -> DataFrame:
    """The cells that may hold one of a station's ``k`` nearest."""
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in AXES:
        to_low, to_high = F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}")
        near = near + F.pow(F.greatest(to_low, to_high, F.lit(0.0)), 2)
        far = far + F.pow(F.greatest(F.abs(to_low), F.abs(to_high)), 2)
    by_station = Window.partitionBy("network", "station_id")
    held = F.sum("held").over(by_station.orderBy("_far", "inner").rowsBetween(Window.unboundedPreceding, 0))
    bounded = reached.withColumns({"_near": F.sqrt(near), "_far": F.sqrt(far)}).withColumn("_held", held)
    enough = bounded.withColumn("_bound", F.min(F.when(F.col("_held") >= k, F.col("_far"))).over(by_station))
    return enough.filter(F.col("_bound").isNull() | (F.col("_near") <= F.col("_bound") + SLACK))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance by the haversine formula, to the metre."""
    half_lat, half_lon = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lon), 2)
    a = F.least(a, F.lit(1.0))
    return round_to(2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a)), 3)


def nearest_free_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest free stations of any network for every station that is not free.

    ``stations`` come from ``station_connector_counts`` and are read several
    times, so pass a stored table. Equal distances go by network, then station.
    """
    places = located(stations)
    is_free = F.coalesce(F.col("current_status") == "available", F.lit(False))
    free = places.filter(is_free)
    own = ["network", "station_id", "latitude", "longitude", *AXES]
    reached, depth, crowded = places.filter(~is_free).select(*own, F.lit(0).cast("long").alias("cell")), 0, True
    while crowded and depth < DEPTH:
        depth += STEP
        cells = _cells(free, depth)
        # All stations start in one cell, which holds at most 4 ** 3 inner ones.
        joined = reached.join(F.broadcast(cells) if depth == STEP else cells, "cell")
        reached = _in_reach(joined, k).select(*own, F.col("inner").alias("cell"))
        crowded = not cells.filter(F.col("held") > CROWDED).isEmpty()
    candidates = free.select(
        _cell(depth).alias("cell"), F.col("network").alias("free_network"), F.col("station_id").alias("free_station_id"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.col("available_connectors").alias("free_connectors"))
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    nearest_first = Window.partitionBy("network", "station_id").orderBy("distance_km", "free_network", "free_station_id")
    ranked = reached.join(candidates, "cell").withColumn("distance_km", away).withColumn("rank", F.row_number().over(nearest_first))
    return ranked.filter(F.col("rank") <= k).select("network", "station_id", "rank", "free_network", "free_station_id", "distance_km", "free_connectors")
