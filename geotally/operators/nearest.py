"""Nearest places on the sphere, exact everywhere and without pairing every point with every place.

Points and places are unit vectors in space, so the date line and the poles
need no special rules. Space is cut into small cubes; the sphere crosses a
limited number of them (about 300,000), however many points there are. For each
cube that holds a point, the places that can be nearest to some point in it are found
once, by searching cubes of growing size around it. Every point then compares only
the places of its own cube.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.sinks.tables import stored

EARTH_RADIUS_KM = 6371.0088
CUBE = 1 / 128
# The longest way from the centre of a cube to a point in it, with room for rounding.
REACH = CUBE * math.sqrt(3) / 2 + 1e-9
AXES = ("x", "y", "z")
_CUBE_KEY = [f"cube_{a}" for a in AXES]


def unit_vector(latitude: str, longitude: str) -> list[Column]:
    """``x``, ``y`` and ``z`` of a position in degrees."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cubes(size: float, prefix: str = "cube") -> list[Column]:
    return [F.floor(F.col(a) / size).alias(f"{prefix}_{a}") for a in AXES]


def distance_km(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Great-circle distance of two unit vectors, accurate for near and opposite points alike."""
    apart, across = (F.sqrt(sum((p + sign * q) * (p + sign * q) for p, q in zip(a, b))) for sign in (-1, 1))
    return 2 * EARTH_RADIUS_KM * F.atan2(apart, across)


def _candidates(cubes: DataFrame, places: DataFrame) -> DataFrame:
    """For each cube, all places that can be the nearest to one of its points."""
    centre = [((F.col(k) + 0.5) * CUBE).alias(f"centre_{a}") for a, k in zip(AXES, _CUBE_KEY)]
    waiting, found, size = stored(cubes.select(*_CUBE_KEY, *centre), "cubes"), None, 8 * CUBE
    while True:
        # Each place is listed in the cubes around its own, so a cube sees all places within ``size`` of it.
        around = F.explode(F.expr("flatten(transform(sequence(-1, 1), x -> flatten(transform(sequence(-1, 1), y -> transform(sequence(-1, 1), z -> struct(x, y, z))))))"))
        listed = places.select("place", *AXES, *_cubes(size, "near")).withColumn("step", around)
        listed = listed.select("place", *AXES, *((F.col(f"near_{a}") + F.col(f"step.{a}")).alias(f"near_{a}") for a in AXES))
        seen = waiting.select("*", *(F.floor(F.col(f"centre_{a}") / size).alias(f"near_{a}") for a in AXES))
        seen = seen.join(listed, [f"near_{a}" for a in AXES]).withColumn(
            "away", F.sqrt(sum((F.col(a) - F.col(f"centre_{a}")) * (F.col(a) - F.col(f"centre_{a}")) for a in AXES))
        )
        # A place further from the centre than the nearest one by twice the reach is never nearest.
        limit = seen.groupBy(*_CUBE_KEY).agg((F.min("away") + 2 * REACH).alias("limit")).where(F.col("limit") <= size)
        near = seen.join(limit, _CUBE_KEY).where("away <= limit").groupBy(*_CUBE_KEY)
        solved = stored(near.agg(F.collect_list(F.struct("place", *AXES)).alias("candidates")), "candidates")
        found = solved if found is None else found.union(solved)
        # Nothing on the sphere is further than 2 from anything else.
        if size > 4:
            return found
        waiting = stored(waiting.join(solved, _CUBE_KEY, "left_anti"), "cubes")
        if waiting.isEmpty():
            return found
        size *= 4


def nearest_place(points: DataFrame, places: DataFrame, labels: Sequence[str], tie_km: float = 1e-6) -> DataFrame:
    """``points`` with the ``labels`` of the nearest of ``places`` and ``distance_km`` to it.

    Both tables have ``latitude`` and ``longitude`` in degrees, not null. Places within
    ``tie_km`` of the nearest tie, and the smallest labels win. Without places
    there are no rows.
    """
    located = points.select(*points.columns, *unit_vector("latitude", "longitude"))
    located = located.select("*", *_cubes(CUBE))
    known = stored(places.select(F.struct(*labels).alias("place"), *unit_vector("latitude", "longitude")), "places")
    near = located.join(_candidates(located.select(*_CUBE_KEY).distinct(), known), _CUBE_KEY)
    here = [F.col(a) for a in AXES]
    measured = F.transform("candidates", lambda c: F.struct(distance_km(here, [c[a] for a in AXES]).alias("km"), c["place"].alias("place")))
    near = near.withColumn("measured", measured).withColumn("nearest", F.array_min("measured")["km"])
    ties = F.filter("measured", lambda m: m["km"] <= F.col("nearest") + tie_km)
    best = F.array_min(F.transform(ties, lambda m: F.struct(m["place"].alias("place"), m["km"].alias("km"))))
    return near.withColumn("best", best).select(*points.columns, "best.place.*", F.col("best.km").alias("distance_km"))
