"""The nearest places to each point on the globe, exactly, however uneven their density.

The sphere is laid into cubic cells, and each level halves their edges.  A point
first looks into the smallest cell around it that holds enough places: the
distance to the last of them bounds the search.  Then it visits the cells which
that distance reaches, at a level where they are as wide.  Crowded cells are thus
searched at a finer level, and the places compared stay in proportion to the points.
Both steps are joins on cell numbers, and only pairs within the bound leave the
second one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0  # metres
LEVELS = 25  # edges from the whole globe down to less than a metre
WIDEST = 2.001  # edge of the cell that holds the unit sphere
MARGIN = 1e-9  # far above the rounding errors of coordinates and distances


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two places given in degrees."""
    north = F.sin(F.radians(lat2 - lat1) / 2)
    east = F.sin(F.radians(lon2 - lon1) / 2)
    half = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def sphere_axes() -> list[Column]:
    """The place (lat, lon) as a point of the unit sphere, moved so that no coordinate is negative."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.cos(lat) * F.cos(lon) + 1, F.cos(lat) * F.sin(lon) + 1, F.sin(lat) + 1]


def _edge() -> Column:
    """Edge of the cells of ``level``."""
    return WIDEST / F.pow(F.lit(2.0), "level")


def _cells(rows: DataFrame, match: Sequence[str], levels: Iterable[int]) -> DataFrame:
    """Each row once per level, with the number of its ``cell``; rows that differ in ``match`` share none."""
    cells = []
    for level in levels:
        at = [F.floor(a / (WIDEST / 2**level)) for a in sphere_axes()]
        cells.append(F.struct(F.lit(level).alias("level"), F.xxhash64(F.lit(level), *at, *match).alias("cell")))
    return rows.select("*", F.inline(F.array(*cells)))


def _reached(points: DataFrame, match: Sequence[str]) -> DataFrame:
    """Each point once per cell within ``reach``, on the finest even level with cells as wide as that.

    Odd levels are passed over, since every level in use costs a row per place.  Of the
    block of cells around a point, those that the reach does not touch are left out, and
    those wholly inside or outside the globe, which hold no places.
    """
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), 2 * F.floor(F.log2(WIDEST / F.col("reach")) / 2)))
    rows = points.withColumn("level", F.coalesce(level, F.lit(LEVELS - 1)).cast("int"))
    edge = _edge()
    # Squared distances of a cell: its nearest spot to the point, its nearest and farthest ones to the globe's centre (1, 1, 1).
    to_point, nearest, farthest = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for name, axis in zip("xyz", sphere_axes()):
        first, last = F.floor((axis - F.col("reach")) / edge), F.floor((axis + F.col("reach")) / edge)
        ends = [F.greatest(first, F.lit(0)), F.least(last, F.pow(F.lit(2.0), "level").cast("long"))]
        rows = rows.withColumn(name, F.explode(F.sequence(*ends)))
        low, high = F.col(name) * edge, (F.col(name) + 1) * edge
        to_point += F.pow(F.greatest(low - axis, axis - high, F.lit(0.0)), F.lit(2.0))
        nearest += F.pow(F.greatest(low - 1, 1 - high, F.lit(0.0)), F.lit(2.0))
        farthest += F.pow(F.greatest(1 - low, high - 1), F.lit(2.0))
    rows = rows.where((to_point <= F.col("reach") * F.col("reach")) & (nearest <= 1 + MARGIN) & (farthest >= 1 - MARGIN))
    return rows.select("*", F.xxhash64("level", "x", "y", "z", *match).alias("cell")).drop("x", "y", "z")


def _pairs(points: DataFrame, places: DataFrame, match: Sequence[str]) -> DataFrame:
    """Points and places that share a cell, with their ``distance``."""
    p, q = points.alias("p"), places.alias("q")
    same = F.col("p.cell") == F.col("q.cell")
    for c in match:  # numbers of cells are hashes, and two may agree
        same &= F.col(f"p.{c}") == F.col(f"q.{c}")
    far = great_circle(F.col("p.lat"), F.col("p.lon"), F.col("q.lat"), F.col("q.lon"))
    rest = [f"q.{c}" for c in places.columns if c not in points.columns]
    return p.join(q, same).select("p.*", *rest, far.alias("distance"))


def _first(pairs: DataFrame, order: Sequence[str], wanted: Column) -> DataFrame:
    """The pairs of each point whose number ``_n`` in ``order`` is ``wanted``."""
    number = F.row_number().over(Window.partitionBy("point").orderBy(*order))
    return pairs.withColumn("_n", number).where(wanted).drop("_n")


def nearest_places(points: DataFrame, places: DataFrame, match: Sequence[str], k: int) -> DataFrame:
    """The ``k`` nearest ``places`` to each distinct point, as (point, match, lat, lon, id, distance).

    ``points`` has ``lat`` and ``lon`` in degrees and the columns ``match``, in which
    a place must equal the point; null equals nothing.  ``places`` also has a unique
    ``id``, which settles ties; its other columns come along.  A point with fewer
    places gets all of them.  The rows of a point share its number ``point`` and a
    task, so grouping by ``point`` moves no data.
    """
    known = " AND ".join(f"{c} IS NOT NULL" for c in ["lat", "lon", *match])
    points = points.where(known).select("lat", "lon", *match).distinct()
    points = points.withColumn("point", F.monotonically_increasing_id()).checkpoint()
    # Of the places at one spot, only the k smallest ids can be among the nearest.
    spot = Window.partitionBy("lat", "lon", *match).orderBy("id")
    others = [c for c in places.columns if c not in ("lat", "lon", *match)]
    places = places.where(known).withColumn("_n", F.row_number().over(spot)).where(F.col("_n") <= k).drop("_n").checkpoint()

    full = _cells(places, match, range(LEVELS)).groupBy("cell").count().where(F.col("count") >= k)
    own = _cells(points, match, range(LEVELS)).join(full, "cell").groupBy("point").agg(F.max("level").alias("level"))
    own = points.join(own, "point").checkpoint()
    cell = F.xxhash64("level", *[F.floor(a / _edge()) for a in sphere_axes()], *match)
    near = _pairs(own.withColumn("cell", cell), _cells(places, match, _used(own)), match).select("point", "distance")
    bounds = _first(near, ["distance"], F.col("_n") == k)
    # A chord is never longer than its arc; without k places nearby the whole globe is searched.
    reach = F.coalesce(F.col("distance") / EARTH_RADIUS + MARGIN, F.lit(WIDEST))
    reached = points.join(bounds, "point", "left").withColumn("reach", reach).drop("distance")
    reached = _reached(reached, match).checkpoint()
    within = (F.col("reach") >= WIDEST) | (F.col("distance") <= F.col("reach") * EARTH_RADIUS)
    found = _pairs(reached, _cells(places, match, _used(reached)), match).where(within).select("point", "distance", *others)
    return points.join(_first(found, ["distance", "id"], F.col("_n") <= k), "point")


def _used(points: DataFrame) -> list[int]:
    """The levels on which points search, ``LEVELS`` at most; the first one if there are no points."""
    return sorted(r["level"] for r in points.select("level").distinct().collect()) or [0]
