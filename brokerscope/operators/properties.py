"""Adverts that offer the same property, told by source id, or by place, area and price.

Adverts of one kind and area are first put into cells so small, in space and in
price, that any two in a cell match.  A cell is one node of a graph, whatever
number of adverts it holds, so a crowded house never becomes a list of pairs.
Cells are then linked where two of their places match, and connected components
are the properties.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerscope.operators.comparables import located
from brokerscope.operators.components import connected_labels
from brokerscope.operators.nearby import EARTH_RADIUS, MARGIN, great_circle, sphere_axes
from brokerscope.operators.reports import PHONE

KIND = ["use_for", "type_re_name", "surface_size"]
ADVERT, SOURCE, CELL = "0", "1", "2"  # first character of a node: adverts sort first


def _real(column: str) -> Column:
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def _cell_links(places: DataFrame, metres: float, ratio: float) -> DataFrame:
    """Pairs (a, b) of cells that hold matching places.

    A place looks into all blocks that its reach touches, in space and in price; the
    other place lies in one block, four times as wide as the reach.
    """
    reach = metres / EARTH_RADIUS + MARGIN
    axes = [(axis, reach) for axis in sphere_axes()] + [(F.log("price"), math.log(ratio) + MARGIN)]
    block = [F.floor(axis / (4 * r)) for axis, r in axes]
    looking = places
    for i, (axis, r) in enumerate(axes):
        looking = looking.withColumn(f"_{i}", F.explode(F.sequence(F.floor((axis - r) / (4 * r)), F.floor((axis + r) / (4 * r)))))
    p = looking.withColumn("block", F.xxhash64(*KIND, *[f"_{i}" for i in range(len(axes))])).alias("p")
    q = places.withColumn("block", F.xxhash64(*KIND, *block)).alias("q")
    same = (F.col("p.block") == F.col("q.block")) & (F.col("p.cell") < F.col("q.cell"))
    for c in KIND:  # numbers of blocks are hashes, and two may agree
        same &= F.col(f"p.{c}") == F.col(f"q.{c}")
    same &= F.greatest("p.price", "q.price") <= ratio * F.least("p.price", "q.price")
    same &= great_circle(F.col("p.lat"), F.col("p.lon"), F.col("q.lat"), F.col("q.lon")) <= metres
    return p.join(q, same).select(F.col("p.cell").alias("a"), F.col("q.cell").alias("b")).distinct()


def group_by_property(curated: DataFrame, metres: float = 100.0, ratio: float = 1.25) -> DataFrame:
    """Each advert with its property, and the property's adverts, brokers and lowest price.

    ``curated`` is the full curated table.  Two adverts offer one property if they
    share an ``id_mongo``, or if they agree in purpose, type and area, lie at most
    ``metres`` apart and the dearer costs at most ``ratio`` times the other; so do
    adverts linked through others.  ``property_id`` is the smallest ``_id`` of the
    property.  Adverts without an ``id_mongo`` are counted one by one.
    """
    adverts = curated.select(
        "_id", "id_mongo", PHONE, *KIND, F.col("price_trieu").alias("price"),
        F.when(located(), F.col("gps_lat")).alias("lat"), F.col("gps_lon").alias("lon"),
    ).checkpoint()
    node = F.concat(F.lit(ADVERT), "_id").alias("a")

    edge = 0.999 * metres / EARTH_RADIUS / math.sqrt(3)  # the diagonal of a cell is shorter than the reach
    step = F.floor(F.log("price") / (0.8 * math.log(ratio)))
    known = F.col("lat").isNotNull() & F.col("use_for").isNotNull() & F.col("type_re_name").isNotNull()
    placed = adverts.where(known & _real("surface_size") & _real("price"))
    cell = F.md5(F.to_json(F.struct(*KIND, step.alias("p"), *[F.floor(a / edge).alias(n) for n, a in zip("xyz", sphere_axes())])))
    placed = placed.withColumn("cell", F.concat(F.lit(CELL), cell))
    # Of the prices at one place of a cell, only the ends can be nearest to those of another cell.
    places = placed.groupBy("cell", *KIND, "lat", "lon").agg(F.min("price").alias("low"), F.max("price").alias("high"))
    ends = F.explode(F.array_distinct(F.array("low", "high")))
    places = places.select("cell", *KIND, "lat", "lon", ends.alias("price")).checkpoint()

    edges = placed.select(node, F.col("cell").alias("b"))
    edges = edges.unionByName(adverts.where("id_mongo IS NOT NULL").select(node, F.concat(F.lit(SOURCE), "id_mongo").alias("b")))
    labels = connected_labels(edges.unionByName(_cell_links(places, metres, ratio)), split_hubs=True)
    labels = labels.where(F.col("node").startswith(ADVERT)).select(F.expr("substring(node, 2)").alias("_id"), F.expr("substring(label, 2)").alias("property_id"))

    rows = adverts.join(labels, "_id", "left").select("_id", F.coalesce("property_id", "_id").alias("property_id"), "id_mongo", PHONE, "price").checkpoint()
    properties = rows.groupBy("property_id").agg(
        (F.count_distinct("id_mongo") + F.count_if(F.col("id_mongo").isNull())).alias("adverts"),
        F.count_distinct(PHONE).alias("brokers"),
        F.min(F.when(_real("price"), F.col("price"))).alias("lowest_price_trieu"),
    )
    return rows.select("_id", "property_id").join(properties.checkpoint(), "property_id").select("_id", *properties.columns)
