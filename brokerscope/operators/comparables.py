"""What a listing should cost, judged by comparable listings nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerscope.operators.nearby import nearest_places
from brokerscope.operators.prices import price_per_m2

KIND = ["use_for", "type_re_name"]


def located() -> Column:
    """Whether the coordinates can be a real place; (0, 0) stands for unknown."""
    lat, lon = F.col("gps_lat"), F.col("gps_lon")
    return lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))


def _median(values: Column) -> Column:
    """Median of a sorted array; null when it is empty."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def price_from_comparables(curated: DataFrame, k: int = 10) -> DataFrame:
    """Per located listing an estimate from the ``k`` nearest priced ones of its purpose and type.

    ``curated`` is the full curated table.  Each ``id_mongo`` is compared with once,
    in its document with the greatest ``_id``, and never with itself.  The estimate
    is the median price per m2 of the ``comparables`` times the listing's own area,
    null without a real area; ``farthest_m`` is the distance of the last one.
    """
    rows = curated.where(located()).select("_id", "id_mongo", "surface_size", *KIND, F.col("gps_lat").alias("lat"), F.col("gps_lon").alias("lon"), price_per_m2().alias("m2"))
    priced = rows.where("m2 IS NOT NULL").drop("surface_size")
    columns = F.struct(*priced.columns)
    once = priced.where("id_mongo IS NOT NULL").groupBy("id_mongo").agg(F.max_by(columns, "_id").alias("row")).select("row.*")
    candidates = once.unionByName(priced.where("id_mongo IS NULL")).withColumnRenamed("_id", "id")
    # What is needed of a candidate comes along with its place; an id that is repeated stands for all its documents.
    documents = F.collect_list(F.struct("id_mongo", "m2")).over(Window.partitionBy("id"))
    candidates = candidates.select("id", "lat", "lon", *KIND, documents.alias("documents"))

    # One more than needed, since a listing may find itself.
    found = nearest_places(rows, candidates, KIND, k + 1).select("point", "lat", "lon", *KIND, "distance", "id", F.inline("documents"))
    near = found.groupBy("point", "lat", "lon", *KIND).agg(F.sort_array(F.collect_list(F.struct("distance", "id", "id_mongo", "m2"))).alias("near"))
    others = F.filter("near", lambda c: (c["id"] != F.col("_id")) & ~F.coalesce(c["id_mongo"] == F.col("id_mongo"), F.lit(False)))
    near = rows.join(near, ["lat", "lon", *KIND], "left").withColumn("near", F.slice(F.coalesce(others, F.array().cast(near.schema["near"].dataType)), 1, k))
    price = _median(F.sort_array("near.m2"))
    area = F.when((F.col("surface_size") > 0) & (F.col("surface_size") < float("inf")), F.col("surface_size"))
    return near.select(
        "_id",
        F.size("near").cast("long").alias("comparables"),
        F.array_max("near.distance").alias("farthest_m"),
        price.alias("median_price_m2"),
        (price * area).alias("estimate_trieu"),
    )
