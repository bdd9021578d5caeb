"""A zoomable map layer: figures per square tile of the usual web map (Web Mercator)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerscope.operators.prices import price_per_m2, without_repeats
from brokerscope.operators.reports import PHONE
from brokerscope.operators.running import group_medians, same_keys

TILE = ["zoom", "tile_x", "tile_y", "use_for"]


def broker_map_tiles(curated: DataFrame, coarsest: int = 8, finest: int = 16) -> DataFrame:
    """Listings, distinct brokers and median price per m2 in every tile and purpose, at each zoom.

    ``curated`` is the full curated table.  A listing loaded twice counts once;
    those without coordinates, at (0, 0) or beyond 85 degrees are not on the map.
    The median is null where no listing has a comparable price.
    """
    lat, lon = F.col("gps_lat"), F.col("gps_lon")
    shown = curated.where(lat.between(-85, 85) & (lon >= -180) & (lon < 180) & ~((lat == 0) & (lon == 0)))
    once = without_repeats(shown, ["gps_lat", "gps_lon", "use_for", PHONE, "price_trieu", "surface_size", "unit"])
    x = F.floor((lon + 180) / 360 * 2**finest)
    y = F.floor((1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2 * 2**finest)
    placed = once.select(x.alias("x"), y.alias("y"), "use_for", PHONE, price_per_m2().alias("m2")).checkpoint()

    # Each tile holds four of the next zoom, so its number is theirs without the last bit.
    zooms = [
        F.struct(
            F.lit(z).cast("long").alias("zoom"),
            F.shiftright("x", finest - z).alias("tile_x"),
            F.shiftright("y", finest - z).alias("tile_y"),
        )
        for z in range(coarsest, finest + 1)
    ]
    rows = placed.select(F.inline(F.array(*zooms)), "use_for", PHONE, "m2")
    tiles = rows.groupBy(*TILE).agg(F.count(F.lit(1)).alias("listings"), F.count_distinct(PHONE).alias("brokers"))
    medians = group_medians(rows.where("m2 IS NOT NULL").select(*TILE, "m2"), TILE, "m2")
    joined = tiles.alias("l").join(medians.alias("r"), same_keys(TILE), "left")
    return joined.select("l.*", F.col("median").alias("median_price_m2"))
