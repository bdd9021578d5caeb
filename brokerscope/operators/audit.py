"""Data-quality checks of the listing store against the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerscope.operators.joins import bounded_broadcast


def check_district_names(listings: DataFrame, units: DataFrame) -> DataFrame:
    """Listings whose district name is not the gazetteer's name for their id.

    A listing with a district id is reported when no unit has that id, when
    its name is null, or when its name differs byte for byte from the unit's
    ``ten`` (trailing spaces, case and Unicode form all count).  The
    gazetteer is a small dimension table: it is broadcast after a size
    check, so the listing side is never shuffled.
    """
    names = units.select(F.col("id").alias("_unit_id"), F.col("ten").alias("expected_ten"))
    rows = listings.where(F.col("district_id").isNotNull()).select("_id", "district_id", "district_ten")
    joined = rows.join(bounded_broadcast(names), rows["district_id"] == F.col("_unit_id"), "left")
    differs = (
        F.col("_unit_id").isNull()
        | F.col("district_ten").isNull()
        | (F.col("district_ten") != F.col("expected_ten"))
    )
    return joined.where(differs).select("_id", "district_id", "district_ten", "expected_ten")
