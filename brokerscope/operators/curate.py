"""Curation: scope the store to one city's brokered listings and derive bands.

The scope filter sits directly on the scan, so Parquet pushes it down and
only the row groups of the target city are decoded; the narrow query table
is a plain projection, so later reads prune every other column.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerscope.functions.bands import area_band, price_millions, price_segment
from brokerscope.schemas import QUERY_COLUMNS

# The city whose listings the reports cover.
TARGET_CITY_ID = 1


def filter_city_brokers(df: DataFrame, city_id: int | None = TARGET_CITY_ID) -> DataFrame:
    """Keep listings of ``city_id`` that carry a broker phone.

    Any non-null phone counts, the empty string included; repeated rows are
    kept.  ``city_id=None`` keeps every city.
    """
    cond = F.col("contact_mobile_phone").isNotNull()
    if city_id is not None:
        cond = (F.col("city_id") == F.lit(city_id)) & cond
    return df.where(cond)


def curated_full(df: DataFrame) -> DataFrame:
    """Append surface_level, price_trieu and price_level, in that order."""
    return df.withColumns({"surface_level": area_band("surface_size"), "price_trieu": price_millions()}).withColumn(
        "price_level", price_segment("price_trieu", "use_for")
    )


def curated_query(full: DataFrame) -> DataFrame:
    """The 11-column query table the broker reports read, duplicates kept."""
    return full.select(*QUERY_COLUMNS)


def curate(df: DataFrame, city_id: int | None = TARGET_CITY_ID) -> DataFrame:
    """Scope, then derive: the full curated table."""
    return df.transform(filter_city_brokers, city_id).transform(curated_full)


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; all columns returned.

    The literal is cast to the column's type, strings compare byte for byte
    with no trimming or case folding, and a null never matches.  The
    predicate is a plain comparison, so Parquet can skip row groups by it.
    """
    dtype = df.schema[column].dataType
    lit: Column = F.lit(value).cast(dtype)
    return df.where(F.col(column) == lit)
