"""Schemas of the feed, the flat listing store and the curated tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One address unit (city, district or project) as nested in a raw listing.
ADDRESS_UNIT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_day_du", T.StringType()),
        T.StructField("tien_to", T.StringType()),
        T.StructField("ten", T.StringType()),
        T.StructField("ten_day_du", T.StringType()),
        T.StructField("id_cha", T.LongType()),
        T.StructField("loai_dia_chi", T.StringType()),
        T.StructField("trang_thai", T.StringType()),
    ]
)

PROPERTY_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

ORIENTATION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("ten", T.StringType()),
    ]
)

IMAGE = T.StructType([T.StructField("url", T.StringType()), T.StructField("caption", T.StringType())])

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

# The nested listing of the raw feed, in the order a flattened listing lists
# its columns.  Arrays come last; they flatten into one column per position.
RAW_LISTING = T.StructType(
    [
        T.StructField("city", ADDRESS_UNIT),
        T.StructField("district", ADDRESS_UNIT),
        T.StructField("project", ADDRESS_UNIT),
        T.StructField("use_for", _S),
        T.StructField("type_re", PROPERTY_TYPE),
        T.StructField("price", _D),
        T.StructField("unit", _S),
        T.StructField("price_per_meter", _D),
        T.StructField("unit_price_per_meter", _S),
        T.StructField("surface_size", _D),
        T.StructField("surface_width", _D),
        T.StructField("number_of_floors", _D),
        T.StructField("number_of_rooms", _D),
        T.StructField("number_of_toilets", _D),
        T.StructField("street_width", _D),
        T.StructField("submission_date", _S),
        T.StructField("url", _S),
        T.StructField("orientation", ORIENTATION),
        T.StructField("id_mongo", _S),
        T.StructField("title", _S),
        T.StructField("domain", _S),
        T.StructField("content", _S),
        T.StructField("contact", _S),
        T.StructField("contact_mobile_phone", _S),
        T.StructField("gps_lat", _D),
        T.StructField("gps_lon", _D),
        T.StructField("timestamp", _S),
        T.StructField("address", _S),
        T.StructField("zone", _S),
        T.StructField("contact_address", _S),
        T.StructField("day", _L),
        T.StructField("images", T.ArrayType(IMAGE)),
        T.StructField("tags", T.ArrayType(_S)),
    ]
)


def _unit_fields(prefix: str) -> list[T.StructField]:
    return [T.StructField(f"{prefix}_{f.name}", f.dataType) for f in ADDRESS_UNIT.fields]


# The 56 scalar fields of a flattened listing, in store order.
LISTING = T.StructType(
    _unit_fields("city")
    + _unit_fields("district")
    + _unit_fields("project")
    + [
        T.StructField("use_for", _S),
        T.StructField("type_re_id", _L),
        T.StructField("type_re_code", _S),
        T.StructField("type_re_name", _S),
        T.StructField("price", _D),
        T.StructField("unit", _S),
        T.StructField("price_per_meter", _D),
        T.StructField("unit_price_per_meter", _S),
        T.StructField("surface_size", _D),
        T.StructField("surface_width", _D),
        T.StructField("number_of_floors", _D),
        T.StructField("number_of_rooms", _D),
        T.StructField("number_of_toilets", _D),
        T.StructField("street_width", _D),
        T.StructField("submission_date", _S),
        T.StructField("url", _S),
        T.StructField("orientation_id", _L),
        T.StructField("orientation_code", _S),
        T.StructField("orientation_ten", _S),
        T.StructField("id_mongo", _S),
        T.StructField("title", _S),
        T.StructField("domain", _S),
        T.StructField("content", _S),
        T.StructField("contact", _S),
        T.StructField("contact_mobile_phone", _S),
        T.StructField("gps_lat", _D),
        T.StructField("gps_lon", _D),
        T.StructField("timestamp", _S),
        T.StructField("address", _S),
        T.StructField("zone", _S),
        T.StructField("contact_address", _S),
        T.StructField("day", _L),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTING.fields]

# The listing store: a document id, the 56 listing fields and the raw text of
# documents that could not be parsed.
FLAT_LISTINGS = T.StructType(
    [T.StructField("_id", _S)] + LISTING.fields + [T.StructField("_corrupt_record", _S)]
)

# One row per line of a crawl feed file.
FEED = T.StructType(
    [
        T.StructField("line_id", _L),
        T.StructField("source_file", _S),
        T.StructField("line_no", _L),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", _S),
    ]
)

# The narrow query table that the broker reports read, in published order.
QUERY_COLUMNS = [
    "contact_mobile_phone",
    "district_ten",
    "use_for",
    "type_re_name",
    "price_trieu",
    "price_level",
    "surface_size",
    "surface_level",
    "gps_lat",
    "gps_lon",
    "timestamp",
]

# Columns that curation appends to every kept listing, in this order.
DERIVED_COLUMNS = ["surface_level", "price_trieu", "price_level"]

# Gazetteer of cities, districts and projects.
ADDRESS_UNITS = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("id_day_du", _S),
        T.StructField("tien_to", _S),
        T.StructField("ten", _S),
        T.StructField("ten_day_du", _S),
        T.StructField("id_cha", _L),
        T.StructField("loai_dia_chi", _S),
        T.StructField("trang_thai", _S),
    ]
)
