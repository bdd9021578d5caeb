"""What single operators return, restated as plain SQL over the table views.

Tests compare the operator queries with these statements.
"""

SCAN_COLLECTION_SQL = "SELECT * FROM flat_listings"

SINK_APPEND_SQL = "SELECT * FROM flat_listings UNION ALL SELECT * FROM flat_listings"

SINK_OVERWRITE_SQL = "SELECT * FROM flat_listings"

FILTER_CITY_BROKERS_SQL = "SELECT * FROM flat_listings WHERE city_id = 1 AND contact_mobile_phone IS NOT NULL"

SELECT_CORRUPT_SQL = "SELECT _id, _corrupt_record FROM flat_listings WHERE _corrupt_record IS NOT NULL"

SELECT_LISTING_LINES_SQL = """SELECT * FROM listing_feed WHERE substr(value, 2, 6) = '"city"'"""

AREA_BAND_SQL = """
SELECT _id, surface_size,
  CASE WHEN surface_size > 200 THEN 'Trên 200m'
       WHEN surface_size > 50 THEN 'Từ 50-200m'
       WHEN surface_size > 0 THEN 'Dưới 50m'
       ELSE 'Khác' END AS surface_level
FROM flat_listings
"""

PRICE_MILLIONS_SQL = """
SELECT _id, price, unit, use_for,
  CASE WHEN unit = 'tỷ' OR (unit IS NULL AND use_for = 'SALE') THEN price * 1000 ELSE price END AS price_trieu
FROM flat_listings
"""

PRICE_SEGMENT_SQL = f"""
SELECT _id, price_trieu, use_for,
  CASE WHEN price_trieu = 0 THEN 'Khác'
       WHEN (use_for = 'RENT' AND price_trieu <= 3) OR (use_for = 'SALE' AND price_trieu <= 1000) THEN 'Giá rẻ'
       WHEN (use_for = 'RENT' AND price_trieu <= 7) OR (use_for = 'SALE' AND price_trieu <= 10000) THEN 'Tầm trung'
       ELSE 'Cao cấp' END AS price_level
FROM ({PRICE_MILLIONS_SQL}) AS priced
"""

DAY_KEY_SQL = """
SELECT _id, timestamp,
  CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN substr(timestamp, 1, 10) END AS day
FROM flat_listings
"""

CURATED_FULL_SQL = f"""
SELECT l.*, a.surface_level, s.price_trieu, s.price_level
FROM flat_listings AS l
JOIN ({AREA_BAND_SQL}) AS a USING (_id)
JOIN ({PRICE_SEGMENT_SQL}) AS s USING (_id)
WHERE l.city_id = 1 AND l.contact_mobile_phone IS NOT NULL
"""
