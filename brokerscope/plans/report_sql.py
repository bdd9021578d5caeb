"""The curation and report rules restated as plain SQL.

These statements say what the curated table and each report hold, written
from the rules rather than from the Python code, and run on any SQL engine
that has views named ``flat_listings``.  Tests compare the Spark jobs with
them.
"""

CURATED_QUERY_SQL = """
SELECT
  contact_mobile_phone,
  district_ten,
  use_for,
  type_re_name,
  price_trieu,
  CASE
    WHEN price_trieu = 0 THEN 'Khác'
    WHEN (use_for = 'RENT' AND price_trieu <= 3) OR (use_for = 'SALE' AND price_trieu <= 1000) THEN 'Giá rẻ'
    WHEN (use_for = 'RENT' AND price_trieu <= 7) OR (use_for = 'SALE' AND price_trieu <= 10000) THEN 'Tầm trung'
    ELSE 'Cao cấp'
  END AS price_level,
  surface_size,
  CASE
    WHEN surface_size > 200 THEN 'Trên 200m'
    WHEN surface_size > 50 THEN 'Từ 50-200m'
    WHEN surface_size > 0 THEN 'Dưới 50m'
    ELSE 'Khác'
  END AS surface_level,
  gps_lat,
  gps_lon,
  timestamp
FROM (
  SELECT *,
    CASE WHEN unit = 'tỷ' OR (unit IS NULL AND use_for = 'SALE') THEN price * 1000 ELSE price END AS price_trieu
  FROM flat_listings
  WHERE city_id = 1 AND contact_mobile_phone IS NOT NULL
) AS kept
"""

_CURATED_WITH_DAY = f"""
WITH curated AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
         THEN substr(timestamp, 1, 10) END AS day
  FROM ({CURATED_QUERY_SQL}) AS q
)
"""


def _count(keys: str) -> str:
    return f"{_CURATED_WITH_DAY} SELECT {keys}, count(DISTINCT contact_mobile_phone) AS sl FROM curated GROUP BY {keys}"


BROKERS_DISTRICT_SQL = _count("district_ten")
BROKERS_DISTRICT_USEFOR_SQL = _count("use_for, district_ten")
BROKERS_DISTRICT_TYPE_SQL = _count("type_re_name, district_ten")
BROKERS_DISTRICT_PRICE_SQL = _count("price_level, district_ten")
BROKERS_DISTRICT_SURFACE_SQL = _count("surface_level, district_ten")
BROKERS_DISTRICT_DAY_SQL = _count("district_ten, day")
BROKERS_USEFOR_SQL = _count("use_for")
BROKERS_USEFOR_TYPE_SQL = _count("use_for, type_re_name")
BROKERS_USEFOR_PRICE_SQL = _count("use_for, price_level")
BROKERS_USEFOR_SURFACE_SQL = _count("use_for, surface_level")
BROKERS_USEFOR_DAY_SQL = _count("use_for, day")
BROKERS_TYPE_SQL = _count("type_re_name")
BROKERS_TYPE_PRICE_SQL = _count("type_re_name, price_level")
BROKERS_TYPE_SURFACE_SQL = _count("type_re_name, surface_level")
BROKERS_TYPE_DAY_SQL = _count("type_re_name, day")
BROKERS_PRICE_SQL = _count("price_level")
BROKERS_PRICE_SURFACE_SQL = _count("price_level, surface_level")
BROKERS_PRICE_DAY_SQL = _count("price_level, day")
BROKERS_SURFACE_SQL = _count("surface_level")
BROKERS_SURFACE_DAY_SQL = _count("surface_level, day")
BROKERS_DAY_SQL = _count("day")
BROKERS_USEFOR_TYPE_PRICE_SQL = _count("use_for, type_re_name, price_level")

# Report name -> the SQL of its rows.
REPORT_SQL = {
    "brokers_district": BROKERS_DISTRICT_SQL,
    "brokers_district_usefor": BROKERS_DISTRICT_USEFOR_SQL,
    "brokers_district_type": BROKERS_DISTRICT_TYPE_SQL,
    "brokers_district_price": BROKERS_DISTRICT_PRICE_SQL,
    "brokers_district_surface": BROKERS_DISTRICT_SURFACE_SQL,
    "brokers_district_day": BROKERS_DISTRICT_DAY_SQL,
    "brokers_usefor": BROKERS_USEFOR_SQL,
    "brokers_usefor_type": BROKERS_USEFOR_TYPE_SQL,
    "brokers_usefor_price": BROKERS_USEFOR_PRICE_SQL,
    "brokers_usefor_surface": BROKERS_USEFOR_SURFACE_SQL,
    "brokers_usefor_day": BROKERS_USEFOR_DAY_SQL,
    "brokers_type": BROKERS_TYPE_SQL,
    "brokers_type_price": BROKERS_TYPE_PRICE_SQL,
    "brokers_type_surface": BROKERS_TYPE_SURFACE_SQL,
    "brokers_type_day": BROKERS_TYPE_DAY_SQL,
    "brokers_price": BROKERS_PRICE_SQL,
    "brokers_price_surface": BROKERS_PRICE_SURFACE_SQL,
    "brokers_price_day": BROKERS_PRICE_DAY_SQL,
    "brokers_surface": BROKERS_SURFACE_SQL,
    "brokers_surface_day": BROKERS_SURFACE_DAY_SQL,
    "brokers_day": BROKERS_DAY_SQL,
    "brokers_usefor_type_price": BROKERS_USEFOR_TYPE_PRICE_SQL,
}


def _cube_part(name: str, keys: list[str]) -> str:
    dims = ["use_for", "district_ten", "type_re_name", "price_level", "surface_level", "day"]
    cols = ", ".join(d if d in keys else f"CAST(NULL AS VARCHAR) AS {d}" for d in dims)
    return f"SELECT '{name}' AS report, {cols}, count(DISTINCT contact_mobile_phone) AS sl FROM curated GROUP BY {', '.join(keys)}"


_CUBE_KEYS = {
    "brokers_district": ["district_ten"],
    "brokers_district_usefor": ["use_for", "district_ten"],
    "brokers_district_type": ["type_re_name", "district_ten"],
    "brokers_district_price": ["price_level", "district_ten"],
    "brokers_district_surface": ["surface_level", "district_ten"],
    "brokers_district_day": ["district_ten", "day"],
    "brokers_usefor": ["use_for"],
    "brokers_usefor_type": ["use_for", "type_re_name"],
    "brokers_usefor_price": ["use_for", "price_level"],
    "brokers_usefor_surface": ["use_for", "surface_level"],
    "brokers_usefor_day": ["use_for", "day"],
    "brokers_type": ["type_re_name"],
    "brokers_type_price": ["type_re_name", "price_level"],
    "brokers_type_surface": ["type_re_name", "surface_level"],
    "brokers_type_day": ["type_re_name", "day"],
    "brokers_price": ["price_level"],
    "brokers_price_surface": ["price_level", "surface_level"],
    "brokers_price_day": ["price_level", "day"],
    "brokers_surface": ["surface_level"],
    "brokers_surface_day": ["surface_level", "day"],
    "brokers_day": ["day"],
    "brokers_usefor_type_price": ["use_for", "type_re_name", "price_level"],
}

BROKER_REPORT_CUBE_SQL = _CURATED_WITH_DAY + "\nUNION ALL\n".join(_cube_part(n, k) for n, k in _CUBE_KEYS.items())

BROKERS_CITY_DISTRICT_SQL = """
SELECT city_id, district_ten, count(DISTINCT contact_mobile_phone) AS sl
FROM flat_listings
WHERE contact_mobile_phone IS NOT NULL
GROUP BY city_id, district_ten
"""

BROKERS_GAZETTEER_DISTRICT_SQL = """
SELECT c.district_id, u.ten AS district_name, c.sl
FROM (
  SELECT district_id, count(DISTINCT contact_mobile_phone) AS sl
  FROM flat_listings
  WHERE city_id = 1 AND contact_mobile_phone IS NOT NULL
  GROUP BY district_id
) AS c
LEFT JOIN address_units AS u ON u.id = c.district_id
"""

BROKER_ACTIVITY_SQL = f"""
{_CURATED_WITH_DAY}
SELECT contact_mobile_phone, count(*) AS listings, count(DISTINCT district_ten) AS districts,
       min(day) AS first_day, max(day) AS last_day
FROM curated
GROUP BY contact_mobile_phone
"""

BROKERS_DISTRICT_NORMALISED_PHONE_SQL = f"""
SELECT district_ten,
       count(DISTINCT regexp_replace(regexp_replace(contact_mobile_phone, '[\\s.\\-]', '', 'g'), '^\\+84', '0')) AS sl
FROM ({CURATED_QUERY_SQL}) AS q
GROUP BY district_ten
"""

BROKER_WEEKLY_ACTIVITY_SQL = f"""
{_CURATED_WITH_DAY},
weekly AS (
  SELECT DISTINCT strftime(date_trunc('week', TRY_CAST(day AS DATE)), '%Y-%m-%d') AS week, use_for, contact_mobile_phone
  FROM curated WHERE TRY_CAST(day AS DATE) IS NOT NULL
),
first AS (SELECT contact_mobile_phone, min(week) AS first_week FROM weekly GROUP BY contact_mobile_phone)
SELECT w.week, w.use_for, count(*) AS active, count(*) FILTER (WHERE w.week = f.first_week) AS new
FROM weekly AS w JOIN first AS f USING (contact_mobile_phone)
GROUP BY w.week, w.use_for
"""
