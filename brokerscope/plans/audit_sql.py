"""Store checks restated as plain SQL over views named after the tables.

Tests compare the Spark jobs with these statements.
"""

CHECK_DISTRICT_NAMES_SQL = """
SELECT l._id, l.district_id, l.district_ten, u.ten AS expected_ten
FROM flat_listings AS l
LEFT JOIN address_units AS u ON u.id = l.district_id
WHERE l.district_id IS NOT NULL
  AND (u.id IS NULL OR l.district_ten IS NULL OR l.district_ten <> u.ten)
"""

LOOKUP_BUSIEST_PHONE_SQL = """
SELECT *
FROM flat_listings
WHERE contact_mobile_phone = (
  SELECT contact_mobile_phone
  FROM flat_listings
  WHERE contact_mobile_phone IS NOT NULL
  GROUP BY contact_mobile_phone
  ORDER BY count(*) DESC, contact_mobile_phone
  LIMIT 1
)
"""
