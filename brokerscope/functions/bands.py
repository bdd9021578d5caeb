"""Scalar column expressions used by curation and the reports.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and Catalyst can fold and push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Area band labels (Unicode NFC): over 200 m2, 50-200 m2, under 50 m2, other.
AREA_OVER_200 = "Trên 200m"
AREA_50_200 = "Từ 50-200m"
AREA_UNDER_50 = "Dưới 50m"
OTHER = "Khác"
AREA_LABELS = (AREA_OVER_200, AREA_50_200, AREA_UNDER_50, OTHER)

# Price segment labels (Unicode NFC): budget, mid-range, premium; OTHER for a zero price.
PRICE_BUDGET = "Giá rẻ"
PRICE_MID = "Tầm trung"
PRICE_PREMIUM = "Cao cấp"
PRICE_LABELS = (OTHER, PRICE_BUDGET, PRICE_MID, PRICE_PREMIUM)

# The unit that means "billion dong" (NFC); prices in it are scaled to millions.
BILLION_UNIT = "tỷ"

# Upper bounds (inclusive, in millions of dong) of the budget and mid-range
# segments for each purpose.  Other purposes have no bounded segment.
PRICE_LIMITS = {
    "RENT": (3.0, 7.0),
    "SALE": (1000.0, 10000.0),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number(c: Column | str) -> Column:
    """A numeric input as double; text that is not a number becomes null.

    Stores whose schema is inferred may hand numbers over as text; with ANSI
    mode a plain comparison of such text would fail the job.  On a double
    column the cast is a no-op that Catalyst removes.
    """
    return _col(c).try_cast("double")


def area_band(surface_size: Column | str = "surface_size") -> Column:
    """Band a floor area in m2.

    Bounds are inclusive from above: 50 is under 50, 200 is 50-200.  Zero,
    negative and null areas are OTHER; NaN sorts above every number, so it
    lands in the top band.
    """
    s = _number(surface_size)
    return (
        F.when(s > 200, F.lit(AREA_OVER_200))
        .when(s > 50, F.lit(AREA_50_200))
        .when(s > 0, F.lit(AREA_UNDER_50))
        .otherwise(F.lit(OTHER))
    )


def price_millions(
    price: Column | str = "price",
    unit: Column | str = "unit",
    use_for: Column | str = "use_for",
) -> Column:
    """Bring a price to millions of dong.

    A price in billions (unit exactly the NFC bytes of BILLION_UNIT) is
    multiplied by 1000, as is a SALE price with no unit.  Any other unit is
    taken as millions already; a null price stays null.
    """
    p, u, purpose = _number(price), _col(unit), _col(use_for)
    scale = (u == F.lit(BILLION_UNIT)) | (u.isNull() & (purpose == F.lit("SALE")))
    return F.when(scale, p * F.lit(1000.0)).otherwise(p)


def price_segment(
    price_trieu: Column | str = "price_trieu",
    use_for: Column | str = "use_for",
) -> Column:
    """Segment a price in millions by purpose; the first matching rule wins.

    A zero price is OTHER.  Within each purpose's inclusive limits a price is
    budget or mid-range; everything else (null, NaN, above the limits, any
    other or missing purpose) is premium.  Negative prices fall in budget.
    """
    p, purpose = _number(price_trieu), _col(use_for)
    budget = None
    mid = None
    for name, (budget_max, mid_max) in PRICE_LIMITS.items():
        b = (purpose == F.lit(name)) & (p <= F.lit(budget_max))
        m = (purpose == F.lit(name)) & (p <= F.lit(mid_max))
        budget = b if budget is None else budget | b
        mid = m if mid is None else mid | m
    return (
        F.when(p == F.lit(0.0), F.lit(OTHER))
        .when(budget, F.lit(PRICE_BUDGET))
        .when(mid, F.lit(PRICE_MID))
        .otherwise(F.lit(PRICE_PREMIUM))
    )


# Text of the form yyyy-MM-dd, optionally followed by a time HH:mm:ss.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def day_key(timestamp: Column | str = "timestamp") -> Column:
    """Calendar day (yyyy-MM-dd) of a zone-less timestamp string.

    Only text of the form yyyy-MM-dd HH:mm:ss or yyyy-MM-dd has a day; any
    other text (other layouts, free text, empty) and null give null, so a bad
    value joins the null day instead of failing the job.
    """
    t = _col(timestamp)
    return F.when(t.rlike(DAY_PATTERN), F.substring(t, 1, 10))


def normalised_phone(phone: Column | str = "contact_mobile_phone") -> Column:
    """One spelling per phone number: separators removed, +84 written as 0.

    Spaces, dots and dashes are dropped and a leading ``+84`` (the country
    code) becomes the national leading ``0``, so ``+84 912.345.678`` and
    ``0912345678`` are one broker.  An empty result stays the empty string;
    null stays null.
    """
    digits = F.regexp_replace(_col(phone), r"[\s.\-]", "")
    return F.regexp_replace(digits, r"^\+84", "0")
