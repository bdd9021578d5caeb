"""Column functions: price units, price and area bands, the day key."""

from brokerscope.functions.bands import (
    AREA_LABELS,
    PRICE_LABELS,
    area_band,
    day_key,
    normalised_phone,
    price_millions,
    price_segment,
)

__all__ = ["AREA_LABELS", "PRICE_LABELS", "area_band", "day_key", "normalised_phone", "price_millions", "price_segment"]
