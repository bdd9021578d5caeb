"""Price units, price segments, area bands and the day key on edge values."""

import math
import unicodedata

from pyspark.sql import functions as F

from brokerscope.functions import bands
from brokerscope.operators.curate import curate, filter_equals

NAN = float("nan")


def test_labels_are_nfc():
    for label in bands.AREA_LABELS + bands.PRICE_LABELS + (bands.BILLION_UNIT,):
        assert unicodedata.is_normalized("NFC", label)


def test_area_band(spark):
    cases = [
        (None, "Khác"),
        (-5.0, "Khác"),
        (0.0, "Khác"),
        (0.01, "Dưới 50m"),
        (50.0, "Dưới 50m"),
        (50.01, "Từ 50-200m"),
        (200.0, "Từ 50-200m"),
        (200.01, "Trên 200m"),
        (NAN, "Trên 200m"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "surface_size double")
    got = [r[0] for r in df.select(bands.area_band("surface_size")).collect()]
    assert got == [c[1] for c in cases]


PRICE_CASES = [
    ("SALE", 1.0, "tỷ", 1000.0, "Giá rẻ"),
    ("SALE", 1.5, "tỷ", 1500.0, "Tầm trung"),
    ("SALE", 10.0, "tỷ", 10000.0, "Tầm trung"),
    ("SALE", 10.5, "tỷ", 10500.0, "Cao cấp"),
    ("SALE", 2.0, None, 2000.0, "Tầm trung"),
    ("SALE", 800.0, "triệu", 800.0, "Giá rẻ"),
    ("SALE", 2.0, "Tỷ", 2.0, "Giá rẻ"),
    ("SALE", 2.0, unicodedata.normalize("NFD", "tỷ"), 2.0, "Giá rẻ"),
    ("SALE", -1.0, "tỷ", -1000.0, "Giá rẻ"),
    ("SALE", 0.0, "tỷ", 0.0, "Khác"),
    ("SALE", None, "tỷ", None, "Cao cấp"),
    ("SALE", NAN, "tỷ", NAN, "Cao cấp"),
    ("RENT", 3.0, "triệu/tháng", 3.0, "Giá rẻ"),
    ("RENT", 3.5, "triệu/tháng", 3.5, "Tầm trung"),
    ("RENT", 7.0, None, 7.0, "Tầm trung"),
    ("RENT", 7.5, "triệu/tháng", 7.5, "Cao cấp"),
    ("RENT", 1.0, "tỷ", 1000.0, "Cao cấp"),
    (None, 2.0, None, 2.0, "Cao cấp"),
    (None, 0.0, None, 0.0, "Khác"),
    ("sale", 2.0, None, 2.0, "Cao cấp"),
]


def test_price_millions_and_segment(spark):
    df = spark.createDataFrame([c[:3] for c in PRICE_CASES], "use_for string, price double, unit string")
    out = df.select(bands.price_millions().alias("p")).select("p", bands.price_segment("p", F.lit(None)))
    rows = (
        df.withColumn("price_trieu", bands.price_millions())
        .withColumn("price_level", bands.price_segment())
        .select("price_trieu", "price_level")
        .collect()
    )
    assert out.count() == len(PRICE_CASES)
    for (_, _, _, want_p, want_l), row in zip(PRICE_CASES, rows):
        if want_p is None:
            assert row.price_trieu is None
        elif isinstance(want_p, float) and math.isnan(want_p):
            assert math.isnan(row.price_trieu)
        else:
            assert row.price_trieu == want_p
        assert row.price_level == want_l


def test_day_key(spark):
    cases = [
        ("2020-01-31 23:59:59", "2020-01-31"),
        ("2020-02-01", "2020-02-01"),
        ("01/02/2020 10:00", None),
        ("hôm nay", None),
        ("", None),
        (None, None),
        ("2020-02-01 10:00:00\n", None),
        ("2020-02-01T10:00:00", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "timestamp string")
    got = [r[0] for r in df.select(bands.day_key()).collect()]
    assert got == [c[1] for c in cases]


def test_scope_and_curated_columns(spark):
    rows = [
        (1, "A", "001"),
        (1, "A", "001"),
        (1, "A", ""),
        (1, "C", None),
        (2, "A", "003"),
        (None, "A", "004"),
    ]
    df = spark.createDataFrame(rows, "city_id long, district_ten string, contact_mobile_phone string")
    df = df.withColumns(
        {
            "use_for": F.lit("SALE"),
            "price": F.lit(1.0),
            "unit": F.lit("tỷ"),
            "surface_size": F.lit(60.0),
        }
    )
    out = curate(df)
    assert out.columns[-3:] == ["surface_level", "price_trieu", "price_level"]
    assert out.count() == 3
    assert filter_equals(out, "contact_mobile_phone", "").count() == 1
    assert filter_equals(out, "contact_mobile_phone", "001 ").count() == 0


def test_text_numbers_do_not_fail(spark):
    # Made-up rows as a store with an inferred, all-text schema would give them.
    df = spark.createDataFrame([("92.5", "2", "tỷ", "SALE"), ("92 m2", "Thỏa thuận", None, "SALE")],
                               "surface_size string, price string, unit string, use_for string")
    rows = df.select(
        bands.area_band().alias("a"), bands.price_millions().alias("p"),
        bands.price_segment(bands.price_millions(), "use_for").alias("s"),
    ).collect()
    assert [tuple(r) for r in rows] == [("Từ 50-200m", 2000.0, "Tầm trung"), ("Khác", None, "Cao cấp")]
