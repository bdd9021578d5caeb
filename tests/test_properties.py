"""Property tests: the band rules against a plain Python statement of them."""

import math
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brokerscope.functions import bands
from brokerscope.operators.flatten import flatten_columns

PURPOSES = ["SALE", "RENT", "sale", "OTHER", None]
UNITS = ["tỷ", "Tỷ", unicodedata.normalize("NFD", "tỷ"), "triệu", "triệu/tháng", "Thỏa thuận", None]
EDGES = [0.0, -1.0, 1.0, 3.0, 7.0, 10.0, 50.0, 200.0, 1000.0, 10000.0, 0.001, 1.0000001, float("nan"), None]

prices = st.one_of(st.sampled_from(EDGES), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
rows = st.lists(
    st.tuples(st.sampled_from(PURPOSES), prices, st.sampled_from(UNITS), prices), min_size=1, max_size=40
)


def _millions(purpose, price, unit):
    if price is None:
        return None
    if unit == "tỷ" or (unit is None and purpose == "SALE"):
        return price * 1000
    return price


def _segment(purpose, p):
    if p is not None and not math.isnan(p) and p == 0:
        return "Khác"
    limits = {"RENT": (3, 7), "SALE": (1000, 10000)}.get(purpose)
    if p is None or math.isnan(p) or limits is None:
        return "Cao cấp"
    if p <= limits[0]:
        return "Giá rẻ"
    if p <= limits[1]:
        return "Tầm trung"
    return "Cao cấp"


def _area(s):
    if s is None:
        return "Khác"
    if math.isnan(s) or s > 200:
        return "Trên 200m"
    if s > 50:
        return "Từ 50-200m"
    if s > 0:
        return "Dưới 50m"
    return "Khác"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_bands_match_rules(spark, data):
    df = spark.createDataFrame(data, "use_for string, price double, unit string, surface_size double")
    out = (
        df.withColumn("price_trieu", bands.price_millions())
        .withColumn("price_level", bands.price_segment())
        .withColumn("surface_level", bands.area_band())
        .collect()
    )
    for (purpose, price, unit, surface), row in zip(data, out):
        want = _millions(purpose, price, unit)
        got = row.price_trieu
        assert (want is None and got is None) or (
            want is not None and (math.isnan(want) and math.isnan(got) or want == got)
        )
        assert row.price_level == _segment(purpose, want)
        assert row.surface_level == _area(surface)


longs = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))
inner = st.one_of(st.none(), st.fixed_dictionaries({"d": longs, "e": st.one_of(st.none(), st.lists(longs, max_size=3))}))
records = st.lists(
    st.tuples(
        st.one_of(st.none(), st.tuples(longs, st.one_of(st.none(), st.lists(inner, max_size=3)))),
        st.one_of(st.none(), st.lists(st.one_of(st.none(), st.lists(longs, max_size=3)), max_size=3)),
    ),
    min_size=1,
    max_size=8,
)


def _python_flatten(rows):
    """Flatten with plain Python: widths are the longest list at each path."""
    def width(values):
        return max([len(v) for v in values if v is not None] or [0])

    structs_a = [r[0] for r in rows]
    cs = [a[1] if a else None for a in structs_a]
    wc = width(cs)
    es = [c[i]["e"] if c and i < len(c) and c[i] else None for c in cs for i in range(wc)]
    we = width(es)
    fs = [r[1] for r in rows]
    wf = width(fs)
    inner_f = [f[i] if f and i < len(f) else None for f in fs for i in range(wf)]
    wff = width(inner_f)

    def at(seq, i):
        return seq[i] if seq is not None and i < len(seq) else None

    out = []
    for a, f in rows:
        row = {"a_b": a[0] if a else None}
        c = a[1] if a else None
        for i in range(wc):
            el = at(c, i)
            row[f"a_c_{i}_d"] = el["d"] if el else None
            for j in range(we):
                row[f"a_c_{i}_e_{j}"] = at(el["e"] if el else None, j)
        for i in range(wf):
            for j in range(wff):
                row[f"f_{i}_{j}"] = at(at(f, i), j)
        out.append(row)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records)
def test_flatten_matches_python(spark, rows):
    schema = "a struct<b long, c array<struct<d long, e array<long>>>>, f array<array<long>>"
    data = [({"b": a[0], "c": a[1]} if a else None, f) for a, f in rows]
    df = spark.createDataFrame(data, schema)
    got = [r.asDict() for r in flatten_columns(df).collect()]
    assert got == _python_flatten(rows)
