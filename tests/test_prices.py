"""Asking prices, comparable listings and arrival delays against plain Python over the same rows."""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import pytest

from brokerscope.operators.arrivals import listing_delays
from brokerscope.operators.comparables import price_from_comparables
from brokerscope.operators.curate import curate
from brokerscope.operators.ingest import classify_lines, listing_rows
from brokerscope.operators.nearby import EARTH_RADIUS, nearest_places
from brokerscope.plans.ingestion import read_feed
from brokerscope.plans.tables import read_table, table_path
from tests.helpers import bag

TABLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def curated(spark, folder):
    return curate(read_table(spark, folder, "flat_listings"))


def _price_m2(r):
    """Price per m2 of a curated row that can be compared, else None."""
    def good(v):
        return v is not None and math.isfinite(v) and v > 0

    if r.unit in (None, "tỷ", "triệu", "triệu/tháng") and good(r.price_trieu) and good(r.surface_size):
        return r.price_trieu / r.surface_size
    return None


def _real_time(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and len(text) == 19 else None
    except ValueError:
        return None


def _day(text):
    return text[:10] if text and (len(text) == 10 or len(text) == 19) and text[:4].isdigit() and text[4] == "-" else None


@pytest.fixture
def many_tasks(spark):
    """Keeps Spark from joining the small partitions of a test into one."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def _metres(a, b):
    (p, l), (q, m) = [[math.radians(x) for x in place] for place in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(1.0, math.sqrt(h)))


def test_price_from_comparables(curated):
    rows = curated.collect()
    located = [
        r for r in rows
        if r.gps_lat is not None and r.gps_lon is not None and -90 <= r.gps_lat <= 90 and -180 <= r.gps_lon <= 180
        and (r.gps_lat, r.gps_lon) != (0, 0)
    ]
    candidates = {}
    for r in sorted(located, key=lambda r: r._id):
        if _price_m2(r) is not None:
            candidates[r.id_mongo or r._id] = r
    got = {r._id: r for r in price_from_comparables(curated).collect()}
    assert set(got) == {r._id for r in located} and len(got) == len(located)
    for r in located:
        near = sorted(
            (_metres((r.gps_lat, r.gps_lon), (c.gps_lat, c.gps_lon)), c._id, _price_m2(c))
            for c in candidates.values()
            if (c.use_for, c.type_re_name) == (r.use_for, r.type_re_name) and None not in (r.use_for, r.type_re_name)
            and c._id != r._id and (r.id_mongo is None or c.id_mongo != r.id_mongo)
        )[:10]
        g = got[r._id]
        assert g.comparables == len(near)
        if not near:
            assert (g.farthest_m, g.median_price_m2, g.estimate_trieu) == (None, None, None)
            continue
        assert g.farthest_m == pytest.approx(near[-1][0], abs=1e-3)
        assert g.median_price_m2 == pytest.approx(median(n[2] for n in near))
        real = r.surface_size is not None and math.isfinite(r.surface_size) and r.surface_size > 0
        assert g.estimate_trieu == (pytest.approx(g.median_price_m2 * r.surface_size) if real else None)


def _listing(_id, id_mongo, lat, price, use_for="SALE"):
    return (_id, id_mongo, use_for, "Nhà riêng", lat, 105.8, price, 10.0, None)


def _listings(spark, rows):
    return spark.createDataFrame(rows, "_id string, id_mongo string, use_for string, type_re_name string, gps_lat double, gps_lon double, price_trieu double, surface_size double, unit string")


def test_comparables_with_repeated_and_missing_ids(spark):
    """Made-up listings: an id that is repeated stands for all its documents, each time that it is found."""
    rows = [
        _listing("a", None, 21.0, 1000.0), _listing("a", None, 21.0, 1000.0), _listing("b", "m", 21.001, 2000.0), _listing("b", "n", 21.002, 3000.0),
        _listing("c", None, 21.0, None), _listing("d", "m", 21.0, None), _listing("e", None, 21.0, 500.0, None), _listing("f", None, None, 500.0),
    ]
    a, b = ("a", 4, 250.0, 2500.0), ("b", 4, 100.0, 1000.0)
    want = [a, a, b, b, ("c", 8, 150.0, 1500.0), ("d", 6, 100.0, 1000.0), ("e", 0, None, None)]
    rented = [_listing(f"r{i:02}", None, 21.0, 10.0, "RENT") for i in range(12)]
    for others, more in ((rented, [(r[0], 10, 1.0, 10.0) for r in rented]), ([], [])):
        got = price_from_comparables(_listings(spark, rows + others))
        assert bag(got.select("_id", "comparables", "median_price_m2", "estimate_trieu").collect()) == bag(want + more)
    assert price_from_comparables(_listings(spark, rows[:0])).collect() == []


def test_found_comparables_are_shuffled_once_per_point_and_once_to_the_listings(spark):
    plan = price_from_comparables(_listings(spark, [_listing(f"{i:02}", None, 21 + i / 1000, 1000.0) for i in range(12)]))
    plan = plan._jdf.queryExecution().executedPlan().toString()
    # Points and places by cell, pairs and points by point, the lists and the listings by place.
    assert plan.count("Exchange hashpartitioning") <= 6


def test_nearest_places_in_crowds_and_across_edges(spark):
    """Made-up places: a crowd in one street, many at one spot, a few around the poles and the date line."""
    rng = random.Random(4)
    crowd = [(21 + rng.random() / 5000, 105.8 + rng.random() / 5000) for _ in range(600)]
    spot = [(21.0001, 105.8001)] * 200
    wide = [(90.0, 0.0), (89.99, 170.0), (89.99, -10.0), (-90.0, 5.0), (10.0, 180.0), (10.0, -180.0), (10.001, -179.999), (-0.0, 0.1)]
    places = [(f"{i:04}", "a", *p) for i, p in enumerate(crowd + spot + wide)] + [("b1", "b", 1.0, 2.0), ("n", None, 1.0, 2.0)]
    points = [("a", *p) for p in crowd[:40] + spot[:2] + wide + [(60.0, 60.0), (21.01, 105.81)]] + [("b", 5.0, 5.0), (None, 1.0, 2.0), ("a", None, 3.0), ("c", 1.0, 2.0)]
    got = defaultdict(list)
    df = nearest_places(
        spark.createDataFrame(points, "kind string, lat double, lon double"),
        spark.createDataFrame(places, "id string, kind string, lat double, lon double"), ["kind"], 11,
    )
    for r in df.orderBy("distance", "id").collect():
        got[r.kind, r.lat, r.lon].append((r.id, r.distance))
    assert set(got) == {p for p in points if p[0] in ("a", "b") and p[1] is not None}
    for (kind, *at), found in got.items():
        near = sorted((_metres(at, p[2:]), p[0]) for p in places if p[1] == kind)[:11]
        assert [d for _, d in found] == pytest.approx([d for d, _ in near], abs=1e-3)
        if at in ([21.0001, 105.8001], [5.0, 5.0]):
            assert [i for i, _ in found] == [i for _, i in near]


def test_listing_delays(spark, folder):
    lines = classify_lines(read_feed(spark, table_path(folder, "listing_feed")))
    listings = listing_rows(lines, ["source_file", "received_at"]).select("source_file", "received_at", "timestamp").checkpoint()
    counts = Counter()
    for r in listings.collect():
        own = _real_time(r.timestamp)
        counts[r.source_file.split("/")[1], (r.received_at - own).days if own else None] += 1
    want = []
    for (day, delay), n in counts.items():
        dated = [(d, m) for (other, d), m in counts.items() if other == day and d is not None]
        share = None if delay is None else sum(m for d, m in dated if d <= delay) / sum(m for _, m in dated)
        want.append((day, delay, n, share))
    assert bag(listing_delays(listings).collect()) == bag(want)


def test_delays_at_the_edges(spark):
    """Arrival times made up for the test: a day counts once it is complete."""
    at = datetime(2020, 3, 29, 10, 0, 0, 500)
    rows = [("feed/2020-03-29/a", at, t) for t in ("2020-03-29 10:00:00", "2020-03-28 10:00:00", "2020-03-28 10:00:01", "2020-03-29 10:00:01", "2020-02-30 10:00:00", "")]
    rows.append(("elsewhere/a", at, "2020-03-01 00:00:00"))
    got = listing_delays(spark.createDataFrame(rows, "source_file string, received_at timestamp_ntz, timestamp string")).collect()
    want = [("2020-03-29", 0, 2, 0.75), ("2020-03-29", 1, 1, 1.0), ("2020-03-29", -1, 1, 0.25), ("2020-03-29", None, 2, None), (None, 28, 1, 1.0)]
    assert bag(got) == bag(want)
