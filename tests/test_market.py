"""Market figures, map tiles and properties against plain Python over the same rows."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import pytest

from brokerscope.operators.curate import curate
from brokerscope.operators.ingest import classify_lines, listing_rows
from brokerscope.operators.market import listings_on_market, rank_brokers, recover_incomplete
from brokerscope.operators.map_tiles import broker_map_tiles
from brokerscope.operators.nearby import EARTH_RADIUS
from brokerscope.operators.properties import group_by_property
from brokerscope.plans.ingestion import read_feed
from brokerscope.plans.publish import publish_district_reports
from brokerscope.plans.queries import listings_on_market as listings_on_market_job
from brokerscope.plans.tables import read_table, table_path
from brokerscope.schemas import QUERY_COLUMNS
from brokerscope.sources.storage import TableStore
from tests.helpers import bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def curated(spark, folder):
    return curate(read_table(spark, folder, "flat_listings"))


@pytest.fixture(scope="module")
def units(spark, folder):
    return read_table(spark, folder, "address_units")


def _real(*values):
    return all(v is not None and math.isfinite(v) and v > 0 for v in values)


def _price_m2(r):
    if r.unit in (None, "tỷ", "triệu", "triệu/tháng") and _real(r.price_trieu, r.surface_size):
        return r.price_trieu / r.surface_size
    return None


def _on_market(sightings):
    seen = defaultdict(list)
    for key, time, use_for, district in sightings:
        try:
            real = key is not None and time and len(time) == 19 and datetime.strptime(time, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            real = False
        if real:
            seen[key].append((time, use_for, district))
    spans = defaultdict(list)
    for rows in seen.values():
        last = max(r[0] for r in rows)
        market = min((r[1:] for r in rows if r[0] == last), key=lambda m: tuple((v is not None, v or 0) for v in m))
        spans[market].append((min(r[0] for r in rows)[:10], last[:10]))
    return [
        (*market, day, sum(a == day for a, _ in held), sum(b == day for _, b in held), sum(a <= day <= b for a, b in held))
        for market, held in spans.items()
        for day in {d for span in held for d in span}
    ]


def test_listings_on_market(spark, folder):
    stored = read_table(spark, folder, "flat_listings").where("_corrupt_record IS NULL")
    fed = listing_rows(classify_lines(read_feed(spark, table_path(folder, "listing_feed"))))
    rows = stored.select("id_mongo", "timestamp", "use_for", "district_id").collect()
    rows += fed.select("id_mongo", "timestamp", "use_for", "district.id").collect()
    assert bag(listings_on_market_job(spark, folder).collect()) == bag(_on_market(rows))


def test_ties_of_the_latest_sighting(spark):
    """Sightings made up for the test: several at one time, bad times, no id."""
    rows = [
        ("a", "2020-01-01 00:00:00", "SALE", 1), ("a", "2020-01-03 10:00:00", "SALE", 2), ("a", "2020-01-03 10:00:00", "RENT", 9),
        ("a", "2020-01-03 10:00:00", "RENT", None), ("b", "2020-01-02 00:00:00", "RENT", None), ("c", "2020-02-30 00:00:00", "RENT", 1),
        ("d", None, "RENT", 1), (None, "2020-01-01 00:00:00", "RENT", 1), ("", "2020-01-02 23:59:59", None, 3),
    ]
    got = listings_on_market(spark.createDataFrame(rows + rows, "id_mongo string, timestamp string, use_for string, district_id long"))
    want = [("RENT", None, "2020-01-01", 1, 0, 1), ("RENT", None, "2020-01-02", 1, 1, 2), ("RENT", None, "2020-01-03", 0, 1, 1), (None, 3, "2020-01-02", 1, 1, 1)]
    assert bag(got.collect()) == bag(want) == bag(_on_market(rows))


def test_rank_brokers(curated, units):
    names = {u.id: u.ten for u in units.collect()}
    held, whole = defaultdict(set), defaultdict(set)
    for r in curated.where("id_mongo IS NOT NULL").collect():
        held[r.use_for, r.district_id, r.contact_mobile_phone].add(r.id_mongo)
        whole[r.use_for, r.district_id].add(r.id_mongo)
    want = []
    for (use_for, district, phone), ids in held.items():
        more = sum(k[:2] == (use_for, district) and len(v) > len(ids) for k, v in held.items())
        want.append((use_for, district, names.get(district), phone, len(ids), more + 1, len(ids) / len(whole[use_for, district])))
    assert want and bag(rank_brokers(curated, units).collect()) == bag(want)
    assert bag(rank_brokers(curated.union(curated), units).collect()) == bag(want)


def test_recover_incomplete(spark, folder, units):
    listings = read_table(spark, folder, "flat_listings")
    parents = {u.id: u.id_cha for u in units.collect()}
    phones = defaultdict(Counter)
    rows = listings.collect()
    for r in rows:
        if r.contact and r.contact_mobile_phone:
            phones[r.contact][r.contact_mobile_phone] += 1
    usual = {c: min(n, key=lambda p: (-n[p], p.encode())) for c, n in phones.items()}
    want = {}
    for r in rows:
        city = parents.get(r.district_id) if r.city_id is None else r.city_id
        phone = usual.get(r.contact) if r.contact_mobile_phone is None else r.contact_mobile_phone
        if r._corrupt_record is None and None in (r.city_id, r.contact_mobile_phone) and city == 1 and phone is not None:
            want[r._id] = (phone, r.district_ten, r.timestamp, r.city_id is None, r.contact_mobile_phone is None)
    got = recover_incomplete(listings, units)
    assert got.columns == ["_id", *QUERY_COLUMNS, "city_filled", "phone_filled"]
    found = got.collect()
    assert want and len(found) == len(want)
    assert {r._id: (r.contact_mobile_phone, r.district_ten, r.timestamp, r.city_filled, r.phone_filled) for r in found} == want
    assert got.join(curate(listings), "_id").count() == 0


def test_map_tiles(curated):
    tiles, seen = defaultdict(list), set()
    for r in curated.collect():
        whole = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for c, v in r.asDict().items() if c != "_id")
        lat, lon = r.gps_lat, r.gps_lon
        if None in (lat, lon) or (lat, lon) == (0, 0) or not (-85 <= lat <= 85 and -180 <= lon < 180) or whole in seen:
            continue
        seen.add(whole)
        for zoom in range(8, 17):
            n = 2**zoom
            y = math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * n)
            tiles[zoom, math.floor((lon + 180) / 360 * n), y, r.use_for].append(r)
    want = []
    for tile, rows in tiles.items():
        prices = [p for p in map(_price_m2, rows) if p is not None]
        want.append((*tile, len(rows), len({r.contact_mobile_phone for r in rows}), median(prices) if prices else None))
    assert want and bag(broker_map_tiles(curated).collect()) == bag(want)


def _metres(p, q):
    a, b, c, d = map(math.radians, (p.gps_lat, p.gps_lon, q.gps_lat, q.gps_lon))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(h))


def _properties(rows):
    """(_id, property_id, adverts, brokers, lowest price), comparing every pair."""
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def placed(r):
        at = None not in (r.gps_lat, r.gps_lon) and -90 <= r.gps_lat <= 90 and -180 <= r.gps_lon <= 180 and (r.gps_lat, r.gps_lon) != (0, 0)
        return at and None not in (r.use_for, r.type_re_name) and _real(r.surface_size, r.price_trieu)

    kinds = [(r.use_for, r.type_re_name, r.surface_size) if placed(r) else None for r in rows]
    for i, p in enumerate(rows):
        for j in range(i):
            q = rows[j]
            low, high = sorted((p.price_trieu, q.price_trieu)) if kinds[i] and kinds[i] == kinds[j] else (0, 1)
            if (p.id_mongo is not None and p.id_mongo == q.id_mongo) or (high <= 1.25 * low and _metres(p, q) <= 100):
                parent[find(i)] = find(j)
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[find(i)].append(r)
    out = []
    for held in groups.values():
        ids = {r.id_mongo for r in held} - {None}
        prices = [r.price_trieu for r in held if _real(r.price_trieu)]
        figures = (len(ids) + sum(r.id_mongo is None for r in held), len({r.contact_mobile_phone for r in held}), min(prices, default=None))
        out += [(r._id, min(r._id for r in held), *figures) for r in held]
    return out


def test_properties(curated):
    want = _properties(curated.collect())
    assert want and bag(group_by_property(curated).collect()) == bag(want)


def test_properties_in_a_crowded_street(spark):
    """Adverts made up for the test: chains of places and prices, some just too far apart."""
    import random

    rng = random.Random(7)
    rows = []
    for i in range(500):
        lat, lon = (21 + rng.random() / 60, 105.8 + rng.random() / 60) if i % 3 else (21.001, 105.801)
        price = 1000 * 1.13 ** rng.randrange(0, 25)
        rows.append((f"{i:04}", f"m{rng.randrange(700)}" if i % 5 else None, f"0{i % 9}", "SALE", "house", 50.0, price, lat, lon))
    rows += [("x1", None, "", "SALE", "land", 1.0, 5.0, 10.0, 180.0), ("x2", None, "1", "SALE", "land", 1.0, 5.0, 10.0, -180.0)]
    rows += [("y1", None, "", None, "land", 1.0, 5.0, 10.0, 18.0), ("y2", None, "1", None, "land", 1.0, math.nan, 10.0, 18.0)]
    columns = "_id string, id_mongo string, contact_mobile_phone string, use_for string, type_re_name string, surface_size double, price_trieu double, gps_lat double, gps_lon double"
    df = spark.createDataFrame(rows, columns)
    want = _properties(df.collect())
    assert 20 < len({w[1] for w in want}) < 480
    assert bag(group_by_property(df).collect()) == bag(want)


def test_district_reports(spark, curated, units, tmp_path):
    names = {u.id: u.ten for u in units.collect()}
    keys = {
        "brokers_district": None, "brokers_district_usefor": "use_for", "brokers_district_type": "type_re_name",
        "brokers_district_price": "price_level", "brokers_district_surface": "surface_level", "brokers_district_day": "day",
    }
    phones = defaultdict(set)
    for r in curated.collect():
        t = r.timestamp or ""
        day = t[:10] if len(t) in (10, 19) and t[4] == t[7] == "-" and t[:4].isdigit() else None
        for report, key in keys.items():
            value = day if key == "day" else r[key] if key else None
            phones[report, r.district_id, *[value if k == key else None for k in list(keys.values())[1:]]].add(r.contact_mobile_phone)
    want = [(k[0], k[1], names.get(k[1]), *k[2:], len(v)) for k, v in phones.items()]
    store = TableStore(str(tmp_path))
    got = publish_district_reports(spark, curated, units, store)
    assert got.columns == ["report", "district_id", "district_ten", *list(keys.values())[1:], "sl"]
    assert bag(got.collect()) == bag(want)
    table = store.read(spark, "district_usefor_sl_result")
    assert set(table.columns) == {"district_id", "district_ten", "use_for", "sl"}
    assert table.count() == sum(w[0] == "brokers_district_usefor" for w in want)
