"""Schema-free fields and salvaged lines against Python's own readers."""

import ast
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from brokerscope.operators import open_fields as of
from brokerscope.operators.ingest import MALFORMED
from brokerscope.operators.salvage import salvage_listings
from brokerscope.plans.ingestion import ingest, read_feed
from brokerscope.plans.open_ingestion import ingest_and_salvage, store_all_fields
from brokerscope.plans.tables import table_path
from brokerscope.schemas import LISTING, RAW_LISTING
from brokerscope.sources.storage import TableStore, scratch_path
from tests.helpers import bag

FEED_SCHEMA = "line_id long, source_file string, line_no long, received_at timestamp_ntz, value string"


def _lines(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    return df.selectExpr("line_id", "'f' AS source_file", "line_id AS line_no", "TIMESTAMP_NTZ'2020-01-03 00:00:00' AS received_at", "value")


def _flat(value, name, out):
    """Values of a parsed document by their joined names, the last one winning."""
    if isinstance(value, (dict, list)):
        for k, v in value.items() if isinstance(value, dict) else enumerate(value):
            _flat(v, f"{name}_{k}" if name else str(k), out)
    else:
        out.pop(name, None)
        out[name] = value
    return out


def _row(line_id, field, value):
    if isinstance(value, bool):
        return line_id, field, "boolean", None, None, value
    if isinstance(value, str):
        return line_id, field, "string", value, None, None
    return line_id, field, "null" if value is None else "number", None, None if value is None else float(value), None


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_all_fields_are_stored(spark, data_root, table):
    feed = read_feed(spark, table_path(os.path.join(data_root, table), "listing_feed"))
    store = TableStore(scratch_path(spark, "fields"))
    store_all_fields(feed, store)
    want, rejected = [], {}
    for r in feed.collect():
        try:
            document = json.loads(r.value) if r.value[1:7] == '"city"' else None
        except ValueError:
            document = "malformed"
        if isinstance(document, dict):
            want += [_row(r.line_id, k, v) for k, v in _flat(document, "", {}).items()]
        else:
            rejected[r.line_id] = (MALFORMED if document else "not_listing", r.value)
    assert bag(store.read(spark, "listing_fields").collect()) == bag(want)
    assert {r.line_id: (r.reason, r.value) for r in store.read(spark, "not_use_data").collect()} == rejected


def test_fields_of_odd_lines(spark):
    """Lines made up for the test; a field may be text in one line and a number in the next."""
    deep = '{"city":' + '{"a":' * 60 + "1" + "}" * 61
    lines = [
        '{"city":{"id":1,"id":"one"},"city_id":true,"price":"2,5"}',
        '{"city":null,"price":-Infinity,"a":[[1,{"b":[]}],{}],"A":NaN,"n":123456789012345678901234567890}',
        '{"city":"\\ud800x\\u0000","price":2.50}',
        deep,
        '{"city":' + "[" * 200_000,
        '{"city":1} {"x":1}',
        '["city",1]',
        ' {"city":1}',
    ]
    store = TableStore(scratch_path(spark, "fields"))
    store_all_fields(_lines(spark, lines), store)
    rows = store.read(spark, "listing_fields")
    want = [
        (0, "city_id", "boolean", None, None, True), (0, "price", "string", "2,5", None, None),
        (1, "city", "null", None, None, None), (1, "price", "number", None, -math.inf, None),
        (1, "a_0_0", "number", None, 1.0, None), (1, "A", "number", None, math.nan, None), (1, "n", "number", None, 1.2345678901234568e29, None),
        (2, "city", "string", "?x\0", None, None), (2, "price", "number", None, 2.5, None),
        (3, "city" + "_a" * 60, "number", None, 1.0, None),
    ]
    assert bag(rows.collect()) == bag(want)
    assert {r.line_id: r.reason for r in store.read(spark, "not_use_data").collect()} == {4: "malformed", 5: "malformed", 6: "malformed", 7: "not_listing"}
    columns = of.fields_as_columns(rows, {"price": "number", "city_id": "flag"}).collect()
    assert {r.line_id: (r.price, r.city_id) for r in columns} == {0: (None, True), 1: (-math.inf, None), 2: (2.5, None), 3: (None, None)}


def test_empty_feed(spark):
    store = TableStore(scratch_path(spark, "fields"))
    store_all_fields(_lines(spark, []), store)
    assert store.read(spark, "listing_fields", "line_id long").count() == 0


TYPES = {f.name: f.dataType.simpleString() for f in LISTING.fields}
NESTED = {f.name: f.dataType.typeName() for f in RAW_LISTING.fields if f.dataType.typeName() in ("struct", "array")}


def _salvaged(text):
    """The listing columns that a rejected line gives, or None."""
    try:
        document = json.loads(text)
    except ValueError:
        try:
            document = eval_printed(text)
        except (ValueError, SyntaxError):
            return None
    if not isinstance(document, dict):
        return None
    for name, kind in NESTED.items():
        if document.get(name) is not None and not isinstance(document[name], dict if kind == "struct" else list):
            return None
    out = {}
    for name, v in _flat(document, "", {}).items():
        want = TYPES.get(name) or ("string" if re.match(r"(images_\d+_(url|caption)|tags_\d+)$", name) else None)
        if want is None or v is None:
            continue
        number = isinstance(v, (int, float)) and not isinstance(v, bool)
        if want == "string" and not isinstance(v, str) or want == "bigint" and not (number and isinstance(v, int)):
            return None
        if want == "double":
            if isinstance(v, str):
                m = re.fullmatch(r"(-?(?:[0-9]+[.,]?[0-9]*|[.,][0-9]+))(\s+m2)?", v)
                v = float(m[1].replace(",", ".")) if m else None
            elif not number:
                return None
            else:
                v = float(v)
        out[name] = v
    return out if out.get("id_mongo") is not None else None


def eval_printed(text):
    """Python's literal reader, which has no names for nan."""
    return ast.literal_eval(re.sub(r"(?<=: )nan(?=[,}])", "1e999", text.strip()))


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "odd"])
def test_salvaged_lines(spark, data_root, table):
    result = ingest(read_feed(spark, table_path(os.path.join(data_root, table), "listing_feed")))
    recovered, left = salvage_listings(result.rejects, result.listings.columns)
    want = {r.line_id: _salvaged(r.value) for r in result.rejects.collect()}
    got = {r.line_id: r.asDict() for r in recovered.collect()}
    assert got and set(got) == {k for k, v in want.items() if v is not None}
    for line_id, row in got.items():
        for name in [c for c in recovered.columns if c in TYPES or c.startswith(("images_", "tags_"))]:
            a, b = row[name], want[line_id].get(name)
            assert a == b or (a is not None and math.isnan(a) and b == math.inf), (line_id, name)
    assert {r.line_id for r in left.collect()} == set(want) - set(got)
    assert recovered.columns[4:] == [c for c in result.listings.columns if c not in ("_id", "source_file", "line_no")]


def test_salvage_of_odd_lines(spark):
    """Rejected lines made up for the test: JSON out of order, written numbers, printed dicts."""
    lines = {
        '{"id_mongo":"a","city":{"id":1},"price":"2,5","surface_size":"92.0 m2","gps_lat":"Thỏa thuận"}': (1, 2.5, 92.0),
        ' { "id_mongo" : "b", "price": "-3." , "surface_size":"9 m3"}': (None, -3.0, None),
        "{'id_mongo': 'c', 'city_id': 7, 'title': 'a\\xa0b', 'price': nan, 'surface_size': -inf}": (7, math.nan, -math.inf),
        "{'id_mongo': 'd', 'city': {'id': 8}, 'images': [{'url': 'u'}, None], 'tags': ['x'], 'seen': True, 3: (4,)}": (8, None, None),
        "{'id_mongo': None, 'city_id': 7}": None,
        "{'city_id': 7}": None,
        "{'id_mongo': 'e', 'city_id': 7.0}": None,
        "{'id_mongo': 'f', 'city_id': '7'}": None,
        "{'id_mongo': 'g', 'price': True}": None,
        "{'id_mongo': 'h', 'city': 'Hà Nội'}": None,
        "{'id_mongo': 'i', 'tags': ['x', 5]}": None,
        "{'id_mongo': 'j', 'title': b'x'}": None,
        "{'id_mongo': 'k', 'title': open('x')}": None,
        "{'id_mongo': 'l'": None,
        '[{"id_mongo":"m"}]': None,
        "": None,
    }
    feed = _lines(spark, lines)
    rejects = feed.withColumn("reason", F.lit("not_listing"))
    recovered, left = salvage_listings(rejects)
    got = {r.line_id: (r.city_id, r.price, r.surface_size) for r in recovered.collect()}
    assert str(got) == str({i: v for i, v in enumerate(lines.values()) if v})
    assert left.count() == len(lines) - len(got)
    assert recovered.where("id_mongo = 'c'").first().title == "a\xa0b"
    assert recovered.where("id_mongo = 'd'").select("images_0_url", "images_1_url", "tags_0").first() == ("u", None, "x")

    listing = '{"city":{"id":1},"id_mongo":"z","tags":["p","q"]}'
    store = TableStore(scratch_path(spark, "salvage"))
    ingest_and_salvage(_lines(spark, [*lines, listing]), store)
    stored = store.read(spark, "flatten_data")
    assert stored.count() == 5 and stored.where("tags_1 = 'q'").count() == 1 and stored.select("_id").distinct().count() == 5
    assert store.read(spark, "not_use_data").count() == len(lines) - 4
