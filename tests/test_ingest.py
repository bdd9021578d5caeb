"""Feed ingestion: line selection, parsing, flattening, rejects and audits."""

import json

import pytest
from pyspark.sql import functions as F

from brokerscope.operators.flatten import FlattenCollision, FlattenTooWide, flatten_columns
from brokerscope.operators.ingest import MALFORMED, NOT_LISTING, classify_lines, reject_counts
from brokerscope.plans.ingestion import field_inventory, ingest, read_feed
from brokerscope.plans.tables import table_path
from brokerscope.schemas import LISTING_COLUMNS

FEED_SCHEMA = "line_id long, source_file string, line_no long, received_at timestamp_ntz, value string"


def _feed(spark, lines):
    import datetime

    t = datetime.datetime(2020, 1, 3)
    rows = [(i, "feed/2020-01-03/crawl-000-00000.jsonl", i + 1, t, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_line_selection_and_reasons(spark):
    # Feed lines made up for the test, many of them deliberately broken.
    lines = [
        '{"city":{"id":1}}',
        '{"city":null}',
        '{ "city":{"id":1}}',
        '{"price":1,"city":{"id":1}}',
        '{"city_id":1}',
        '["city"]',
        '{"city":',
        "",
        "   ",
        '{"city":{"id":1.5}}',
        '{"city":{"id":1},"price":"2,5"}',
        '{"city":{"id":1},"price":NaN}',
        "{\"city\":{'id':1}}",
        '{"city":{"id":1},"images":[{"url":"a"}],"tags":["x","y"]}',
        '{"city":{"id":1},"tags":"x"}',
        '{"city":{"id":1},"title":12}',
        '{"city":{"id":1,"ten":{"a":1}}}',
        '{"city":{"id":1},"price":"NaN"}',
        '{"city":{"id":1},"tags":["a",1]}',
        '{"city":{"id":1},"title":null,"tags":["a",null],"content":"x, \\"title\\": 5"}',
        '{"city":{"id":1},"images":[{"url":"u","caption":true}]}',
    ]
    want = [None, None, NOT_LISTING, NOT_LISTING, NOT_LISTING, MALFORMED, MALFORMED, NOT_LISTING, NOT_LISTING,
            MALFORMED, MALFORMED, None, MALFORMED, None, MALFORMED,
            MALFORMED, MALFORMED, MALFORMED, MALFORMED, None, MALFORMED]
    got = [r.reason for r in classify_lines(_feed(spark, lines)).orderBy("line_id").collect()]
    assert got == want


def test_flatten_shapes(spark):
    lines = [
        '{"city":{"id":1,"ten":"X"},"img":[{"u":"a"},{"u":"b"}],"m":[[1,2],[3]],"e":[],"k":1}',
        '{"p":null,"k":2}',
        '{"p":{"id":4}}',
    ]
    schema = "city struct<id long, ten string>, img array<struct<u string>>, m array<array<long>>, " \
             "e array<long>, p struct<id long>, k long"
    df = _feed(spark, lines).select(F.from_json("value", schema).alias("j")).select("j.*")
    out = flatten_columns(df)
    assert out.columns == ["city_id", "city_ten", "img_0_u", "img_1_u", "m_0_0", "m_0_1", "m_1_0", "m_1_1", "p_id", "k"]
    first = out.orderBy(F.col("k").asc_nulls_last()).first()
    assert (first.city_id, first.img_1_u, first.m_0_1, first.m_1_0, first.m_1_1) == (1, "b", 2, 3, None)
    assert [r.p_id for r in out.orderBy(F.col("k").asc_nulls_last()).collect()] == [None, None, 4]


def test_flatten_collision_names_both_paths(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b long>, a_b long")
    with pytest.raises(FlattenCollision, match="a.b"):
        flatten_columns(df)


def _brute_reason(v):
    """Classify one line with Python's json module and explicit type rules."""
    if v[1:7] != '"city"':
        return NOT_LISTING
    try:
        d = json.loads(v)
    except ValueError:
        return MALFORMED
    if not isinstance(d, dict):
        return MALFORMED
    longs = {"id", "id_cha"}
    doubles = {"price", "price_per_meter", "surface_size", "surface_width", "number_of_floors", "number_of_rooms",
               "number_of_toilets", "street_width", "gps_lat", "gps_lon"}

    def num(x, integral):
        if isinstance(x, bool):
            return False
        return isinstance(x, int) if integral else isinstance(x, (int, float))

    for k, x in d.items():
        if x is None:
            continue
        if k in ("city", "district", "project", "type_re", "orientation"):
            if not isinstance(x, dict):
                return MALFORMED
            for k2, y in x.items():
                if y is not None and not (num(y, True) if k2 in longs else isinstance(y, str)):
                    return MALFORMED
        elif k == "images":
            if not isinstance(x, list) or any(
                e is not None and (not isinstance(e, dict) or any(z is not None and not isinstance(z, str) for z in e.values()))
                for e in x
            ):
                return MALFORMED
        elif k == "tags":
            if not isinstance(x, list) or any(e is not None and not isinstance(e, str) for e in x):
                return MALFORMED
        elif k in doubles:
            if not num(x, False):
                return MALFORMED
        elif k == "day":
            if not num(x, True):
                return MALFORMED
        elif k in LISTING_COLUMNS and not isinstance(x, str):
            return MALFORMED
    return None


@pytest.fixture(scope="module")
def feed(spark, data_root):
    import os

    return read_feed(spark, table_path(os.path.join(data_root, "odd"), "listing_feed"))


def test_classification_matches_brute_force(feed):
    rows = feed.select("line_id", "value").collect()
    want = {r.line_id: _brute_reason(r.value) for r in rows}
    got = {r.line_id: r.reason for r in classify_lines(feed).select("line_id", "reason").collect()}
    assert got == want


def test_reject_audit_matches_brute_force(feed):
    audit = reject_counts(classify_lines(feed)).collect()
    assert sum(r.lines for r in audit) == feed.count()
    for r in audit:
        assert r.listings + r.not_listing + r.malformed == r.lines
    want = {}
    for r in feed.select("source_file", "value").collect():
        counts = want.setdefault(r.source_file, [0, 0, 0, 0])
        counts[0] += 1
        counts[{None: 1, NOT_LISTING: 2, MALFORMED: 3}[_brute_reason(r.value)]] += 1
    got = {r.source_file: [r.lines, r.listings, r.not_listing, r.malformed] for r in audit}
    assert got == want


def test_ingest_rows_and_inventory(feed):
    result = ingest(feed)
    flat = result.listings
    n_listings = classify_lines(feed).where("reason is null").count()
    assert flat.count() == n_listings
    assert flat.columns[3:59] == LISTING_COLUMNS
    assert "images_0_url" in flat.columns and "tags_0" in flat.columns
    assert result.rejects.count() + n_listings == feed.count()
    inv = {r.column_name: r.non_null for r in field_inventory(flat).collect()}
    assert inv["city_id"] == flat.where("city_id is not null").count()
    assert set(inv) == set(flat.columns[3:])


def test_decoded_text_kept_as_is(spark):
    # A made-up listing line with escaped non-ASCII text and a made-up phone.
    lines = ['{"city":{"id":1,"ten":"M\\u1ef9 C\\u00e1t "},"district":{"ten":"Qu\\u1eadn 1"},"contact_mobile_phone":"0123 "}']
    row = ingest(_feed(spark, lines)).listings.first()
    assert (row.city_ten, row.district_ten, row.contact_mobile_phone) == ("Mỹ Cát ", "Quận 1", "0123 ")


def test_json_lines_files_are_numbered(spark, tmp_path):
    from brokerscope.sources.feed import scan_json_lines

    # Two small feed files made up for the test; the second has a blank line.
    (tmp_path / "a.jsonl").write_text('{"city":{"id":1}}\n{"city":null}\n["city"]\n', encoding="utf-8")
    (tmp_path / "b.jsonl").write_text('{"type":"x"}\n\n{"city":{"id":2},"tags":["t"]}\n', encoding="utf-8")
    lines = scan_json_lines(spark, str(tmp_path))
    got = sorted((r.source_file.rsplit("/", 1)[-1], r.line_no, r.value) for r in lines.collect())
    assert got == [
        ("a.jsonl", 1, '{"city":{"id":1}}'),
        ("a.jsonl", 2, '{"city":null}'),
        ("a.jsonl", 3, '["city"]'),
        ("b.jsonl", 1, '{"type":"x"}'),
        ("b.jsonl", 2, ""),
        ("b.jsonl", 3, '{"city":{"id":2},"tags":["t"]}'),
    ]
    reasons = {(r.source_file.rsplit("/", 1)[-1], r.line_no): r.reason for r in classify_lines(lines).collect()}
    assert reasons[("a.jsonl", 3)] == MALFORMED and reasons[("b.jsonl", 2)] == NOT_LISTING
    flat = ingest(lines).listings
    assert flat.count() == 3 and "tags_0" in flat.columns


def test_flatten_raises_instead_of_cutting(spark):
    df = spark.createDataFrame([([1, 2, 3, 4],)], "a array<long>")
    assert flatten_columns(df, max_columns=4).columns == ["a_0", "a_1", "a_2", "a_3"]
    with pytest.raises(FlattenTooWide):
        flatten_columns(df, max_columns=3)


def test_unknown_fields_kept_with_inferred_schema(spark):
    from brokerscope.plans.ingestion import listing_schema_with_extras

    # Made-up listing lines; the second carries a field the listing schema does not declare.
    lines = [
        '{"city":{"id":1},"price":2.5}',
        '{"city":{"id":1},"agent":{"name":"A","score":3},"price":1.0}',
        '{"city":{"id":1},"price":"2,5"}',
    ]
    feed = _feed(spark, lines)
    assert "agent_name" not in ingest(feed).listings.columns
    schema = listing_schema_with_extras(spark, feed)
    flat = ingest(feed, schema).listings
    assert flat.columns[-2:] == ["agent_name", "agent_score"]
    assert sorted((r.price, r.agent_name) for r in flat.collect()) == [(1.0, "A"), (2.5, None)]


def _flatten_dict(value, name, out):
    """Flatten parsed JSON the way the store names columns: parent_child, list positions."""
    if isinstance(value, dict):
        for k, v in value.items():
            _flatten_dict(v, f"{name}_{k}" if name else k, out)
    elif isinstance(value, list):
        for i, v in enumerate(value):
            _flatten_dict(v, f"{name}_{i}", out)
    elif value is not None:
        out[name] = out.get(name, 0) + 1


def test_field_inventory_matches_brute_force(feed):
    inventory = {r.column_name: r.non_null for r in field_inventory(ingest(feed).listings).collect()}
    want = {}
    for r in feed.select("value").collect():
        if _brute_reason(r.value) is None:
            _flatten_dict(json.loads(r.value), "", want)
    for column, count in inventory.items():
        assert count == want.get(column, 0), column
    assert set(want) <= set(inventory)


def test_ingested_rows_match_brute_force(feed):
    import math

    rows = ingest(feed).listings.collect()
    by_line = {(r.source_file, r.line_no): r.asDict() for r in rows}
    checked = 0
    for r in feed.select("source_file", "line_no", "value").collect():
        if _brute_reason(r.value) is not None:
            assert (r.source_file, r.line_no) not in by_line
            continue
        want = {}
        _values(json.loads(r.value), "", want)
        got = {k: v for k, v in by_line[(r.source_file, r.line_no)].items()
               if v is not None and k not in ("_id", "source_file", "line_no")}
        assert set(got) == set(want)
        for k, v in want.items():
            g = got[k]
            assert g == v or (isinstance(v, float) and math.isnan(v) and math.isnan(g)), k
        checked += 1
    assert checked == len(rows)


def _values(value, name, out):
    """Non-null leaves of parsed JSON under their flattened names."""
    if isinstance(value, dict):
        for k, v in value.items():
            _values(v, f"{name}_{k}" if name else k, out)
    elif isinstance(value, list):
        for i, v in enumerate(value):
            _values(v, f"{name}_{i}", out)
    elif value is not None:
        out[name] = value


def test_line_numbers_across_many_splits(spark, feed, tmp_path):
    from brokerscope.sources.feed import scan_json_lines

    rows = feed.select("source_file", "line_no", "value").collect()
    files = {}
    for r in sorted(rows, key=lambda r: (r.source_file, r.line_no)):
        files.setdefault(r.source_file, []).append(r.value)
    for name, values in files.items():
        (tmp_path / name.replace("/", "__")).write_text("".join(v + "\n" for v in values), encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = scan_json_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > len(files)
        got = {(r.source_file.rsplit("/", 1)[-1].replace("__", "/"), r.line_no): r.value for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {(r.source_file, r.line_no): r.value for r in rows}


def test_value_types_match_brute_force(spark):
    # Made-up listing lines with values of every wrong and right JSON type.
    lines = [
        '{"city":{"id":"5"}}', '{"city":{"id":true}}', '{"city":{"id":1},"day":1.5}',
        '{"city":{"id":1},"price":true}', '{"city":{"id":1},"price":"1.5"}', '{"city":{"id":1},"price":Infinity}',
        '{"city":{"id":1},"images":[null,{"url":"a"}]}', '{"city":{"id":1},"images":[1]}',
        '{"city":{"id":1},"tags":[["a"]]}', '{"city":{"id":1},"price":-Infinity,"gps_lat":1e5}',
        '{"city":{"id":1},"title":"a\\u0000b"}', '{"city":{"id":1},"unit":false}',
    ]
    got = [r.reason for r in classify_lines(_feed(spark, lines)).orderBy("line_id").collect()]
    assert got == [_brute_reason(v) for v in lines]


def test_text_after_the_object_is_malformed(spark):
    """Lines made up for the test: only one whole object is a listing."""
    lines = [
        '{"city":{"id":1}}',
        '{"city":{"id":1}}  ',
        '{"city":{"id":1}} junk',
        '{"city":{"id":1}}{"city":{"id":2}}',
        '{"city":{"id":1}},{"city":{"id":2}}',
        '{"city":{"id":1}},"x":2',
        '{"city":{"id":1}',
        # These end in a way that closes and opens again what a reader might put around them.
        '{"city":{"id":1}}],"end":1,"x":[{"a":2}',
        '{"city":{"id":1},"price":NaN}},"frame":{"text":{"city":{"id":2}}',
        '{"city":{"id":1}},"text":{"city":{"id":2}}',
        '{"city":{"id":1}}}}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id int, value string")
    got = [r.reason for r in classify_lines(df).orderBy("line_id").collect()]
    assert got == [None, None] + ["malformed"] * 9


def test_wide_arrays_have_no_ceiling(spark):
    df = spark.createDataFrame([(list(range(10_001)),)], "a array<int>")
    assert len(flatten_columns(df).columns) == 10_001


def test_types_are_checked_by_path(spark):
    """Lines made up for the test: only fields of the listing schema must hold their type."""
    lines = {
        '{"city":{"id":1},"agent":{"ten":5,"title":7}}': None,
        '{"city":{"id":1,"ten":5}}': "malformed",
        '{"city":{"id":1},"title":{"a":1}}': "malformed",
        '{"city":{"id":1},"title":null,"price":NaN}': None,
        '{"city":{"id":1},"price":"NaN"}': "malformed",
        '{"city":{"id":1},"tags":["a",5]}': "malformed",
    }
    rows = classify_lines(_feed(spark, list(lines))).orderBy("line_no").collect()
    assert [r.reason for r in rows] == list(lines.values())
