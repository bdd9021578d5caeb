"""Recovery of corrupt stored documents and the end-to-end chain."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerscope.operators import repair
from brokerscope.operators.curate import curate, curated_query
from brokerscope.operators.reports import broker_report_cube
from brokerscope.plans.ingestion import ingest, read_feed
from brokerscope.plans.stages import run_stages
from brokerscope.plans.tables import read_table, table_path
from brokerscope.sources.storage import TableStore, scratch_path
from tests.helpers import bag

SMALL = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("contact_address", T.StringType()),
        T.StructField("zone", T.StringType()),
    ]
)

# Printed dicts made up for the test, with the escapes a printer leaves behind.
CASES = [
    ("{'city_id': 1, 'title': 'ok'}", True),
    ("{'city_id': 1, 'title': 'ok', 'content': 'a\\xa0b'}", True),
    ("{'city_id': 1, 'title': \"it's\\xa0ok\"}", True),
    ("{'city_id': 1, 'contact_address': 'a\\'b\"\\xa0', 'zone': 'z'}", True),
    ("{'city_id': 1, 'zone': 'a\\xa0b'}", False),
    ("{'city_id': 1, 'zone': None}", False),
    ("{'city_id': 1, 'title': None}", True),
    ("{'city_id': 1,", False),
    ("{'city_id': 1, 'zone': 'x', 'title': True}", True),
    ("{'city_id': nan}", False),
    ("{'city_id': 1, 'zone': 12}", False),
    ("{'city_id': 1, 'zone': {'a': 1}}", False),
    ("{'city_id': 1} extra", False),
    ("{'city_id': 1}, {'city_id': 1}", False),
    ("{'city_id': 1}], 'end': 1, 'x': [{'a': 2}", False),
    ("{'city_id': 1,                        'content': 'bad \\xa0 escape'}", True),
    ("{'city_id': 1, 'title': 'a', 'zone': \"x, 'title': 'y'\"}", True),
]


def test_recovery_outcomes(spark):
    df = spark.createDataFrame([(str(i), c) for i, (c, _) in enumerate(CASES)], "_id string, _corrupt_record string")
    out = repair.recover_corrupt(df, SMALL).orderBy(F.col("_id").cast("int")).collect()
    assert [r._recovered for r in out] == [ok for _, ok in CASES]
    for r in out:
        if r._recovered:
            assert (r.title, r.content, r.contact_address) == ("", "", "")
            assert r.city_id == 1
    assert out[3].zone == "z"
    assert out[-1].zone == "x, 'title': 'y'"


def test_store_law_and_scope(spark, data_root):
    import os

    store_rows = read_table(spark, os.path.join(data_root, "odd"), "flat_listings")
    tried = repair.recover_corrupt(repair.select_corrupt(store_rows))
    clean = store_rows.where("_corrupt_record is null").count()
    rec = tried.where("_recovered").count()
    rej = tried.where("not _recovered").count()
    assert clean + rec + rej == store_rows.count()
    good, rejected = repair.repair_listings(store_rows)
    assert rejected.count() == rej
    assert good.where("city_id != 1 or city_id is null or contact_mobile_phone is null").count() == 0
    assert good.select("_id").distinct().count() == good.count()


def test_no_corrupt_column_only_scopes(spark, sf_small):
    rows = read_table(spark, sf_small, "flat_listings").where("_corrupt_record is null").drop("_corrupt_record")
    good, rejected = repair.repair_listings(rows)
    assert rejected.count() == 0
    assert good.count() == rows.where("city_id = 1 and contact_mobile_phone is not null").count()


def test_stages_equal_cube_on_ingested_rows(spark, sf_small):
    store = TableStore(scratch_path(spark, "stages-test"))
    feed_path = table_path(sf_small, "listing_feed")
    cube = run_stages(spark, feed_path, store)
    listings = ingest(read_feed(spark, feed_path)).listings
    want = broker_report_cube(curated_query(curate(listings)))
    assert bag(cube.collect()) == bag(want.collect())
    assert store.exists(spark, "not_use_data") and store.exists(spark, "district_sl_result")
    again = run_stages(spark, feed_path, store, stages=["reports"])
    assert bag(again.collect()) == bag(want.collect())
    with pytest.raises(ValueError):
        run_stages(spark, feed_path, store, stages=["bogus"])


def _tokens(text):
    """Quoted strings and the single characters between them, read one character at a time."""
    at = 0
    while at < len(text):
        end = at + 1
        if text[at] in "'\"":
            while end < len(text) and text[end] != text[at]:
                end += 2 if text[end] == "\\" else 1
            end += 1
        yield text[at:end]
        at = end


def _blank(text):
    """The printed document with the values of its three text fields emptied."""
    out, state = [], "key"
    for token in _tokens(text):
        if token in ("{", ","):
            state = "key"
        elif state == "key" and token in ("'content'", "'title'", "'contact_address'"):
            state = "colon"
        elif state == "colon" and token == ":":
            out.append(": ''")
            state = "value"
            continue
        elif state == "key" and token.strip():
            state = "other"
        if state != "value" or token == "}":
            out.append(token)
    return "".join(out)


def _brute_recover(text, types):
    """Recover one printed document with Python: blank the text fields, reject
    constants and escapes JSON lacks, then read it as a literal."""
    import ast
    import re

    strings = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"")
    blanked = _blank(text)
    if re.search(r"\b(None|True|False|nan|inf)\b", strings.sub("S", blanked)):
        return None
    if any(re.search(r"\\[^\"\\/bfnrtu']", s) for s in strings.findall(blanked)):
        return None
    try:
        doc = ast.literal_eval(blanked)
    except (ValueError, SyntaxError):
        return None
    if not isinstance(doc, dict):
        return None
    for k, v in doc.items():
        t = types.get(k)
        if t is None or v is None:
            continue
        ok = {
            "long": isinstance(v, int) and not isinstance(v, bool),
            "double": isinstance(v, (int, float)) and not isinstance(v, bool),
            "string": isinstance(v, str),
        }[t]
        if not ok:
            return None
    doc.update({"content": "", "title": "", "contact_address": ""})
    return doc


def test_recovery_matches_brute_force(spark, data_root):
    import os

    from brokerscope.schemas import LISTING

    store_rows = read_table(spark, os.path.join(data_root, "odd"), "flat_listings")
    types = {f.name: f.dataType.typeName() for f in LISTING.fields}
    corrupt = store_rows.where("_corrupt_record is not null").select("_id", "_corrupt_record").collect()
    want = {r._id: d for r in corrupt if (d := _brute_recover(r._corrupt_record, types)) is not None}
    got = {r._id: r for r in repair.recover_corrupt(repair.select_corrupt(store_rows)).where("_recovered").collect()}
    assert set(got) == set(want)
    for key, doc in want.items():
        for f in LISTING.fields:
            a, b = doc.get(f.name), got[key][f.name]
            assert a == b or (isinstance(a, float) and abs(a - b) < 1e-9), (key, f.name)


def test_extra_columns_stay(spark):
    from brokerscope.operators.repair import repair_listings
    from brokerscope.schemas import LISTING_COLUMNS

    row = "1L AS city_id, '090' AS contact_mobile_phone, 'a.jpg' AS images_0_url, '1' AS _id"
    others = [f"NULL AS {c}" for c in LISTING_COLUMNS if c not in ("city_id", "contact_mobile_phone")]
    store = spark.sql(f"SELECT {row}, {', '.join(others)}")
    assert repair_listings(store)[0].first().images_0_url == "a.jpg"
