"""Gazetteer check, lookups, keyed upsert, restartable ingest and phone components."""

import os

import pytest
from pyspark.sql import functions as F

from brokerscope.operators.components import phone_components
from brokerscope.operators.curate import curate, curated_query
from brokerscope.operators.reports import REPORTS
from brokerscope.operators.upsert import latest_by_key
from brokerscope.plans import audit_sql
from brokerscope.plans import queries as q
from brokerscope.plans.incremental import LISTINGS, MANIFEST, ingest_incrementally, read_rejects
from brokerscope.plans.ingestion import ingest, read_feed
from brokerscope.plans.publish import publish_report_cube
from brokerscope.plans.tables import read_table, table_path
from brokerscope.plans.upserting import read_merged, upsert_listings
from brokerscope.sources.storage import TableStore, scratch_path
from tests.helpers import bag, union_find_components


def test_check_district_names_matches_sql(spark, sf_mid, duck):
    got = q.check_district_names(spark, sf_mid).collect()
    assert bag(got) == bag(duck.sql(audit_sql.CHECK_DISTRICT_NAMES_SQL).fetchall())


def test_check_district_names_edge_rows(spark):
    from brokerscope.operators.audit import check_district_names

    # Listings and a gazetteer entry made up for the test.
    listings = spark.createDataFrame(
        [("a", 1, "Ba Đình"), ("b", 1, "Ba Đình "), ("c", 1, None), ("d", 9, "X"), ("e", None, "Y"), ("f", 1, "BA ĐÌNH")],
        "_id string, district_id long, district_ten string",
    )
    units = spark.createDataFrame([(1, "Ba Đình")], "id long, ten string")
    got = {r._id: r.expected_ten for r in check_district_names(listings, units).collect()}
    assert got == {"b": "Ba Đình", "c": "Ba Đình", "d": None, "f": "Ba Đình"}


def test_lookup_matches_sql(spark, sf_mid, duck):
    got = q.lookup_listings_by_value(spark, sf_mid).collect()
    want = duck.sql(audit_sql.LOOKUP_BUSIEST_PHONE_SQL).fetchall()
    assert bag(got) == bag(want)
    assert q.lookup_listings_by_value(spark, sf_mid, "day", 31).where("day != 31").count() == 0


def test_latest_by_key_rules(spark):
    rows = [
        ("1", "k", "2020-01-02 00:00:00", 1.0),
        ("2", "k", "2020-01-03 00:00:00", 2.0),
        ("3", "k", "hôm nay", 3.0),
        ("4", "j", None, 4.0),
        ("5", "j", "01/02/2020 10:00", 5.0),
        ("6", None, "2020-01-09 00:00:00", 6.0),
    ]
    df = spark.createDataFrame(rows, "_id string, id_mongo string, timestamp string, price double")
    got = {r.id_mongo: r.price for r in latest_by_key(df).collect()}
    assert got["k"] == 2.0 and got["j"] in (4.0, 5.0) and None not in got


def test_upsert_is_idempotent(spark, sf_small):
    store = TableStore(scratch_path(spark, "upsert-test"))
    stored = read_table(spark, sf_small, "flat_listings").where("_corrupt_record is null")
    fresh = ingest(read_feed(spark, table_path(sf_small, "listing_feed"))).listings
    first = bag(upsert_listings(spark, store, [stored, fresh]).collect())
    ids = stored.select("id_mongo").unionByName(fresh.select("id_mongo")).where("id_mongo is not null")
    assert len(first) == ids.distinct().count()
    second = bag(upsert_listings(spark, store, [stored, fresh]).collect())
    assert first == second


def test_a_merge_leaves_other_buckets_alone(spark, sf_small):
    store = TableStore(scratch_path(spark, "upsert-parts"))
    stored = read_table(spark, sf_small, "flat_listings").where("_corrupt_record is null").checkpoint()

    def files():
        return {r[0] for r in read_merged(spark, store).select(F.input_file_name()).distinct().collect()}

    upsert_listings(spark, store, [stored], buckets=8)
    before, first = files(), {r.id_mongo: r for r in read_merged(spark, store).collect()}
    newer = stored.where(F.col("id_mongo") == min(first)).limit(1).withColumns({"timestamp": F.lit("2021-01-01 00:00:00"), "price": F.lit(5.0)})
    for merged in (1, 2):  # back and forth between the two sides of one bucket
        upsert_listings(spark, store, [newer])
        assert len(before - files()) == 1 and len(files()) == len(before)
    second = {r.id_mongo: r for r in read_merged(spark, store).collect()}
    assert second.pop(min(first)).price == 5.0
    assert second == {k: r for k, r in first.items() if k != min(first)}
    upsert_listings(spark, store, [stored.limit(0)])
    assert read_merged(spark, store).count() == len(first)


def test_incremental_resume_equals_one_go(spark, sf_mid):
    feed = read_feed(spark, table_path(sf_mid, "listing_feed"))
    whole = TableStore(scratch_path(spark, "incr-whole"))
    one_go = bag(ingest_incrementally(spark, feed, whole).collect())

    parts = TableStore(scratch_path(spark, "incr-parts"))
    ingest_incrementally(spark, feed, parts, max_batches=2)
    # A batch folder written before a stop but never recorded must stay invisible.
    orphan = ingest(feed.limit(50)).listings
    orphan.write.parquet(parts.path(f"{LISTINGS}/batch=orphan"))
    ingest_incrementally(spark, feed, parts, max_batches=1)
    resumed = bag(ingest_incrementally(spark, feed, parts).collect())
    assert resumed == one_go
    assert len(one_go) == ingest(feed).listings.count()
    again = bag(ingest_incrementally(spark, feed, parts).collect())
    assert again == one_go
    keys = [(r[0], r[1]) for r in one_go]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("stop", ["before", "empty manifest", "half a manifest", "after"])
def test_stopped_ingest_counts_every_line_once(spark, sf_small, monkeypatch, stop):
    feed = read_feed(spark, table_path(sf_small, "listing_feed"))
    whole, store = (TableStore(scratch_path(spark, f"stop-{n}")) for n in ("whole", "part"))
    want = bag(ingest_incrementally(spark, feed, whole, window="year").collect())
    append = TableStore.append

    def stopping_append(self, df, name, partition_by=None):
        if stop == "empty manifest":
            append(self, df, f"{name}/_temporary")
        if stop == "half a manifest":
            append(self, df.orderBy("source_file").limit(1), name)
        if stop == "after":
            append(self, df, name)
        raise InterruptedError

    monkeypatch.setattr(TableStore, "append", stopping_append)
    with pytest.raises(InterruptedError):
        ingest_incrementally(spark, feed, store, window="year")
    monkeypatch.undo()
    assert store.exists(spark, MANIFEST) == (stop != "before")
    assert bag(ingest_incrementally(spark, feed, store, window="year").collect()) == want
    assert bag(read_rejects(spark, store).collect()) == bag(read_rejects(spark, whole).collect())


class NamedTables(TableStore):
    """A source whose tables are named by an option; Parquet folders stand in for it."""

    def __init__(self, folder):
        super().__init__("", name_option="table")
        self.folder = folder

    def _options(self, name):
        return {"path": f"{self.folder}/{name}"}


def test_reports_and_ingest_in_a_source_without_paths(spark, sf_small):
    store = NamedTables(scratch_path(spark, "named"))
    cube = publish_report_cube(spark, curated_query(curate(read_table(spark, sf_small, "flat_listings"))), store)
    for spec in REPORTS:
        assert store.read(spark, spec.table).count() == cube.where(F.col("report") == spec.name).count()
    stored = read_table(spark, sf_small, "flat_listings").where("_corrupt_record is null")
    merged = bag(upsert_listings(spark, store, [stored]).collect())
    assert bag(upsert_listings(spark, store, [stored.where("day < 9")]).collect()) == merged
    feed = read_feed(spark, table_path(sf_small, "listing_feed"))
    assert ingest_incrementally(spark, feed, store, window="year").count() == ingest(feed).listings.count()


def test_stopped_merge_leaves_the_last_version(spark, sf_small, monkeypatch):
    store = TableStore(scratch_path(spark, "merge-stop"))
    stored = read_table(spark, sf_small, "flat_listings").where("_corrupt_record is null")
    first = bag(upsert_listings(spark, store, [stored.where("day < 15")]).collect())

    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr(TableStore, "append", stopped)
    with pytest.raises(InterruptedError):
        upsert_listings(spark, store, [stored])
    monkeypatch.undo()
    assert bag(read_merged(spark, store).collect()) == first
    again = bag(upsert_listings(spark, store, [stored]).collect())
    assert bag(read_merged(spark, store).collect()) == again and len(again) > len(first)


def test_components_small_graph(spark):
    # Phones and contact accounts made up for the test.
    pairs = [
        ("09", "u1"), ("01", "u1"), ("05", "u2"), ("09", "u2"),  # chain 01-u1-09-u2-05
        ("07", None), ("", "u3"), ("08", "u3"), (None, "u1"),
        ("+842", "u4"), ("0842", "u5"), ("Ă1", "u6"), ("Z1", "u6"),
        ("a", "x"), ("b", "x"), ("c", "y"), ("b", "y"), ("d", "z"), ("c", "z"),
    ]
    df = spark.createDataFrame(pairs, "contact_mobile_phone string, contact string")
    got = {r.phone: (r.component, r.phones) for r in phone_components(df).collect()}
    assert got == union_find_components(pairs)
    assert got["05"] == ("01", 3) and got["Ă1"] == ("Z1", 2) and got["d"] == ("a", 4)


def test_components_on_store(spark, data_root):
    listings = read_table(spark, os.path.join(data_root, "odd"), "flat_listings").where("_corrupt_record is null")
    got = {r.phone: (r.component, r.phones) for r in phone_components(listings).collect()}
    pairs = [(r[0], r[1]) for r in listings.select("contact_mobile_phone", "contact").collect()]
    assert got == union_find_components(pairs)


def test_upsert_keeps_latest_version(spark, sf_mid):
    import re

    store = TableStore(scratch_path(spark, "upsert-latest"))
    stored = read_table(spark, sf_mid, "flat_listings").where("_corrupt_record is null")
    fresh = ingest(read_feed(spark, table_path(sf_mid, "listing_feed"))).listings
    kept = {r.id_mongo: r.timestamp for r in upsert_listings(spark, store, [stored, fresh]).collect()}
    full = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    best = {}
    for r in stored.select("id_mongo", "timestamp").unionByName(fresh.select("id_mongo", "timestamp")).collect():
        if r.id_mongo is None:
            continue
        rank = (1, r.timestamp) if r.timestamp is not None and full.match(r.timestamp) else (0, "")
        best[r.id_mongo] = max(best.get(r.id_mongo, (0, "")), rank)
    assert set(kept) == set(best)
    for key, (valid, ts) in best.items():
        if valid:
            assert kept[key] == ts
        else:
            assert kept[key] is None or not full.match(kept[key])
