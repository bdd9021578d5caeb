"""Streams that write to tables which Spark's catalog finds by name."""

import json
from datetime import datetime

import pytest

from brokerscope.schemas import FEED, QUERY_COLUMNS
from brokerscope.sources.catalog import CatalogStore
from brokerscope.sources.storage import TableStore
from brokerscope.streaming import feed_stream as fs


@pytest.fixture
def landing(spark, tmp_path):
    """Two feed files made up for the test; the second has longer arrays, and a line of each is no listing."""
    folder = str(tmp_path / "landing")
    for i, tags in enumerate((["a"], ["b", "c", "d"])):
        listing = {"city": {"id": 1, "ten": "X"}, "district": {"id": 5, "ten": "D"}, "use_for": "SALE", "price": 2.0, "unit": "tỷ", "contact_mobile_phone": f"09{i}", "tags": tags}
        lines = [json.dumps(listing, ensure_ascii=False), "[]"]
        rows = [(i * 2 + n, f"feed/2020-01-0{i + 1}/a", n + 1, datetime(2020, 1, i + 1), line) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_streams_into_named_tables(spark, landing, tmp_path):
    database = "named_" + tmp_path.name.replace("-", "_")
    store = CatalogStore(spark, database, location=str(tmp_path / "tables"))
    jobs = {fs.stream_ingest: {}, fs.stream_curate: {}, fs.stream_reject_counts: {}, fs.stream_reports: {"names": ["brokers_district"]}}
    for job, options in jobs.items():
        for _ in range(2):  # the second run finds nothing new
            job(fs.read_feed_stream(spark, landing), store, str(tmp_path / job.__name__), **options)
    listings = fs.read_stream_listings(spark, store).orderBy("source_file").collect()
    assert [(r.contact_mobile_phone, r.tags_0, r.tags_2) for r in listings] == [("090", "a", None), ("091", "b", "d")]
    assert spark.table(f"{database}.{fs.REJECTS}").count() == 2
    curated = spark.table(f"{database}.{fs.QUERY_TABLE}").select(*QUERY_COLUMNS).collect()
    assert sorted((r.contact_mobile_phone, r.price_trieu) for r in curated) == [("090", 2000.0), ("091", 2000.0)]
    assert {(r.source_file, r.lines) for r in spark.table(f"{database}.{fs.REJECT_COUNTS}").collect()} == {("feed/2020-01-01/a", 1), ("feed/2020-01-02/a", 1)}
    assert [tuple(r) for r in spark.table(f"{database}.district_sl_result").collect()] == [("D", 2)]
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_report_tables_do_not_pass_over_the_state(spark, landing, tmp_path):
    """A state of many partitions is read once a batch; each small table then takes a few tasks."""
    parts = []

    class Watched(TableStore):
        def overwrite_all(self, tables):
            tables = list(tables)
            parts.extend(rows.rdd.getNumPartitions() for rows, _ in tables)
            return super().overwrite_all(tables)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        store = Watched(str(tmp_path / "out"))
        fs.stream_reports(fs.read_feed_stream(spark, landing, 2), store, str(tmp_path / "state"), names=["brokers_district", "brokers_usefor"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(parts) == 3 and max(parts) < 40
    assert [tuple(r) for r in store.read(spark, "district_sl_result").collect()] == [("D", 2)]
    assert store.read(spark, "broker_report_cube").count() == 2
