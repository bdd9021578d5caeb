"""Streaming ingestion of raw JSON-lines files equals the batch reader."""

import os

from brokerscope.plans.ingestion import ingest, read_feed
from brokerscope.plans.tables import table_path
from brokerscope.sources.feed import read_json_lines_stream, scan_json_lines
from brokerscope.sources.storage import TableStore, scratch_path
from brokerscope.streaming import feed_stream as fs
from tests.helpers import bag


def test_text_stream_ingest_equals_batch(spark, data_root, tmp_path):
    feed = read_feed(spark, table_path(os.path.join(data_root, "odd"), "listing_feed"))
    files = {}
    for r in sorted(feed.select("source_file", "line_no", "value").collect(), key=lambda r: (r.source_file, r.line_no)):
        files.setdefault(r.source_file, []).append(r.value)
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, values in files.items():
        (landing / name.replace("/", "__")).write_text("".join(v + "\n" for v in values), encoding="utf-8")
    root = scratch_path(spark, "text-stream")
    store = TableStore(root + "/out")
    fs.stream_ingest(read_json_lines_stream(spark, str(landing), 2), store, root + "/checkpoint", raw_text=True)
    cols = ["source_file", "line_no", "city_id", "price", "contact_mobile_phone"]
    got = fs.read_stream_listings(spark, store).select(*cols).collect()
    want = ingest(scan_json_lines(spark, str(landing))).listings.select(*cols).collect()
    assert len(got) == len(want) and bag(got) == bag(want)


def test_text_stream_reports_equal_batch(spark, data_root, tmp_path):
    from brokerscope.operators.curate import curate, curated_query
    from brokerscope.operators.reports import broker_report

    feed = read_feed(spark, table_path(os.path.join(data_root, "sf0.001"), "listing_feed"))
    landing = tmp_path / "landing"
    landing.mkdir()
    files = {}
    for r in sorted(feed.select("source_file", "line_no", "value").collect(), key=lambda r: (r.source_file, r.line_no)):
        files.setdefault(r.source_file, []).append(r.value)
    for name, values in files.items():
        (landing / name.replace("/", "__")).write_text("".join(v + "\n" for v in values), encoding="utf-8")
    root = scratch_path(spark, "text-stream-reports")
    store = TableStore(root + "/out")
    raw = read_json_lines_stream(spark, str(landing), 1)
    fs.stream_reports(raw, store, root + "/checkpoint", names=["brokers_day"], cube_table=None)
    got = spark.read.parquet(store.path("day_sl_result")).collect()
    want = broker_report(curated_query(curate(ingest(feed).listings)), "brokers_day", sort=False).collect()
    assert bag(got) == bag(want)
