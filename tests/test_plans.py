"""Physical plans: pushdown, pruning, no Python evaluation; sink behaviour."""

from brokerscope.operators import reports
from brokerscope.operators.curate import curate, curated_query
from brokerscope.operators.ingest import classify_lines
from brokerscope.operators.repair import recover_corrupt, repair_listings, select_corrupt
from brokerscope.plans.ingestion import read_feed
from brokerscope.plans.tables import read_table, table_path
from brokerscope.sources.storage import scratch_path, sink_append, sink_overwrite
from brokerscope.streaming.feed_stream import curated_stream


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_filter_pushed_and_columns_pruned(spark, sf_small):
    q = curated_query(curate(read_table(spark, sf_small, "flat_listings")))
    plan = _plan(reports.broker_report(q, "brokers_district", sort=False))
    assert "PushedFilters: [IsNotNull(city_id), EqualTo(city_id,1), IsNotNull(contact_mobile_phone)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "content" not in scan and "district_ten" in scan


def test_no_python_evaluation_in_jobs(spark, sf_small):
    listings = read_table(spark, sf_small, "flat_listings")
    q = curated_query(curate(listings))
    frames = [
        reports.broker_report_cube(q),
        reports.approx_broker_report_cube(q),
        classify_lines(read_feed(spark, table_path(sf_small, "listing_feed"))),
        recover_corrupt(select_corrupt(listings)),
    ]
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_each_text_is_parsed_once(spark, sf_small):
    """However many filters and columns follow, the plan holds one parser call."""
    listings = read_table(spark, sf_small, "flat_listings")
    batch = read_feed(spark, table_path(sf_small, "listing_feed"))
    rejected = classify_lines(batch).where("reason IN ('malformed', 'not_listing')").groupBy("reason").count()
    query = curated_stream(batch).where("price_level = 'Khác'")
    for df in (rejected, query, repair_listings(listings)[0], repair_listings(listings)[1]):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_cube_is_one_scan(spark, sf_small):
    q = curated_query(curate(read_table(spark, sf_small, "flat_listings")))
    plan = _plan(reports.broker_report_cube(q))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan


def test_append_doubles_and_overwrite_repeats(spark, sf_small):
    rows = read_table(spark, sf_small, "flat_listings")
    n = rows.count()
    appended = scratch_path(spark, "append")
    sink_append(rows, appended)
    sink_append(rows, appended)
    assert spark.read.parquet(appended).count() == 2 * n
    replaced = scratch_path(spark, "overwrite")
    sink_overwrite(rows, replaced)
    sink_overwrite(rows, replaced)
    assert spark.read.parquet(replaced).count() == n


def test_city_partitioned_store_prunes_folders(spark, sf_small):
    from brokerscope.operators.repair import repair_listings
    from brokerscope.plans.stages import run_stages
    from brokerscope.sources.storage import TableStore

    store = TableStore(scratch_path(spark, "partitioned"))
    run_stages(spark, table_path(sf_small, "listing_feed"), store, stages=["ingest"])
    good, _ = repair_listings(store.read(spark, "flatten_data"))
    plan = _plan(good)
    assert "PartitionFilters: [isnotnull(city_id" in plan and "(city_id#" in plan


def test_store_by_name_option(spark):
    from brokerscope.sources.storage import TableStore

    # A file source addressed through an option stands in for a document store here.
    root = scratch_path(spark, "by-option")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    store = TableStore("", "parquet", {"path": root + "/t"}, name_option="ignored_name")
    store.overwrite(rows, "t")
    assert sorted(tuple(r) for r in store.read(spark, "t").collect()) == [(1, "a"), (2, "b")]
    assert store.exists(spark, "t")
