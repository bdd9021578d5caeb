"""The command line runs chosen stages and single reports."""

from brokerscope.__main__ import main
from brokerscope.plans.tables import table_path
from brokerscope.sources.storage import TableStore, scratch_path


def test_cli_stages_then_one_report(spark, sf_small):
    root = scratch_path(spark, "cli")
    main(["run", "--feed", table_path(sf_small, "listing_feed"), "--store", root, "--stages", "ingest", "repair", "curate"])
    store = TableStore(root)
    assert store.exists(spark, "queryData") and not store.exists(spark, "district_sl_result")
    main(["report", "brokers_district", "--store", root])
    report = store.read(spark, "district_sl_result")
    assert report.columns == ["district_ten", "sl"] and report.count() > 0
