"""The whole chain from a raw feed to the stored reports, stage by stage.

Stages run in a fixed order and each reads what the stage before it stored,
so any subset can run alone: ``ingest`` (feed to flat store and rejects),
``repair`` (corrupt documents recovered or quarantined, city scope applied),
``curate`` (full and query tables) and ``reports`` (the cube and the 22
report tables).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from brokerscope.operators.curate import TARGET_CITY_ID
from brokerscope.plans.curation import QUERY_TABLE, publish_curated
from brokerscope.plans.ingestion import LISTINGS_TABLE, ingest_to_store, listing_schema_with_extras, read_feed
from brokerscope.schemas import RAW_LISTING
from brokerscope.plans.publish import CUBE_TABLE, publish_report_cube
from brokerscope.plans.repairing import REPAIRED_TABLE, repair_store
from brokerscope.sources.feed import scan_json_lines
from brokerscope.sources.storage import TableStore

STAGES = ("ingest", "repair", "curate", "reports")


def run_stages(
    spark: SparkSession,
    feed_path: str,
    store: TableStore,
    stages: Iterable[str] = STAGES,
    city_id: int | None = TARGET_CITY_ID,
    ingest_mode: str = "append",
    feed_format: str = "table",
    store_partition_by: list[str] | None = ("city_id",),
    keep_unknown_fields: bool = False,
) -> DataFrame | None:
    """Run the chosen stages in order; return the report cube when it was built.

    ``feed_format`` is ``table`` for a stored feed table (Parquet) or
    ``jsonl`` for raw JSON-lines files as a crawler delivers them.  The flat
    store is laid out by ``store_partition_by`` (city by default), so the
    repair and curation scans read only the target city's folders.  With
    ``keep_unknown_fields`` the store also keeps listing fields the schema
    does not declare, typed by inference over the feed.
    """
    chosen = set(stages)
    unknown = chosen - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    if "ingest" in chosen:
        feed = scan_json_lines(spark, feed_path) if feed_format == "jsonl" else read_feed(spark, feed_path)
        partition_by = list(store_partition_by) if store_partition_by else None
        schema = listing_schema_with_extras(spark, feed) if keep_unknown_fields else RAW_LISTING
        ingest_to_store(feed, store, mode=ingest_mode, partition_by=partition_by, schema=schema)
    if "repair" in chosen:
        repair_store(store.read(spark, LISTINGS_TABLE), store, city_id)
    if "curate" in chosen:
        publish_curated(spark, store.read(spark, REPAIRED_TABLE), store, city_id)
    if "reports" in chosen:
        return publish_report_cube(spark, store.read(spark, QUERY_TABLE), store)
    if store.exists(spark, CUBE_TABLE):
        return store.read(spark, CUBE_TABLE)
    return None
