"""Ready-to-run queries over a folder of listing tables.

Each function takes a session and the folder that holds the input tables
(``flat_listings.parquet``, ``listing_feed.parquet``,
``address_units.parquet``), runs one job end to end, publishes what the job
publishes, and returns its result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerscope.operators import comparables, map_tiles, market, properties, reports
from brokerscope.operators.arrivals import listing_delays
from brokerscope.operators.audit import check_district_names as district_name_check
from brokerscope.operators.components import phone_components
from brokerscope.operators.curate import curate, curated_query, filter_city_brokers, filter_equals
from brokerscope.operators.flatten import flatten_columns
from brokerscope.operators.ingest import classify_lines, listing_rows, reject_counts
from brokerscope.plans.curation import publish_curated
from brokerscope.plans.incremental import ingest_incrementally
from brokerscope.plans.ingestion import LISTINGS_TABLE, field_inventory, ingest, ingest_to_store, read_feed, spread_for_parsing
from brokerscope.plans.open_ingestion import FIELDS_TABLE, ingest_and_salvage, store_all_fields
from brokerscope.plans.publish import publish_by_name, publish_district_reports, publish_report, publish_report_cube
from brokerscope.plans.repairing import repair_store
from brokerscope.plans.report_updates import add_to_reports, publish_changed_reports, report_history
from brokerscope.plans.stages import run_stages
from brokerscope.plans.tables import output_store, read_table, table_path
from brokerscope.plans.upserting import upsert_listings
from brokerscope.schemas import LISTING_COLUMNS
from brokerscope.sources.catalog import CatalogStore
from brokerscope.sources.storage import TableStore


def _query_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated query table, as a lazy plan over the listing store."""
    return curated_query(curate(read_table(spark, data_dir, "flat_listings")))


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return publish_report(spark, _query_table(spark, data_dir), name, output_store(spark, data_dir, "reports"))


def curate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full and query curated tables; return the query table."""
    listings = read_table(spark, data_dir, "flat_listings")
    return publish_curated(spark, listings, output_store(spark, data_dir, "curated"))


def brokers_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per district, most first."""
    return _report(spark, data_dir, "brokers_district")


def brokers_district_usefor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per purpose and district."""
    return _report(spark, data_dir, "brokers_district_usefor")


def brokers_district_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per property type and district."""
    return _report(spark, data_dir, "brokers_district_type")


def brokers_district_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per price segment and district."""
    return _report(spark, data_dir, "brokers_district_price")


def brokers_district_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per area band and district."""
    return _report(spark, data_dir, "brokers_district_surface")


def brokers_district_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per district and day."""
    return _report(spark, data_dir, "brokers_district_day")


def brokers_usefor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per purpose."""
    return _report(spark, data_dir, "brokers_usefor")


def brokers_usefor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per purpose and property type."""
    return _report(spark, data_dir, "brokers_usefor_type")


def brokers_usefor_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per purpose and price segment."""
    return _report(spark, data_dir, "brokers_usefor_price")


def brokers_usefor_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per purpose and area band."""
    return _report(spark, data_dir, "brokers_usefor_surface")


def brokers_usefor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per purpose and day."""
    return _report(spark, data_dir, "brokers_usefor_day")


def brokers_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per property type."""
    return _report(spark, data_dir, "brokers_type")


def brokers_type_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per property type and price segment."""
    return _report(spark, data_dir, "brokers_type_price")


def brokers_type_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per property type and area band."""
    return _report(spark, data_dir, "brokers_type_surface")


def brokers_type_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per property type and day."""
    return _report(spark, data_dir, "brokers_type_day")


def brokers_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per price segment."""
    return _report(spark, data_dir, "brokers_price")


def brokers_price_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per price segment and area band."""
    return _report(spark, data_dir, "brokers_price_surface")


def brokers_price_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per price segment and day."""
    return _report(spark, data_dir, "brokers_price_day")


def brokers_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per area band."""
    return _report(spark, data_dir, "brokers_surface")


def brokers_surface_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per area band and day."""
    return _report(spark, data_dir, "brokers_surface_day")


def brokers_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per calendar day."""
    return _report(spark, data_dir, "brokers_day")


def brokers_usefor_type_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per purpose, property type and price segment."""
    return _report(spark, data_dir, "brokers_usefor_type_price")


def broker_report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 22 reports from one scan, tagged by report; each also gets its table."""
    return publish_report_cube(spark, _query_table(spark, data_dir), output_store(spark, data_dir, "reports"))


def approx_broker_report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 22 reports estimated from mergeable sketches (within a few percent)."""
    return reports.approx_broker_report_cube(_query_table(spark, data_dir))


def approx_brokers_district_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brokers per district and day estimated from sketches."""
    return reports.approx_broker_report(_query_table(spark, data_dir), "brokers_district_day")


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five districts with the most brokers."""
    return reports.top_districts(_query_table(spark, data_dir), 5)


def brokers_city_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per district for every city."""
    return reports.brokers_city_district(read_table(spark, data_dir, "flat_listings"))


def _run_store(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    """A store of its own for one run of an appending job."""
    return output_store(spark, data_dir, f"{job}/run-{uuid.uuid4().hex[:12]}")


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines to flat listing rows (appended to a store) and rejects."""
    store = _run_store(spark, data_dir, "ingest")
    result = ingest_to_store(read_feed(spark, table_path(data_dir, "listing_feed")), store)
    flat = store.read(spark, "flatten_data")
    return flat.select(*[c for c in result.listings.columns if c not in ("_id", "source_file", "line_no")])


def feed_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, listings, and rejected lines by reason."""
    return reject_counts(classify_lines(read_feed(spark, table_path(data_dir, "listing_feed"))))


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flattened listing column of the feed and how often it holds a value."""
    return field_inventory(ingest(read_feed(spark, table_path(data_dir, "listing_feed"))).listings)


def repair_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean plus recovered documents of the target city; the rest quarantined."""
    store = output_store(spark, data_dir, "repair")
    rows = repair_store(read_table(spark, data_dir, "flat_listings"), store)
    return rows.select("_id", *LISTING_COLUMNS)


def end_to_end_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed to the 22 stored reports through every stage."""
    store = _run_store(spark, data_dir, "stages")
    return run_stages(spark, table_path(data_dir, "listing_feed"), store)


def check_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listings whose district name differs from the gazetteer's."""
    return district_name_check(read_table(spark, data_dir, "flat_listings"), read_table(spark, data_dir, "address_units"))


def most_listed_phone(listings: DataFrame) -> str | None:
    """The phone with the most rows (ties: smallest phone), or None."""
    top = (
        listings.where(F.col("contact_mobile_phone").isNotNull())
        .groupBy("contact_mobile_phone")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("contact_mobile_phone"))
        .first()
    )
    return None if top is None else top[0]


def lookup_listings_by_value(
    spark: SparkSession, data_dir: str, column: str = "contact_mobile_phone", value=None
) -> DataFrame:
    """Every stored listing whose ``column`` equals ``value`` (default: the busiest phone)."""
    listings = read_table(spark, data_dir, "flat_listings")
    if value is None and column == "contact_mobile_phone":
        value = most_listed_phone(listings)
    return filter_equals(listings, column, value)


def upsert_listings_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored and newly ingested listings into a store keyed by id_mongo."""
    store = output_store(spark, data_dir, "upsert")
    stored = read_table(spark, data_dir, "flat_listings").where("_corrupt_record is null")
    fresh = ingest(read_feed(spark, table_path(data_dir, "listing_feed")), arrays=False).listings
    return upsert_listings(spark, store, [stored, fresh]).select(*LISTING_COLUMNS)


def incremental_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed files batch by batch, resuming after the last finished file."""
    store = output_store(spark, data_dir, "incremental")
    return ingest_incrementally(spark, read_feed(spark, table_path(data_dir, "listing_feed")), store)


def broker_phone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones grouped into broker accounts through shared contacts."""
    listings = read_table(spark, data_dir, "flat_listings").where("_corrupt_record is null")
    return phone_components(listings)


def brokers_gazetteer_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per district id of the target city, with the gazetteer's name."""
    rows = filter_city_brokers(read_table(spark, data_dir, "flat_listings"))
    return reports.brokers_by_gazetteer_district(rows, read_table(spark, data_dir, "address_units"))


def broker_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker phone of the target city: listings, districts, first and last day."""
    return reports.broker_activity(_query_table(spark, data_dir))


def brokers_district_normalised_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brokers per district after bringing phones to one spelling."""
    return reports.brokers_district_normalised(_query_table(spark, data_dir))


def broker_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and new brokers per week and purpose in the target city."""
    return reports.weekly_broker_activity(_query_table(spark, data_dir))


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full curated table, as a lazy plan over the listing store."""
    return curate(read_table(spark, data_dir, "flat_listings"))


def price_from_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each located listing should cost, from the ten nearest comparable ones."""
    return comparables.price_from_comparables(_curated(spark, data_dir))


def _stored_and_fed(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Listings of the store and of the feed, as a lazy plan."""
    stored = read_table(spark, data_dir, "flat_listings").where("_corrupt_record IS NULL").select(*columns)
    lines = classify_lines(spread_for_parsing(read_feed(spark, table_path(data_dir, "listing_feed"))))
    return stored.unionByName(flatten_columns(listing_rows(lines), arrays=False).select(*columns))


def listings_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that appear, disappear and are on offer, per purpose, district and day."""
    return market.listings_on_market(_stored_and_fed(spark, data_dir, ["id_mongo", "timestamp", *market.MARKET]))


def rank_brokers_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brokers of each district and purpose by number of listings, with their share."""
    return market.rank_brokers(_curated(spark, data_dir), read_table(spark, data_dir, "address_units"))


def recover_incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of the target city whose missing city or phone other data can supply."""
    return market.recover_incomplete(read_table(spark, data_dir, "flat_listings"), read_table(spark, data_dir, "address_units"))


def broker_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, brokers and median price per m2 in every map tile, from city to street."""
    return map_tiles.broker_map_tiles(_curated(spark, data_dir))


def group_adverts_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every advert of the target city with the property that it offers."""
    return properties.group_by_property(_curated(spark, data_dir))


def district_canonical_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports by district, counted by the gazetteer's district id."""
    store = output_store(spark, data_dir, "district-reports")
    return publish_district_reports(spark, _curated(spark, data_dir), read_table(spark, data_dir, "address_units"), store)


def late_listing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after their own timestamp listings arrive, per day of the feed."""
    lines = classify_lines(spread_for_parsing(read_feed(spark, table_path(data_dir, "listing_feed"))))
    return listing_delays(listing_rows(lines, ["source_file", "received_at"]).select("source_file", "received_at", "timestamp"))


def store_all_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every listing line, whatever its name, depth or type."""
    store = _run_store(spark, data_dir, "fields")
    store_all_fields(read_feed(spark, table_path(data_dir, "listing_feed")), store)
    return store.read(spark, FIELDS_TABLE)


def salvage_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings recovered from the feed lines that ingestion rejects."""
    return ingest_and_salvage(read_feed(spark, table_path(data_dir, "listing_feed")), _run_store(spark, data_dir, "salvage"))


def report_changes_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the 22 reports that loading the feed changes."""
    store = _run_store(spark, data_dir, "report-changes")
    add_to_reports(_query_table(spark, data_dir).withColumn("load", F.lit("1 stored")), store, "1")
    ingest_to_store(read_feed(spark, table_path(data_dir, "listing_feed")), store)
    loaded = curated_query(curate(store.read(spark, LISTINGS_TABLE)))
    add_to_reports(loaded.withColumn("load", F.lit("2 feed")), store, "2")
    publish_changed_reports(spark, store, "2")
    changes = report_history(spark, store).where("load = '2 feed'")
    return changes.drop("load").withColumnRenamed("sl", "sl_after")


def publish_named_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated tables and the 22 reports by name and list what the catalog then holds."""
    place = output_store(spark, data_dir, "named-reports").root
    database = "brokerscope_" + hashlib.md5(place.encode()).hexdigest()[:8]
    return publish_by_name(spark, read_table(spark, data_dir, "flat_listings"), CatalogStore(spark, database, location=place))
