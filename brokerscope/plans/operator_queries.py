"""Single operators run over the whole tables.

Each function applies one building block of the jobs to a folder's input
tables, so every operator can be run, inspected and checked on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerscope.functions.bands import area_band as area_band_expr
from brokerscope.functions.bands import day_key as day_key_expr
from brokerscope.functions.bands import price_millions as price_millions_expr
from brokerscope.functions.bands import price_segment as price_segment_expr
from brokerscope.operators import repair
from brokerscope.operators.curate import curate, curated_query, filter_city_brokers as scope_filter
from brokerscope.operators.flatten import flatten_arrays as flatten_array_columns
from brokerscope.operators.flatten import flatten_structs as flatten_struct_columns
from brokerscope.operators.ingest import (
    classify_lines,
    listing_rows,
    parse_json_permissive as parse_permissive,
    route_rejects as rejected_lines,
    select_listing_lines as listing_prefix,
)
from brokerscope.plans.ingestion import read_feed
from brokerscope.plans.tables import output_store, read_table, table_path
from brokerscope.schemas import LISTING_COLUMNS, RAW_LISTING
from brokerscope.sources.storage import scan_collection as scan_stored
from brokerscope.sources.storage import sink_append as append_rows
from brokerscope.sources.storage import sink_overwrite as overwrite_rows
from brokerscope.sources.storage import sql_view as expose_view


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_listings")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "listing_feed"))


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listings, loaded through the generic collection reader."""
    return scan_stored(spark, table_path(data_dir, "flat_listings"))


def parse_json_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that pass the listing prefix test, parsed permissively."""
    lines = _feed(spark, data_dir).where(listing_prefix())
    parsed = lines.select("line_id", parse_permissive("value", RAW_LISTING).alias("p"))
    return parsed.select("line_id", "p.*")


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored listings twice to a new table: every row twice."""
    path = output_store(spark, data_dir, f"append/run-{uuid.uuid4().hex[:12]}").path("flatten_data")
    rows = _listings(spark, data_dir)
    append_rows(rows, path)
    append_rows(rows, path)
    return spark.read.parquet(path)


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table twice with the stored listings: the last write wins."""
    path = output_store(spark, data_dir, "overwrite").path("flatten_data")
    rows = _listings(spark, data_dir)
    overwrite_rows(rows, path)
    overwrite_rows(rows, path)
    return spark.read.parquet(path)


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listings exposed as a view and scoped with SQL."""
    expose_view(_listings(spark, data_dir), "flatten_data")
    return spark.sql("SELECT * FROM flatten_data WHERE city_id = 1 AND contact_mobile_phone IS NOT NULL")


def select_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose characters 2-7 are the listing key."""
    return _feed(spark, data_dir).where(listing_prefix())


def route_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not listings, with the reason and the raw text."""
    return rejected_lines(classify_lines(_feed(spark, data_dir)))


def filter_city_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listings of the target city that carry a broker phone."""
    return scope_filter(_listings(spark, data_dir))


def select_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents that could not be parsed: id and raw text."""
    return repair.select_corrupt(_listings(spark, data_dir)).select("_id", "_corrupt_record")


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and recovered documents, scoped to the target city's brokers."""
    good, _ = repair.repair_listings(_listings(spark, data_dir))
    return good


def curated_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped listings with surface_level, price_trieu and price_level appended."""
    return curate(_listings(spark, data_dir))


def curated_query_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11-column query table."""
    return curated_query(curate(_listings(spark, data_dir)))


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed listings with objects flattened and arrays left whole."""
    nested = listing_rows(classify_lines(_feed(spark, data_dir)), extra=["line_id"])
    return flatten_struct_columns(nested, keep=["line_id"])


def flatten_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed listings' arrays spread into one column per position."""
    nested = listing_rows(classify_lines(_feed(spark, data_dir)), extra=["line_id"]).select("line_id", "images", "tags")
    return flatten_array_columns(nested, keep=["line_id"])


def blank_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt documents' text with the three free-text values emptied."""
    corrupt = repair.select_corrupt(_listings(spark, data_dir))
    return corrupt.select("_id", repair.blank_text_fields().alias("blanked"))


def recover_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corrupt document parsed after blanking, tagged recovered or not."""
    return repair.recover_corrupt(repair.select_corrupt(_listings(spark, data_dir)))


def union_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean documents and recovered corrupt ones together, before scoping."""
    rows = _listings(spark, data_dir)
    clean = rows.where(F.col("_corrupt_record").isNull()).select("_id", *LISTING_COLUMNS)
    tried = repair.recover_corrupt(repair.select_corrupt(rows))
    return repair.union_recovered(clean, tried.where("_recovered").select("_id", *LISTING_COLUMNS))


def area_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area band of every stored listing."""
    return _listings(spark, data_dir).select("_id", "surface_size", area_band_expr().alias("surface_level"))


def price_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price in millions of every stored listing."""
    return _listings(spark, data_dir).select(
        "_id", "price", "unit", "use_for", price_millions_expr().alias("price_trieu")
    )


def price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price segment of every stored listing."""
    rows = _listings(spark, data_dir).withColumn("price_trieu", price_millions_expr())
    return rows.select("_id", "price_trieu", "use_for", price_segment_expr().alias("price_level"))


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-day key of every stored listing's timestamp."""
    return _listings(spark, data_dir).select("_id", "timestamp", day_key_expr().alias("day"))
