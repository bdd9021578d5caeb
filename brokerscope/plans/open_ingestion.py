"""Loading jobs for what the fixed listing schema leaves out.

``store_all_fields`` keeps every value of every listing line under its own name
and type; ``ingest_and_salvage`` loads a feed as usual and then recovers listings
from the lines that were rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerscope.operators.ingest import LINE_COLUMNS, MALFORMED, NOT_LISTING, select_listing_lines
from brokerscope.operators.open_fields import field_rows, with_fields
from brokerscope.operators.salvage import salvage_listings
from brokerscope.plans.ingestion import LISTINGS_TABLE, PROVENANCE, REJECTS_TABLE, document_id, ingest, spread_for_parsing
from brokerscope.sources.storage import TableStore, remove_scratch, scratch_path

FIELDS_TABLE = "listing_fields"


def store_all_fields(
    feed: DataFrame, store: TableStore, fields_table: str = FIELDS_TABLE, rejects_table: str = REJECTS_TABLE
) -> None:
    """Append every value of every listing line to ``fields_table``, and all other lines to the rejects.

    A listing line is one JSON object with ``"city"`` as its first key; nothing
    else about it matters.  Lines are parsed once and staged in the shared folder.
    """
    spark = feed.sparkSession
    listing = F.when(select_listing_lines("value"), F.col("value"))
    lines = with_fields(spread_for_parsing(feed).select(*LINE_COLUMNS, "value", listing.alias("listing")), "listing")
    reason = F.when(F.col("fields").isNull(), F.when(F.col("listing").isNull(), NOT_LISTING).otherwise(MALFORMED))
    staged = scratch_path(spark, "listing-fields")
    lines.select(*LINE_COLUMNS, "fields", reason.alias("reason"), F.when(reason.isNotNull(), F.col("value")).alias("value")).write.parquet(staged)
    lines = spark.read.parquet(staged)
    store.append(field_rows(lines.where("reason IS NULL"), ["line_id"]), fields_table)
    store.append(lines.where("reason IS NOT NULL").select(*LINE_COLUMNS, "reason", "value"), rejects_table)
    remove_scratch(spark, staged)


def ingest_and_salvage(
    feed: DataFrame, store: TableStore, listings_table: str = LISTINGS_TABLE, rejects_table: str = REJECTS_TABLE
) -> DataFrame:
    """Append a feed's listings and those recovered from its rejects to the store; return the recovered ones.

    Lines that stay unreadable go to the rejects with their reason.
    """
    result = ingest(feed)
    recovered, left = salvage_listings(result.rejects, result.listings.columns)
    fields = [c for c in recovered.columns if c not in LINE_COLUMNS]
    rows = recovered.select(document_id().alias("_id"), *PROVENANCE[1:], *fields)
    store.append(result.listings.unionByName(rows, allowMissingColumns=True), listings_table)
    store.append(left, rejects_table)
    return recovered.select("line_id", *fields)
