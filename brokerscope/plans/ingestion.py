"""Ingest job: raw feed lines to flat listing rows and a reject table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from brokerscope.operators.ingest import (
    LINE_COLUMNS,
    classify_lines,
    flatten_listings,
    listing_rows,
    route_rejects,
    select_listing_lines,
)
from brokerscope.schemas import RAW_LISTING
from brokerscope.sources.storage import TableStore, scratch_path

LISTINGS_TABLE = "flatten_data"
REJECTS_TABLE = "not_use_data"

# Feed provenance kept on every stored listing row.
PROVENANCE = ["_id", "source_file", "line_no"]


@dataclass
class IngestResult:
    """What one ingest run produced: flat rows and rejected lines."""

    listings: DataFrame
    rejects: DataFrame


def document_id(source_file: str = "source_file", line_no: str = "line_no") -> F.Column:
    """A stable 24-hex-digit document id for a feed line.

    Derived from the line's file and position, so reprocessing a line gives
    it the same id and stores can tell a reload from a new document.
    """
    return F.substring(F.sha2(F.concat_ws("#", F.col(source_file), F.col(line_no).cast("string")), 256), 1, 24)


def spread_for_parsing(feed: DataFrame) -> DataFrame:
    """Give parsing all cores when the scan yields fewer splits than cores.

    A feed of a few large files (or a single row group) scans as a few
    tasks, and JSON parsing is CPU-bound; a round-robin repartition then
    spreads the lines evenly.  A feed that already scans as many splits is
    left untouched, so at scale this adds no shuffle.
    """
    cores = feed.sparkSession.sparkContext.defaultParallelism
    if feed.rdd.getNumPartitions() < cores:
        return feed.repartition(cores)
    return feed


def ingest(feed: DataFrame, schema: T.StructType = RAW_LISTING, arrays: bool = True) -> IngestResult:
    """Classify, parse and flatten feed lines.

    The classified lines are checkpointed to the shared folder, so the JSON is
    parsed once even though the array widths, the listings and the rejects
    each read it; the checkpoint also cuts the lineage back to the raw feed,
    so a lost executor recomputes from the checkpoint, not from the text.
    Flat columns follow the schema's order: the 56 listing fields, the array
    positions, then any fields the schema adds.  ``arrays=False`` leaves the
    array positions out (and skips measuring them) for jobs that need only
    the scalar fields.
    """
    classified = classify_lines(spread_for_parsing(feed), schema).checkpoint(eager=True)
    nested = listing_rows(classified, extra=LINE_COLUMNS)
    if not arrays:
        nested = nested.select(*[f.name for f in nested.schema.fields if not isinstance(f.dataType, T.ArrayType)])
    flat = flatten_listings(nested, extra=LINE_COLUMNS)
    fields = [c for c in flat.columns if c not in LINE_COLUMNS]
    flat = flat.select(document_id().alias("_id"), "source_file", "line_no", *fields)
    return IngestResult(listings=flat, rejects=route_rejects(classified))


def listing_schema_with_extras(
    spark: SparkSession, feed: DataFrame, base: T.StructType = RAW_LISTING
) -> T.StructType:
    """The listing schema plus any other top-level fields the feed's listings carry.

    Known fields keep their declared types, so the listing test stays as
    strict as before; fields the schema does not know are typed by Spark's
    JSON inference (a distributed job over all listing lines) and flatten like
    the rest.  The lines are staged as
    text in the shared folder first, because inference reads files.
    """
    lines = feed.where(select_listing_lines("value")).select("value")
    staged = scratch_path(spark, "listing-lines")
    lines.write.text(staged)
    inferred = (
        spark.read.option("allowNonNumericNumbers", "true")
        .option("allowSingleQuotes", "false")
        .json(staged)
        .schema
    )
    known = {f.name for f in base.fields}
    extra = [f for f in inferred.fields if f.name not in known and f.name != "_corrupt_record"]
    return T.StructType(base.fields + extra)


def ingest_to_store(
    feed: DataFrame,
    store: TableStore,
    mode: str = "append",
    listings_table: str = LISTINGS_TABLE,
    rejects_table: str = REJECTS_TABLE,
    partition_by: list[str] | None = None,
    schema: T.StructType = RAW_LISTING,
) -> IngestResult:
    """Ingest and write: listing rows to the flat store, other lines to rejects.

    ``mode`` is the write mode of both tables; ``append`` (the default) adds
    the run's rows with no deduplication, as a feed loader does.
    ``partition_by`` (for example ``["city_id"]``) lays the flat store out
    so that the city scope of curation skips every other city's folders.
    """
    result = ingest(feed, schema)
    write = store.append if mode == "append" else store.overwrite
    write(result.rejects, rejects_table)
    write(result.listings, listings_table, partition_by)
    return result


def field_inventory(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-null count of every flattened listing column, one row per column.

    One aggregation computes all counts in a single pass; the one-row result
    is then unpivoted into (column_name, non_null).
    """
    provenance = {"_id", "source_file", "line_no", *LINE_COLUMNS}
    cols = columns if columns is not None else [c for c in listings.columns if c not in provenance]
    counts = listings.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null")) for i, c in enumerate(cols)])
    return counts.select(F.inline(pairs))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed lines stored as a table of (line_id, source_file, line_no, received_at, value)."""
    from brokerscope.schemas import FEED

    return spark.read.schema(FEED).parquet(path)
