"""Streaming ingestion, curation and broker reports over arriving feed files.

Feed files land in a folder as Parquet tables of (line_id, source_file,
line_no, received_at, value).  The file source picks them up in order of
arrival (file modification time), a bounded number per micro-batch, and
every query keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off without loss or repeats.

Every job writes to a ``TableStore``: folders, or tables found by name alone.

* Ingestion writes each micro-batch with ``foreachBatch`` under the batch id.
  A batch that is replayed after a failure overwrites its own rows, which
  makes the sink exactly-once (a store that only appends may repeat them).
* Curation is stateless: lines are parsed, scoped and banded per row and
  written in the same way.
* Reports keep exact distinct counts.  Spark has no streaming
  ``count(DISTINCT)``, so the state holds each (report, keys, phone) once
  (``dropDuplicates``) and a streaming count per group sits on top.  There
  is no watermark: a listing counts in its own day however late it
  arrives, which means the state grows with the number of distinct
  (group, phone) pairs.  For large state use the RocksDB state store
  (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerscope.operators.curate import TARGET_CITY_ID, curate
from brokerscope.operators.ingest import LINE_COLUMNS, MALFORMED, NOT_LISTING, classify_lines
from brokerscope.operators.reports import DIMENSIONS, PHONE, REPORTS, report_rows, report_spec
from brokerscope.plans.ingestion import ingest
from brokerscope.plans.report_updates import add_to_reports, publish_changed_reports
from brokerscope.schemas import FEED, LISTING_COLUMNS, QUERY_COLUMNS
from brokerscope.sources.feed import number_lines
from brokerscope.sources.storage import TableStore, remove_scratch, scratch_path

LISTINGS = "listings"
REJECTS = "rejects"
QUERY_TABLE = "queryData"
REJECT_COUNTS = "reject_counts"


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Feed lines of the files landing in ``landing``, oldest files first."""
    return (
        spark.readStream.schema(FEED)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _writer(df: DataFrame, checkpoint: str, once: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")


def stream_ingest(
    feed: DataFrame,
    store: TableStore,
    checkpoint: str,
    once: bool = True,
    wait: bool = True,
    raw_text: bool = False,
) -> StreamingQuery:
    """Append each micro-batch's listing rows and rejects to the store.

    A micro-batch is ingested with the batch job (same parsing, flattening
    and reasons); its arrays are as wide as the longest array of the batch,
    and readers merge the batches' schemas.  With ``raw_text`` the stream
    carries raw JSON-lines text (``read_json_lines_stream``) and each batch's
    lines are numbered first.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch) if raw_text else batch
        result = ingest(lines.select(*LINE_COLUMNS, "value"))
        store.write_batches([(result.rejects, REJECTS), (result.listings, LISTINGS)], f"{batch_id:012d}")

    return _run(_writer(feed, checkpoint, once).foreachBatch(write_batch).start(), wait)


def read_stream_listings(spark: SparkSession, store: TableStore) -> DataFrame:
    """All listing rows ingested by the stream so far, with file and line."""
    from brokerscope.plans.incremental import array_column_order

    rows = store.read(spark, LISTINGS, mergeSchema="true")
    arrays = array_column_order([c for c in rows.columns if c not in LISTING_COLUMNS])
    return rows.select("source_file", "line_no", *LISTING_COLUMNS, *arrays)


def curated_stream(feed: DataFrame, city_id: int | None = TARGET_CITY_ID, keep: Iterable[str] = ()) -> DataFrame:
    """Per-row parse, scope and bands of streaming feed lines: the query table, and the lines' columns ``keep``."""
    listings = classify_lines(feed).where(F.col("reason").isNull()).select("listing.*", *keep)
    flat = listings.select(
        *keep,
        F.col("city.id").alias("city_id"),
        F.col("district.ten").alias("district_ten"),
        F.col("type_re.name").alias("type_re_name"),
        "use_for", "price", "unit", "surface_size", "contact_mobile_phone", "gps_lat", "gps_lon", "timestamp",
    )
    return curate(flat, city_id).select(*QUERY_COLUMNS, *keep)


def stream_curate(
    feed: DataFrame, store: TableStore, checkpoint: str, once: bool = True, wait: bool = True
) -> StreamingQuery:
    """Add each micro-batch's curated rows to the query table, with the id of the batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, QUERY_TABLE, f"{batch_id:012d}")

    return _run(_writer(curated_stream(feed), checkpoint, once).foreachBatch(write_batch).start(), wait)


def broker_counts_stream(query_table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Exact distinct phones per report group, kept current as rows arrive."""
    rows = report_rows(query_table, names).dropDuplicates(["report", *DIMENSIONS, PHONE])
    return rows.groupBy("report", *DIMENSIONS).agg(F.count(F.lit(1)).alias("sl"))


def stream_reports(
    feed: DataFrame,
    store: TableStore,
    checkpoint: str,
    names: Iterable[str] | None = None,
    cube_table: str | None = "broker_report_cube",
    once: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep report tables current: each micro-batch rewrites them with the current counts.

    The aggregation runs in complete mode, so every micro-batch hands over
    all groups with their current counts (a few rows per group, not per
    listing); each report table is then replaced, which is idempotent when
    a batch is replayed.  The counts leave the state once, into a scratch folder
    from which all tables are written: the state has many partitions, and a pass
    over them for every table would cost far more than the few rows it yields.
    """
    names = [r.name for r in REPORTS] if names is None else list(names)
    counts = broker_counts_stream(curated_stream(feed), names)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = scratch_path(spark, "report-counts")
        try:
            batch.write.parquet(counted)
            current = spark.read.schema(batch.schema).parquet(counted)
            tables = [(current, cube_table)] if cube_table is not None else []
            for name in names:
                spec = report_spec(name)
                rows = current.where(F.col("report") == F.lit(name)).select(*spec.keys, "sl")
                tables.append((rows, spec.table))
            store.overwrite_all(tables)
        finally:
            remove_scratch(spark, counted)

    query = _writer(counts, checkpoint, once).outputMode("complete").foreachBatch(write_batch)
    return _run(query.start(), wait)


def stream_report_updates(
    feed: DataFrame, store: TableStore, checkpoint: str, once: bool = True, wait: bool = True
) -> StreamingQuery:
    """Add each micro-batch to the stored reports and rewrite the report tables that it changed.

    What was counted before lies in the store's tables, not in the stream's state,
    so batch jobs can add to the same reports.  Every line belongs to the day on
    which it was received; ``report_history`` tells what each day changed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = curated_stream(batch, keep=["received_at"])
        rows = rows.withColumn("load", F.col("received_at").cast("date").cast("string"))
        add_to_reports(rows, store, f"{batch_id:012d}")
        publish_changed_reports(batch.sparkSession, store, f"{batch_id:012d}")

    return _run(_writer(feed, checkpoint, once).foreachBatch(write_batch).start(), wait)


def stream_reject_counts(
    feed: DataFrame, store: TableStore, checkpoint: str, once: bool = True, wait: bool = True
) -> StreamingQuery:
    """Rejected lines per (file, reason), every repeat counted, kept current."""
    rejects = classify_lines(feed).where(F.col("reason").isin(NOT_LISTING, MALFORMED))
    counts = rejects.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.overwrite(batch, REJECT_COUNTS)

    return _run(_writer(counts, checkpoint, once).outputMode("complete").foreachBatch(write_batch).start(), wait)
