"""Incremental, restartable ingestion of feed files in arrival order.

Files are taken in order of arrival (their earliest ``received_at``, then
their path) and grouped into batches by arrival window.  Each batch is
written to the listing and reject tables under its own name; only then are
its files recorded in a manifest.  A reader sees a file's rows only from the
batch that the manifest names for it, so a run stopped at any point, even while
it writes the manifest, shows no row twice, and a restart picks up every file
not yet recorded.  A rerun after completion adds nothing.

Pending lines are staged once per run, partitioned by window, so each batch
reads only its own window's files.  The staging scan is limited to the time span
in which pending files arrived, and the staged lines are deleted at the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerscope.operators.ingest import LINE_COLUMNS
from brokerscope.operators.joins import bounded_broadcast
from brokerscope.plans.ingestion import ingest
from brokerscope.schemas import LISTING_COLUMNS, RAW_LISTING
from brokerscope.sources.storage import TableStore, remove_scratch, scratch_path

MANIFEST = "_manifest"
LISTINGS = "listings"
REJECTS = "rejects"
MANIFEST_SCHEMA = "source_file string, batch string, finished_at timestamp"


def _manifest(spark: SparkSession, store: TableStore) -> DataFrame | None:
    """The recorded files; None when there are none yet, also after a stop during the first write."""
    if not store.exists(spark, MANIFEST):
        return None
    manifest = store.read(spark, MANIFEST, MANIFEST_SCHEMA)
    return None if manifest.isEmpty() else manifest


def _finished(spark: SparkSession, store: TableStore, table: str) -> DataFrame | None:
    """Rows of ``table`` from the batches that the manifest names for their files."""
    manifest = _manifest(spark, store)
    if manifest is None:
        return None
    done = bounded_broadcast(manifest.select("batch", "source_file"))
    return store.read(spark, table, mergeSchema="true").join(done, ["batch", "source_file"], "left_semi")


def array_column_order(columns: list[str]) -> list[str]:
    """Array position columns in flattening order: array, position, element field."""
    arrays = [f for f in RAW_LISTING.fields if f.dataType.typeName() == "array"]
    order = []
    for f in arrays:
        elem = f.dataType.elementType
        subs = [s.name for s in elem.fields] if elem.typeName() == "struct" else [None]
        order.append((f.name, subs))
    keyed = []
    for c in columns:
        for ai, (name, subs) in enumerate(order):
            prefix = f"{name}_"
            if c.startswith(prefix):
                rest = c[len(prefix):]
                pos, _, field = rest.partition("_")
                if pos.isdigit():
                    fi = subs.index(field) if field in subs else (0 if not field else len(subs))
                    keyed.append(((ai, int(pos), fi, c), c))
                    break
    return [c for _, c in sorted(keyed)]


def read_ingested(spark: SparkSession, store: TableStore) -> DataFrame | None:
    """The listing rows of every finished batch, with their file and line."""
    rows = _finished(spark, store, LISTINGS)
    if rows is None:
        return None
    arrays = array_column_order([c for c in rows.columns if c not in LISTING_COLUMNS])
    return rows.select("source_file", "line_no", *LISTING_COLUMNS, *arrays)


def read_rejects(spark: SparkSession, store: TableStore) -> DataFrame | None:
    """The rejected lines of every finished batch, each once, with reason and raw text."""
    rows = _finished(spark, store, REJECTS)
    return None if rows is None else rows.select(*LINE_COLUMNS, "reason", "value")


def ingest_incrementally(
    spark: SparkSession,
    feed: DataFrame,
    store: TableStore,
    window: str = "day",
    max_batches: int | None = None,
) -> DataFrame | None:
    """Ingest every feed file not yet recorded, one arrival window per batch.

    ``window`` is a ``date_trunc`` unit (``hour``, ``day``, ``week``...).
    ``max_batches`` stops the run after that many batches, as a scheduler
    limit would; the next run resumes from the first unfinished file.
    Returns the listing rows of all finished batches.
    """
    files = feed.groupBy("source_file").agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    manifest = _manifest(spark, store)
    if manifest is not None:
        files = files.join(manifest.select("source_file"), "source_file", "left_anti")
    # One row per pending file: small, and read twice below, so it is
    # checkpointed rather than recomputed from the whole feed.
    files = files.withColumn("window", F.date_trunc(window, "first_at")).checkpoint(eager=True)
    windows = [r.window for r in files.select("window").distinct().orderBy("window").collect()]
    if max_batches is not None:
        windows = windows[:max_batches]
    if windows:
        run = uuid.uuid4().hex[:12]
        staging = scratch_path(spark, "feed-lines")
        chosen = files.where(F.col("window").isin(windows))
        arrived = _arrived_between(feed, chosen)
        pending = arrived.join(bounded_broadcast(chosen.select("source_file", "window")), "source_file")
        pending.write.partitionBy("window").parquet(staging)
        staged = spark.read.parquet(staging)
        for w in windows:
            _ingest_batch(staged.where(F.col("window") == F.lit(w)).drop("window"), store, f"{w:%Y%m%dT%H%M%S}-{run}")
        remove_scratch(spark, staging)
    return read_ingested(spark, store)


def _arrived_between(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Feed lines from the days in which ``files`` arrived; Parquet skips the others' row groups.

    A day more on either side covers clock changes.
    """
    day = F.expr("INTERVAL '1' DAY")
    span = files.agg((F.min("first_at") - day).cast("string"), (F.max("last_at") + day).cast("string")).first()
    at = F.col("received_at")
    low, high = (F.lit(bound).cast(feed.schema["received_at"].dataType) for bound in span)
    return feed.where(at.isNull() | at.between(low, high))


def _ingest_batch(lines: DataFrame, store: TableStore, batch: str) -> None:
    """Write one batch's listings and rejects, then record its files."""
    result = ingest(lines.select(*LINE_COLUMNS, "value"))
    store.write_batch(result.rejects, REJECTS, batch)
    store.write_batch(result.listings, LISTINGS, batch)
    finished = (
        lines.select("source_file")
        .distinct()
        .select("source_file", F.lit(batch).alias("batch"), F.current_timestamp().alias("finished_at"))
    )
    store.append(finished, MANIFEST)
