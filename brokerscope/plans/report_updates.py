"""Broker reports kept current by what each load adds.

``report_brokers`` holds every (report, keys, phone) with the load that brought it,
and ``report_additions`` how many brokers each load added to a report row.  New
rows are compared with the first table, so nothing is counted again: a row's
figure is the sum of its additions.  Should an earlier load turn out to have
had a broker too, the addition moves there.  Both tables are written batch by
batch, and a batch that is repeated after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerscope.operators.joins import bounded_broadcast
from brokerscope.operators.reports import DIMENSIONS, PHONE, REPORTS, report_rows
from brokerscope.operators.running import same_keys
from brokerscope.sources.storage import TableStore

BROKERS = "report_brokers"
ADDITIONS = "report_additions"
ROW = ["report", *DIMENSIONS]
_ROW_TYPES = ", ".join(f"{c} string" for c in ROW)
BROKERS_SCHEMA = f"{_ROW_TYPES}, {PHONE} string, load string, moved_from string, batch string"
ADDITIONS_SCHEMA = f"{_ROW_TYPES}, load string, added long, batch string"


def _stored(spark: SparkSession, store: TableStore, table: str, schema: str) -> DataFrame:
    """Rows of a table written batch by batch; none before the first batch."""
    return store.read(spark, table, schema) if store.exists(spark, table) else spark.createDataFrame([], schema)


def _additions(spark: SparkSession, store: TableStore) -> DataFrame:
    """All additions; a store that can only append may hold a repeated batch twice."""
    return _stored(spark, store, ADDITIONS, ADDITIONS_SCHEMA).distinct()


def add_to_reports(query_rows: DataFrame, store: TableStore, batch: str) -> None:
    """Add curated listings to the reports.

    The column ``load`` names the load that each row belongs to; names sort in the
    order of the loads.  ``batch`` names this call.  The last call may be repeated
    under its name, which leaves the reports as they are.
    """
    spark = query_rows.sparkSession
    rows = report_rows(query_rows, [r.name for r in REPORTS], ["load"])
    offered = rows.groupBy(*ROW, PHONE).agg(F.min("load").alias("load")).checkpoint()
    # Only brokers that are offered again can be known already.
    phones = bounded_broadcast(offered.select(PHONE).distinct())
    known = _stored(spark, store, BROKERS, BROKERS_SCHEMA).where(F.col("batch") != batch).join(phones, PHONE, "left_semi")
    known = known.groupBy(*ROW, PHONE).agg(F.min("load").alias("moved_from"))
    new = offered.alias("l").join(known.alias("r"), same_keys([*ROW, PHONE]), "left")
    new = new.where(F.col("moved_from").isNull() | (F.col("load") < F.col("moved_from")))
    # Cut off from the stored table, which is written to next.
    new = new.select(*[f"l.{c}" for c in [*ROW, PHONE, "load"]], "moved_from").checkpoint()
    store.write_batch(new, BROKERS, batch)
    moves = F.array(F.struct("load", F.lit(1).alias("n")), F.struct(F.col("moved_from").alias("load"), F.lit(-1).alias("n")))
    moves = new.select(*ROW, moves.alias("moves")).select(*ROW, F.inline("moves")).where("load IS NOT NULL")
    store.write_batch(moves.groupBy(*ROW, "load").agg(F.sum("n").alias("added")), ADDITIONS, batch)


def report_history(spark: SparkSession, store: TableStore) -> DataFrame:
    """Every report row that a load made new or changed: ``sl_before`` (null if new) and ``sl``."""
    added = _additions(spark, store).groupBy("load", *ROW).agg(F.sum("added").alias("added")).where("added > 0")
    # One row per load, so a window holds no more than the number of loads.
    after = F.sum("added").over(Window.partitionBy(*ROW).orderBy("load"))
    figures = added.withColumn("sl", after)
    return figures.select("load", *ROW, F.nullif(F.col("sl") - F.col("added"), F.lit(0)).alias("sl_before"), "sl")


def current_reports(spark: SparkSession, store: TableStore) -> DataFrame:
    """The 22 reports as one table, summed from the additions of all loads."""
    return _additions(spark, store).groupBy(*ROW).agg(F.sum("added").alias("sl"))


def publish_changed_reports(spark: SparkSession, store: TableStore, batch: str) -> list[str]:
    """Rewrite the tables of the reports that ``batch`` changed, and any that are missing; returns the reports' names."""
    changed = _additions(spark, store).where(F.col("batch") == batch).select("report").distinct().collect()
    names = {r["report"] for r in changed}
    specs = [s for s in REPORTS if s.name in names or not store.exists(spark, s.table)]
    reports = current_reports(spark, store).checkpoint() if specs else None
    store.overwrite_all((reports.where(F.col("report") == s.name).select(*s.keys, "sl"), s.table) for s in specs)
    return [s.name for s in specs]
