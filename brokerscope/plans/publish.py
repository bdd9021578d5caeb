"""Report publishing: one report, or all 22 from one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerscope.operators.market import district_names
from brokerscope.operators.reports import (
    CUBE_COLUMNS,
    DIMENSIONS,
    REPORTS,
    broker_report,
    broker_report_cube,
    count_brokers,
    report_from_cube,
    report_rows,
    report_spec,
    sort_report,
)
from brokerscope.plans.curation import FULL_TABLE, QUERY_TABLE, publish_curated
from brokerscope.sources.storage import TableStore

CUBE_TABLE = "broker_report_cube"


def publish_report(spark: SparkSession, query_table: DataFrame, name: str, store: TableStore) -> DataFrame:
    """Overwrite one report's table and return it, sorted, as stored."""
    spec = report_spec(name)
    store.overwrite(broker_report(query_table, name, sort=False), spec.table)
    return sort_report(store.read(spark, spec.table).select(*spec.keys, "sl"), spec.keys, spec.order)


def publish_report_cube(
    spark: SparkSession, query_table: DataFrame, store: TableStore, cube_table: str = CUBE_TABLE
) -> DataFrame:
    """Compute the 22 reports in one job and write each to its own table.

    The cube is aggregated once and written; every report table is then a
    filtered projection of that small written table, so the listing rows are
    scanned once however many reports are published.
    """
    store.overwrite(broker_report_cube(query_table), cube_table)
    cube = store.read(spark, cube_table)
    store.overwrite_all((report_from_cube(cube, spec.name, sort=False), spec.table) for spec in REPORTS)
    return cube.select(*CUBE_COLUMNS).orderBy(F.col("report"), *[F.col(c).asc_nulls_first() for c in CUBE_COLUMNS[1:-1]])


def publish_district_reports(
    spark: SparkSession, curated: DataFrame, units: DataFrame, store: TableStore, cube_table: str = "district_reports"
) -> DataFrame:
    """The reports by district, counted by district id, so that all spellings of a name are one district.

    ``curated`` is the full curated table.  ``district_ten`` is the gazetteer's name,
    null for an id that it lacks.  All reports are counted in one job and returned;
    each also gets a table of its own.
    """
    specs = [spec for spec in REPORTS if "district_ten" in spec.keys]
    by_id = curated.withColumn("district_ten", F.col("district_id").cast("string"))
    counts = count_brokers(report_rows(by_id, [spec.name for spec in specs]), ["report", *DIMENSIONS])
    counts = counts.withColumn("district_id", F.col("district_ten").cast("long")).drop("district_ten")
    others = [c for c in DIMENSIONS if c != "district_ten"]
    named = counts.join(district_names(units), "district_id", "left")
    store.overwrite(named.select("report", "district_id", "district_ten", *others, "sl"), cube_table)
    cube = store.read(spark, cube_table)
    store.overwrite_all(
        (cube.where(F.col("report") == spec.name).select("district_id", *spec.keys, "sl"), spec.table) for spec in specs
    )
    return cube


def publish_by_name(spark: SparkSession, listings: DataFrame, store: TableStore) -> DataFrame:
    """Publish both curated tables and all reports, then read each back: its rows, and the sum of ``sl``.

    ``sl_total`` is null for the curated tables, which have no ``sl``, and 0 for an
    empty report.
    """
    publish_report_cube(spark, publish_curated(spark, listings, store), store)
    held = None
    for name in [FULL_TABLE, QUERY_TABLE, *[spec.table for spec in REPORTS]]:
        table = store.read(spark, name)
        total = F.coalesce(F.sum("sl"), F.lit(0)) if "sl" in table.columns else F.lit(None)
        row = table.agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("sl_total"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", "sl_total")
        held = row if held is None else held.unionByName(row)
    return held
