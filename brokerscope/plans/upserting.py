"""Keyed merge of listing versions into a store.

The keyed table is cut into buckets by a hash of the key.  A merge reads and
writes only the buckets that its rows fall into; the files of all others stay
as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerscope.operators.upsert import latest_by_key
from brokerscope.schemas import LISTING_COLUMNS
from brokerscope.sources.storage import TableStore

UPSERT_TABLE = "listings_by_id"
UPSERT_COLUMNS = ["_id", *LISTING_COLUMNS]
BUCKETS = 64
PARTS_SCHEMA = "version long, bucket int, buckets int, side string"


def _parts(spark: SparkSession, store: TableStore, table: str) -> tuple[int, int, dict[int, str]]:
    """Number of the last finished merge, number of buckets, and the side on which each bucket now lies."""
    name = f"{table}_parts"
    if not store.exists(spark, name):
        return 0, 0, {}
    last = store.read(spark, name, PARTS_SCHEMA).groupBy("bucket").agg(F.max(F.struct("version", "buckets", "side")).alias("last"))
    rows = last.select("bucket", "last.*").collect()  # one for each bucket
    sides = {r["bucket"]: r["side"] for r in rows}
    return max((r["version"] for r in rows), default=0), max((r["buckets"] for r in rows), default=0), sides


def _rows(spark: SparkSession, store: TableStore, table: str, sides: dict[int, str]) -> DataFrame | None:
    """Stored rows of the given buckets, with their ``bucket``."""
    found = []
    for side in sorted(set(sides.values())):
        buckets = [b for b, s in sides.items() if s == side]
        found.append(store.read(spark, f"{table}_{side}").where(F.col("bucket").isin(buckets)).select(*UPSERT_COLUMNS, "bucket"))
    return reduce(DataFrame.unionByName, found) if found else None


def read_merged(spark: SparkSession, store: TableStore, table: str = UPSERT_TABLE) -> DataFrame | None:
    """The keyed table as the last finished merge left it; None before the first."""
    rows = _rows(spark, store, table, _parts(spark, store, table)[2])
    return None if rows is None else rows.drop("bucket")


def upsert_listings(
    spark: SparkSession,
    store: TableStore,
    batches: list[DataFrame],
    table: str = UPSERT_TABLE,
    key: str = "id_mongo",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge ``batches`` into the keyed table: update known ids, insert new ones.

    The stored rows compete with the new candidates under the same rule, so
    merging the same input again keeps every row as it is.  Each bucket has two
    sides.  The merge writes to the one not in use, and rows in ``<table>_parts``
    then make the new sides current: a merge that stops half-way leaves the last
    version readable.  The first merge fixes the number of ``buckets``; a store
    that names tables by an option has one, since it replaces whole tables.
    """
    version, known, sides = _parts(spark, store, table)
    buckets = known or (1 if store.name_option else buckets)
    candidates = reduce(DataFrame.unionByName, [df.select(*UPSERT_COLUMNS) for df in batches]).where(F.col(key).isNotNull())
    candidates = candidates.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    touched = {r["bucket"] for r in candidates.select("bucket").distinct().collect()} if sides else set(range(buckets))
    new = {bucket: "b" if sides.get(bucket) == "a" else "a" for bucket in touched}
    for side in sorted(set(new.values())):
        here = [b for b, s in new.items() if s == side]
        rows = candidates.where(F.col("bucket").isin(here))
        stored = _rows(spark, store, table, {b: sides[b] for b in here if b in sides})
        rows = rows if stored is None else rows.unionByName(stored)
        store.overwrite_parts(latest_by_key(rows, key=key).hint("rebalance", "bucket"), f"{table}_{side}", "bucket")
    if new:
        parts = [(version + 1, bucket, buckets, side) for bucket, side in new.items()]
        store.append(spark.createDataFrame(parts, PARTS_SCHEMA).coalesce(1), f"{table}_parts")
    return read_merged(spark, store, table)
