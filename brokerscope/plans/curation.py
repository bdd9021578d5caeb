"""Curation job: publish the full and the narrow curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerscope.operators.curate import TARGET_CITY_ID, curate, curated_query
from brokerscope.schemas import QUERY_COLUMNS
from brokerscope.sources.storage import TableStore

FULL_TABLE = "cleanedDataFull"
QUERY_TABLE = "queryData"


def publish_curated(
    spark: SparkSession,
    listings: DataFrame,
    store: TableStore,
    city_id: int | None = TARGET_CITY_ID,
    full_table: str = FULL_TABLE,
    query_table: str = QUERY_TABLE,
) -> DataFrame:
    """Overwrite the full curated table, then the query table projected from it.

    The query table is read back from the written full table, so the scan,
    filter and derivations run once; its read prunes every column but the 11
    it keeps.  Returns the query table as stored.
    """
    store.overwrite(curate(listings, city_id), full_table)
    store.overwrite(curated_query(store.read(spark, full_table)), query_table)
    return store.read(spark, query_table).select(*QUERY_COLUMNS)
