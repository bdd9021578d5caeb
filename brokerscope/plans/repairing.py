"""Repair job: recover corrupt documents of the store and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brokerscope.operators.curate import TARGET_CITY_ID
from brokerscope.operators.repair import repair_listings
from brokerscope.sources.storage import TableStore

REPAIRED_TABLE = "repaired_data"
QUARANTINE_TABLE = "corrupt_quarantine"


def repair_store(
    store_rows: DataFrame,
    store: TableStore,
    city_id: int | None = TARGET_CITY_ID,
    repaired_table: str = REPAIRED_TABLE,
    quarantine_table: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Write the scoped clean-plus-recovered rows and the quarantine; return the rows."""
    good, rejected = repair_listings(store_rows, city_id)
    store.overwrite(rejected, quarantine_table)
    store.overwrite(good, repaired_table)
    return store.read(store_rows.sparkSession, repaired_table)
