"""Tables that are found by name alone, in a database of Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerscope.sources.storage import TableStore


class CatalogStore(TableStore):
    """A ``TableStore`` whose tables belong to one database of the session's catalog.

    Any Spark SQL user reads them as ``database.table``; nobody needs a path.  The
    database is created if it is missing, at ``location`` if one is given.  A
    table's files stay where the database keeps them, so a session with a catalog
    of its own can replace what an earlier one left.
    """

    def __init__(self, spark: SparkSession, database: str, fmt: str = "parquet", location: str | None = None):
        place = " LOCATION '{}'".format(location.replace("'", "\\'")) if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")
        super().__init__(spark.catalog.getDatabase(database).locationUri, fmt)
        self.database = database

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def read(self, spark: SparkSession, name: str, schema: T.StructType | str | None = None, **options: str) -> DataFrame:
        return spark.read.options(**options).table(self.table(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self.table(name))

    def _save(self, df: DataFrame, name: str, mode: str, partition_by: list[str] | None, **options: str) -> str:
        writer = df.write.format(self.fmt).mode(mode).options(path=self.path(name), **options)
        writer = writer.partitionBy(*partition_by) if partition_by else writer
        writer.saveAsTable(self.table(name))
        return self.table(name)

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        return self._save(df, name, "overwrite", partition_by)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        return self._save(df, name, "append", partition_by)

    def overwrite_parts(self, df: DataFrame, name: str, column: str) -> None:
        """Replace parts of a table; it gains the columns that it lacks, and those that ``df`` lacks become null."""
        spark = df.sparkSession
        if self.exists(spark, name):
            held = {c.lower() for c in self.read(spark, name).columns}
            added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in held]
            if added:
                spark.sql(f"ALTER TABLE {self.table(name)} ADD COLUMNS ({', '.join(added)})")
            given = {c.lower() for c in df.columns}
            fields = self.read(spark, name).schema
            columns = [F.col(f"`{f.name}`") if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
            df.select(*columns).write.mode("overwrite").insertInto(self.table(name))
        else:  # the option stays with the table, so that later writes replace only their own parts
            self._save(df, name, "append", [column], partitionOverwriteMode="dynamic")

    def write_batch(self, df: DataFrame, name: str, batch: str) -> None:
        """Put rows under the value ``batch`` of the column of that name, in place of those already there."""
        self.overwrite_parts(df.withColumn("batch", F.lit(batch)), name, "batch")
