"""Readers and writers that take a format and options.

Parquet is the default format.  Any other Spark data source (JSON, CSV, ORC,
or a document-store connector installed on the cluster) is reached by
passing its format name and options; nothing here is specific to one.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Error conditions by which Spark says that a table is not there.
NOT_FOUND = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep intermediate tables there, never on a
    machine-local temporary folder.  The setting is read from the session.
    Only a local-mode session without one (a laptop, a test) gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="brokerscope-checkpoints-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a shared folder "
            "(SparkContext.setCheckpointDir or the spark.checkpoint.dir setting)"
        )
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one job's tables."""
    return posixpath.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


class TableStore:
    """A set of named tables in one format.

    For file formats ``root`` is any Hadoop-compatible folder and each table
    is a sub-folder named after it, so report tables keep the names that
    downstream users query.  For sources that address tables by an option
    instead of a path (a document store's collection, for example), give
    ``name_option``: the table name then goes into that option and no path
    is used, e.g. ``TableStore("", "mongodb", {"connection.uri": uri,
    "database": "listings"}, name_option="collection")``.
    """

    def __init__(
        self,
        root: str,
        fmt: str = "parquet",
        options: Mapping[str, str] | None = None,
        name_option: str | None = None,
    ):
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self.name_option = name_option

    def path(self, name: str) -> str | None:
        return None if self.name_option else f"{self.root}/{name}"

    def _options(self, name: str) -> dict[str, str]:
        return {**self.options, self.name_option: name} if self.name_option else self.options

    def read(self, spark: SparkSession, name: str, schema: T.StructType | str | None = None, **options: str) -> DataFrame:
        return scan_collection(spark, self.path(name), self.fmt, {**self._options(name), **options}, schema)

    def exists(self, spark: SparkSession, name: str) -> bool:
        """Whether the table is there; any other trouble, such as a refused login, is raised."""
        if self.name_option:
            try:
                self.read(spark, name).schema
                return True
            except AnalysisException as error:
                if error.getCondition() in NOT_FOUND:
                    return False
                raise
        return path_exists(spark, self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        sink_overwrite(df, self.path(name), self.fmt, self._options(name), partition_by)
        return self.path(name) or name

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        sink_append(df, self.path(name), self.fmt, self._options(name), partition_by)
        return self.path(name) or name

    def overwrite_parts(self, df: DataFrame, name: str, column: str) -> None:
        """Replace the parts of a table under the values of ``column`` that ``df`` holds; the others stay.

        A store that names tables by an option replaces the whole table.
        """
        if self.name_option:
            self.overwrite(df, name)
        else:
            sink_overwrite(df, self.path(name), self.fmt, {**self.options, "partitionOverwriteMode": "dynamic"}, [column])

    def overwrite_all(self, tables: Iterable[tuple[DataFrame, str]]) -> list[str]:
        """Overwrite several small tables, given as (rows, name), side by side."""
        return _side_by_side(lambda table: self.overwrite(*table), tables)

    def write_batch(self, df: DataFrame, name: str, batch: str) -> None:
        """Add rows to a table under the column ``batch``: a folder of their own in a file store."""
        if self.name_option:
            self.append(df.withColumn("batch", F.lit(batch)), name)
        else:
            self.overwrite(df, f"{name}/batch={batch}")

    def write_batches(self, tables: Iterable[tuple[DataFrame, str]], batch: str) -> None:
        """``write_batch`` for several tables, given as (rows, name), side by side."""
        _side_by_side(lambda table: self.write_batch(*table, batch), tables)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's FileSystem of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made with ``scratch_path`` and no longer needs."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def scan_collection(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Load a stored collection; the schema is inferred unless one is given."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, in column ``value``.

    Folder names of the form ``key=value`` are not turned into columns.
    """
    return spark.read.text(path).select("value")


def scan_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file read without a header: positional string columns _c0, _c1, ...

    A header line, if the file has one, is an ordinary data row.  Nothing is
    inferred, so phone numbers keep their leading zeros.
    """
    return spark.read.options(header="false", inferSchema="false", encoding="UTF-8").csv(path)


REPORT_CSV_SCHEMA = T.StructType([T.StructField("district_ten", T.StringType()), T.StructField("sl", T.LongType())])


def scan_csv_header(
    spark: SparkSession,
    path: str,
    schema: T.StructType = REPORT_CSV_SCHEMA,
    sep: str = ",",
) -> DataFrame:
    """A CSV file with a header, keeping the columns of ``schema``.

    Columns are bound by header name, so extra columns in the file are
    dropped and the order of the file does not matter.  Text is kept exactly
    as written (no trimming); an empty field is null.
    """
    df = spark.read.options(
        header="true",
        sep=sep,
        encoding="UTF-8",
        enforceSchema="false",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        mode="FAILFAST",
    ).csv(path, schema=_header_schema(spark, path, schema, sep))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _header_schema(spark: SparkSession, path: str, wanted: T.StructType, sep: str) -> T.StructType:
    """Schema for a headed CSV: the wanted types by name, strings for the rest."""
    header = spark.read.options(header="false", sep=sep, encoding="UTF-8").csv(path).first()
    names = [c for c in header] if header is not None else [f.name for f in wanted.fields]
    types = {f.name: f.dataType for f in wanted.fields}
    return T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Export a table as UTF-8 CSV, nulls as empty fields, text untrimmed."""
    (
        df.write.mode("overwrite")
        .options(
            header=str(header).lower(),
            encoding="UTF-8",
            nullValue="",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )
    return path


def inline_table(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows, for seeding or appending."""
    return spark.createDataFrame(list(rows), schema)


def _writer(df: DataFrame, fmt: str, options: Mapping[str, str] | None, partition_by: list[str] | None):
    w = df.write.format(fmt).options(**dict(options or {}))
    return w.partitionBy(*partition_by) if partition_by else w


def sink_append(
    df: DataFrame,
    path: str | None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Append rows to a collection with no key and no deduplication.

    ``partition_by`` lays the files out in one folder per value, so later
    filters on those columns skip whole folders.
    """
    w = _writer(df, fmt, options, partition_by).mode("append")
    if path is None:
        w.save()
    else:
        w.save(path)


def sink_overwrite(
    df: DataFrame,
    path: str | None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Replace a collection with the rows of ``df``."""
    w = _writer(df, fmt, options, partition_by).mode("overwrite")
    if path is None:
        w.save()
    else:
        w.save(path)


def _side_by_side(write: Callable[[tuple[DataFrame, str]], str | None], items: Iterable[tuple[DataFrame, str]], most: int = 8) -> list:
    """Run one write per item from up to ``most`` threads.

    Spark runs jobs submitted from different threads side by side, so many
    small writes (each a task or two) share the cluster instead of queueing
    one after another.
    """
    with ThreadPoolExecutor(max_workers=most) as pool:
        return list(pool.map(write, items))


def sql_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a stage to SQL under ``name``; returns the view as a table."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
