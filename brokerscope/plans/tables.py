"""Where the input tables and a run's output tables live."""

from __future__ import annotations

import hashlib
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from brokerscope.sources.storage import TableStore, shared_dir


def table_path(data_dir: str, name: str) -> str:
    """Path of an input table stored as ``<data_dir>/<name>.parquet``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def output_store(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    """The store a job publishes to for the input folder ``data_dir``.

    The root is ``spark.brokerscope.store`` when the session sets it, else a
    folder below the shared checkpoint folder.  Each input folder gets its own
    sub-folder, so runs over different inputs never mix their tables, while a
    rerun over the same input finds its own earlier state.
    """
    root = spark.conf.get("spark.brokerscope.store", None) or posixpath.join(shared_dir(spark), "brokerscope")
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.rstrip("/").split("/")[-1])
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:8]
    return TableStore(posixpath.join(root, f"{tag}-{digest}", job))
