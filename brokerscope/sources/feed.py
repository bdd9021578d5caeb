"""Raw feed files: JSON-lines text read as numbered feed lines.

A crawl delivers files of one JSON value per line.  ``scan_json_lines``
reads them with Spark's text source and gives every line its file, its
1-based line number and the file's arrival time (its modification time),
so raw files and a stored feed table go through the same ingestion.

Line numbers are exact without reading any file whole: Spark reads each
file in splits and keeps line order inside a split.  Lines are counted per
split, a running sum over the splits of each file gives each split's first
line number, and a line's number is that offset plus its position in the
split.  The per-split table has one row per split, so it stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerscope.operators.joins import bounded_broadcast


def raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` with their file, split start and file time."""
    return spark.read.text(path).select(*_line_metadata())


def _line_metadata() -> list:
    return [
        F.col("value"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("modified"),
    ]


def number_lines(raw: DataFrame) -> DataFrame:
    """Give each raw line (value, source_file, block_start, modified) its 1-based line number.

    ``raw`` must come straight from a text scan, with no shuffle in between,
    so that lines keep their order inside each split.  Returns line_id,
    source_file, line_no, received_at (the file's modification time) and
    value: the layout of a stored feed table.
    """
    raw = raw.withColumn("row_id", F.monotonically_increasing_id())
    splits = raw.groupBy("source_file", "block_start").agg(
        F.count(F.lit(1)).alias("lines"), F.min("row_id").alias("first_row_id")
    )
    by_file = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split: checkpointed so the size check and the join below
    # share one pass over the text instead of each recounting it.
    splits = splits.withColumn("offset", F.coalesce(F.sum("lines").over(by_file), F.lit(0))).checkpoint(eager=True)
    joined = raw.join(bounded_broadcast(splits.drop("lines")), ["source_file", "block_start"])
    line_no = F.col("offset") + (F.col("row_id") - F.col("first_row_id")) + F.lit(1)
    return joined.select(
        F.col("row_id").alias("line_id"),
        "source_file",
        line_no.alias("line_no"),
        F.col("modified").cast("timestamp_ntz").alias("received_at"),
        "value",
    )


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Feed lines of the text files at ``path``.

    Columns: line_id, source_file, line_no, received_at, value; the same
    layout as a stored feed table.
    """
    return number_lines(raw_lines(spark, path))


def read_json_lines_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw lines of JSON-lines files landing in ``landing``, oldest files first.

    Each micro-batch holds whole files; ``number_lines`` numbers a batch's
    lines exactly as the batch reader does.
    """
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .text(landing)
        .select(*_line_metadata())
    )
