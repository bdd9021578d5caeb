"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerscope.llm.line_quality import cleaned_documents
from brokerscope.llm.near_duplicates import near_duplicate_groups
from brokerscope.llm.packing import pack_documents
from brokerscope.llm.queries import tokenizer_file
from brokerscope.llm.repeated_text import remove_repeated_text
from brokerscope.plans.tables import read_table
from brokerscope.sources.storage import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``key``, which tells rows apart whose id is null or shared by different texts."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def keep_good_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail the base statistics or lose too much text."""
    good = cleaned_documents(docs)
    text = F.col("clean_text")
    return good.select(
        "document.doc_id", text.alias("text"), "document.lang", "document.source", F.length(text).cast("long").alias("n_chars")
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five words, similarity 0.8).

    That is the one with the smallest id; a null id comes last.  Documents
    without an id and different texts under one id are documents of their own.
    """
    keyed = _keyed(docs)
    groups = near_duplicate_groups(keyed, "key").select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.isnull("doc_id"), "doc_id", "key")
    first = groups.join(keyed.select("key", "doc_id"), "key").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur elsewhere; documents of which nothing is left go.

    A cut inside a character leaves a partial one at the edge, which is dropped.
    """
    keyed = _keyed(docs)
    cut = remove_repeated_text(keyed, "key").where("n_removed < n_bytes OR n_bytes = 0")
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    changed = cut.select(F.col("doc_id").alias("key"), F.when(F.col("n_removed") > 0, text).alias("cut"))
    text = F.coalesce("cut", "text")
    return keyed.join(changed, "key").select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_lines),
    ("near duplicates", keep_one_of_each_group),
    ("repeated text", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir`` and return the packed pieces."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
