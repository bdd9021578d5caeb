"""Ready-made jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerscope.llm.byte_tokens import token_digests
from brokerscope.llm.close_fingerprints import similar_fingerprint_groups
from brokerscope.llm.host_reputation import UrlRule, judge_urls, url_path
from brokerscope.llm.licences import scan_licences
from brokerscope.llm.line_quality import clean_lines
from brokerscope.llm.near_duplicates import near_duplicate_groups
from brokerscope.llm.packing import pack_documents
from brokerscope.llm.repeated_paragraphs import repeated_paragraphs
from brokerscope.llm.repeated_text import remove_repeated_text
from brokerscope.llm.shared_passages import shared_passages
from brokerscope.llm.vector_search import nearest_neighbours
from brokerscope.llm.web_archive import read_archives, write_archives
from brokerscope.plans.tables import read_table
from brokerscope.sources.storage import scratch_path

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether line-first cleaning keeps it."""
    judged = clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the policy rules, or by its host's reputation where none fits.

    A page is labelled through the document whose number its path ends in: bad
    when that document is of low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad")
    )
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    pages = pages.withColumn("doc_id", F.when(number != "", number).cast("long"))
    return judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its wording differences from the usual text."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and list the records found."""
    folder = scratch_path(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).where("status = 'record'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "start", "length"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document through byte-level BPE and back, as token counts and digests."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once strings of 200 bytes that occur twice anywhere are gone."""
    return remove_repeated_text(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that occur again, also slightly changed, in the same or another document, and passages shared inside other text.

    ``inside`` is true for passages that documents share wherever their paragraphs break.
    """
    docs = read_table(spark, data_dir, "documents")
    whole = repeated_paragraphs(docs).withColumn("inside", F.lit(False))
    return whole.unionByName(shared_passages(docs).withColumn("inside", F.lit(True)))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    return similar_fingerprint_groups(read_table(spark, data_dir, "documents"))
