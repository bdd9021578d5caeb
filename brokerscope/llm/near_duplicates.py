"""Near-duplicate documents by bottom-k sketches of one hash function.

1. Documents with equal shingle sets form a class; one of them goes on.
2. A sketch keeps the smallest hashes of a set.  Three neighbouring values of a
   sketch make an entry of an inverted list: similar sets share most of them,
   while a passage common to many different documents rarely fills one.
3. In long lists the sketch of a pair's union estimates its similarity, and
   members without a possible partner drop out.  The others are confirmed by the
   exact Jaccard similarity of their full sets; links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerscope.llm.set_links import component_labels, shared_lists
from brokerscope.llm.shingles import shingle_set

SKETCH = 26  # smallest hashes kept: a pair at 0.8 has no list in common about once in 10,000


def sketches(rows: DataFrame, width: int) -> DataFrame:
    """(id, size, same, sketch) of rows (id, text); ``same`` is equal for equal sets only and null for empty ones."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                sets = [shingle_set(t, width) for t in batch["text"][i : i + 500]]
                yield pd.DataFrame(
                    {
                        "id": batch["id"][i : i + 500].to_numpy(),
                        "size": [len(s) for s in sets],
                        "same": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                        "sketch": [s[:SKETCH] for s in sets],
                    }
                )

    return rows.mapInPandas(sketch, "id long, size long, same binary, sketch array<long>")


def _full_sets(rows: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(id, entries): all shingles of the documents in ``wanted`` (id)."""

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch[i : i + 500]
                yield pd.DataFrame({"id": part["id"], "entries": [shingle_set(t, width) for t in part["text"]]})

    return rows.join(wanted, "id", "left_semi").mapInPandas(full, "id long, entries array<long>")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id that links lead to) and ``kept`` (one per group).

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` hundredths.  Null and empty
    texts are linked with nothing.  Rows that repeat an id share its result.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text].alias("text"))
    known = sketches(rows, width).checkpoint()
    classes = known.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("rep"))
    firsts = known.join(classes.select(F.col("rep").alias("id"), "same"), ["id", "same"], "left_semi").dropDuplicates(["id"])
    triples = "transform(sequence(0, greatest(0, size(sketch) - 3)), i -> xxhash64(slice(sketch, i + 1, 3)))"
    entries = firsts.select(F.explode(F.array_distinct(F.expr(triples))).alias("key"), "id")
    lists = shared_lists(entries)
    sets = _full_sets(rows, lists.select("id").distinct(), width).checkpoint()
    labels = component_labels(lists, sets, percent)
    component = F.coalesce("label", "rep", "id")
    return (
        known.select("id", "size", "same")
        .join(classes, "same", "left")
        .join(labels.withColumnRenamed("id", "rep"), "rep", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            component.alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )
    )
