"""Passages that documents share word for word, wherever their lines and paragraphs break.

Of every ``passage`` neighbouring words, the run of half as many words with the
smallest hash is the mark.  Two documents with a passage of that length in
common choose the same mark in it, so none is missed, and a shared mark always
stands for words that both documents hold.  Marks of the same documents go together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerscope.llm.rolling_hash import SEGMENT, RollingHash
from brokerscope.llm.shingles import BLANK, PLAIN

LOW = np.uint64((1 << 23) - 1)


def passage_marks(text: str | None, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, line on which it begins) of each different mark of a text."""
    raw = np.frombuffer(((text or "") + " ").encode(), np.uint8)
    data = np.frombuffer(raw.tobytes().translate(PLAIN), np.uint8)
    letter = data != BLANK
    before = np.concatenate(([False], letter[:-1]))
    line = np.cumsum(raw == 10)[letter & ~before]
    data = data[letter | before]  # one blank after each word
    bounds = np.concatenate(([0], np.flatnonzero(data == BLANK) + 1))
    size, at, marks, places = passage // 2, 0, [], []
    while at + passage < len(bounds):
        end = max(at + passage, int(np.searchsorted(bounds, bounds[at] + SEGMENT, side="right")) - 1)
        part = bounds[at : end + 1] - bounds[at]
        if part[-1] <= SEGMENT:  # else these words alone are longer than a segment
            runs = RollingHash(data[bounds[at] : bounds[end]])(part[:-size], part[size:])
            best = (runs & ~LOW) | np.arange(len(runs), dtype=np.uint64)
            reach, width = 1, passage - size + 1
            while reach < width:
                step = min(reach, width - reach)
                best = np.minimum(best[:-step], best[step:])
                reach += step
            chosen = np.unique(best & LOW).astype(np.int64)
            marks.append(runs[chosen].view(np.int64))
            places.append(line[at + chosen])
        at = end - passage + 1
    if not marks:
        return np.array([], np.int64), np.array([], np.int64)
    found, first = np.unique(np.concatenate(marks), return_index=True)
    return found, np.concatenate(places)[first]


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", passage: int = 50) -> DataFrame:
    """One row per document and set of documents that share text: ``doc_id``, ``paragraph``, ``lines``, ``cluster``, ``copies``, ``kept``.

    Every passage of at least ``passage`` words that another document has too is
    found; shorter ones may be, from half that length on.  ``paragraph`` is the first
    line (from 0) on which a shared passage was seen, ``lines`` reaches to the last
    one.  ``cluster`` stands for the set of documents, ``copies`` is their number, and
    the one with the smallest ``doc_id`` (null first) is ``kept``.  Rows equal in id
    and text count as one document.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text].alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                found = [(k, *passage_marks(body, passage)) for k, body in zip(batch["key"][i : i + 500], batch["text"][i : i + 500])]
                keys = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
                yield pd.DataFrame({"mark": np.concatenate([f[1] for f in found]), "key": keys, "line": np.concatenate([f[2] for f in found])})

    marks = rows.select("key", "text").mapInPandas(mark, "mark long, key long, line int")
    # Equal rows have one key: only marks with different keys are shared.
    sets = marks.groupBy("mark").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("mark")
    shared = marks.join(sets, "mark", "left_semi").groupBy("mark", "key").agg(F.min("line").alias("line")).checkpoint()
    sets = shared.groupBy("mark").agg(F.xxhash64(F.count(F.lit(1)), F.bit_xor("key"), F.bit_xor(F.xxhash64("key"))).alias("cluster"))
    places = shared.join(sets, "mark").groupBy("cluster", "key").agg(F.min("line").alias("paragraph"), (F.max("line") - F.min("line") + 1).alias("lines"))
    places = places.join(rows.select("key", "doc_id").distinct(), "key").checkpoint()
    first = places.groupBy("cluster").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "key")).alias("first"))
    return places.join(first, "cluster").select(
        "doc_id", "paragraph", "lines", "cluster", "copies", F.struct("doc_id", "key").eqNullSafe(F.col("first")).alias("kept")
    )
