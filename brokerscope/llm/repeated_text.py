"""Removal of byte strings that occur more than once anywhere in a collection.

Every byte that lies in a string of ``length`` bytes which also starts somewhere
else, in the same or another document, is removed.  Comparing all such windows
of a large collection directly would shuffle one row per byte, so neighbouring
windows travel together:

1. In each window the gram with the smallest hash is its anchor.  Equal windows
   have equal anchors, and a run of neighbouring windows shares one, about 73
   windows a run.  A run is described by its gram and by a hash of the bytes it
   covers (its hull).
2. A gram that occurs once has no repeated window.  Equal hulls under one gram
   repeat as a whole.  That settles all but the edges of repeated passages.
3. Where hulls under one gram differ, one copy of each is fetched and all their
   windows are compared; large groups are cut into blocks of bounded size, and
   every pair of blocks meets in a task.
4. The repeated stretches go back to their documents, where they are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerscope.llm.rolling_hash import BASE, SEGMENT, RollingHash
from brokerscope.llm.set_links import comparison_blocks
from brokerscope.sources.storage import scratch_path

GRAM = 56
PLACE_BITS = 23


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first, last, gram, hull) of runs of neighbouring windows of ``length`` bytes.

    All windows that start from ``first`` to ``last`` have the same gram of
    smallest hash, and ``hull`` is the hash of the bytes they cover.
    """
    code = RollingHash(data)
    grams = code(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    low = np.uint64((1 << PLACE_BITS) - 1)
    best = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    reach, width = 1, length - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    place = (best & low).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
    last = np.concatenate((first[1:], [len(place)])) - 1
    return first, last, grams[place[first]].view(np.int64), code(first, last + length).view(np.int64)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """(doc, first, more, gram, hull) of all runs: a window starts at ``first`` and at the ``more`` next bytes."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, held = [], 0
            for doc, body in zip(batch["doc"], batch["body"]):
                for at in range(0, len(body) - length + 1, SEGMENT):
                    first, last, gram, hull = anchors(np.frombuffer(body[at : at + SEGMENT + length - 1], np.uint8), length)
                    found.append((np.full(len(first), doc), first + at, last - first, gram, hull))
                    held += len(first)
                if held > 200_000:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))
                    found, held = [], 0
            if found:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    names = ("doc", "first", "more", "gram", "hull")
    return docs.mapInPandas(runs, "doc long, first int, more int, gram long, hull long")


def _hull_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(id, bytes) of the hulls in ``wanted`` (id, doc, first, more)."""
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("id", "first", "more")).alias("hulls"))
    cut = lambda h: F.struct(h["id"].alias("id"), F.substring("body", h["first"] + 1, h["more"] + length).alias("bytes"))
    return docs.select("doc", "body").join(lists, "doc").select(F.inline(F.transform("hulls", cut)))


def repeated_stretches(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """(id, begin, end) of the bytes of each hull in windows that occur twice under one gram."""
    rows = rows.drop_duplicates(["list", "id"])
    gram, place, code = [], [], []
    for at in range(0, len(rows), 5000):  # about a megabyte of hulls at a time
        part = rows.iloc[at : at + 5000]
        sizes = part["bytes"].map(len).to_numpy()
        begins = np.cumsum(sizes) - sizes
        starts = np.repeat(begins, sizes - length + 1) + _counting(sizes - length + 1)
        code.append(RollingHash(np.frombuffer(b"".join(part["bytes"]), np.uint8))(starts, starts + length))
        place.append(np.repeat(np.arange(at, at + len(part)), sizes - length + 1))
        gram.append(np.repeat(part["list"].to_numpy().view(np.uint64), sizes - length + 1))
    row, code = np.concatenate(place), np.concatenate(code) ^ (np.concatenate(gram) * np.uint64(BASE))
    order = np.argsort(code, kind="stable")
    same = np.concatenate(([False], code[order][1:] == code[order][:-1], [False]))
    repeated = np.zeros(len(code), bool)
    repeated[order] = same[:-1] | same[1:]
    offset = _counting(np.bincount(row, minlength=len(rows)))
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return pd.DataFrame({"id": [], "begin": [], "end": []})
    breaks = np.flatnonzero((np.diff(hit) != 1) | (np.diff(row[hit]) != 0))
    heads, tails = hit[np.concatenate(([0], breaks + 1))], hit[np.concatenate((breaks, [len(hit) - 1]))]
    return pd.DataFrame({"id": rows["id"].to_numpy()[row[heads]], "begin": offset[heads], "end": offset[tails] + length})


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _cut(body: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """``body`` without the given stretches, which may overlap, and how many gaps that leaves."""
    depth = np.zeros(len(body) + 1, np.int32)
    np.add.at(depth, begins, 1)
    np.add.at(depth, ends, -1)
    gone = np.cumsum(depth[:-1]) > 0
    return np.frombuffer(body, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def _stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written to the shared folder and read again: compressed, unlike a checkpoint."""
    path = scratch_path(table.sparkSession, label)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.parquet(path)


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Per row: ``doc_id``, ``kept`` (remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    A null text is an empty one; texts shorter than ``length`` stay whole.
    Repeated rows count as repeated text.  A cut may fall inside a character,
    so ``kept`` is binary.
    """
    body = F.encode(F.coalesce(docs[text], F.lit("")), "UTF-8")
    rows = docs.select(docs[id_col].alias("doc_id"), body.alias("body")).withColumn("doc", F.xxhash64("doc_id", "body"))
    runs = _stored(_runs(rows.select("doc", "body"), length), "text-runs")
    shared = runs.join(runs.groupBy("gram").count().where("count > 1").select("gram"), "gram", "left_semi")
    shared = _stored(shared, "shared-runs").withColumn("id", F.xxhash64("gram", "hull"))
    hulls = shared.groupBy("gram", "id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "first", "more")).alias("at")
    )
    hulls = _stored(hulls, "hulls")
    blocks = comparison_blocks(hulls.select(F.col("gram").alias("key"), "id")).select("block", "list", "id").checkpoint()
    wanted = hulls.join(blocks.select("id").distinct(), "id", "left_semi").select("id", "at.*")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return repeated_stretches(rows, length)

    edges = blocks.join(_hull_texts(rows, wanted, length), "id").groupBy("block").applyInPandas(compare, "id long, begin long, end long")
    whole = hulls.where("copies > 1").select("id", F.lit(0).alias("begin"), F.lit(None).cast("long").alias("end"))
    found = shared.select("doc", "first", "more", "id").join(edges.unionByName(whole).distinct(), "id")
    stretches = found.groupBy("doc").agg(
        F.collect_set(
            F.struct(
                (F.col("first") + F.col("begin")).alias("begin"),
                F.coalesce(F.col("first") + F.col("end"), F.col("first") + F.col("more") + length).alias("end"),
            )
        ).alias("stretches")
    )
    joined = rows.join(stretches, "doc", "left").select("doc_id", "body", "stretches.begin", "stretches.end")

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch[i : i + 500]
                cut = [(b, 0) if s is None else _cut(b, s, e) for b, s, e in zip(part["body"], part["begin"], part["end"])]
                size = part["body"].map(len)
                kept = [c[0] for c in cut]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "kept": kept,
                        "n_bytes": size,
                        "n_removed": size - [len(k) for k in kept],
                        "n_spans": [c[1] for c in cut],
                    }
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return joined.mapInPandas(clean, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
