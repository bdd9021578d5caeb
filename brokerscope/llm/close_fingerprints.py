"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints that differ in ``MAX_BITS`` = 4 bits agree in at least four of
their eight bytes.  An inverted index lists them by the bytes they hold and
where.  A list is kept for seven pairs of positions, chosen so that any four
positions contain one of them; a list that grows long is split by two further
positions.  Inside a list the bytes that two fingerprints share are tallied,
pairs with fewer than four drop out, and the others' bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerscope.operators.components import connected_labels

MAX_BITS = 4
MIN_BYTES = 8 - MAX_BITS
# Any four of the positions 0 to 7 have two in one of these groups.
GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
PAIRS = tuple(pair for group in GROUPS for pair in combinations(group, 2))
LONG_LIST = 2000  # fingerprints that are compared with each other in one go
TASK_ROWS = 50_000
CHUNK = 1 << 16
LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)


def fingerprint(text: str | None, width: int) -> int:
    """SimHash over all runs of ``width`` words, repeats included; a bit is set if it is in over half the hashes.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    total = max(1, len(words) - width + 1)
    starts, ends = np.concatenate(([0], ends[: total - 1] + 1)).tolist(), ends[-total:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        runs = zip(starts[at : at + CHUNK], ends[at : at + CHUNK])
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], 42) for a, b in runs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(rows: DataFrame, width: int) -> DataFrame:
    """(id, code) of rows (id, text)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "code": [fingerprint(t, width) for t in batch["text"]]})

    return rows.mapInPandas(sign, "id long, code long")


def _entry(positions: tuple[int, ...]) -> Column:
    """Key of the list of all fingerprints with the same bytes at ``positions``."""
    mask = sum(0xFF << (8 * p) for p in positions)
    mask -= (mask >> 63) << 64
    return F.xxhash64(F.lit(sum(1 << p for p in positions)), F.col("code").bitwiseAND(F.lit(mask).cast("long")))


def _narrower(pair: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The sets of four positions that are left to the lists of ``pair``, each being left to one pair."""
    return [four for four in combinations(range(8), 4) if next(p for p in PAIRS if set(p) <= set(four)) == pair]


def comparison_lists(codes: DataFrame) -> DataFrame:
    """(list, code): any two of the distinct ``codes`` that share four bytes meet in some list.

    A list of more than ``LONG_LIST`` members gives way to those that share four
    bytes; where even these are longer, each two parts of one make a list.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("pair"), _entry(p).alias("list")) for i, p in enumerate(PAIRS)])
    entries = codes.select("code", F.inline(pairs))
    long = entries.groupBy("list").count().where(F.col("count") > LONG_LIST).select("list", F.lit(True).alias("long"))
    entries = entries.join(long, "list", "left").checkpoint()
    narrow = F.element_at(F.array(*[F.array(*[_entry(four) for four in _narrower(p)]) for p in PAIRS]), F.col("pair") + 1)
    split = entries.where("long").select("code", F.explode(narrow).alias("list"))
    sizes = split.groupBy("list").count().where("count > 1").withColumn("parts", F.ceil(2 * F.col("count") / LONG_LIST).cast("int"))
    split = split.join(sizes, "list")
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    split = split.select("list", "code", "parts", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    block = F.when(F.col("parts") == 1, F.col("list")).otherwise(F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other")))
    return entries.where("long IS NULL").select("list", "code").unionByName(split.select(block.alias("list"), "code"))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of a and b; the smallest member stands for a group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def close_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join all fingerprints of each list which few differing bits connect."""
    rows = rows.sort_values(["list", "code"])
    lists, codes = rows["list"].to_numpy(), rows["code"].to_numpy()
    bits, root = codes.view(np.uint64), np.arange(len(rows))
    left, step = np.arange(len(rows) - 1), 1
    while len(left):  # compares each member with the one ``step`` places on
        left = left[left + step < len(rows)]
        left = left[lists[left] == lists[left + step]]
        differ = bits[left] ^ bits[left + step]
        unequal = (((differ & LOW_BITS) + LOW_BITS) | differ) & ~LOW_BITS  # one bit for each unequal byte
        near = np.bitwise_count(unequal) <= 8 - MIN_BYTES
        near[near] = np.bitwise_count(differ[near]) <= MAX_BITS
        _join(root, left[near], left[near] + step)
        step += 1
    linked = root != np.arange(len(rows))
    return pd.DataFrame({"a": codes[root[linked]], "b": codes[linked]})


def similar_fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 4) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that links lead to.

    Documents are linked when their fingerprints differ in at most four bits.  A
    text with fewer than ``width`` words has its whole sequence as its only run;
    null texts and texts without words have fingerprint zero and are linked like
    others.  Rows without an id are linked too, but give no group its id.  Rows
    that repeat an id share its group only when their texts do; an empty table
    gives an empty one.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text].alias("text"))
    known = fingerprints(rows, width).checkpoint()
    codes = known.groupBy("code").agg(F.min("id").alias("first")).checkpoint()
    lists = comparison_lists(codes.select("code")).checkpoint()
    tasks = F.pmod("list", F.lit(max(1, lists.count() // TASK_ROWS)))
    links = lists.groupBy(tasks.alias("task")).applyInPandas(close_pairs, "a long, b long").distinct().checkpoint()
    labels = connected_labels(links).withColumnRenamed("node", "code")
    groups = codes.join(labels, "code", "left").withColumn("label", F.coalesce("label", "code")).checkpoint()
    firsts = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = groups.join(firsts, "label").select("code", "component_id").checkpoint()
    return known.join(groups, "code").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
