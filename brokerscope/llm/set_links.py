"""Links between similar sets that share an entry of an inverted list.

Lists are compared inside tasks, and of the links found only enough leave them to
join the same groups, so a list of many near copies never turns into all of its pairs.  Small lists with
the same members are merged first; large ones are cut into parts of bounded
size, and parts that may hold new links meet in a task of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerscope.operators.components import connected_labels

SMALL_LIST = 16
BLOCK_MEMBERS = 500
TASK_MEMBERS = 10_000
COLUMNS = 4096
SKETCH = 64


def shared_lists(entries: DataFrame) -> DataFrame:
    """(list, id, total) from inverted lists given as distinct (key, id).

    ``total`` is the length of the list.  Lists of one member are left out,
    and of small lists with the same members one stays.
    """
    sizes = entries.groupBy("key").count().where(F.col("count") > 1)
    entries = entries.join(sizes, "key")
    small = entries.where(F.col("count") <= SMALL_LIST).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    small = small.select("ids").distinct().select(F.xxhash64("ids").alias("list"), F.explode("ids").alias("id"), F.size("ids").cast("long").alias("total"))
    large = entries.where(F.col("count") > SMALL_LIST).select(F.col("key").alias("list"), "id", F.col("count").alias("total"))
    return small.unionByName(large).checkpoint()


def _small_block(lists: DataFrame) -> Column:
    """Number of the block that a small list goes to together with others."""
    members = lists.where(F.col("total") <= SMALL_LIST).count()
    return F.pmod("list", F.lit(math.ceil(members / TASK_MEMBERS) or 1))


def _parts(members: Column) -> Column:
    return F.ceil(members / BLOCK_MEMBERS).cast("int")


def _part(parts: Column) -> Column:
    """A member's part of its list; other lists deal the same members out differently."""
    return F.pmod(F.xxhash64("list", "id"), parts).cast("int")


def comparison_blocks(entries: DataFrame) -> DataFrame:
    """(block, list, id): any two members of an inverted list, given as distinct (key, id), meet in some block."""
    lists = shared_lists(entries)
    small = lists.where(F.col("total") <= SMALL_LIST).select(_small_block(lists).alias("block"), "list", "id")
    parts = _parts(F.col("total"))
    large = lists.where(F.col("total") > SMALL_LIST).select(
        "list", "id", _part(parts).alias("side"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    )
    return small.unionByName(large.select(_pair_block().alias("block"), "list", "id"))


def _pair_block() -> Column:
    return F.xxhash64("list", F.least("side", "other"), F.greatest("side", "other"))


def _open_blocks(members: DataFrame, small_block: Column) -> DataFrame:
    """(block, list, id, label) in which all members of a list with different labels meet.

    The members of a long list's most frequent label need not meet each other,
    so each of them goes only where the list's other members are.
    """
    labels = members.groupBy("list", "label").count().groupBy("list").agg(
        F.max(F.struct("count", "label")).alias("most"), F.count(F.lit(1)).alias("labels")
    )
    members = members.join(labels.where("labels > 1"), "list")
    short = members.where(F.col("total") <= BLOCK_MEMBERS)
    short = short.select(
        F.when(F.col("total") <= SMALL_LIST, small_block).otherwise(F.xxhash64("list")).alias("block"), "list", "id", "label"
    )
    most, rest = _parts(F.col("most.count")), _parts(F.col("total") - F.col("most.count"))
    frequent = F.col("label") == F.col("most.label")
    met = F.when(frequent, F.sequence(most, most + rest - 1)).otherwise(F.sequence(F.lit(0), most - 1 + F.when(rest > 1, rest).otherwise(0)))
    long = members.where(F.col("total") > BLOCK_MEMBERS).select(
        "list", "id", "label", F.when(frequent, _part(most)).otherwise(most + _part(rest)).alias("side"), F.explode(met).alias("other")
    )
    return short.unionByName(long.select(_pair_block().alias("block"), "list", "id", "label"))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many entries each pair of sets shares, from a product of membership columns."""
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.cumsum(times > 1) - 1
    use = times[place] > 1
    order = np.argsort(column[place[use]], kind="stable")
    row, column = row[use][order], column[place[use]][order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    total = int(column[-1]) + 1 if len(column) else 0
    for at in range(0, total, COLUMNS):
        part = slice(*np.searchsorted(column, (at, at + COLUMNS)))
        grid = np.zeros((len(sets), min(COLUMNS, total - at)), np.float32)
        grid[row[part], column[part] - at] = 1
        common += grid @ grid.T
    return common


def _promising(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which members may have a partner, judged by the bottom-k sketch of each pair's union.

    Up to the smaller of two sketches' largest values both sets are known in
    full; that part of the union is the sample.  A partner counts as possible
    within four standard errors of the estimate.
    """
    sketches = [s[:SKETCH] for s in sets]
    common = _common(sketches)
    top = np.array([s[-1] if len(s) == SKETCH else np.iinfo(np.int64).max for s in sketches])
    below = np.stack([np.searchsorted(s, top, side="right") for s in sketches])
    sample = below + below.T - common
    possible = common / sample + 2 / np.sqrt(sample) >= percent / 100
    np.fill_diagonal(possible, False)
    return possible.any(axis=1)


def _stars(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links (a, b) that join the same groups as those given, one for each member but the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (apart := root[x] != root[y]).any():
        low, high = np.minimum(root[x], root[y])[apart], np.maximum(root[x], root[y])[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    joined = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[root[joined]], "b": nodes[joined]})


def joined_labels(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) between the labels of one block's rows (list, id, label, entries) that similar members join."""
    found = []
    for _, part in rows.groupby("list", sort=False):
        part = part.drop_duplicates("id")
        if part["label"].nunique() < 2:
            continue
        if len(part) > SMALL_LIST:  # smaller lists are compared as fast as they are estimated
            part = part[_promising(list(part["entries"]), percent)]
            if not len(part):
                continue
        labels = part["label"].to_numpy()
        sizes, common = part["entries"].map(len).to_numpy(), _common(list(part["entries"]))
        union = sizes[:, None] + sizes[None, :] - common
        good = np.triu(100 * common.astype(np.int64) >= percent * union.astype(np.int64), 1)
        a, b = np.nonzero(good & (labels[:, None] != labels[None, :]))
        found.append(_stars(labels[a], labels[b]))
    return pd.concat(found).drop_duplicates() if found else pd.DataFrame({"a": [], "b": []})


def _found_labels(asked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) for all labels that similar members in the blocks ``asked`` join."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return joined_labels(rows, percent)

    links = asked.join(sets, "id").groupBy("block").applyInPandas(join, "a long, b long")
    return connected_labels(links)


def component_labels(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, label) of all linked members; ``label`` is the smallest id of the component.

    ``lists`` comes from ``shared_lists``; ``sets`` has ``id`` and ``entries``,
    the whole set of each member.  Two members are linked when their Jaccard
    similarity is at least ``percent`` hundredths.  First each part of a quarter
    of the lists is compared by itself, which joins most groups.  Then every list
    that still holds several components is gone through in full.
    """
    small_block = _small_block(lists)
    block = F.when(F.col("total") <= SMALL_LIST, small_block).otherwise(F.xxhash64("list", _part(_parts(F.col("total")))))
    asked = lists.where("pmod(list, 4) = 0").select(block.alias("block"), "list", "id", F.col("id").alias("label"))
    first = _found_labels(asked, sets, percent).withColumnRenamed("node", "id").checkpoint()
    members = lists.join(first, "id", "left").withColumn("label", F.coalesce("label", "id"))
    second = _found_labels(_open_blocks(members, small_block), sets, percent).withColumnRenamed("label", "joined")
    # A label that the second pass joins may stand for a group of the first or for a single member.
    both = first.join(second, first["label"] == second["node"], "full")
    return both.select(F.coalesce("id", "node").alias("id"), F.coalesce("joined", "label").alias("label")).checkpoint()
