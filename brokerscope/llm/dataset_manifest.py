"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group form a tree, and the roots of the
groups form the tree above them; in both, each run of ``ARITY`` neighbouring
nodes is hashed to the node above.  Neighbouring leaves make a superblock, the
foot of a subtree of a few levels.  First each superblock is folded to its top node, and so on with
the top nodes until every tree has a root.  On the way back, a superblock's
leaves meet the nodes that they need from outside in one cogrouped task, which
folds the block once more, joins both parts of each proof and checks the row.
However many rows a group has, a superblock never holds more than its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARITY = 3

OUTSIDE = "tree string, block long, before array<string>, after array<string>, subroot string, root string"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (hex) of a row: each value as its UTF-8 length, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _fold(block: pd.DataFrame, height: int) -> list[list[str]]:
    """All levels of a superblock's subtree, its own nodes first.

    A block of a larger tree is folded ``height`` times, even when it holds a single node.
    """
    levels, part = [list(block["digest"])], block["total"].iloc[0] > ARITY**height
    while len(levels) <= height if part else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash("".join(last[i : i + ARITY])) for i in range(0, len(last), ARITY)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """On each level, what stands before and after a node's ancestor in its run."""
    before, after = [], []
    for level in levels[:-1]:
        first = place - place % ARITY
        before.append("".join(level[first:place]))
        after.append("".join(level[place + 1 : first + ARITY]))
        place //= ARITY
    return before, after


def _top(block: pd.DataFrame, height: int) -> pd.DataFrame:
    """The top node of one superblock, placed in the tree above."""
    block, first = block.sort_values("place"), block.iloc[0]
    top = _fold(block, height)[-1][0]
    return pd.DataFrame([(first["tree"], first["place"] // ARITY**height, first["total"], top)])


def _pass_down(block: pd.DataFrame, outside: pd.DataFrame, height: int) -> pd.DataFrame:
    """What the superblocks below the nodes of this one need from outside."""
    block, above, rows = block.sort_values("place"), outside.iloc[0], []
    levels = _fold(block, height)
    for i, place in enumerate(block["place"]):
        before, after = _siblings(levels, i)
        rows.append((above["tree"], place, before + list(above["before"]), after + list(above["after"]), above["subroot"], above["root"]))
    return pd.DataFrame(rows)


def _check_rows(block: pd.DataFrame, outside: pd.DataFrame, height: int) -> pd.DataFrame:
    """Proof of every leaf, and the root that its received version leads to."""
    block, above, rows = block.sort_values("place"), outside.iloc[0], []
    levels = _fold(block, height)
    for i, node in enumerate(block["received"]):
        before, after = _siblings(levels, i)
        before += list(above["before"])
        after += list(above["after"])
        for left, right in zip(before, after):
            node = _hash(left + node + right)
        rows.append((_hash("".join(a + b for a, b in zip(before, after))), node))
    found = pd.DataFrame(rows, columns=["proof_sha256", "folded_root"])
    return pd.DataFrame(
        {
            "id": block["id"].to_numpy(),
            "leaf": block["digest"].to_numpy(),
            "subroot": above["subroot"],
            "root": above["root"],
            **found,
            "verified": found["folded_root"] == above["root"],
        }
    )


def _placed(nodes: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Adds ``place``, the node's number within its tree, and the tree's ``total``.

    Rows are dealt out in ranges of the order, so a large tree covers many
    tasks; places follow from the number of rows that earlier ranges hold.
    """
    stored = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = stored.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint()
    parts = stored.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    placed = stored.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
    return placed.drop("part", "row", "shift")


def _block(height: int) -> Column:
    return F.floor(F.col("place") / ARITY**height).alias("block")


def _climb(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at the foot of each storey of superblocks, and (tree, storey, digest) of all roots."""
    storeys, roots = [nodes], None
    while True:
        tops = storeys[-1].select("tree", "place", "total", "digest").groupBy("tree", _block(height))
        tops = tops.applyInPandas(lambda block: _top(block, height), "tree string, place long, total long, digest string").checkpoint()
        done = tops.where(F.col("total") <= ARITY**height).select("tree", F.lit(len(storeys) - 1).alias("storey"), "digest")
        roots = done if roots is None else roots.unionByName(done)
        above = tops.where(F.col("total") > ARITY**height).withColumn("total", F.ceil(F.col("total") / ARITY**height))
        if above.isEmpty():
            return storeys, roots
        storeys.append(above)


def _descend(storeys: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """What each superblock of the lowest storey needs from outside.

    ``tops`` has the same for the highest superblock of every tree, and the
    ``storey`` that it stands on.
    """
    needed = None
    for storey in reversed(range(len(storeys))):
        own = tops.where(F.col("storey") == storey).drop("storey")
        needed = own if needed is None else own.unionByName(needed)
        if storey:
            needed = storeys[storey].groupBy("tree", _block(height)).cogroup(needed.groupBy("tree", "block")).applyInPandas(lambda block, outside: _pass_down(block, outside, height), OUTSIDE)
    return needed


def check_against_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "source",
    received: Mapping[str, str] | None = None,
    height: int = 7,
) -> DataFrame:
    """Per row: ``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    A leaf is the digest of ``columns``, the first of which is the id.  Within a
    group leaves are in order of the id, groups in byte order of their name; null
    comes first in both.  ``received`` names, for columns that came back from a
    copy, the column with the values received; ``folded_root`` is what the
    received row and the manifest's other nodes lead to, and a row is verified
    when that is the root.  Null and empty values differ.  Rows that repeat an id
    are leaves of their own, in order of their digests.  An empty table has no root and
    gives no rows.  Other columns play no part.  ``height`` is the number of levels
    that a task folds, so superblocks hold up to 2187 leaves.
    """
    back = dict(received or {})
    name = docs[group].cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
        docs[columns[0]].alias("id"),
        row_digest([docs[c] for c in columns]).alias("digest"),
        row_digest([docs[back.get(c, c)] for c in columns]).alias("received"),
        F.monotonically_increasing_id().alias("given"),
    )
    leaves = _placed(leaves.checkpoint(), ["id", "digest", "given"]).drop("given")
    storeys, subroots = _climb(leaves, height)

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "storey", "digest")
    groups = _placed(groups, ["name"])
    upper, root = _climb(groups, height)
    none = F.array().cast("array<string>")
    top = root.select("tree", F.lit(0).cast("long").alias("block"), none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"), "storey")
    outside = _descend(upper, top, height)
    # One more step down gives every group its place in the tree of groups.
    steps = groups.groupBy("tree", _block(height)).cogroup(outside.groupBy("tree", "block")).applyInPandas(lambda block, outside: _pass_down(block, outside, height), OUTSIDE)
    steps = steps.select(F.col("block").alias("place"), "before", "after", "root")
    tops = groups.join(steps, "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after", F.col("digest").alias("subroot"), "root", "storey"
    )
    outside = _descend(storeys, tops.checkpoint(), height)
    kind = docs.schema[columns[0]].dataType.simpleString()
    return leaves.groupBy("tree", _block(height)).cogroup(outside.groupBy("tree", "block")).applyInPandas(
        lambda block, outside: _check_rows(block, outside, height),
        f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
