"""Conversations as a trie of their turns, for training that shares common openings.

A node stands for an opening: the first turns of one or more conversations, who
speaks included.  Tasks insert their conversations batch by batch into a z-fast
trie (Belazzougui, Boldi, Pagh and Vigna, "Fast Prefix Search in Little Space",
2010): chains without branches are one compacted node, which is hashed under
its opening of two-fattest length, and a binary search over lengths finds where
a conversation leaves the trie.  Then the edges are expanded to one row an
opening, and openings that several batches know are added up.

Figures over the part below an opening add up in two passes.  The first gives
every opening its smallest conversation.  The last openings of a conversation
are then its own, so that in the second pass each opening counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT = b""
NEVER = 1 << 62
ID_RANGE = 10_000
EXPANDED = "key binary, above binary, depth long, n long, least long, onward long, spoken long, own long, leaves long"


def two_fattest(start: int, end: int) -> int:
    """The number above ``start`` and up to ``end`` that the highest power of two divides."""
    return end & -1 << ((start ^ end).bit_length() - 1)


@dataclass(eq=False, slots=True)
class Node:
    """Openings of ``start`` + 1 to ``end`` turns of one path, and sums over the conversations that lead here."""

    start: int
    end: int
    path: list[bytes]
    chars: list[int]
    above: Node | None
    ended: int = 0
    n: int = 0
    least: int = NEVER
    own_from: int = NEVER
    spoken: int = 0
    own: int = 0
    leaves: int = 0


@dataclass
class Trie:
    """A z-fast trie; a path lists the keys of a conversation's openings, shortest first."""

    root: Node = field(default_factory=lambda: Node(-1, 0, [], [], None))
    handles: dict[bytes, Node] = field(default_factory=dict)
    branches: dict[bytes, Node] = field(default_factory=dict)

    def _list(self, node: Node) -> None:
        self.handles[node.path[two_fattest(node.start, node.end) - 1]] = node
        self.branches[node.path[node.start]] = node

    def _exit(self, path: list[bytes]) -> Node:
        """The node in which ``path`` ends or leaves the trie."""
        low, high, node = 0, len(path), self.root
        while low < high:
            length = two_fattest(low, high)
            found = self.handles.get(path[length - 1])
            if found:
                node, low = found, found.end
            else:
                high = length - 1
        if node.end < len(path) and (node is self.root or path[node.end - 1] == node.path[node.end - 1]):
            return self.branches.get(path[node.end], node)
        return node

    def insert(self, path: list[bytes], chars: list[int]) -> Node:
        """The node that ends where ``path`` does."""
        node = self._exit(path)
        shared, most = max(node.start, 0), min(node.end, len(path))
        while shared < most and path[shared] == node.path[shared]:
            shared += 1
        if shared < node.end:
            del self.handles[node.path[two_fattest(node.start, node.end) - 1]]
            upper = Node(node.start, shared, node.path, node.chars, node.above)
            node.start, node.above = shared, upper
            self._list(upper)
            self._list(node)
            node = upper
        if shared < len(path):
            node = Node(shared, len(path), path, chars, node)
            self._list(node)
        return node

    def expanded(self) -> Iterator[tuple]:
        """A row (``EXPANDED``) for every opening, with sums over all conversations that start with it."""
        for node in sorted(self.branches.values(), key=lambda x: -x.end):
            for depth in range(node.end, node.start, -1):
                chars = node.chars[depth - 1]
                node.spoken += node.n * chars
                node.own += chars if node.own_from <= depth else 0
                above = node.path[depth - 2] if depth > 1 else ROOT
                onward = node.n - node.ended if depth == node.end else node.n
                yield node.path[depth - 1], above, depth, node.n, node.least, onward, node.spoken, node.own, node.leaves
            up = node.above
            up.least, up.own_from = min(up.least, node.least), min(up.own_from, node.own_from)
            up.n, up.spoken, up.own, up.leaves = up.n + node.n, up.spoken + node.spoken, up.own + node.own, up.leaves + node.leaves
        top = self.root
        yield ROOT, None, 0, top.n, top.least, top.n - top.ended, top.spoken, top.own, top.leaves


def _insert_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Openings of conversations (conv_id, keys, chars, own_from, leaf), a trie for each batch."""
    for batch in batches:
        trie = Trie()
        for conv_id, keys, chars, own_from, leaf in batch.itertuples(index=False):
            node = trie.insert(list(keys), list(chars))
            node.n, node.ended, node.leaves = node.n + 1, node.ended + 1, node.leaves + leaf
            node.least, node.own_from = min(node.least, conv_id), min(node.own_from, own_from)
        if len(batch):
            yield pd.DataFrame(trie.expanded(), columns=[c.split()[0] for c in EXPANDED.split(", ")])


def _opening_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(conv_id, keys, chars): the key of an opening is the hash of the one before it and the turn added."""
    for batch in batches:
        paths = []
        for turns in batch["digests"]:
            key, path = ROOT, []
            for turn in turns:
                key = xxhash.xxh3_128_digest(key + turn)
                path.append(key)
            paths.append(path)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "keys": paths, "chars": batch["chars"]})


def _joined_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each key's texts joined by commas; rows come in order and are hashed one by one."""
    key, state = None, None
    for batch in batches:
        done = []
        for k, text in zip(batch["key"], batch["text"]):
            if k == key:
                state.update(b"," + text.encode())
            else:
                done.append((key, state and state.hexdigest()))
                key, state = k, sha256(text.encode())
        yield pd.DataFrame([x for x in done if x[0] is not None], columns=["key", "ends_sha256"])
    if state:
        yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256): digest of the ids of all conversations that end with an opening.

    Ids are joined range by range, so an opening in which very many end is spread over tasks.
    """
    key = F.coalesce(F.get("keys", F.size("keys") - 1), F.lit(ROOT)).alias("key")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text")
    texts = paths.select(key, "conv_id", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).groupBy("key", "range").agg(ids)
    texts = texts.repartition("key").sortWithinPartitions("key", "range").select("key", "text")
    return texts.mapInPandas(_joined_digests, "key binary, ends_sha256 string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, keys, chars): each conversation's openings, and the code points of the turn that each adds."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"), F.unhex(F.md5(turn)).alias("digest"), F.char_length(text).cast("long").alias("chars")
    )
    listed = F.sort_array(F.collect_list(F.struct("turn", "digest", "chars")))
    found = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(listed.alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        found = found.join(ids, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.array().cast(found.schema["turns"].dataType)))
    found = found.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.chars").alias("chars"))
    return found.mapInPandas(_opening_keys, "conv_id long, keys array<binary>, chars array<long>")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that starts with the opening and
    ``depth`` its number of turns, from the root's 0; ``parent_conv_id`` is the
    ``conv_id`` of the opening one turn shorter, ``n_convs`` the conversations that
    start so and ``n_children`` the openings one turn longer.  ``n_leaves`` counts
    the openings from here on that nothing continues, ``saved_tokens`` the code
    points that need no second pass when conversations share openings from here
    on, and ``ends_sha256`` is the digest of the ids that end here.

    Turns are ordered by ``turn``, null first, and equal ones by their content.  A
    null role or text is an empty one; turns without ``conv_id`` belong to no
    conversation and are left out.  ``conversations`` may name further ones (by
    ``conv_id``), which have no turns.  Without any conversation there are no
    rows.  A conversation's keys, 24 bytes a turn, must fit into a task.
    """
    paths = conversation_paths(turns, conversations).checkpoint()
    first = paths.select("*", F.lit(NEVER).alias("own_from"), F.lit(0).alias("leaf")).mapInPandas(_insert_batches, EXPANDED)
    nodes = first.groupBy("key").agg(
        F.min("above").alias("above"),
        F.min("depth").alias("depth"),
        F.sum("n").alias("n_convs"),
        F.min("least").alias("conv_id"),
        F.sum("onward").alias("onward"),
        F.sum("spoken").alias("spoken"),
    ).checkpoint()
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), (F.max_by("onward", "depth") == 0).cast("int").alias("leaf"))
    second = paths.join(owners, "conv_id").select("conv_id", "keys", "chars", "own_from", "leaf").mapInPandas(_insert_batches, EXPANDED)
    sums = second.groupBy("key").agg(F.sum("own").alias("own"), F.sum("leaves").alias("n_leaves"))
    children = nodes.where("depth > 0").groupBy(F.col("above").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    known = nodes.join(sums, "key").join(children, "key", "left").join(_ends(paths), "key", "left").checkpoint()
    return known.join(parents, "above", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (F.col("spoken") - F.col("own")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
