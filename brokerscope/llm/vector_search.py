"""Approximate nearest neighbours with a hierarchical k-means tree.

1. Equal vectors become one row that carries its smallest ids, so thousands of
   copies cost one comparison and still all count as neighbours.
2. A tree of k-means splits with a fixed number of leaves is fitted on a bounded
   sample of the vectors; every vector is then put into a leaf.
3. A query walks the tree best-bin-first: a priority queue hands out the nearest
   open branch, and leaves come in that order.
4. For a bounded set of calibration queries the true neighbours are found by
   comparing with all rows, in blocks.  The number of leaves to visit is widened
   until the mean recall of these queries reaches the target.
5. Each leaf is compared with the queries that visit it, in blocks of bounded
   size on both sides, by one matrix product each; only the best few rows of a
   block leave the task.

The driver holds the sample, the tree and the calibration queries, all bounded
by parameters.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LEAVES = 64  # about; more would not help, since near vectors spread over most of them
QUERIES_AT_ONCE = 256


class KMeansTree:
    """Nested k-means splits.  ``children[n]`` lists a node's children, a leaf has none and a ``leaf`` number."""

    def __init__(self, sample: np.ndarray, branching: int = 8, seed: int = 7):
        self.centres, self.children, self.leaf = [], [], []
        self.leaves = 0
        leaf_rows = max(branching, 2 * len(sample) // LEAVES)
        self._grow(sample, np.zeros(sample.shape[1]), branching, leaf_rows, np.random.default_rng(seed))

    def _grow(self, rows: np.ndarray, centre: np.ndarray, branching: int, leaf_rows: int, rng) -> int:
        node = len(self.centres)
        self.centres.append(centre)
        self.children.append(np.empty(0, dtype=int))
        self.leaf.append(-1)
        nearest, means = _k_means(rows, branching, rng) if len(rows) > leaf_rows else (None, ())
        if len(means) > 1:
            kids = [self._grow(rows[nearest == i], m, branching, leaf_rows, rng) for i, m in enumerate(means)]
            self.children[node] = np.array(kids)
        else:
            self.leaf[node] = self.leaves
            self.leaves += 1
        return node

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each row, always following the nearest child."""
        out, open_nodes = np.zeros(len(rows), dtype=np.int32), [(0, np.arange(len(rows)))]
        while open_nodes:
            node, members = open_nodes.pop()
            kids = self.children[node]
            if not len(kids):
                out[members] = self.leaf[node]
                continue
            nearest = _distances(rows[members], np.array([self.centres[k] for k in kids])).argmin(axis=1)
            open_nodes += [(k, members[nearest == i]) for i, k in enumerate(kids) if (nearest == i).any()]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        out, queue = [], [(0.0, 0)]
        while queue and len(out) < most:
            _, node = heapq.heappop(queue)
            while len(kids := self.children[node]):
                gaps = ((np.array([self.centres[k] for k in kids]) - query) ** 2).sum(axis=1)
                best = int(gaps.argmin())
                for i, k in enumerate(kids):
                    if i != best:
                        heapq.heappush(queue, (float(gaps[i]), int(k)))
                node = int(kids[best])
            out.append(self.leaf[node])
        return out


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def _k_means(rows: np.ndarray, k: int, rng, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Cluster number of each row and the centres; clusters that end empty are left out."""
    centres = rows[rng.choice(len(rows), size=min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(axis=1)
        used, nearest = np.unique(nearest, return_inverse=True)
        centres = np.array([rows[nearest == i].mean(axis=0) for i in range(len(used))])
    return nearest, centres


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _closest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, place, distance) of the k nearest rows to each query; ties to the smaller id.

    A matrix product ranks all rows; those that its rounding errors leave in
    doubt are measured exactly.
    """
    found = []
    with np.errstate(over="ignore", invalid="ignore"):  # vectors too long to square are measured as well
        squares = (rows**2).sum(axis=1)
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries[at : at + QUERIES_AT_ONCE]
            near = squares - 2 * part @ rows.T
            last = np.partition(near, k - 1, axis=1)[:, k - 1] if len(rows) > k else np.full(len(part), np.inf)
            doubt = 1e-9 * (squares.max(initial=0) + (part**2).sum(axis=1))
            q, n = np.nonzero(~(near > (last + doubt)[:, None]))
            d = np.sqrt(((rows[n] - part[q]) ** 2).sum(axis=1))
            order = np.lexsort((ids[n], d, q))
            rank = np.arange(len(q)) - np.searchsorted(q, q)  # q is in order before and after
            best = order[rank < k]
            found.append((q[best] + at, n[best], d[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def usable_vectors(table: DataFrame, id_col: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can take part.

    Left out are null ids, null and zero vectors, vectors with null or
    non-finite components, and vectors whose length is not the most common one.
    """
    v = F.col("vector")
    rows = table.select(table[id_col].cast("long").alias("id"), table[vector].cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & v.isNotNull()).where(
        ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    )
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def nearest_neighbours(
    table: DataFrame,
    is_query: F.Column,
    id_col: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    target_recall: float = 0.98,
    sample_rows: int = 20_000,
    calibration_queries: int = 200,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` nearest other rows of every row of ``table`` that ``is_query`` (a condition on ``id``) selects.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision.  Ties go to the smaller id.  A query
    with fewer than ``k`` candidates gets them all; an empty table gives no
    rows.  Repeated rows with one id count as one row for each different vector.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, id_col, vector).distinct()
    ranked = rows.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    groups = ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    groups = groups.select(F.col("ids")[0].alias("key"), "vector", "ids").checkpoint()
    sample = groups.orderBy(F.xxhash64("vector"), "key").limit(sample_rows).select("vector").toPandas()
    result = "query_id long, rank int, vec_id long, score double"
    if sample.empty:
        return spark.createDataFrame([], result)
    tree = spark.sparkContext.broadcast(KMeansTree(_matrix(sample["vector"])))

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(leaf=tree.value.assign(_matrix(b["vector"])))

    indexed = groups.mapInPandas(leaves, "key long, vector array<double>, ids array<long>, leaf int").checkpoint()
    queries = rows.where(is_query).join(groups.select("key", "vector"), "vector").select(F.col("id").alias("query_id"), "key")
    asked = groups.join(queries.select("key").distinct(), "key", "left_semi").select("key", "vector")
    visits = _calibrated_visits(indexed, asked, tree, k, target_recall, calibration_queries)

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i in range(0, len(b), 100):
                part = b[i : i + 100]
                leaf = [tree.value.visits(q, visits) for q in _matrix(part["vector"])]
                yield part.assign(leaf=leaf).explode("leaf").astype({"leaf": "int32"})

    probing = asked.mapInPandas(probes, "key long, vector array<double>, leaf int")
    sizes = indexed.groupBy("leaf").count().join(probing.groupBy("leaf").agg(F.count(F.lit(1)).alias("asked")), "leaf")
    blocks = F.broadcast(  # a row per leaf of the bounded tree
        sizes.select("leaf", F.ceil(F.col("count") / block_rows).alias("row_blocks"), F.ceil(F.col("asked") / block_rows).alias("query_blocks"))
    )
    place = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = indexed.join(blocks, "leaf").select("leaf", place("row_blocks").alias("r"), every("query_blocks").alias("q"), "key", "vector", "ids")
    right = probing.join(blocks, "leaf").select("leaf", every("row_blocks").alias("r"), place("query_blocks").alias("q"), "key", "vector")

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asking):
            return pd.DataFrame({"key": [], "ids": [], "score": []})
        q, n, d = _closest(_matrix(asking["vector"]), _matrix(rows["vector"]), rows["key"].to_numpy(), k + 1)
        return pd.DataFrame({"key": asking["key"].to_numpy()[q], "ids": rows["ids"].to_numpy()[n], "score": d})

    near = left.groupBy("leaf", "r", "q").cogroup(right.groupBy("leaf", "r", "q")).applyInPandas(
        compare, "key long, ids array<long>, score double"
    )
    near = near.select("key", F.explode("ids").alias("vec_id"), "score")
    best = Window.partitionBy("key").orderBy("score", "vec_id")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        queries.join(near, "key")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _calibrated_visits(indexed: DataFrame, asked: DataFrame, tree, k: int, target: float, most: int) -> int:
    """How many leaves a query must visit for the mean recall to reach ``target``."""
    chosen = asked.orderBy(F.xxhash64("key")).limit(most).toPandas()
    if chosen.empty:
        return 1
    wanted = _matrix(chosen["vector"])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                keys, leaf = b["key"].to_numpy(), b["leaf"].to_numpy()
                q, n, d = _closest(wanted, _matrix(b["vector"]), keys, k + 1)
                yield pd.DataFrame({"q": q, "leaf": leaf[n], "key": keys[n], "d": d})

    blocks = indexed.select("key", "vector", "leaf").mapInPandas(nearest, "q int, leaf int, key long, d double")
    order = Window.partitionBy("q").orderBy("d", "key")
    true = blocks.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).toPandas()
    needed = []
    for q, group in true.groupby("q"):
        place = {leaf: n for n, leaf in enumerate(tree.value.visits(wanted[q], tree.value.leaves))}
        needed += [place[leaf] + 1 for leaf in group["leaf"]]
    return int(np.quantile(needed, target, method="higher"))
