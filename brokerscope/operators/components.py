"""Broker accounts: phones linked through the contact accounts they share.

The graph has one node per phone string and one per contact string, and an
edge for every listing that carries both.  Connected components are found
with the alternating large-star / small-star method of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii ("Connected Components in MapReduce and
Beyond", SoCC 2014): each round is a handful of aggregations and joins on an
edge table, the number of rounds grows only with the logarithm of the
component size, and no step gathers a whole component (or all pairs of a
group) in one task.  A node's label after convergence is the smallest node
of its component.

Node ids are strings: a phone is ``"0" + phone`` and a contact
``"1" + contact``, so in Spark's byte order every phone sorts before every
contact and the smallest node of a component is its smallest phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHONE_TAG = "0"
CONTACT_TAG = "1"


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, self-loops dropped, deduplicated."""
    return (
        pairs.where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def _large_star(edges: DataFrame, split_hubs: bool) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node it sees."""
    d = _both_ways(edges)
    m = d.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("m"))
    m = m.checkpoint() if split_hubs else m
    out = d.where(F.col("dst") > F.col("src")).join(m, "src").select(F.col("dst").alias("x"), F.col("m").alias("y"))
    return _normalise(out)


def _small_star(edges: DataFrame, split_hubs: bool) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    d = edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    m = d.groupBy("src").agg(F.min("dst").alias("m"))
    m = m.checkpoint() if split_hubs else m
    spokes = d.join(m, "src").select(F.col("dst").alias("x"), F.col("m").alias("y"))
    centre = m.select(F.col("src").alias("x"), F.col("m").alias("y"))
    return _normalise(spokes.unionByName(centre))


def _labels(edges: DataFrame) -> DataFrame:
    """Smallest node among each node and its neighbours."""
    d = _both_ways(edges)
    return d.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("label")).withColumnRenamed("src", "node")


def _is_star_forest(edges: DataFrame, labels: DataFrame) -> bool:
    """True when every edge joins a leaf to the smallest node of its component.

    That is the case exactly when each edge's smaller end has no smaller
    neighbour and its larger end's smallest neighbour is that smaller end.
    """
    la = labels.select(F.col("node").alias("a"), F.col("label").alias("la"))
    lb = labels.select(F.col("node").alias("b"), F.col("label").alias("lb"))
    bad = edges.join(la, "a").join(lb, "b").where((F.col("la") != F.col("a")) | (F.col("lb") != F.col("a")))
    return bad.limit(1).count() == 0


def connected_labels(edges: DataFrame, split_hubs: bool = False) -> DataFrame:
    """(node, label) for every node of ``edges`` (columns a, b): label = smallest node of its component.

    Each round's edge table is checkpointed to the shared checkpoint folder,
    which cuts the lineage so a lost executor recomputes one round, not all.

    ``split_hubs`` is for graphs in which one node may have a large share of the
    edges: each node's smallest neighbour is stored before it is joined, and only
    then can Spark split the edges of a hub over several tasks.
    """
    current = _normalise(edges.select(F.col("a").alias("x"), F.col("b").alias("y"))).checkpoint()
    while True:  # every round that changes the edges brings them closer to stars
        labels = _labels(current)
        if _is_star_forest(current, labels):
            return labels
        current = _small_star(_large_star(current, split_hubs), split_hubs).checkpoint()


def phone_components(listings: DataFrame, phone: str = "contact_mobile_phone", contact: str = "contact") -> DataFrame:
    """One row per phone: its component (smallest phone linked to it) and the component's phone count.

    Phones are non-null, non-empty phone strings; contacts are non-null
    contact strings; strings are compared byte for byte.
    """
    p, c = F.col(phone), F.col(contact)
    has_phone = p.isNotNull() & (p != F.lit(""))
    phones = listings.where(has_phone).select(F.concat(F.lit(PHONE_TAG), p).alias("node")).distinct()
    edges = (
        listings.where(has_phone & c.isNotNull())
        .select(F.concat(F.lit(PHONE_TAG), p).alias("a"), F.concat(F.lit(CONTACT_TAG), c).alias("b"))
        .distinct()
    )
    labels = connected_labels(edges, split_hubs=True)
    per_phone = phones.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("label")
    )
    sizes = per_phone.groupBy("label").agg(F.count(F.lit(1)).alias("phones"))
    return per_phone.join(sizes, "label").select(
        F.substring(F.col("node"), 2, 1 << 30).alias("phone"),
        F.substring(F.col("label"), 2, 1 << 30).alias("component"),
        "phones",
    )
