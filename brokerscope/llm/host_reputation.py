"""URL rules backed by a host reputation learned from labelled pages.

Reputation is an empirical-Bayes estimate of the share of bad pages.  Counts
are shrunk from the whole table to the public suffix, from there to the
registered domain and on to the host: each level's posterior mean is the mean
of the next level's beta prior, and the prior's strength comes from how much
the shares at that level really differ (method of moments).  A host is blocked
when even the lower bound of its posterior lies above a threshold, so a few
bad pages never condemn a host.

Only DataFrame operations are used.  The page table is read once to count and
once to judge; all joins are on host, domain or suffix keys against tables of
one row per key, so a host with most of the pages is split by adaptive
execution or met by a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUFFIX_LIST = files("brokerscope.llm") / "public_suffix_list.dat"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``host`` covers itself and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: F.Column) -> F.Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: F.Column) -> F.Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def suffix_rules(listed: str) -> list[tuple[str, int, bool]]:
    """(ending, labels of the suffix, whether it is an exception) from the text of a public suffix list.

    Names outside ASCII are given in their encoded form as well.
    """
    rules = []
    for line in listed.splitlines():
        if (rule := line.strip()) and not rule.startswith("//"):
            ending = rule.removeprefix("!").removeprefix("*.")
            width = rule.count(".") + (0 if rule[0] == "!" else 1)
            coded = ".".join(x if x.isascii() else "xn--" + x.encode("punycode").decode() for x in ending.split("."))
            rules += [(name, width, rule[0] == "!") for name in {ending, coded}]
    return rules


def _with_domain(hosts: DataFrame, listed: str) -> DataFrame:
    """Adds ``suffix`` and ``domain``; an ending that is not listed is a suffix of one label."""
    rules = suffix_rules(listed)
    lines = F.lit("\n".join(f"{ending} {width} {exception}" for ending, width, exception in rules))
    table = hosts.sparkSession.range(1).select(F.explode(F.split(lines, "\n")).alias("line")).select(F.split("line", " ").alias("rule"))
    table = table.select(
        F.col("rule")[0].alias("ending"),
        F.struct(F.col("rule")[2].cast("boolean").alias("exception"), F.col("rule")[1].cast("int").alias("width")).alias("found"),
    )
    most = max((ending.count(".") + 1 for ending, _, _ in rules), default=1)
    site = F.regexp_replace("host", r"^[^@]*@|:\d*$|\.(?=:\d*$|$)", "")
    labels = F.split(site, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    endings = hosts.select("host", F.explode(F.array_distinct(F.array(*[last(F.lit(n)) for n in range(1, most + 1)]))).alias("ending"))
    widths = endings.join(table, "ending").groupBy("host").agg(F.max("found").alias("found"))
    width = F.coalesce("found.width", F.lit(1))
    return hosts.join(widths, "host", "left").withColumns({"suffix": last(width), "domain": last(width + 1)}).drop("found")


def _strength(children: DataFrame, most: float) -> float:
    """Prior observations that fit how much ``bad / n`` differs from the parents' share ``mean``."""
    n, k, p = F.col("n"), F.col("bad"), F.col("mean")
    spread = p * (1 - p)
    row = children.select(
        F.sum((k - n * p) ** 2 - n * spread).alias("excess"), F.sum(n * (n - 1) * spread).alias("scale")
    ).first()
    share = (row["excess"] or 0.0) / row["scale"] if row["scale"] else 0.0
    return min(most, max(1.0, 1 / share - 1)) if share > 0 else most


def host_posteriors(
    pages: DataFrame,
    max_strength: float = 1000.0,
    suffix_list: str | None = None,
) -> DataFrame:
    """(host, alpha, beta): the beta posterior of every host's share of bad pages.

    ``pages`` has ``host`` and ``bad`` (1, 0 or null for an unlabelled page).
    A host without labels gets its domain's estimate, a table without labels
    a share of one half.  ``suffix_list`` is the text of a public suffix list
    to use instead of the one beside this module.  Two numbers a level are all that reaches the driver.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = _with_domain(hosts, SUFFIX_LIST.read_text("utf-8") if suffix_list is None else suffix_list).checkpoint()
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    level = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    level = level.withColumn("mean", F.lit(((total["bad"] or 0) + 1.0) / ((total["n"] or 0) + 2.0)))
    for key in ("domain", "host"):
        parent = _posterior(level, max_strength)
        above = "suffix" if key == "domain" else "domain"
        parent = parent.select(above, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean"))
        below = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        level = (below if key == "domain" else hosts).join(parent, above)
    return _posterior(level, max_strength).select("host", "alpha", "beta")


def _posterior(level: DataFrame, most: float) -> DataFrame:
    m = _strength(level, most)
    return level.withColumns(
        {"alpha": m * F.col("mean") + F.col("bad"), "beta": m * (1 - F.col("mean")) + F.col("n") - F.col("bad")}
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    id_col: str = "page_id",
    url: str = "url",
    bad: str = "bad",
    threshold: float = 0.5,
    z: float = 1.645,
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, the ``rule`` that fits, ``verdict`` and the host's figures.

    The longest fitting rule decides (``rules`` is a policy list of up to some
    hundred entries, folded into one expression).  Other pages are blocked when
    ``mean - z * deviation`` of the host's posterior exceeds ``threshold``.
    A null URL or one without ``://`` has an empty host and path and shares the
    reputation of the empty host.  Repeated rows each get a verdict; other
    input columns are not returned.
    """
    rows = pages.select(
        pages[id_col].alias("page_id"),
        url_host(pages[url]).alias("host"),
        url_path(pages[url]).alias("path"),
        pages[bad].cast("int").alias("bad"),
    )
    odds = host_posteriors(rows.select("host", "bad"))
    a, b = F.col("alpha"), F.col("beta")
    mean = a / (a + b)
    bound = mean - z * F.sqrt(mean * (1 - mean) / (a + b + 1))
    fitting = F.coalesce(
        *[
            F.when(
                ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
            )
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))
        ],
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )
    return (
        rows.join(odds, "host", "left")
        .withColumn("fit", fitting)
        .select(
            "page_id",
            "host",
            "path",
            F.col("fit.rule").alias("rule"),
            F.coalesce("fit.verdict", F.when(bound > threshold, "block").otherwise("allow")).alias("verdict"),
            mean.alias("bad_share"),
            bound.alias("bad_share_bound"),
        )
    )
