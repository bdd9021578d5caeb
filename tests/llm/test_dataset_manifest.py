"""The Merkle manifest against a tree built in one piece; all rows are made up for the test."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from brokerscope.llm.dataset_manifest import check_against_manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest int, received_text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[c] for c in COLUMNS[:-1]] + [text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Root of a tree, and per node what stands before and after it on each level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    paths[m].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["source"]].append(r)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    parts = []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        parts.append((members, *tree([leaf(r, r["text"]) for r in members])))
    root, outer = tree([subroot for _, subroot, _ in parts])
    for (members, subroot, paths), above in zip(parts, outer):
        for r, path in zip(members, paths):
            node = leaf(r, r["received_text"])
            for before, after in path + above:
                node = digest(before, node, after)
            proof = digest(*[a + b for a, b in path + above])
            yield r["doc_id"], leaf(r, r["text"]), subroot, root, proof, node, node == root


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_matches_a_tree_in_one_piece(spark, height):
    texts = [None, "", "ü\nb", "one\ntwo\n", "x" * 300_000]
    # One source holds most rows, another a single one; the columns tree and digest only share names with the operator's own.
    rows = [(i, "big" if i % 3 else f"s{i % 7}", None if i % 5 == 0 else "vi", i % 11, texts[i % 5], "t", i) for i in range(130)]
    rows += [(500, "lone", "en", 1, "a\nb", None, 1), (None, None, None, None, None, None, None), (900, "é", "en", 3, "a", "t", 2), (900, "é", "en", 3, "a", "t", 2)]
    rows = [(*r, r[4].replace("\n", "") if r[4] and r[6] % 2 else r[4]) for r in rows]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = check_against_manifest(docs, received={"text": "received_text"}, height=height)
    named = [dict(zip(SCHEMA.replace(",", "").split()[::2], r)) for r in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(named)))


def test_untouched_rows_are_verified_and_an_empty_table_has_none(spark):
    docs = spark.createDataFrame([(i, None, None, 1, "a") for i in range(9)], "doc_id long, source string, lang string, n_chars long, text string")
    assert check_against_manifest(docs).where("verified").count() == 9
    assert check_against_manifest(docs.where(F.lit(False))).count() == 0
