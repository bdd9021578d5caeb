"""SimHash groups against all pairs; the texts are made up for the test."""

import random
import re

import pytest
import xxhash

from brokerscope.llm import close_fingerprints
from brokerscope.llm.close_fingerprints import close_pairs, comparison_lists, similar_fingerprint_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text, width=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(codes):
    """Smallest id that links of at most four bits lead to, by comparing all pairs."""
    root = {i: i for i in codes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in codes:
        for b in codes:
            if a < b and (codes[a] ^ codes[b]).bit_count() <= 4:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in codes}


def test_groups_of_texts(spark):
    rng = random.Random(3)
    words = [f"w{n}É" for n in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 300))) for _ in range(60)]
    texts += [t + " end" for t in texts[:30]] + [t.upper() for t in texts[:9]] + texts[:20]
    texts += [None, "", " \t\r\n", "One", "one two", " ".join(rng.choices(words, k=150_000))]
    rows = [(i, t, "c", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string, id int").repartition(4)
    codes = {i: fingerprint(t) for i, t in enumerate(texts)}
    found = groups(codes)
    assert {tuple(r) for r in similar_fingerprint_groups(docs).collect()} == {(i, f"{codes[i]:016x}", found[i]) for i in codes}
    assert similar_fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [2000, 20])
def test_close_fingerprints_are_linked_in_lists_of_any_length(spark, monkeypatch, longest):
    monkeypatch.setattr(close_fingerprints, "LONG_LIST", longest)
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    # Many fingerprints around one, most of which share four bytes with it, and strangers.
    codes = {centre ^ sum(1 << b for b in rng.sample(range(16), rng.randrange(9))) for _ in range(200)}
    codes |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(12))) for _ in range(300)}
    codes |= {rng.getrandbits(64) for _ in range(200)}
    signed = {c - (c >> 63 << 64) for c in codes}
    lists = comparison_lists(spark.createDataFrame([(c,) for c in signed], "code long")).toPandas()
    links = close_pairs(lists)
    root = {c: c for c in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links.itertuples(index=False):
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    expected = groups({c: c % (1 << 64) for c in signed})
    assert {c: find(c) for c in signed} == expected
    assert len(set(expected.values())) < len(signed) - 250


def test_rows_without_an_id_are_linked_but_name_no_group(spark):
    got = similar_fingerprint_groups(spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, "c")], "doc_id long, text string"))
    assert sorted((r.doc_id is None, r.component_id is None) for r in got.collect()) == [(False, False)] * 2 + [(True, False), (True, True)]
