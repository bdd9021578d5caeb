"""Repeated rows, clashing columns, empty tables and long texts, against plain versions of the jobs."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from brokerscope.llm import web_archive
from brokerscope.llm.byte_tokens import token_digests
from brokerscope.llm.host_reputation import UrlRule, judge_urls
from brokerscope.llm.licences import scan_licences
from brokerscope.llm.line_quality import clean_lines
from brokerscope.llm.packing import pack_documents
from brokerscope.llm.vector_search import nearest_neighbours

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", None, "Hello, world!  It's 2020.\n\n\tđường phố", "a" * 5000, "Wörter und Zahlen 12 345. " * 3000, "  \n ", "नमस्ते 你好 😀"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_archives_of_repeated_and_long_pages(spark, tmp_path):
    long, longer = "é" * 500, "<p>x</p>\n" * 300_000
    rows = [(1, "u", long), (2, "u", long), (2, "u", long), (3, None, longer), (None, "u", longer), (5, "u", "é" * 499), (6, "u", "é" * 499), (7, "u", None)]
    pages = spark.createDataFrame([(*r, "x", 9, "y") for r in rows], "page_id long, url string, html string, payload string, refers_to int, content string")
    web_archive.write_archives(pages, str(tmp_path / "w"))
    largest = {}
    for i, _, html in rows:
        largest[html] = max(largest.get(html, -1), -1 if i is None else i)
    want = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        to = largest[html] if len(data) >= 1000 and i != largest[html] else None
        want[i, len(data), hashlib.sha1(data).hexdigest(), "response" if to is None else "revisit", to] += 1
    got = web_archive.read_archives(spark, str(tmp_path / "w")).where("status = 'record'")
    assert Counter(map(tuple, got.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())) == want


def test_archives_of_no_pages(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert web_archive.read_archives(spark, str(tmp_path / "w")).count() == 0


def _bad_shares(pages):
    """Mean of every host's posterior; the hosts have two labels more than their suffix of one."""
    levels = [Counter(), Counter(), Counter()]  # suffix, domain, host
    bad = [Counter(), Counter(), Counter()]
    for host, label in pages:
        names = host.split(".")
        for level in range(3):
            key = ".".join(names[2 - level :])
            levels[level][key] += label is not None
            bad[level][key] += label or 0
    mean = {"": (sum(bad[0].values()) + 1) / (sum(levels[0].values()) + 2)}
    for level in range(3):
        above = {k: mean["" if level == 0 else k.split(".", 1)[1]] for k in levels[level]}
        n, k = levels[level], bad[level]
        excess = sum((k[h] - n[h] * p) ** 2 - n[h] * p * (1 - p) for h, p in above.items())
        scale = sum(n[h] * (n[h] - 1) * p * (1 - p) for h, p in above.items())
        share = excess / scale if scale else 0
        m = min(1000, max(1, 1 / share - 1)) if share > 0 else 1000
        mean = {h: (m * p + k[h]) / (m + n[h]) for h, p in above.items()}
    return mean


def test_reputation_with_repeated_rows_and_clashing_columns(spark):
    rng = random.Random(2)
    sites = [(f"{h}.{d}.{s}", rng.random()) for s in ("com", "org") for d in ("one", "two", "three") for h in ("a", "b", "www")]
    pages = [(host, rng.choice([None, int(rng.random() < share)])) for host, share in sites for _ in range(rng.randrange(1, 40))]
    rows = [(i // 2, f"https://{host}/p", label, "x", "y", 1, "z") for i, (host, label) in enumerate(pages)]
    columns = "page_id long, url string, bad int, host string, path string, n int, suffix string"
    got = judge_urls(spark.createDataFrame(rows, columns), [UrlRule("block", "x.test", "/")]).collect()
    want = _bad_shares(pages)
    assert Counter((r.page_id, r.host) for r in got) == Counter((i // 2, host) for i, (host, _) in enumerate(pages))
    assert {r.host: r.bad_share for r in got} == {host: pytest.approx(want[host]) for host, _ in pages}
    assert judge_urls(spark.createDataFrame([], columns), [UrlRule("block", "x.test", "/")]).count() == 0


def test_neighbours_among_repeated_rows(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(0, 3, size=(300, 4)).astype(float) + 1  # many ties
    rows = [(i, v.tolist(), "a", 1, 2) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:100], "vec_id long, embedding array<double>, id string, leaf int, key int")
    got = defaultdict(list)
    for r in sorted(nearest_neighbours(table, F.col("id") % 50 == 0).collect()):
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 300, 50):
        d = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        assert got[q] == [(i, pytest.approx(d[i])) for i in np.lexsort((np.arange(300), d)) if i != q][:10]


def _differences(a, b):
    """Words to leave out or put in between two lists."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(above[j - 1] if x == y else 1 + min(above[j], row[-1]))
    return row[-1]


def test_licences_are_those_of_every_stretch_of_words(spark):
    """Notices made up for the test, some reworded, in texts with the same words."""
    rng = random.Random(6)
    templates = {"A": ("anyone may copy this work for free and share it here",), "B": ("all rights stay with us until further notice is given today",)}
    texts = []
    for i in range(120):
        words = rng.choice(list(templates.values()))[0].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["big", "copy", "today", "may"])
        filler = [rng.choice(["big", "share", "given", "us", "anyone", "tree"]) for _ in range(12)]
        texts.append(" ".join(filler[:6] + words + filler[6:]))
    texts.append("tree " * 200_000 + templates["A"][0])
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = scan_licences(spark.createDataFrame(rows + rows, "doc_id long, text string, licence string, line int"), templates=templates, max_difference=0.2)
    want = Counter()
    for i, text in enumerate(texts):
        words = text.split()[-40:]
        for name, (template,) in templates.items():
            wanted = template.split()
            most = int(0.2 * len(wanted))
            stretches = (words[s : s + n] for s in range(len(words)) for n in range(len(wanted) - most, len(wanted) + most + 1))
            if min(_differences(wanted, s) for s in stretches) <= most:
                want[i, name] = 2
    assert 20 < len(want) < 121 and Counter((r.doc_id, r.licence) for r in got.collect()) == want


@pytest.fixture(scope="module")
def repeated(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows, "doc_id long, text string, ids string, length int")


def test_token_ids(repeated):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    want = Counter()
    for i, text in enumerate(TEXTS):
        ids = plain.encode_ordinary(text or "")
        want[i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] = 2
    got = token_digests(repeated, path).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert Counter(map(tuple, got.collect())) == want


def test_packed_ids(repeated):
    path = tokenizer_file("word_bpe_49k.json")
    plain, want = Tokenizer.from_file(path), Counter()
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 4096):
            piece = np.array(ids[start : start + 4096], "<u4")
            want[i, start // 4096, start, len(piece), zlib.crc32(piece.tobytes())] = 2
    rows = pack_documents(repeated, path).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096


def test_quality_of_repeated_rows(repeated):
    got = Counter((r.document.doc_id, r.n_words) for r in clean_lines(repeated).collect())
    assert {i for i, _ in got} == set(range(len(TEXTS))) and set(got.values()) == {2}
