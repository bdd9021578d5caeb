"""Text preparation against brute-force versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from brokerscope.llm import byte_tokens, packing, web_archive
from brokerscope.llm.host_reputation import UrlRule, host_posteriors, judge_urls
from brokerscope.llm.licences import NOTICES, scan_licences
from brokerscope.llm.line_quality import clean_lines, cleaned_documents
from brokerscope.llm.near_duplicates import near_duplicate_groups
from brokerscope.llm.repeated_paragraphs import repeated_paragraphs
from brokerscope.llm.repeated_text import remove_repeated_text
from brokerscope.llm.shared_passages import shared_passages
from brokerscope.llm.vector_search import _closest, nearest_neighbours

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = [a + b for a in ("ra", "to", "li", "Mé", "su") for b in ("n", "k", "st", "ve", "ß", "")]


def sentence(rng, words):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, junk, nulls, empty and very long texts."""
    rng = random.Random(4)
    base = ["\n".join(sentence(rng, rng.randrange(20, 60)) for _ in range(3)) for _ in range(25)]
    passage = sentence(rng, 60)
    near = [base[0].replace(" ", " x ", n) for n in (1, 2, 4)] + [base[1] + " end", base[1].upper()]
    junk = ["a | b | c | d", "buy### now$$$ all*** " * 20, "The " * 200, " \t\n", "", None, None, "one two"]
    return base + base[:5] + near + [b + "\n" + passage for b in base[5:12]] + junk + [sentence(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "words", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lines string, id int").repartition(5)


def test_line_quality_counts(docs, texts):
    got = {r.document.doc_id: r for r in clean_lines(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        grams = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        times = Counter(grams)
        repeated = {k for j, g in enumerate(grams) if times[g] > 1 for k in range(j, j + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert got[0].kept and got[0].clean_text == texts[0]
    assert {r.document.doc_id for r in cleaned_documents(docs).collect()} == {i for i, r in got.items() if r.kept}


def test_failing_lines_go(spark):
    text = "\n".join(["Home | News | Contact", *[sentence(random.Random(n), 30) for n in range(4)], "We use cookies here."])
    row = clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row.kept and row.clean_text == "\n".join(text.split("\n")[1:5])


def test_punctuation_of_other_scripts(spark):
    """Made-up sentences: a danda ends a sentence as a full stop does, and Thai needs no mark at all."""
    hindi = "यह एक साधारण वाक्य है जो बिना किसी लैटिन चिह्न के लिखा गया है और काफी लंबा भी है ताकि नियम लागू हो।"
    thai = "นี่คือประโยคธรรมดาที่เขียนโดยไม่มีเครื่องหมายวรรคตอนใดๆ และยาวพอที่จะทำให้กฎนี้มีผลบังคับใช้กับบรรทัดนี้ได้จริง"
    tags = "home news sport weather travel business culture music film books games jobs cars homes"
    rows = [(0, "\n".join([hindi] * 6)), (1, thai), (2, tags)]
    got = clean_lines(spark.createDataFrame(rows, "doc_id long, text string"), max_repeat_percent=100)
    assert {r.document.doc_id: r.lost_chars for r in got.collect()} == {0: 0, 1: 0, 2: len(tags)}


def components(sets, percent):
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: find(i) for i in sets}


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[j : j + width]) for j in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups(docs, texts, width, percent):
    sets = {i: shingles(t, width) for i, t in enumerate(texts)}
    expected = components(sets, percent)
    got = near_duplicate_groups(docs, width=width, percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), c, i == c) for i, c in expected.items()
    }


def test_many_near_copies_form_one_group(spark):
    rng = random.Random(8)
    words = [f"w{n}" for n in range(150)]
    rows = []
    for i in range(400):
        changed = list(words)
        changed[rng.randrange(150)] = f"x{i}"
        rows.append((i, " ".join(changed)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    assert got.where("component_id = 0").count() == 400


def test_repeated_paragraphs(docs, texts):
    lines = {(i, n): shingles(x, 5) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if len(WORD.findall(x)) >= 5}
    groups = defaultdict(list)
    for place, first in components(lines, 80).items():
        groups[first].append(place)
    expected = {(*p, len(g), p == min(g)) for g in groups.values() if len(g) > 1 for p in g}
    got = repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.paragraph, r.copies, r.kept) for r in got} == expected


def test_near_copies_under_null_ids(spark):
    """Made-up paragraphs; two near copies and an exact one, all but one without an id."""
    words = [f"word{i}" for i in range(40)]
    near = " ".join([*words[:39], "other"])
    rows = [(None, " ".join(words)), (None, near), (7, near.upper()), (8, " ".join(reversed(words))), (9, None), (9, "")]
    got = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.copies) for r in got) == [(0, 3), (0, 3), (7, 3)] and len({r.cluster for r in got}) == 1


def test_pipeline_keeps_texts_with_null_or_shared_ids(spark):
    rng = random.Random(9)
    a, b, c, d, e = (sentence(rng, 80) for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (8, e), (3, e + " end"), (None, e), (7, d)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_text):
        docs = stage(spark, docs, "").checkpoint()
        assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter([(None, a), (None, b), (7, c), (7, d), (3, e + " end")])
    assert Counter(r.doc_id for r in corpus_pipeline.pack(spark, docs, "").collect()) == {None: 2, 7: 2, 3: 1}


def test_passages_wrapped_at_other_widths(spark):
    rng = random.Random(6)
    passage, other = sentence(rng, 120), [sentence(rng, 40) for _ in range(3)]
    short = "Only these six words occur twice."
    rows = [
        (1, "\n".join([other[0], "", *textwrap.wrap(passage, 78), "", other[1]])),
        (2, "\n".join(textwrap.wrap(passage, 60))),
        (3, passage + "\n" + short),
        (4, other[2] + "\n" + short),
    ]
    got = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.paragraph, r.lines, r.copies) for r in got}
    wide, narrow = (len(textwrap.wrap(passage, n)) for n in (78, 60))
    assert found == {(1, 2, wide, 3), (2, 0, narrow, 3), (3, 0, 1, 3), (3, 1, 1, 2), (4, 1, 1, 2)}


def test_passages_inside_other_paragraphs(spark):
    """Made-up texts: 50 shared words amid other words of longer paragraphs, broken into lines at other places."""
    rng = random.Random(8)
    own = [[f"w{rng.randrange(10**6)}" for _ in range(200)] for _ in range(5)]
    passage = [f"p{rng.randrange(10**6)}" for _ in range(50)]
    split = "\n".join([" ".join(own[1][:90] + passage[:20]), " ".join(passage[20:] + own[1][90:])])
    rows = [(4, " ".join(own[0][:70] + passage + own[0][70:])), (None, split), (2, " ".join(own[2] + passage[:24])), (3, " ".join(own[3])), (3, " ".join(own[3])), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = shared_passages(docs).collect()
    assert {(r.doc_id, r.copies, r.kept) for r in got} == {(4, 2, False), (None, 2, True)} and len({r.cluster for r in got}) == 1
    assert len(got) == 2 and not {4, None} & {r.doc_id for r in repeated_paragraphs(docs).collect()}


def test_repeated_text(docs, texts):
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    times = Counter(b[j : j + 200] for b in data.values() for j in range(len(b) - 199))
    got = {r.doc_id: r for r in remove_repeated_text(docs).collect()}
    for i, b in data.items():
        gone = bytearray(len(b))
        for j in range(len(b) - 199):
            if times[b[j : j + 200]] > 1:
                gone[j : j + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == (kept, sum(gone), spans)


def test_token_boundaries_and_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_tokens.read_ranks(path), special_tokens={})
    rng = random.Random(2)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "\xa0", "é", "1", "½", "!", "日", "😀", "́", "'S", "<|endoftext|>", "\x1c"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(2000)]
    ids, offsets, first = byte_tokens.encode_texts(texts, path)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [library.encode_ordinary(t) for t in texts]
    data, begins = byte_tokens.decode_tokens(ids, offsets, first, path)
    assert [data[a:b].decode() for a, b in zip(begins, begins[1:])] == texts


def test_documents_through_tokens_and_back(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_tokens.read_ranks(path), special_tokens={})
    got = {r.doc_id: r for r in byte_tokens.token_digests(docs, path).collect()}
    back = {r.doc_id: r for r in byte_tokens.decode_documents(byte_tokens.encode_documents(docs, path), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert (back[i].ids, bytes(back[i].decoded)) == (ids, (text or "").encode())
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_pieces(packing.tokenised_pieces(docs, path, 512, with_ids=True), 512).collect()
    tokenizer, found, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(found[p.doc_id])
        found[p.doc_id] += p.ids
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert found[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= sum(p.length for p in pieces) / 512 * 1.1 + 1


def test_pieces_without_ids_spread_over_all_buckets(spark):
    pieces = spark.range(1000).selectExpr("IF(id < 500, NULL, id) AS doc_id", "0 AS piece", "1L + id % 60 AS length").checkpoint()
    got = packing.pack_pieces(pieces, 64, bucket_pieces=100).collect()
    assert len(got) == 1000 and len({r.sequence_id % 10 for r in got if r.doc_id is None}) == 10


def test_archives_round_trip_and_salvage(spark, tmp_path):
    long = "<p>ü</p>" * 300
    rows = [(1, "http://a.example/1", long), (2, "http://a.example/2", long), (3, None, None), (4, "x", "short"), (5, "y", "short")]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    got = {r.page_id: r for r in web_archive.read_archives(spark, str(tmp_path / "w"), with_payload=True).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert (got[1].record_type, got[1].refers_to, got[2].record_type) == ("revisit", 2, "response")

    records = [web_archive.warc_record(i, "u", b"x" * i * 50, hashlib.sha1(b"x" * i * 50).digest(), None, "2020-01-01T00:00:00Z") for i in range(6)]
    for pack in (web_archive.gzip_member, bytes):  # archives damaged on purpose
        parts = [pack(r) for r in records]
        parts[2] = parts[2][:-30] + b"????" + parts[2][-26:]
        parts[4] = parts[4][:-20]
        read = list(web_archive.read_records(b"".join(parts)))
        assert [r["page_id"] for _, _, r in read if r] == [0, 1, 3, 5]
        assert sum(n for _, n, _ in read) == sum(map(len, parts)) and sum(r is None for _, _, r in read) == 2


def test_records_that_share_a_member():
    """Archives made up for the test: three records in one gzip member, then with the middle one damaged."""
    one = [web_archive.warc_record(i, "u", b"x" * 90, hashlib.sha1(b"x" * 90).digest(), None, "2020-01-01T00:00:00Z") for i in range(3)]
    alone, after = web_archive.gzip_member(one[0]), web_archive.gzip_member(one[1])
    shared = web_archive.gzip_member(b"".join(one))
    read = list(web_archive.read_records(alone + shared + after))
    assert [r["page_id"] for _, _, r in read] == [0, 0, 1, 2, 1] and {n for _, n, _ in read[1:4]} == {len(shared)}
    one[1] = one[1].replace(b"xxx", b"yyy", 1)
    read = list(web_archive.read_records(web_archive.gzip_member(b"".join(one)) + after))
    assert [r and r["page_id"] for _, _, r in read] == [0, None, 2, 1]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] * 16), (3400, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in sorted(nearest_neighbours(table, F.col("id") % 100 == 0).collect()):
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 100):
        d = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(3000), d)) if i != q][:10]
        hits += len(set(true) & {i for i, _ in got[q]})
        assert all(abs(s - d[i]) < 1e-9 for i, s in got[q]) and len(got[q]) == 10
    assert set(got) == set(range(0, 3000, 100)) and hits >= 0.9 * 300


def test_nearest_rows_of_a_block_are_exact():
    """Long vectors that lie close together, ties, and vectors whose squares overflow."""
    rng = np.random.default_rng(8)
    near = 1e6 + rng.normal(size=(500, 8)) * 1e-3
    for rows in (near, np.repeat(rng.normal(size=(50, 8)), 4, axis=0), near * 1e190, near[:5]):
        ids = rng.permutation(len(rows))
        q, n, d = _closest(rows[:300], rows, ids, 11)
        for i in range(min(300, len(rows))):
            with np.errstate(over="ignore"):
                true = np.sqrt(((rows - rows[i]) ** 2).sum(axis=1))
            assert n[q == i].tolist() == np.lexsort((ids, true))[:11].tolist() and (d[q == i] == true[n[q == i]]).all()


def test_url_rules_and_reputation(spark):
    rows = [(n, f"https://spam.bad.example/{n}", 1) for n in range(60)] + [(100 + n, f"http://good.example/{n}#x", 0) for n in range(60)]
    rows += [(200, "http://SPAM.bad.example/new", None), (201, "http://good.example", None), (202, None, None), (203, "no scheme", None)]
    rows += [(204, "http://www.shop.test/en/1?q", None), (205, "http://shop.test/fr", None)]
    rules = [UrlRule("block", "shop.test", "/"), UrlRule("allow", "www.shop.test", "/en/")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad int"), rules).collect()}
    assert [got[i].verdict for i in (200, 201, 204, 205)] == ["block", "allow", "allow", "block"]
    assert (got[204].rule, got[205].rule, got[200].rule) == ("www.shop.test/en/", "shop.test/", None)
    assert (got[202].host, got[202].path, got[203].host, got[200].host) == ("", "", "", "spam.bad.example")


def test_sites_under_a_country_suffix_are_apart(spark):
    rows = [(f"{name}.{suffix}", bad) for suffix in ("com.mx", "co.za", "x.ck") for name, bad in (("a.bad", 1), ("good", 0)) for _ in range(60)]
    rows += [(f"new.{name}.{suffix}", None) for suffix in ("com.mx", "co.za", "x.ck") for name in ("bad", "good")]
    share = {r.host: r.alpha / (r.alpha + r.beta) for r in host_posteriors(spark.createDataFrame(rows, "host string, bad int")).collect()}
    for suffix in ("com.mx", "co.za", "x.ck"):
        assert share[f"new.bad.{suffix}"] > 0.8 and share[f"new.good.{suffix}"] < 0.2


def test_licence_notices(spark):
    text = "Hello.\nLicensed under the Apache License, Version 2.0.\nA driving licence is needed.\nReleased under the MIT Licence."
    got = scan_licences(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.line, r.licence, r.differences) for r in got if r.line == 2] == [(1, 2, "Apache-2.0", [])]
    assert 3 not in {r.line for r in got}


def test_usual_wrapped_and_reworded_notices(spark):
    gpl = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    mit, bsd = NOTICES["MIT"][-1], NOTICES["BSD-3-Clause"][-1]
    expected = {
        "Licensed under the MIT License": "MIT",
        "MIT License": "MIT",
        gpl: "GPL-3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "\n".join(textwrap.wrap(mit, 60)): "MIT",
        "# " + "\n# ".join(textwrap.wrap(bsd, 78)): "BSD-3-Clause",
        " * " + "\n * ".join(textwrap.wrap(gpl.replace("program", "library").replace("version 3", "version 2"), 70)): "GPL-2.0",
        "Licensed under the Apache License, Version 1.0.": None,
        "A driving licence is needed.": None,
    }
    rows = [(i, f"Made-up text.\n{t}\nMore of it.") for i, t in enumerate(expected)]
    got = {r.doc_id: (r.line, r.licence) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (2, name) for i, name in enumerate(expected.values()) if name}


def test_verbatim_notices_among_other_words(spark):
    lines = {  # made-up prose in which many similar notices save about as many bytes
        "CC-BY-3.0": "| ciónesción | Cojami. | Ciónci | gaosado | asadoqueos Licensed under CC BY 3.0. | esmentementedo | mentear | menteesbo | quequemente | Ciónez",
        "CC-BY-4.0": "Licensed under CC BY 4.0. work is licensed under the GNU General Public License, version 3. Una esmi tara. De cióndo ueasga.",
        "CC-BY-SA-4.0": "Public License, version 3. Una esmi tara. De cióndo ueasga. Ciónrrciónque miuees Licensed under CC BY-SA 4.0.",
    }
    got = scan_licences(spark.createDataFrame([(1, "\n".join(lines.values()))], "doc_id long, text string")).where("size(differences) = 0")
    assert {(i + 1, name) for i, name in enumerate(lines)} <= {(r.line, r.licence) for r in got.collect()}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for job in (near_duplicate_groups, repeated_paragraphs, remove_repeated_text, clean_lines, scan_licences, lambda d: packing.pack_documents(d, path)):
        assert job(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_neighbours(vectors, F.col("id") % 100 == 0).count() == 0
