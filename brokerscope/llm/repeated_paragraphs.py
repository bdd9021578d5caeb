"""Paragraphs that repeat, word for word or nearly, across documents.

A paragraph is a line of a text, or several neighbouring lines over which it
was wrapped, so the same passage is found whatever its line width.  Its set of word shingles gets a MinHash
signature, cut into bands whose number is tuned so that a pair at the threshold
collides with high probability.  Colliding paragraphs are compared exactly, and
linked ones form clusters of which one paragraph stays and the others go.

Equal runs of words share one identity from the start, so a passage with thousands
of copies enters the comparison once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerscope.llm.set_links import component_labels, shared_lists
from brokerscope.llm.shingles import joined_shingles, shingle_set

CHUNK = 1 << 20
SEEN = 1_000_000

SENTENCE_END = re.compile(r"[.!?:;|\u3002\uff01\uff1f][\"')\]\u201d\u00bb]*$")


def tuned_bands(percent: int, rows: int = 3, recall: float = 0.999) -> int:
    """Bands of ``rows`` values that make a pair at the threshold collide with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows))


def band_keys(shingles: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band for each text, whose hashes begin at ``first``: a hash of its minima under ``rows`` random functions."""
    seeds = np.random.default_rng(5).integers(1, 1 << 63, (2, bands * rows), dtype=np.uint64) | np.uint64(1)
    keys = np.empty((len(first), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(first), (band + 1) * 0x9E3779B97F4A7C15 % (1 << 64), np.uint64)
        for i in range(band * rows, (band + 1) * rows):
            mixed = shingles * seeds[0, i]
            mixed ^= mixed >> np.uint64(31)
            mixed *= seeds[1, i]
            mixed ^= mixed >> np.uint64(29)
            key = (key ^ np.minimum.reduceat(mixed, first)) * np.uint64(0xFF51AFD7ED558CCD)
            key ^= key >> np.uint64(32)
        keys[:, band] = key
    return keys.view(np.int64)


def _wrapped(lines: list[str]) -> list[bool]:
    """Of neighbouring lines without a blank one: whether each goes on in the next.

    The longest line shows the margin; a line goes on if the next word would have
    crossed it.  A single line of that length proves nothing, nor do breaks that
    mostly stand between sentences: those lines are paragraphs of their own.
    """
    margin = max(map(len, lines))
    full = [len(a) + 1 + len(b.split(None, 1)[0]) > margin for a, b in zip(lines, lines[1:])]
    begins = [b.lstrip()[0].isupper() and not a.isupper() for a, b in zip(lines, lines[1:])]
    inside = sum(f and not new and not SENTENCE_END.search(a) for f, new, a in zip(full, begins, lines))
    if 2 * inside <= sum(full) or sum(full) < min(2, len(full)):
        full = [False] * len(full)
    return [*full, False]


def _paragraphs(text: str | None, width: int) -> Iterator[tuple[int, int, int, str]]:
    """(first line, number of lines, number of words, text) of every paragraph of at least ``width`` words."""
    lines = [line.rstrip() for line in (text or "").split("\n")]
    at = 0
    for filled, block in groupby(lines, lambda line: bool(line.strip())):
        block = list(block)
        start = at
        for i, goes_on in enumerate(_wrapped(block) if filled else (), at):
            if not goes_on:
                paragraph = " ".join(lines[start : i + 1])
                if len(paragraph) >= 2 * width - 1 and (words := len(paragraph.encode().split())) >= width:
                    yield start, i + 1 - start, words, paragraph
                start = i + 1
        at += len(block)


def _chunks(paragraphs: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Neighbouring paragraphs that are hashed together; the last item of each is its text."""
    chunk, size = [], 0
    for paragraph in paragraphs:
        length = 4 * len(paragraph[-1]) + 1  # bytes at most
        if chunk and size + length > CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(paragraph)
        size += length
    if chunk:
        yield chunk


def _hashed(chunk: list[tuple], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingles, first shingle of each paragraph, identities) of one chunk; equal runs of words have one identity."""
    if len(chunk) > 1:
        return joined_shingles([p[-1] for p in chunk], np.array([p[-2] for p in chunk]), width)
    text = chunk[0][-1]  # perhaps longer than a segment
    identity = xxhash.xxh3_64_intdigest(b" ".join(text.encode().lower().split()))
    return shingle_set(text, width).view(np.uint64), np.array([0]), np.array([identity], np.uint64).view(np.int64)


def repeated_paragraphs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    recall: float = 0.999,
) -> DataFrame:
    """One row per paragraph that has a repeat: ``doc_id``, ``paragraph``, ``lines``, ``cluster``, ``copies``, ``kept``.

    ``paragraph`` is its first line (from 0) and ``lines`` their number.
    Two paragraphs repeat each other when the Jaccard similarity of their
    ``width``-word shingles is at least ``percent`` hundredths.  Of each cluster
    the paragraph with the smallest (doc_id, paragraph) stays.  Paragraphs
    of fewer than ``width`` words have no shingle and are left alone; null and
    empty texts have none, and an empty table gives no rows.  Repeated rows repeat
    their paragraphs, also under a null id, which comes first.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text].alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))  # ids may be null or repeated
    depth, bands = 3, tuned_bands(percent, 3, recall)

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ((k, d, *p) for k, d, body in zip(batch["key"], batch["doc_id"], batch["text"]) for p in _paragraphs(body, width))
            for chunk in _chunks(found):
                part = pd.DataFrame([p[:4] for p in chunk], columns=["key", "doc_id", "paragraph", "lines"])
                yield part.assign(doc_id=part["doc_id"].astype("Int64"), id=_hashed(chunk, width)[2])

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in _chunks(p for body in batch["text"] for p in _paragraphs(body, width)):
                hashes, first, ids = _hashed(chunk, width)
                keys = band_keys(hashes, first, bands, depth)
                new = np.array([i not in seen and not seen.add(i) for i in ids.tolist()])  # once a task is enough
                yield pd.DataFrame({"key": keys[new].reshape(-1), "id": np.repeat(ids[new], bands)})
                seen = set() if len(seen) > SEEN else seen

    signed = rows.mapInPandas(located, "key long, doc_id long, paragraph int, lines int, id long").checkpoint()
    # Most keys belong to a single paragraph.  Signing twice is cheaper than storing them all.
    entries = rows.select("text").mapInPandas(sign, "key long, id long")
    shared = entries.groupBy("key").count().where("count > 1")
    lists = shared_lists(entries.join(shared.select("key"), "key", "left_semi").distinct().checkpoint())
    wanted = signed.join(lists.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min(F.struct("key", "paragraph")).alias("at"))
    wanted = wanted.groupBy("at.key").agg(F.collect_list(F.struct("at.paragraph", "id")).alias("wanted"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                found = []
                for body, places in zip(batch["text"][i : i + 200], batch["wanted"][i : i + 200]):
                    ids = {p["paragraph"]: p["id"] for p in places}
                    found += [(ids[p[0]], shingle_set(p[-1], width)) for p in _paragraphs(body, width) if p[0] in ids]
                yield pd.DataFrame(found, columns=["id", "entries"])

    texts = rows.select("key", "text").dropDuplicates(["key"])
    sets = texts.join(wanted, "key").select("text", "wanted").mapInPandas(fetch, "id long, entries array<long>").checkpoint()
    labels = component_labels(lists, sets, percent)
    # Paragraphs without a repeat drop out before clusters are counted.
    same = signed.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "paragraph")).alias("first"))
    same = same.join(labels, "id", "left").where("n > 1 OR label IS NOT NULL").withColumn("cluster", F.coalesce("label", "id")).checkpoint()
    clusters = same.groupBy("cluster").agg(F.sum("n").alias("copies"), F.min("first").alias("first"))
    clusters = same.select("id", "cluster").join(clusters, "cluster")
    return signed.join(clusters, "id").select(
        "doc_id", "paragraph", "lines", "cluster", "copies", F.struct("doc_id", "paragraph").eqNullSafe(F.col("first")).alias("kept")
    )
