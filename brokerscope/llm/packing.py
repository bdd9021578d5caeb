"""Packing of token sequences into training sequences of a fixed length.

Documents are turned into token ids, ended by an end mark, cut only where they
are longer than a sequence, and packed by the sum-of-squares rule: a piece goes
where the squared counts of open sequences per remaining gap add up to the
least.  That keeps all kinds of gaps in stock and leaves few of them at the end.

Pieces are dealt at random into buckets of bounded size, each packed by one
task.  A bucket leaves a handful of sequences unfilled, about one in a thousand.
"""

from __future__ import annotations

import json
import math
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BUCKET_PIECES = 100_000
CACHED_WORDS = 500_000


def _byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(0x100) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def _pair_merger(path: str) -> tiktoken.Encoding:
    """The vocabulary as ranks for tiktoken, with the byte FF, absent from UTF-8, for a word's end.

    Tokens are numbered in the order of their merges, and those of a byte with a
    word end come before all merges, so the lowest rank is the next merge here too.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters, suffix = _byte_letters(), model["end_of_word_suffix"]
    tokens = ((t.removesuffix(suffix), t.endswith(suffix), i) for t, i in model["vocab"].items() if t[:2] != "<|")
    ranks = {bytes(letters[c] for c in word) + b"\xff" * end: i for word, end, i in tokens}
    return tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={})


class WordCache:
    """Token ids of white-space-separated words as little-endian unsigned 32-bit bytes.

    Fits the word BPE with word ends, which drops white space and ignores case:
    the ids of a text are those of its words in a row.  Words of Latin letters
    go straight to pair merging, all others through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merger = _pair_merger(path)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> list[int]:
        text = word.decode().lower()
        tail = text[-1:] if text[-1:] in (".", ",") else ""
        core = text.removesuffix(tail)
        if core.isalpha() and max(core) < "\u0250" and unicodedata.is_normalized("NFC", core):
            return self.merger._encode_single_piece(core.encode() + b"\xff") + (list(self._one(tail)) if tail else [])
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids

    @lru_cache(2)
    def _one(self, mark: str) -> tuple[int, ...]:
        return tuple(self.tokenizer.encode(mark, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        words, known = text.encode().lower().split(), self.known
        if missing := [w for w in set(words) if w not in known]:
            if len(known) + len(missing) > CACHED_WORDS:
                known.clear()
                missing = set(words)
            for w in missing:
                known[w] = array("I", self._ids(w)).tobytes()
        return b"".join(map(known.__getitem__, words))


@lru_cache(2)
def _word_cache(path: str) -> WordCache:
    return WordCache(path)


def tokenised_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A null or empty text is the end mark alone.  Only documents longer than
    ``length`` are cut.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = _word_cache(tokenizer_path)
        for batch in batches:
            found = []
            for doc, body in zip(batch["doc_id"], batch["text"]):
                ids = cache.encode(body) + end
                for i, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    row = (doc, i, at // 4, len(part) // 4, zlib.crc32(part))
                    found.append((*row, np.frombuffer(part, "<u4")) if with_ids else row)
                if len(found) > 5000:
                    yield pd.DataFrame(found, columns=names)
                    found = []
            yield pd.DataFrame(found, columns=names)

    return rows.mapInPandas(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sum-of-squares packing in the given order: (sequence, offset) of each length and the number of sequences."""
    counts = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by remaining gap
    stock: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Half the change of the sum of squares for each gap from ``size`` to ``capacity``.
        change = counts[: capacity + 1 - size] - counts[size:] + 1.0
        change[0] = 0.5 - counts[size]  # a full sequence is no longer open
        change[counts[size:] == 0] = np.inf
        change[-1] = counts[capacity - size] + 0.5 if size < capacity else 0  # a new sequence
        gap = size + int(change.argmin())
        if gap == capacity:
            number, opened = opened, opened + 1
        else:
            number = stock[gap].pop()
            counts[gap] -= 1
        if gap > size:
            stock[gap - size].append(number)
            counts[gap - size] += 1
        sequence[i], offset[i] = number, capacity - gap
    return sequence, offset, opened


def pack_pieces(pieces: DataFrame, capacity: int = 4096, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    ``pieces`` should be stored, so that a repeated task deals its rows out alike.
    Each bucket is packed in random and in falling order of length and keeps
    the result with fewer sequences.  Offsets in a sequence are gapless from 0.
    Input columns named like the added ones or ``bucket`` are replaced.
    """
    buckets = max(1, math.ceil(pieces.count() / bucket_pieces))
    keep = [c for c in pieces.columns if c not in ("sequence_id", "offset", "bucket")]
    bucket = F.floor(F.rand(17) * buckets)  # not by id, which may be null in very many rows
    schema = pieces.select(*keep).schema.add("sequence_id", "long").add("offset", "long")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="bucket").sort_values(["doc_id", "piece"], ignore_index=True)
        shuffled = np.random.default_rng(0).permutation(len(rows))
        falling = np.argsort(-rows["length"].to_numpy(), kind="stable")
        tried = [(*pack_lengths(rows["length"].to_numpy()[order], capacity), order) for order in (shuffled, falling)]
        sequence, offset, _, order = min(tried, key=lambda t: t[2])
        return rows.iloc[order].assign(sequence_id=sequence * buckets + key[0], offset=offset)

    return pieces.select(*keep, bucket.alias("bucket")).groupBy("bucket").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Tokenise, cut and pack whole documents; the pieces are written once to the shared folder."""
    return pack_pieces(tokenised_pieces(docs, tokenizer_path, capacity).checkpoint(), capacity)
