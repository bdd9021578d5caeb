"""Byte-level BPE encoding and decoding of whole texts, without regular expressions.

Pre-tokenisation works on arrays of code-point classes.  Reading a character is
a function from scanner states to scanner states, and such functions compose
associatively, so a prefix scan over blocks gives the state before every
character at once, and with it the token boundaries.  The resulting slices go
through a cache to byte-pair merging.  Tokens keep their byte offsets; decoding
puts each token's bytes back at its place in one gather.

The boundaries are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Classes of characters.  A white-space character is LAST when a character that
# is not white space follows.  SHORT and LONG are apostrophes followed by one of
# s, t, m, d or by re, ve, ll.
LETTER, NUMBER, OTHER, SPACE, SPACE_LAST, BLANK, BLANK_LAST, SHORT, LONG, STOP = range(10)
# States: at a token start, in a run, after a space that joins the next run, in
# white space, one or two letters before the end of a contraction.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOIN, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
TEXT_END = "\ud800"  # never part of a valid text
BLOCK = 256
CHUNK_CHARS = 1_000_000
CACHED_SLICES = 200_000
CACHED_CHARS = 32  # longer slices seldom come again


def _step(state: int, kind: int) -> tuple[int, bool]:
    """State after a character and whether a token starts at it."""
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}
    if state in (ONE_LEFT, TWO_LEFT) and kind == LETTER:
        return (START if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT, LONG):
        if state in (JOIN, IN_OTHERS):
            return IN_OTHERS, False
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    if kind in runs:
        return runs[kind], state not in (JOIN, runs[kind])
    if kind in (SPACE, BLANK):
        return IN_BLANKS, state != IN_BLANKS
    return (JOIN if kind == SPACE_LAST else START), True


@lru_cache(1)
def _scanner() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(function of each class, composition table, state each function gives, boundary by state and class)."""
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(10)]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    of_class = [known[f] for f in functions]
    table: dict[tuple[int, int], int] = {}
    size = 0
    while size < len(functions):  # until composing finds no new function
        size = len(functions)
        for i in range(size):
            for j in range(size):
                if (i, j) not in table:
                    both = tuple(functions[j][s] for s in functions[i])
                    if both not in known:
                        known[both] = len(functions)
                        functions.append(both)
                    table[i, j] = known[both]
    compose = np.array([[table[i, j] for j in range(size)] for i in range(size)], dtype=np.uint8)
    starts = np.array([[_step(s, k)[1] for k in range(10)] for s in range(8)])
    return np.array(of_class, dtype=np.uint8), compose, np.array(functions, dtype=np.uint8), starts


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, other, space or blank."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    table[list(WHITE_SPACE)] = BLANK
    table[0x20] = SPACE
    table[ord(TEXT_END)] = STOP
    return table


def _prefix(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of the functions up to and including each place, by blocks."""
    n = len(functions)
    if n <= 1:
        return functions
    width = min(BLOCK, n)
    blocks = -(-n // width)
    grid = np.zeros(blocks * width, dtype=np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(blocks, width).T)
    for i in range(1, width):
        grid[i] = compose[grid[i - 1], grid[i]]
    if blocks > 1:
        before = _prefix(grid[-1, :-1].copy(), compose)
        grid[:, 1:] = compose[before[None, :], grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def token_starts(text: str) -> np.ndarray:
    """Places in ``text`` where a pre-token starts; each TEXT_END counts as one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(codes):
        return np.empty(0, dtype=np.int64)
    kinds = _classes()[codes]
    white = (kinds == SPACE) | (kinds == BLANK)
    kinds[:-1][white[:-1] & ~white[1:] & (kinds[1:] != STOP)] += 1
    marks = np.flatnonzero(codes == ord("'"))
    ahead = np.append(codes, [0, 0])
    first, second = ahead[marks + 1], ahead[marks + 2]
    pairs = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    kinds[marks[pairs]] = LONG
    kinds[marks[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    of_class, compose, functions, starts = _scanner()
    after = functions[_prefix(of_class[kinds], compose), START]
    return np.flatnonzero(starts[np.concatenate(([START], after[:-1])), kinds])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (a base64 token and its rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class SliceCache(dict):
    """Token ids by pre-token; a miss is merged pair by pair.  Starts afresh when full."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merging = tiktoken.Encoding("ranks", pat_str=".", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = () if piece == TEXT_END else tuple(self.merging._encode_single_piece(piece))
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_SLICES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(2)
def _vocabulary(path: str) -> tuple[SliceCache, np.ndarray, np.ndarray]:
    """(cache, all tokens' bytes in a row, start of each id in them), once per worker."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    starts = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
    return SliceCache(ranks), np.frombuffer(b"".join(tokens), dtype=np.uint8), starts


def encode_texts(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, byte offset of each token in its text, number of tokens before each text and in all)."""
    cache, _, starts = _vocabulary(path)
    joined = TEXT_END.join(texts) + TEXT_END
    cuts = token_starts(joined)
    places = cuts.tolist()
    pieces = [joined[a:b] for a, b in zip(places, places[1:])] + [TEXT_END]
    encoded = list(map(cache.__getitem__, pieces))
    counts = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
    ids = np.fromiter(chain.from_iterable(encoded), np.int32, int(counts[-1]))
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    first = np.concatenate(([0], counts[np.searchsorted(cuts, ends)]))
    before = np.concatenate(([0], np.cumsum(starts[ids + 1] - starts[ids])))
    return ids, (before[:-1] - np.repeat(before[first[:-1]], np.diff(first))).astype(np.int64), first


def decode_tokens(ids: np.ndarray, offsets: np.ndarray, first: np.ndarray, path: str) -> tuple[bytes, np.ndarray]:
    """All texts' bytes in a row and where each begins, from what ``encode_texts`` returns."""
    _, tokens, starts = _vocabulary(path)
    lengths = starts[ids + 1] - starts[ids]
    last = first[1:] - 1
    sizes = np.where(np.diff(first) > 0, offsets[last] + lengths[last], 0) if len(ids) else np.zeros(len(first) - 1, int)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    places = np.repeat(begins[:-1], np.diff(first)) + offsets
    return tokens[np.arange(begins[-1]) + np.repeat(starts[ids] - places, lengths)].tobytes(), begins


def _chunks(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Neighbouring rows of at most ``most`` in all, a larger row alone."""
    at, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > at and held + n > most:
            yield slice(at, i)
            at, held = i, 0
        held += n
    if at < len(sizes):
        yield slice(at, len(sizes))


def _text_chunks(batch: pa.RecordBatch) -> Iterator[slice]:
    """Rows of the batch whose texts are encoded together."""
    sizes = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False) if len(batch) else np.empty(0, int)
    return _chunks(sizes, CHUNK_CHARS)


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``ids`` and ``offsets`` (the byte where each token starts).

    ``ranks_path`` is a rank file that every executor can open.  A null text is
    an empty one and has no tokens.  Texts that look like special tokens are
    ordinary text.  Rows are independent, so repeated rows repeat their result.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _text_chunks(batch):
                rows = batch[part]
                ids, offsets, first = encode_texts(rows["text"].to_pylist(), ranks_path)
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(v, t)) for v, t in ((ids, pa.int32()), (offsets, pa.int64()))]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *lists], ["doc_id", "ids", "offsets"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>, offsets array<long>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes of each text, to the rows of ``encode_documents``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            sizes = np.diff(ids.offsets.to_numpy()) if len(batch) else np.empty(0, int)
            for part in _chunks(sizes, CHUNK_CHARS // 3):
                rows = batch[part]
                first = rows["ids"].offsets.to_numpy().astype(np.int64)
                flat = [rows[c].flatten().to_numpy() for c in ("ids", "offsets")]
                data, begins = decode_tokens(*flat, first - first[0], ranks_path)
                view = memoryview(data)
                texts = pa.array([view[a:b] for a, b in zip(begins.tolist(), begins[1:].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {kind}, ids array<int>, offsets array<long>, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count and SHA-256 of the ids (decimal, joined by spaces) and of the decoded bytes, per document.

    Texts are encoded, decoded and hashed in one go, so tokens never leave their task.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _text_chunks(batch):
                doc_ids = batch[part]["doc_id"]
                ids, offsets, first = encode_texts(batch[part]["text"].to_pylist(), ranks_path)
                data, begins = decode_tokens(ids, offsets, first, ranks_path)
                names, view = list(map(str, ids.tolist())), memoryview(data)
                listed = [sha256(" ".join(names[a:b]).encode()).hexdigest() for a, b in zip(first.tolist(), first[1:].tolist())]
                decoded = [sha256(view[a:b]).hexdigest() for a, b in zip(begins.tolist(), begins[1:].tolist())]
                columns = [doc_ids, pa.array(np.diff(first), pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
