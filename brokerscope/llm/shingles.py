"""Word shingles as sorted arrays of 64-bit hashes.

Words are runs of characters other than space and the controls U+0009 to
U+000D, with A-Z lower-cased.  One hash function serves everything: its order
is the random order of the sketches, its values stand for the shingles.
"""

from __future__ import annotations

import numpy as np
import xxhash

from brokerscope.llm.rolling_hash import SEGMENT, RollingHash

BLANK = 32
PLAIN = bytes(BLANK if 9 <= c <= 13 else c for c in bytes(range(256)).lower())


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has its whole sequence as one shingle, a text
    without words has none.
    """
    data = np.frombuffer(((text or "") + " ").encode().translate(PLAIN), np.uint8)
    letter = data != BLANK
    data = data[letter | np.concatenate(([False], letter[:-1]))]  # one blank after each word
    bounds = np.concatenate(([0], np.flatnonzero(data == BLANK) + 1))
    if len(bounds) == 1:
        return np.array([], np.int64)
    total = max(1, len(bounds) - width)
    start, stop = bounds[:total], bounds[-total:]
    codes, at = np.empty(total, np.uint64), 0
    while at < total:
        base, end = start[at], np.searchsorted(stop, start[at] + SEGMENT, side="right")
        if end > at:
            codes[at:end] = RollingHash(data[base : stop[end - 1]])(start[at:end] - base, stop[at:end] - base)
        else:  # a single shingle longer than a segment
            end = at + 1
            codes[at] = xxhash.xxh3_64_intdigest(data[base : stop[at]].tobytes())
        at = end
    codes = np.sort(codes.view(np.int64))
    return codes[np.concatenate(([True], codes[1:] != codes[:-1]))]


def joined_shingles(texts: list[str], words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first hash of each text, hash of each whole text) of all runs of ``width`` words, repeats included.

    ``words`` holds the number of words in each text, at least ``width``.  The texts
    together are no longer than a segment.
    """
    data = np.frombuffer(" ".join([*texts, ""]).encode().translate(PLAIN), np.uint8)
    letter = data != BLANK
    data = data[letter | np.concatenate(([False], letter[:-1]))]
    bounds = np.concatenate(([0], np.flatnonzero(data == BLANK) + 1))
    ends = np.cumsum(words)
    runs = words - width + 1
    first = np.cumsum(runs) - runs
    at = np.arange(runs.sum()) + np.repeat(ends - words - first, runs)
    hashed = RollingHash(data)
    return hashed(bounds[at], bounds[at + width]), first, hashed(bounds[ends - words], bounds[ends]).view(np.int64)
