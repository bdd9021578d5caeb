"""Licence notices found by conditional compression and confirmed word by word.

A text is read as one run of words, whatever its line breaks, comment signs and
punctuation, so a notice may be wrapped over many lines.  A notice with at most
``n`` wording differences holds at least one of ``n + 1`` pieces of its template
unchanged; the words around such pieces are the candidate blocks.

Each block is compressed with the template of every piece in it as a raw zstandard
dictionary.  The templates are ranked by the bytes that they save, and their exact
wording is compared down the whole ranking until none that remains can win.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

WORD = re.compile(r"non[\s-]commercial|share[\s-]alike|no[\s-]deriv[a-z]+|[^\W\d_]+|\d+")
SAME = {"licence": "license", "licenced": "licensed", "licences": "licenses", "v": "version", "noderivs": "noderivatives"}
# A notice with one of these too many or too few is another licence's.
MARKS = frozenset(
    "affero apache attribution bsd cc gnu gpl lesser lgpl mit mozilla nc nd noncommercial noderivatives sa sharealike".split()
)

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)
_BSD_CLAUSES = (
    f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

# Usual wording of licence notices, by SPDX identifier.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "MIT License",
        "MIT licensed",
        "License: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Apache version 2.0 License",
        "License: Apache 2.0",
        "under Apache 2.0",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        "BSD 2-Clause",
        "2-Clause BSD",
        "Simplified BSD License",
        f"{_BSD_CLAUSES} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD License",
        "Modified BSD License",
        _BSD,
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ),
    "CC0-1.0": (
        "Released into the public domain under CC0 1.0.",
        "CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
}
GNU = (
    ("GPL", "General", ("1", "2", "3")),
    ("LGPL", "Library General", ("2",)),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("AGPL", "Affero General", ("3",)),
)
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def default_templates() -> dict[str, tuple[str, ...]]:
    """The notices above, and those of every GNU and Creative Commons variant and version."""
    found = dict(NOTICES)
    for short, kind, versions in GNU:
        name = f"GNU {kind} Public License"
        for v in versions:
            found[f"{short}-{v if '.' in v else v + '.0'}"] = (
                f"This work is licensed under the {name}, version {v}.",
                f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
                f"published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
                f"under the terms of the {name} version {v} as published by the Free Software Foundation",
                f"{name}, version {v}",
                f"{name} {v}",
                f"version {v} of the {name}",
                f"{short} version {v}",
                f"{short}v{v}",
                f"{short} {v}",
            )
    for short, name in COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{short}-{v}"] = (
                f"Licensed under CC {short} {v}.",
                f"CC {short} {v}",
                f"This work is licensed under a Creative Commons {name} {v} International License.",
                f"Creative Commons {name} {v}",
                f"Creative Commons {name} License {v}",
                f"Creative Commons {name} version {v}",
                f"creativecommons.org/licenses/{short}/{v}",
            )
    return {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in found.items()}


def _words(text: str) -> list[str]:
    """Lower-case words and numbers, spelling variants made equal."""
    return [SAME.get(w, w) if w.isalnum() else _joined(w) for w in WORD.findall(text.lower())]


def _joined(word: str) -> str:
    word = re.sub(r"[\s-]", "", word)
    return SAME.get(word, word)


def wording_differences(template: list[str], words: list[str]) -> tuple[list[str], int, int]:
    """The fewest differences between ``template`` and a stretch of ``words``, and where that starts and stops.

    A word that the stretch lacks is written ``-word``, one put in between ``+word``.
    """
    costs = [[0] * (len(words) + 1)]
    for i, a in enumerate(template):
        above, row = costs[-1], [i + 1]
        for j, b in enumerate(words):
            row.append(above[j] if a == b else 1 + min(above[j + 1], row[j]))
        costs.append(row)
    stop = j = min(range(len(words) + 1), key=costs[-1].__getitem__)
    i, out = len(template), []
    while i:
        if j and template[i - 1] == words[j - 1]:
            i, j = i - 1, j - 1
        elif j and costs[i][j] == 1 + costs[i][j - 1]:
            j -= 1
            out.append(f"+{words[j]}")
        else:
            i -= 1
            out.append(f"-{template[i]}")
    return out[::-1], j, stop


def _another_licence(differences: list[str]) -> bool:
    """Whether a licence's own word is changed or its version is missing; version 4 stands for 4.0."""
    return any(d[1:] in MARKS or (d[0] == "-" and d[1:].isdigit() and d != "-0") for d in differences)


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    """A compressor that knows a template's words; none give a plain one."""
    if not words:
        return zstandard.ZstdCompressor(level=3)
    known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=known)


class Fit(NamedTuple):
    """A template that stands in words ``start`` to ``stop`` of a text."""

    licence: str
    start: int
    stop: int
    explained: int  # words that agree, less the differences
    saved: int
    differences: list[str]

    def order(self) -> tuple:
        """Puts the best fit first."""
        return -self.explained, len(self.differences), -self.saved, self.licence, self.start


class Notice(NamedTuple):
    """A licence notice: its first line (from 1), its wording differences and the lines that it stands on."""

    line: int
    licence: str
    bytes_saved: int
    differences: list[str]
    notice: str


class NoticeFinder:
    """An index of the templates' pieces; built once per task."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], max_difference: float):
        self.templates = []
        self.pieces = defaultdict(list)  # by their longest word: template, place in it, the piece, the word's place in that
        self.plain = _compressor([])
        for name, texts in sorted(templates.items()):
            for text in texts:
                words = _words(text)
                most = min(int(max_difference * (len(words) + text.count("."))), len(words) - 1)
                for n in range(most + 1):
                    start, stop = n * len(words) // (most + 1), (n + 1) * len(words) // (most + 1)
                    piece = words[start:stop]
                    at = max(range(len(piece)), key=lambda i: len(piece[i]))
                    self.pieces[piece[at]].append((len(self.templates), start, piece, at))
                self.templates.append((name, words, most, _compressor(words)))

    def _finds(self, words: list[str]) -> list[tuple[int, int, int, int]]:
        """(low, high, template, start of its piece) of every unchanged piece, where low to high may hold the notice."""
        found = {}
        for i, word in enumerate(words):
            for number, place, piece, at in self.pieces.get(word, ()):
                first = i - at
                if first >= 0 and words[first : first + len(piece)] == piece:
                    _, template, most, _ = self.templates[number]
                    low, high = max(0, first - place - most), first - place + len(template) + most
                    found.setdefault((low, high, number), first)
        return sorted((*k, first) for k, first in found.items())

    def _confirmed(self, words: list[str], finds: list[tuple[int, int, int, int]]) -> Iterator[Fit]:
        """The notices of one block, which do not overlap."""
        block = " ".join(words[finds[0][0] : max(high for _, high, _, _ in finds)]).encode()
        size = len(self.plain.compress(block))
        saved = {n: size - len(self.templates[n][3].compress(block)) for n in {n for _, _, n, _ in finds}}
        waiting, taken = sorted(finds, key=lambda f: (-saved[f[2]], f)), set()
        while waiting:
            fits, beaten = [], []
            for find in waiting:
                low, high, number, first = find
                name, template, most, _ = self.templates[number]
                if any(f.start <= first < f.stop and f.explained > len(template) for f in fits):
                    beaten.append(find)  # even without a difference it explains less than a notice found here
                    continue
                differences, start, stop = wording_differences(template, words[low:high])
                if len(differences) <= most and not _another_licence(differences):
                    missing = sum(d[0] == "-" for d in differences)
                    explained = len(template) - missing - len(differences)
                    fits.append(Fit(name, low + start, low + stop, explained, saved[number], differences))
            for fit in sorted(fits, key=Fit.order):
                if taken.isdisjoint(range(fit.start, fit.stop)):
                    taken.update(range(fit.start, fit.stop))
                    yield fit
            waiting = [f for f in beaten if f[3] not in taken]

    def find(self, text: str | None) -> list[Notice]:
        """The notices of a text by line, one for each licence that a line begins to name."""
        words = _words(text or "")
        if self.pieces.keys().isdisjoint(words) or not (finds := self._finds(words)):
            return []
        blocks, end = [], -1
        for find in finds:
            if find[0] >= end:
                blocks.append([])
            blocks[-1].append(find)
            end = max(end, find[1])
        lines = text.split("\n")
        breaks = [i for i, c in enumerate(text.lower()) if c == "\n"]
        line_of = [bisect_right(breaks, m.start()) for m in WORD.finditer(text.lower())]
        found = {}
        for fit in (f for block in blocks for f in self._confirmed(words, block)):
            first, last = line_of[fit.start], line_of[fit.stop - 1]
            notice = Notice(first + 1, fit.licence, fit.saved, fit.differences, "\n".join(lines[first : last + 1]))
            found.setdefault((first + 1, fit.licence), notice)
        return [found[k] for k in sorted(found)]


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    templates: Mapping[str, tuple[str, ...]] | None = None,
    max_difference: float = 0.15,
) -> DataFrame:
    """One row per licence notice; a licence named again on the same line counts once.

    Columns: ``doc_id``, ``line`` (from 1) where the notice begins, ``licence``,
    ``bytes_saved`` (by the template as a dictionary), ``differences`` (exact wording differences, empty for a
    verbatim notice) and ``notice`` (the lines that it stands on).  At most
    ``max_difference`` of a template's words and full stops may differ, and
    neither the licence's name nor its version.  Texts that are null or empty
    have no notices; repeated rows report theirs each.
    """
    chosen = dict(templates if templates is not None else default_templates())

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(chosen, max_difference)
        for batch in batches:
            found = [(doc, *notice) for doc, body in zip(batch["doc_id"], batch["text"]) for notice in finder.find(body)]
            yield pd.DataFrame(found, columns=["doc_id", *Notice._fields])

    return docs.select(docs[id_col].alias("doc_id"), docs[text].alias("text")).mapInPandas(
        judge, "doc_id long, line int, licence string, bytes_saved long, differences array<string>, notice string"
    )
