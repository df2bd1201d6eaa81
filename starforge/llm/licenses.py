"""License notices in long texts: MinHash retrieves candidate windows, exact shingles confirm them.

Every text is covered by overlapping windows of word shingles.  Templates of up to h shingles (h a
power of two) are sought in windows of 2h that start every h shingles, so each copy of a template
lies whole in one window.  From the share of shingles that template and window then have in common
follows how many one-row bands each template needs so that the chance of no agreement is at most
``MISSED``.  For each candidate window the share of the template's
shingles that stand in it is computed exactly.  A notice with a version number is reported only if the
number stands there too, so another version of the same license is not taken for it.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import SPACE, lower_ascii, mixed, span_hashes, text_blocks

MISSED = 1e-5
MAX_BANDS = 64

#: Notices by license identifier: the usual one-line grants and opening clauses.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    *((f"{short}-{version}.0", f"This work is licensed under the GNU {kind}General Public License, version {version}.")
      for short, kind, versions in (("GPL", "", "2"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")) for version in versions),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.")
      for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0") if (kind, version) != ("BY-NC", "4.0")),
)

#: Machine-readable tags, by license identifier.
TAG = "SPDX-License-Identifier:"
TAGS = tuple((name, f"{TAG} {name}{end}") for name, ends in (
    *((x, ("",)) for x in "MIT ISC Apache-2.0 BSD-2-Clause BSD-3-Clause MPL-2.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 Unlicense".split()),
    *((x, ("", "+", "-only", "-or-later")) for x in "GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0".split())) for end in ends)

FOUND = "array<struct<license: string, first_word: int, containment: double>>"
_SEEDS = mixed(np.arange(1, MAX_BANDS + 1, dtype=np.uint64))
_NONE = np.uint64(2**64 - 1)


def _reordered(hashes: np.ndarray, seed: np.uint64) -> np.ndarray:
    """The hashes under one of many random orders."""
    return (hashes ^ seed) * (seed | np.uint64(1))


def shingles(block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) per word: of the ``size`` words from there, or of fewer where the text ends before."""
    data = lower_ascii(block.data)
    data[np.isin(data, np.frombuffer(b".,;:!?\"'()*#<>/", np.uint8))] = 32
    start, stop = block.spans(SPACE[data])
    text = block.text_of(start)
    word, out = span_hashes(data, start, stop), np.zeros(len(start), np.uint64)
    for k in range(size):
        inside = np.flatnonzero(text[k:] == text[: len(text) - k]) if k < len(text) else np.zeros(0, int)
        out[inside] = mixed(out[inside] + word[inside + k] + np.uint64(k))
    return out, text


class Templates:
    """Shingle sets of the notices, their MinHashes, and the step of the windows each is sought in."""

    def __init__(self, notices, shingle_words: int, min_containment: float):
        self.size, self.least_share = shingle_words, min_containment
        self.names, self.sets, self.step, self.bands, self.versions = [], [], [], [], []
        for name, notice in notices:
            found, _ = shingles(next(text_blocks(pa.array([notice], pa.large_string()))), shingle_words)
            if len(found):
                whole = found[: max(1, len(found) - shingle_words + 1)]
                self.names.append(name)
                self.sets.append(np.unique(whole))
                words = re.sub(r"[.,;:!?\"'()*#<>/]", " ", notice).split()
                numbers = {i for i, word in enumerate(words) if word.isdigit()}
                self.versions.append(whole[[bool(numbers) and numbers <= set(range(i, i + shingle_words)) for i in range(len(whole))]])
                self.step.append(1 << (len(whole) - 1).bit_length())
                common = max(1, math.ceil(min_containment * len(self.sets[-1])))
                similarity = common / (2 * self.step[-1] + len(self.sets[-1]) - common)
                self.bands.append(min(MAX_BANDS, math.ceil(math.log(MISSED) / math.log(1 - similarity))))
        self.least = np.array([[_reordered(s, seed).min() for seed in _SEEDS] for s in self.sets])

    def candidates(self, hashes: np.ndarray, text: np.ndarray, within: np.ndarray):
        """(template, first shingle of the window) wherever a MinHash agrees."""
        steps = sorted(set(self.step))
        first = {step: np.flatnonzero(within % step == 0) for step in steps}
        last = {step: np.flatnonzero(np.diff(text[f], append=-1)) for step, f in first.items()}
        hit = {t: np.zeros(len(first[step]), bool) for t, step in enumerate(self.step)}
        for band, seed in enumerate(_SEEDS[: max(self.bands)]):
            least, places = _reordered(hashes, seed), np.arange(len(hashes))
            for step in steps:
                sought = [t for t in hit if self.step[t] == step and self.bands[t] > band]
                if not sought:
                    continue
                if step > 1:
                    least = np.minimum.reduceat(least, np.searchsorted(places, first[step]))
                    places = first[step]
                following = np.append(least[1:], _NONE)
                following[last[step]] = _NONE  # the next window's half belongs to another text
                window = np.minimum(least, following)
                for t in sought:
                    hit[t][window == self.least[t, band]] = True
        for t, flags in hit.items():
            for at in first[self.step[t]][flags]:
                yield t, int(at)

    def find(self, block) -> list[list[dict]]:
        """The notices in each text of the block, in order of place."""
        hashes, text = shingles(block, self.size)
        n_texts = len(block.offsets) - 1
        out: list[list[dict]] = [[] for _ in range(n_texts)]
        if not len(hashes) or not self.names:
            return out
        begin = np.searchsorted(text, np.arange(n_texts + 1))
        within = np.arange(len(text)) - begin[text]
        found: dict[tuple[int, int, int], float] = {}
        for t, at in self.candidates(hashes, text, within):
            window = hashes[at: min(at + 2 * self.step[t], begin[text[at] + 1])]
            here = np.isin(window, self.sets[t])
            share = len(np.unique(window[here])) / len(self.sets[t])
            version = self.versions[t]
            if share >= self.least_share and (not len(version) or np.isin(version, window).any()):
                found[int(text[at]), t, int(within[at + np.argmax(here)])] = share
        before = (-1, -1, 0)
        for key in sorted(found):
            if key[:2] != before[:2] or key[2] >= before[2] + len(self.sets[key[1]]):  # else the same copy, in the next window
                out[key[0]].append({"license": self.names[key[1]], "first_word": key[2], "containment": found[key]})
                before = key
        return [sorted(rows, key=lambda r: r["first_word"]) for rows in out]


def license_notices(text: Column, notices=NOTICES, shingle_words: int = 5, min_containment: float = 0.8) -> Column:
    """Array of the notices in a text: license, number of the first matching word, share of shingles found."""
    templates, tags = Templates(notices, shingle_words, min_containment), Templates(TAGS, 2, 1.0)
    kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int32()), ("containment", pa.float64())]))

    def found(block) -> list[list[dict]]:
        rows = templates.find(block)
        if TAG.lower().encode() not in block.data.tobytes().lower():
            return rows
        return [sorted(a + b, key=lambda r: r["first_word"]) for a, b in zip(rows, tags.find(block))]

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([row for b in text_blocks(texts) for row in found(b)], kind)

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, FOUND).asNondeterministic()(text.cast("binary"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=NOTICES,
                  shingle_words: int = 5, min_containment: float = 0.8) -> DataFrame:
    """(id, license, first_word, containment): one row per notice in a text.

    Case and punctuation do not count.  Texts without a notice, empty and NULL ones have no row;
    repeated rows are reported each.
    """
    found = docs.select(docs[id_col], license_notices(docs[text_col], notices, shingle_words, min_containment).alias("found"))
    return found.select(id_col, F.inline("found"))
