"""Find licence texts inside documents.

Winnowed fingerprints of word runs look up an inverted index of the templates. Where enough of them
agree on one alignment, a banded sequence alignment measures how much of the template is there and
which words it covers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.words import ALNUM, mix, row_starts, split_words, text_blocks

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
#: Common notices and licence texts, by SPDX identifier. Versions and relatives of a licence differ in few
#: words, so each has its own: the one with most words in a text names it.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", _BSD),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("BSD", "Released under the BSD License."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("BSD-2-Clause", f"{_BSD} {_BINARY}"),
    ("BSD-3-Clause", f"{_BSD} {_BINARY} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-4-Clause", f"{_BSD} {_BINARY} All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
]
for _name, _title, _version in [
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    TEMPLATES += [
        (_name, f"This work is licensed under the GNU {_title} Public License, version {_version}."),
        (_name, f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {_title} Public License as published by the Free Software Foundation; either version {_version} of the License, or (at your option) any later version."),
        (_name, f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {_title} Public License version {_version} as published by the Free Software Foundation."),
    ]
TEMPLATES.append(("GPL-3.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation."))
for _kind, _title in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version, _scope in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        TEMPLATES += [
            (f"CC-{_kind}-{_version}", f"Licensed under CC {_kind} {_version}."),
            (f"CC-{_kind}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License."),
        ]
TAG = "SPDX-License-Identifier:"
TEMPLATES += [(_name, f"{TAG} {_name}") for _name in dict.fromkeys(name for name, _ in TEMPLATES)]
TEMPLATES = list(dict.fromkeys(TEMPLATES))
#: Words that tell whose licence a short notice means.
NAMING = "MIT Apache GNU BSD ISC CC Creative Commons Boost Mozilla Eclipse"
#: A notice of fewer words must hold the naming words of its template, a tag all its words.
SHORT = 15
RUN = 3
WINDOW = 2


def fingerprints(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of the words that open a run with a locally least hash, within the given row bounds.

    Any ``RUN + WINDOW - 1`` equal words in two texts share a fingerprint.
    """
    runs = run_hashes(hashes)
    inside = np.ones(len(runs), bool)
    for back in range(1, RUN):
        ends = rows[1:] - back
        inside[ends[(ends >= 0) & (ends < len(runs))]] = False
    chosen = np.zeros(len(runs), bool)
    for k in range(1, WINDOW):
        if len(runs) > k:
            later = runs[k:] <= runs[:-k]
            chosen[k:] |= later
            chosen[:-k] |= ~later
            edge = ~inside[k:] | ~inside[:-k]
            chosen[k:] |= edge
            chosen[:-k] |= edge
        else:
            chosen[:] = True
    return np.flatnonzero(chosen & inside)


def run_hashes(hashes: np.ndarray) -> np.ndarray:
    """One hash per run of ``RUN`` consecutive words."""
    full = max(len(hashes) - RUN + 1, 0)
    runs = hashes[:full].copy()
    for k in range(1, RUN):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15)) + hashes[k:k + full]
    return mix(runs)


def align(template: np.ndarray, text: np.ndarray, diagonal: int, band: int) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``text``, and the first and end word they span.

    Word i of the template may stand at most ``band`` words off ``diagonal + i``.
    """
    width = 2 * band + 1
    none = (0, 0, 0, 0)
    row = [none] * (width + 1)
    for i, word in enumerate(template.tolist()):
        base = diagonal - band + i
        new, left = [], none
        for k in range(width):
            at = base + k
            best = max(left, row[k + 1])
            if 0 <= at < len(text) and text[at] == word:
                matched, _, first, _ = row[k]
                first = first if matched else at
                best = max(best, (matched + 1, first - at, first, at + 1))
            new.append(best)
            left = best
        row = [*new, none]
    matched, _, first, end = max(row)
    return matched, first, end


class TemplateIndex:
    """Fingerprints of licence templates and where each occurs."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in templates]
        batch = pa.RecordBatch.from_pydict({"text": pa.array([text for _, text in templates] + [NAMING], pa.string())})
        self.words, marks = [], []
        for _, _, data, bounds in text_blocks(batch, "text", 1 << 40):
            starts, _, hashes = split_words(data, bounds, ALNUM)
            rows = row_starts(bounds, starts)
            *self.words, naming = [hashes[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)]
        tags = [text.startswith(TAG) for _, text in templates]
        self.needed = [words[np.isin(words, naming) | tag] if len(words) < SHORT else words[:0] for words, tag in zip(self.words, tags, strict=True)]
        for k, words in enumerate(self.words):
            marks += [(h, k, place) for place, h in enumerate(run_hashes(words).tolist())]
        marks.sort()
        self.marks = np.array([m[0] for m in marks], np.uint64)
        self.templates, self.places = (np.array([m[k] for m in marks], np.int64) for k in (1, 2))

    def scan(self, hashes: np.ndarray, rows: np.ndarray, least: float) -> list[tuple[int, str, float, int, int]]:
        """(row, licence, coverage, first word, end word) of every template found in a block of texts."""
        places = fingerprints(hashes, rows)
        prints = run_hashes(hashes)[places]
        low, high = np.searchsorted(self.marks, prints, "left"), np.searchsorted(self.marks, prints, "right")
        hit = np.flatnonzero(high > low)
        which = np.repeat(hit, (high - low)[hit])
        entry = np.concatenate([np.zeros(0, np.int64), *(np.arange(low[k], high[k]) for k in hit)])
        row = np.searchsorted(rows, places[which], "right") - 1
        found = sorted(zip(row.tolist(), self.templates[entry].tolist(), (places[which] - self.places[entry]).tolist(), strict=True))
        result, at = [], 0
        while at < len(found):
            doc, template, diagonal = found[at]
            words = self.words[template]
            band = max(2, len(words) // 8)
            while at < len(found) and found[at][:2] == (doc, template) and found[at][2] <= diagonal + band:
                at += 1
            a = max(rows[doc], diagonal - band)
            b = min(rows[doc + 1], diagonal + len(words) + 2 * band)
            matched, first, end = align(words, hashes[a:b], diagonal - a, 2 * band)
            if matched >= least * len(words) and np.isin(self.needed[template], hashes[a + first:a + end]).all():
                place = int(a - rows[doc])
                result.append((-matched, -matched / len(words), doc, place + first, place + end, self.names[template]))
        taken: list[tuple[int, int, int, str, float]] = []
        for _, coverage, doc, first, end, name in sorted(result):
            at = bisect_left(taken, (doc, first))
            clear = at == len(taken) or taken[at][:2] >= (doc, end)
            if clear and (not at or taken[at - 1][0] < doc or taken[at - 1][2] <= first):
                taken.insert(at, (doc, first, end, name, -coverage))
        return [(doc, name, coverage, first, end) for doc, first, end, name, coverage in taken]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licence texts in ``docs`` (``doc_id``, ``text``), one row per place.

    Returns ``doc_id``, ``license``, ``coverage`` (share of the template's words found in order, at least
    ``least``), ``first_word`` and ``end_word``. Case and punctuation do not matter. Of overlapping finds
    the one with most words stays. A short notice counts only with the words that name its licence. Null, empty and unlicensed texts give no row; repeated rows give
    theirs each. Templates need at least four words.
    """
    index = TemplateIndex(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for start, _, data, bounds in text_blocks(batch, "text"):
                starts, _, hashes = split_words(data, bounds, ALNUM)
                found = index.scan(hashes, row_starts(bounds, starts), least)
                rows, names, shares, firsts, ends = zip(*found, strict=True) if found else ((), (), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array([start + r for r in rows], pa.int64())), pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(firsts, pa.int64()), pa.array(ends, pa.int64())],
                    ["doc_id", "license", "coverage", "first_word", "end_word"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, license string, coverage double, first_word long, end_word long")
