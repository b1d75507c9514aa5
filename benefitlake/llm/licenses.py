"""License scan: patience alignment of whole texts with license templates.

A word that is unique both in a stretch of the text and in the template anchors
the two. The longest increasing subsequence of the anchors keeps those in order,
and the gaps between them are aligned in the same way, where more words become
unique. The share of template words aligned is the template's coverage.

Related licenses differ in a name or a version only. The words by which a template
differs from its relatives must therefore be aligned too, next to their neighbours,
or the text holds another license.

A text is scanned in overlapping stretches of twice the template's length. Only
stretches with enough of the template's words to reach the coverage are aligned. Where
notices follow each other, so that no word is unique, shorter stretches are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from benefitlake.llm.decontamination import split_words
from benefitlake.llm.texts import encoded, slices

# Public license notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at http://www.eclipse.org/legal/epl-2.0",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide. This software is distributed without any warranty.",
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at"),
]

# Titles and first words of whole license texts. They are long enough that a mere mention of a license doesn't cover them.
_FSF = "Copyright (C) Free Software Foundation, Inc."
TEMPLATES += [
    ("GPL-1.0", f"GNU General Public License Version 1, February 1989 {_FSF}"),
    ("GPL-2.0", f"GNU General Public License Version 2, June 1991 {_FSF}"),
    ("GPL-3.0", f"GNU General Public License Version 3, 29 June 2007 {_FSF}"),
    ("LGPL-2.0", f"GNU Library General Public License Version 2, June 1991 {_FSF}"),
    ("LGPL-2.1", f"GNU Lesser General Public License Version 2.1, February 1999 {_FSF}"),
    ("LGPL-3.0", f"GNU Lesser General Public License Version 3, 29 June 2007 {_FSF}"),
    ("AGPL-3.0", f"GNU Affero General Public License Version 3, 19 November 2007 {_FSF}"),
    ("GFDL-1.1", f"GNU Free Documentation License Version 1.1, March 2000 {_FSF}"),
    ("GFDL-1.2", f"GNU Free Documentation License Version 1.2, November 2002 {_FSF}"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008 Copyright (C) 2000, 2001, 2002, 2007, 2008 Free Software Foundation, Inc."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Artistic-1.0", 'The "Artistic License" Preamble The intent of this document is to state the conditions under which a Package may be copied'),
]

for _version in ("1.1", "1.2", "1.3"):
    TEMPLATES.append((
        f"GFDL-{_version}-or-later",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
        f"License, Version {_version} or any later version published by the Free Software Foundation",
    ))

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_ENDORSE = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
TEMPLATES += [("BSD-2-Clause", _BSD), ("BSD-3-Clause", _BSD + _ENDORSE)]

for _id, _name, _version in [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    _terms = f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _by = "as published by the Free Software Foundation"
    TEMPLATES += [
        (f"{_id}-or-later", f"{_terms} {_by}; either version {_version} of the License, or (at your option) any later version."),
        (f"{_id}-only", f"{_terms} {_by}; version {_version} of the License."),
        (f"{_id}-only", f"{_terms} version {_version} {_by}."),
        (_id, f"This work is licensed under the GNU {_name} Public License, version {_version}."),
    ]

for _id, _name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version in ("4.0 International", "3.0 Unported"):
        _number = _version.split()[0]
        TEMPLATES += [
            (f"CC-{_id}-{_number}", f"This work is licensed under a Creative Commons {_name} {_version} License."),
            (f"CC-{_id}-{_number}", f"Licensed under CC {_id} {_number}."),
        ]
# Some single sentences above belong to these families too.
TEMPLATES = list(dict.fromkeys(TEMPLATES))


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of aligned positions, in order in both sequences."""
    pairs, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        # Equal words at either end of a gap align without an anchor.
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        left, right = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if right[w] == 1}
        anchors = _increasing([(i, place[w]) for i, w in enumerate(text[a:b], a) if left[w] == 1 and w in place])
        if anchors:
            pairs += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second positions increase, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for n, (_, place) in enumerate(pairs):
        at = bisect_left(tops, place)
        back.append(piles[at - 1] if at else -1)
        if at == len(tops):
            tops.append(place)
            piles.append(n)
        else:
            tops[at], piles[at] = place, n
    kept, n = [], piles[-1] if piles else -1
    while n >= 0:
        kept.append(pairs[n])
        n = back[n]
    return kept[::-1]


def telling_words(template: list[int], others: list[list[int]], least: float) -> list[set[int]]:
    """For each other template whose text would pass for this one: the places of the words that it lacks."""
    found, bag = [], Counter(template)
    for other in others:
        if (Counter(other) & bag).total() >= least * len(template):
            lacking = set(range(len(template))) - {j for _, j in align(other, template)}
            if 0 < len(lacking) <= (1 - least) * len(template):
                found.append(lacking)
    return found


def _covered(
    words: np.ndarray, start: int, end: int, goal: list[int], need: int, telling: Sequence[set[int]]
) -> tuple[int, int, int] | None:
    """Number of aligned words, first and end word, if the stretch holds ``need`` words of the template in place.

    Of each set of ``telling`` words, the same share as of all words must be there.
    """
    pairs = align(words[start:end].tolist(), goal)
    # Words far from where their neighbours place them are chance matches.
    middle = np.median([i - j for i, j in pairs]) if pairs else 0
    pairs = [(i, j) for i, j in pairs if abs(i - j - middle) <= max(2, len(goal) // 4)]
    if len(pairs) < need:
        return None
    if telling:
        joined = {b for (i, j), (k, m) in zip(pairs, pairs[1:]) if k - i == m - j == 1 for b in (j, m)}
        if any(len(places & joined) * len(goal) < need * len(places) for places in telling):
            return None
    return len(pairs), start + pairs[0][0], start + pairs[-1][0] + 1


def _first_of_many(
    words: np.ndarray, start: int, end: int, goal: list[int], need: int, held: np.ndarray, telling: Sequence[set[int]]
) -> tuple[int, int, int] | None:
    """The first notice of a stretch in which repeated notices leave no word unique.

    Stretches of the template's length are aligned that begin at one of its first words.
    """
    size, best, bag = len(goal), None, Counter(goal)
    at = np.arange(start, end - need + 1)
    full = held[np.minimum(at + size, end)] - held[at] >= need
    for first in at[full & np.isin(words[at], goal[: size - need + 1])].tolist():
        # A stretch that begins inside the notice before may cover just enough; the next ones cover more.
        if best and first > best[1] + size - need:
            break
        last = min(first + size, end)
        if (Counter(words[first:last].tolist()) & bag).total() < need:
            continue
        place = _covered(words, first, last, goal, need, telling)
        if place and (not best or place[0] > best[0]):
            best = place
    return best


def find_notices(
    words: np.ndarray, template: np.ndarray, least: float, telling: Sequence[set[int]] = ()
) -> list[tuple[float, int, int]]:
    """Coverage, first and end word of every place where the text holds the template.

    ``words`` and ``template`` are word numbers; words of no template are 0.
    ``telling`` are the template's places that tell it from its relatives.
    """
    size, found = len(template), []
    need = int(np.ceil(least * size - 1e-9))
    held = np.concatenate([[0], np.cumsum(np.isin(words, template))])
    starts = np.arange(0, max(1, len(words) - size), size)
    ends = np.minimum(starts + 2 * size, len(words))
    goal = template.tolist()
    for stretch in zip(starts.tolist(), ends.tolist()):
        open_ = [stretch]
        while open_:
            start, end = open_.pop()
            if held[end] - held[start] < need:
                continue
            place = _covered(words, start, end, goal, need, telling) or _first_of_many(words, start, end, goal, need, held, telling)
            if place:
                found.append((place[0] / size, *place[1:]))
                open_ += [(start, place[1]), (place[2], end)]
    # Overlapping stretches find a notice twice; the better alignment stays.
    kept: list[tuple[float, int, int]] = []
    for place in sorted(found, key=lambda p: (-p[0], p[1])):
        if all(place[2] <= p[1] or place[1] >= p[2] for p in kept):
            kept.append(place)
    return sorted(kept, key=lambda p: p[1])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """One row for each notice: ``doc_id``, ``license``, ``coverage``, and its ``start`` and ``end`` word.

    A notice covers at least ``coverage`` of the template's words. Where notices
    of several templates overlap, the one that aligns more words is returned, and
    of those the one with the higher coverage.
    Null and empty texts hold none. Templates without words are skipped.
    """
    number: dict[bytes, int] = {}
    rows = [(name, np.array([number.setdefault(w, len(number) + 1) for w in split_words(t.encode())])) for name, t in templates]
    rows = [(name, row) for name, row in rows if len(row)]
    flat = np.concatenate([np.zeros(0, "i8"), *(row for _, row in rows)])
    first = np.cumsum([0, *(len(row) for _, row in rows)])
    telling = [telling_words(row.tolist(), [r.tolist() for other, r in rows if other != name], coverage) for name, row in rows]
    least = np.array([coverage * len(row) - 1e-9 for _, row in rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), encoded(batch.column("text"))):
                words = np.array([number.get(w, 0) for w in split_words(text)], "i4")
                if not words.any():
                    continue
                # Only templates with enough of their words anywhere in the text can be covered.
                held = np.zeros(len(number) + 1, bool)
                held[words] = True
                near = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(held[flat])])[first]) >= least)
                places = [
                    (round(c * len(row)), name, c, a, b)
                    for i in near for name, row in [rows[i]] for c, a, b in find_notices(words, row, coverage, telling[i])
                ]
                kept: list[tuple] = []
                for place in sorted(places, key=lambda p: (-p[0], -p[2], p[1], p[3])):
                    if all(place[4] <= p[3] or place[3] >= p[4] for p in kept):
                        kept.append(place)
                out += [(doc, *p[1:]) for p in sorted(kept, key=lambda p: p[3])]
            if out:
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, license string, coverage double, start int, end int")
