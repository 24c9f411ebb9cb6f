"""Finds licence notices in documents and names the licence."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.common import id_and_text, per_text

#: Wordings of public licence notices, by SPDX identifier. A licence may have several.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. Released under CC0 1.0."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
)

_WORDS = re.compile(r"\w+")
#: Part of a long template's words that may be missing; a notice of up to 20 words must be whole.
MISSING = 0.1
WHOLE_WORDS = 20
#: Other words that may stand between a template's words, for each of its words: in long wordings and in those of up to 20.
BETWEEN = 2
BETWEEN_SHORT = 0.2
#: Shorter words are rarely good at telling notices from other text.
_CUE_LETTERS = 7
#: A missing word weighs as much as so many words in between.
_MISSING_COST = 8
_NEVER = 1_000_000


class Template:
    """One wording of a notice, found in a text wherever its words stand in order.

    Up to ``MISSING`` of a long wording's words may be missing, but never a number: it is a version. For the same reason no
    other number stands right before a number of the wording. Few other words may stand inside a short wording, as its words
    come together by chance; long notices often have clauses of their own in between.
    """

    def __init__(self, name: str, text: str):
        self.name, self.words = name, _WORDS.findall(text.lower())
        self.distinct, n = set(self.words), len(self.words)
        self.may_miss = int(MISSING * n) if n > WHOLE_WORDS else 0
        self.between = int((BETWEEN if n > WHOLE_WORDS else BETWEEN_SHORT) * n)
        self.numbers = np.array([w.isdigit() for w in self.words])
        costs = np.where(self.numbers | (self.may_miss == 0), _NEVER, _MISSING_COST)
        self.skipped = np.concatenate(([0], np.cumsum(costs)))  # cost of missing the first i words
        self.equal = {w: np.array([w == x for x in self.words]) for w in self.distinct}
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def occurrences(self, words: list[str], places: dict[str, list[int]]):
        """Places of the matched words, and the missing words, of each occurrence; ``places`` lists where each word stands."""
        if sum(w not in places for w in self.distinct) > self.may_miss:
            return
        # An occurrence lacks too few words to lack all of these.
        rare = sorted(self.distinct, key=lambda w: (len(places.get(w, ())), w))[:self.may_miss + 1]
        reach, free = len(self.words) + self.between, 0
        for at in sorted(place for w in rare for place in places.get(w, ())):
            while at >= free:
                first = max(free, at - reach)
                near = words[first:at + reach]
                found = self._first(near) if len(self.distinct.difference(near)) <= self.may_miss else None
                if not found:
                    break
                yield [first + i for i in found[0]], found[1]
                free = first + found[0][-1] + 1

    def _first(self, words: list[str]) -> tuple[list[int], list[str]] | None:
        """The first occurrence, by the cheapest alignment of the whole template with a stretch of ``words``."""
        n, no = len(self.words), np.zeros(len(self.words), bool)
        other, number = np.ones(n, np.int64), np.append(np.where(self.numbers[1:], _NEVER, 1), 1)
        costs = np.empty((len(words) + 1, n + 1), np.int64)
        costs[0] = self.skipped
        for k, word in enumerate(words):
            before, row = costs[k], costs[k + 1]
            row[0] = 0
            row[1:] = np.minimum(before[1:] + (number if word.isdigit() else other), np.where(self.equal.get(word, no), before[:-1], _NEVER * n))
            row[:] = np.minimum.accumulate(row - self.skipped) + self.skipped
        ends = np.flatnonzero(costs[:, n] <= self.may_miss * _MISSING_COST + self.between)
        while len(ends):
            k = end = int(ends[0] + costs[ends[0]:ends[0] + n, n].argmin())
            i, matched, missing = n, [], []
            while i:
                if k and self.equal.get(words[k - 1], no)[i - 1] and costs[k, i] == costs[k - 1, i - 1]:
                    k, i = k - 1, i - 1
                    matched.append(k)
                elif costs[k, i] == costs[k, i - 1] + self.skipped[i] - self.skipped[i - 1]:
                    i -= 1
                    missing.append(self.words[i])
                else:
                    k -= 1
            if len(missing) <= self.may_miss and matched[0] - matched[-1] + 1 - len(matched) <= self.between:
                return matched[::-1], missing[::-1]
            ends = ends[ends > end]
        return None


def cue_words(templates: list[Template]) -> set[str]:
    """Words of which every notice holds at least one: from each wording one more than a notice may lack.

    Long words that many wordings share come first, so that few words do for all.
    """
    shared = Counter(word for template in templates for word in template.distinct)
    cues: set[str] = set()
    for template in sorted(templates, key=lambda t: len(t.words)):
        needed = template.may_miss + 1 - sum(word in cues for word in template.words)
        for word in sorted(template.distinct - cues, key=lambda w: (len(w) < _CUE_LETTERS, -shared[w], -len(w), w)):
            if needed <= 0:
                break
            cues.add(word)
            needed -= template.words.count(word)
    return cues


class LicenseMatcher:
    """Finds every licence notice of a text, however long its lines are and however it is wrapped.

    The text is cut into overlapping windows, so that each notice lies whole in one of them. Windows with a cue word are
    compressed with each wording as a raw zstandard dictionary. In the order of the bytes saved, the wordings are then
    confirmed word by word; one that saves nothing is still tried, as a short notice can be lost among other text.
    """

    def __init__(self, templates=TEMPLATES):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.templates = [Template(name, text) for name, text in templates]
        self.cues = cue_words(self.templates)
        short = [t for t in self.templates if len(t.words) <= WHOLE_WORDS]
        long = [t for t in self.templates if len(t.words) > WHOLE_WORDS]
        self.sizes = [(max(len(t.words) + t.between for t in group), group) for group in (short, long) if group]

    def __call__(self, text: str) -> list[tuple[str, int, int, int, list[str]]]:
        """Licence, start, end, bytes saved, and missing words of each notice, in text order."""
        spans = [m.span() for m in _WORDS.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        cues = [i for i, word in enumerate(words) if word in self.cues]
        found: dict[tuple, Notice] = {}
        for reach, templates in self.sizes:
            for part in sorted({max(part, 0) for i in cues for part in (i // reach - 1, i // reach)}):
                first = part * reach
                window = words[first:first + 2 * reach]
                block = text[spans[first][0]:spans[first + len(window) - 1][1]].lower().encode("utf-8", "replace")
                for notice in self._confirmed(window, first, block, templates):
                    key = notice.name, notice.places
                    if key not in found or found[key].saved < notice.saved:
                        found[key] = notice
        return sorted(((n.name, spans[n.places[0]][0], spans[n.places[-1]][1], n.saved, list(n.missing)) for n in _distinct(found.values())),
                      key=lambda notice: notice[1:3])

    def _confirmed(self, window: list[str], first: int, block: bytes, templates: list[Template]) -> Iterator[Notice]:
        """The notices of one window, those of the wording that saves most first."""
        size, places = len(self.plain.compress(block)), defaultdict(list)
        for i, word in enumerate(window):
            places[word].append(i)
        ranked = sorted(((size - len(t.packer.compress(block)), t) for t in templates), key=lambda pair: -pair[0])
        for saved, template in ranked:
            for matched, missing in template.occurrences(window, places):
                yield Notice(template.name, tuple(first + i for i in matched), tuple(missing), saved)


class Notice(NamedTuple):
    """A confirmed wording: the places of its words in the text, its missing words, and the bytes it saves in its window."""
    name: str
    places: tuple[int, ...]
    missing: tuple[str, ...]
    saved: int


def _distinct(notices: Iterable[Notice]) -> Iterator[Notice]:
    """One notice for each stretch of text, the one that saves most.

    A wording doesn't count if another one explains all of its words and more, or the same words with fewer missing: CC BY
    inside CC BY-SA. Any other counts beside those that save more only if it has words of its own.
    """
    notices, at = list(notices), defaultdict(list)
    for notice in notices:
        for place in notice.places:
            at[place].append(notice)

    def fit(notice: Notice) -> tuple[int, int]:
        return len(notice.places), -len(notice.missing)

    taken: set[int] = set()
    for notice in sorted(notices, key=lambda n: (-n.saved, -len(n.places), n.places[-1] - n.places[0], n.places, n.name)):
        better = any(fit(other) > fit(notice) and set(other.places).issuperset(notice.places) for other in at[notice.places[0]])
        if not better and not taken.issuperset(notice.places):
            taken.update(notice.places)
            yield notice


def license_notices(docs: DataFrame, templates=TEMPLATES) -> DataFrame:
    """One row per licence notice found: ``doc_id``, ``license``, ``start`` and ``length`` of the notice in characters,
    ``saved`` (bytes that the licence's text saves when the text around the notice is compressed) and ``missing`` (words of
    the licence's text that the notice lacks).

    Only the wordings in ``templates`` (SPDX identifier, text) are found. Documents without a notice have no row; null and
    empty texts and an empty table have none. A repeated row repeats its notices.
    """
    def prepare():
        match = LicenseMatcher(templates)
        return lambda text: ([{"license": name, "start": start, "length": end - start, "saved": saved, "missing": missing}
                              for name, start, end, saved, missing in match(text)],)

    lower, cues = F.lower("text"), sorted(LicenseMatcher(templates).cues)
    with_cue = id_and_text(docs).where(reduce(lambda a, b: a | b, (lower.contains(cue) for cue in cues)))
    found = per_text(prepare, "notices array<struct<license string, start long, length long, saved long, missing array<string>>>")
    return (with_cue.select("doc_id", found("text").alias("made"))
            .select("doc_id", F.explode("made.notices").alias("notice")).select("doc_id", "notice.*"))
