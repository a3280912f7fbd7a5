"""Licence notices in texts, found by how well known notices help to compress them.

A text that repeats a notice shrinks to almost nothing when the compressor may look the
notice up. The notices are compared word by word in the order of what they save.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import map_arrow

#: Notices as licences and their stewards word them; several may belong to one licence.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ],
    "MIT": [
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software',
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    ],
    "MIT-0": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.',
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    # The opening is common to both licences with two and with three clauses; only the latter has the second notice.
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
# The short form that source files carry.
for _name, _texts in NOTICES.items():
    if _name != "BSD":
        _texts.append(f"SPDX-License-Identifier: {_name}")
NOTICES["BSD-2-Clause"] = ["SPDX-License-Identifier: BSD-2-Clause"]
#: Every notice has one of these.
CUES = r"(?i)licen[cs]e|copyright|permission|permitted|redistribut|free software|unencumbered|apache\.org"
#: Share of its size that a copy of a notice must lose, and of the notice's words that it must have.
LEAST_SAVING = 0.3
LEAST_WORDS = 0.8
#: Words that tell licences apart: a notice that differs in one of them is another licence.
_TELLING = re.compile(r"\d|^(by|nc|sa|nd|mit|bsd|gnu|apache|mozilla|gpl|lgpl|agpl|mpl|epl|isc|unlicense|lesser|affero|eclipse|subject|noncommercial|sharealike|noderivatives)$")
_WORD = re.compile(r"[A-Za-z]+|\d+(?:\.\d+)*")


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def blocks(text: str, cue: re.Pattern[str], reach: int) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a text that lie within `reach` words of a cue."""
    spans = [m.span() for m in _WORD.finditer(text)]
    ends = [end for _, end in spans]
    first = last = None
    for m in cue.finditer(text):
        at = bisect_right(ends, m.start())
        low, high = max(at - reach, 0), min(at + reach, len(spans) - 1)
        if first is not None and low > last:
            yield spans[first][0], spans[last][1]
            first = None
        first = low if first is None else first
        last = high
    if first is not None:
        yield spans[first][0], spans[last][1]


def _copies(notice: list[str], words: list[str | None]) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """Each copy of a notice among `words`: first word, end, words missing and words put in between."""
    left, spare = list(words), int((1 - LEAST_WORDS) * len(notice))
    # Searched in overlapping stretches, so that the work grows with the text and not with its square.
    at, step = 0, 4 * len(notice)
    while at < len(left):
        m = SequenceMatcher(None, notice, left[at : at + step + len(notice)], autojunk=False).find_longest_match()
        if m.size < max(2, len(notice) // 5):
            at += step
            continue
        m = m._replace(b=m.b + at)
        low = max(m.b - m.a - spare, 0)
        near = left[low : m.b - m.a + len(notice) + spare]
        pairs = [p for p in SequenceMatcher(None, notice, near, autojunk=False).get_matching_blocks() if p.size]
        start, end = pairs[0].b, pairs[-1].b + pairs[-1].size
        in_notice = {i for p in pairs for i in range(p.a, p.a + p.size)}
        in_text = {i for p in pairs for i in range(p.b, p.b + p.size)}
        missing = [w for i, w in enumerate(notice) if i not in in_notice]
        added = [near[i] for i in range(start, end) if i not in in_text]
        alike = len(in_notice) >= LEAST_WORDS * len(notice) and len(added) <= spare
        if alike and None not in added and not any(map(_TELLING.search, missing + added)):
            yield low + start, low + end, missing, added
            left[low + start : low + end] = [None] * (end - start)
        else:
            left[m.b : m.b + m.size] = [None] * m.size


class NoticeIndex:
    """Compressors that know one notice each."""

    def __init__(self, notices: Mapping[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=19)
        self.known = []
        for name, texts in notices.items():
            for text in texts:
                content = " ".join(text.lower().split()).encode()
                raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self.known.append((name, _words(text), zstandard.ZstdCompressor(level=19, dict_data=raw)))
        #: A notice with a cue anywhere in it, and with words put in, lies within so many words of the cue.
        self.reach = max((len(notice) for _, notice, _ in self.known), default=0) * 6 // 5 + 1

    def saving(self, text: str, known: zstandard.ZstdCompressor) -> float:
        """Share of its compressed size that a text loses when the compressor knows the notice."""
        content = " ".join(text.lower().split()).encode()
        return 1 - len(known.compress(content)) / len(self.plain.compress(content))

    def licences(self, block: str) -> list[tuple[int, int, str, float, list[str], list[str]]]:
        """The notices in a block: start, end, name, saving, words missing from the notice, words put in between."""
        spans = [m.span() for m in _WORD.finditer(block)]
        words: list[str | None] = list(_words(block))
        there, found = set(words), []
        # A notice that lacks too many words here, or one that tells licences apart, need not be tried.
        likely = [k for k in self.known if sum(w in there for w in k[1]) >= LEAST_WORDS * len(k[1]) and not any(_TELLING.search(w) for w in k[1] if w not in there)]
        for _, (name, notice, known) in sorted(((self.saving(block, k[2]), k) for k in likely), key=lambda x: -x[0]):
            for first, end, missing, added in _copies(notice, words):
                start, stop = spans[first][0], spans[end - 1][1]
                saving = self.saving(block[start:stop], known)
                if saving >= LEAST_SAVING:
                    words[first:end] = [None] * (end - first)
                    found.append((start, stop, name, saving, missing, added))
        return sorted(found, key=lambda x: x[0])


_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("line", pa.int32()), ("block", pa.string()), ("licence", pa.string()), ("saving", pa.float64()), ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]
)


def _scanned(notices: Mapping[str, list[str]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, cue, seen = NoticeIndex(notices), re.compile(CUES), {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                for at, end in blocks(text, cue, index.reach):
                    block = text[at:end]
                    if block not in seen:
                        if len(seen) >= 10_000:
                            seen.clear()
                        seen[block] = index.licences(block)
                    for start, stop, *found in seen[block]:
                        first, last = text.rfind("\n", 0, at + start) + 1, text.find("\n", at + stop)
                        rows.append((doc_id, text.count("\n", 0, first), text[first : last if last >= 0 else None], *found))
            columns = zip(*rows, strict=True) if rows else [[]] * len(_FOUND)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FOUND.types, strict=True)], schema=_FOUND)

    return run


def scan_licences(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """Find the licence notices in `docs` (doc_id, text; other columns are ignored).

    Candidates are the surroundings of words that notices use (CUES), wide enough for the
    longest notice however its lines are broken. Each is compressed once by itself and once
    for each likely notice, which the compressor may refer to. The notices are tried in the
    order of what they save, and confirmed by their wording: most words are there, in order,
    and none differs that tells licences apart, such as a version.

    Returns a row for each notice found: doc_id, line (its first, from 0), block (its lines),
    licence, saving (share of its compressed size), missing (words of the notice that the
    text lacks) and added (words in between). Texts that are null, empty or without a notice
    give no row; repeated rows give theirs again.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(CUES))
    schema = "doc_id long, line int, block string, licence string, saving double, missing array<string>, added array<string>"
    return map_arrow(texts, _scanned(dict(notices)), schema)
