"""Licence scans by conditional compression.

Stretches of text around words that speak of a licence are searched for the templates, also
over line ends.  Wherever some of a template's word triples lie in order, that place is
compressed with the template as a raw zstandard dictionary.  The more of it the template
foretells, the fewer bytes remain.  Of the templates that are confirmed word by word, the one that
saves most bytes takes the place (then the one with most words in common): few words may
differ, and none that names the licence, its variant or its version.  The differences are
returned.

Defined results: a null or empty text has no blocks.  Each licence found is a row with its
own place.  A stretch in which none is found is one row with null ``licence`` and
``differences``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.")


def _gnu(name: str, version: str, date: str) -> tuple[str, ...]:
    """The title of the full text, the notice for file headers, and a short notice."""
    return (f"GNU {name} Public License Version {version}, {date}",
            f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
            f"This work is licensed under the GNU {name} Public License, version {version}.")


def _cc(code: str, name: str) -> tuple[str, ...]:
    return f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."


#: Full texts, titles of long texts and usual notices by licence identifier, as their authors word them.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    "ISC": ("Released under the ISC License.", "Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
    "BSD-2-Clause": (" ".join(_BSD[:2]), "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": (_BSD[0], " ".join(_BSD), "Licensed under the BSD 3-Clause License."),
    "GPL-2.0": _gnu("General", "2", "June 1991"),
    "GPL-3.0": _gnu("General", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007"),
    "CC-BY-4.0": _cc("BY", "Attribution"),
    "CC-BY-SA-4.0": _cc("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _cc("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _cc("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _cc("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _cc("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
#: Words that make a stretch of text a candidate.
SIGNS = re.compile(r"licen[cs]|copyright|redistribut|creative commons|warrant|all rights reserved|permission|public domain", re.I)
#: Words that name a licence or set its variants apart, besides numbers of versions and clauses.
NAMES = frozenset("apache mit isc bsd gnu general lesser library affero mozilla eclipse creative commons attribution sharealike noncommercial "
                  "noderivatives noderivs cc by sa nc nd neither included unencumbered".split())
VERSIONED = frozenset("version v license licence international bsd".split()) | NAMES
#: Least share of template words that a match keeps, and least drop in compressed size.
SAME, REAL = 0.8, 0.1
SCHEMA = "start long, block string, licence string, reduction double, differences array<string>"
Templates = tuple[tuple[str, str], ...]


@lru_cache(maxsize=4)
def compressors(templates: Templates) -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    raw = zstandard.DICT_TYPE_RAWCONTENT
    return zstandard.ZstdCompressor(level=3), [
        zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(t.lower().encode(), dict_type=raw)) for _, t in templates]


@lru_cache(maxsize=4)
def triples(templates: Templates) -> tuple[list[list[str]], dict[tuple[str, ...], list[tuple[int, int]]]]:
    """The words of each template, and where every three words in a row stand: template and position."""
    found, places = [re.findall(r"\w+", t) for _, t in templates], defaultdict(list)
    for n, template in enumerate(found):
        low = [w.lower() for w in template]
        for k in range(len(low) - 2):
            places[tuple(low[k:k + 3])].append((n, k))
    return found, dict(places)


def renamed(a: list[str], i: int, old: list[str], new: list[str]) -> bool:
    """Whether a change at word ``i`` of template ``a`` touches a name or a version."""
    if NAMES & {w.lower() for w in old + new}:
        return True
    numbers = [w for w in old + new if w[0].isdigit() and w != "0"]
    return bool(numbers) and (any(w[0].isdigit() for w in old) or i > 0 and (a[i - 1].lower() in VERSIONED or a[i - 1][0].isdigit()))


def compare(a: list[str], b: list[str]) -> tuple[int, int, int, list[str]] | None:
    """First and last matching word of ``b``, words in common with template ``a``, and differences; null if it is no match."""
    match = SequenceMatcher(None, [w.lower() for w in a], [w.lower() for w in b], autojunk=False)
    parts = [m for m in match.get_matching_blocks() if m.size]
    same = sum(m.size for m in parts)
    if same < SAME * len(a):
        return None
    first, last = parts[0].b, parts[-1].b + parts[-1].size
    changes = []
    for kind, i, j, k, m in match.get_opcodes():
        if kind == "equal" or kind == "insert" and (m <= first or k >= last):
            continue
        if renamed(a, i, a[i:j], b[k:m]):
            return None
        changes.append(f"-{' '.join(a[i:j])} +{' '.join(b[k:m])}")
    return first, last, same, changes


def licences(block: str, templates: Templates) -> list[tuple[int, str, str, float, list[str]]]:
    """Start, text, licence, size reduction and differences of every licence in ``block``."""
    plain, with_template = compressors(templates)
    known, triples_at = triples(templates)
    spans = [m.span() for m in re.finditer(r"\w+", block)]
    words = [block[i:j] for i, j in spans]
    low = [w.lower() for w in words]
    hits = defaultdict(list)
    for at in range(len(low) - 2):
        for n, k in triples_at.get(tuple(low[at:at + 3]), ()):
            hits[n].append(at - k)
    places = []
    for n, starts in hits.items():
        size = len(known[n])
        slack = 2 + size // 5
        starts.sort()
        begin = 0
        for end in range(1, len(starts) + 1):
            if end < len(starts) and starts[end] - starts[end - 1] <= 1 + slack // 2 and starts[end] - starts[begin] <= slack:
                continue
            if end - begin >= 0.3 * (size - 2):
                left, right = max(0, starts[begin] - 2), min(len(words), starts[end - 1] + size + slack)
                data = block[spans[left][0]:spans[right - 1][1]].lower().encode()
                match = compare(known[n], words[left:right])
                if match:
                    places.append((len(with_template[n].compress(data)) - len(plain.compress(data)), -match[2], left, n, match))
            begin = end
    taken, out = bytearray(len(words)), []
    for _, _, left, n, match in sorted(places):
        first, last = left + match[0], left + match[1]
        stop = spans[last - 1][1]
        if any(taken[first:last]) or words[last - 1].isdigit() and re.match(r"\.[1-9]", block[stop:stop + 2]):
            continue
        text = block[spans[first][0]:stop + len(re.match(r"\S*", block[stop:])[0])]
        data = text.lower().encode()
        reduction = 1 - len(with_template[n].compress(data)) / len(plain.compress(data))
        if reduction >= REAL:
            taken[first:last] = b"\1" * (last - first)
            out.append((spans[first][0], text, templates[n][0], reduction, match[3]))
    return sorted(out)


def blocks(text: str, width: int = 40) -> Iterator[tuple[int, str]]:
    """Start and text of each candidate: the words around signs, ``width`` to either side; those that overlap are one."""
    signs = [m.start() for m in SIGNS.finditer(text)]
    if not signs:
        return
    words = [m.span() for m in re.finditer(r"\S+", text)]
    at, low, high = 0, None, 0
    for sign in signs:
        while words[at][1] <= sign:
            at += 1
        if low is not None and at - width > high:
            yield words[low][0], text[words[low][0]:words[high][1]]
            low = None
        low, high = max(0, at - width) if low is None else low, min(len(words) - 1, at + width)
    yield words[low][0], text[words[low][0]:words[high][1]]


def scan(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """A row for each licence in ``docs (doc_id, text)``, and for each candidate block without one."""
    known = tuple((name, text) for name, texts in templates.items() for text in texts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for start, block in blocks(text.as_py() or ""):
                    found = licences(block, known)
                    rows += [(i, start + at, *rest) for at, *rest in found] or [(i, start, block, None, 0.0, None)]
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "start", "block", "licence", "reduction", "differences"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, {SCHEMA}")
