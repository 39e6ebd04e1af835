"""Finding license texts and notices inside documents.

The templates are cut into shingles of four words, and the smallest shingle
hash of every four neighbours is kept as a fingerprint (winnowing).  A document
that shares fingerprints with a template is aligned with it around the place
they suggest: a banded alignment lets words be added, left out or changed and
reports which part of the template is covered and where it lies in the text.
Versions and variants differ in a word or two, so the words that tell them apart
must all match.  Long licenses are known by their title and usual notices.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.hashing import slices, window_hashes, word_hashes

_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = {
    "GPL-2.0": ("2", "June 1991"),
    "GPL-3.0": ("3", "29 June 2007"),
    "LGPL-2.1": ("2.1", "February 1999"),
    "LGPL-3.0": ("3", "29 June 2007"),
    "AGPL-3.0": ("3", "19 November 2007"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_templates() -> Iterator[tuple[str, str]]:
    for name, (version, date) in _GNU_VERSIONS.items():
        family = name.split("-")[0]
        title = f"GNU {_GNU[family]} Public License"
        terms = f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation"
        yield f"{name} (notice)", f"This work is licensed under the {title}, version {version}."
        yield f"{name} (short notice)", f"Licensed under the {family}v{version}."
        yield f"{name} (title)", f"{title} Version {version}, {date}"
        yield f"{name}-or-later (notice)", f"This work is licensed under the {title}, version {version} or any later version."
        yield f"{name}-only", f"This program is free software: {terms}, version {version}."
        yield f"{name}-or-later", (
            f"This program is free software: {terms}, either version {version} of the License, or (at your option) any later version."
        )


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    for code, title in _CREATIVE_COMMONS.items():
        for version in ("2.0", "3.0", "4.0"):
            yield f"CC-{code}-{version} (notice)", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", f"Licensed under a Creative Commons {title} {version}"


#: Notices and license texts by SPDX name.
TEMPLATES = {
    "MIT (notice)": "Released under the MIT License.",
    "Apache-2.0 (notice)": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (short notice)": "Licensed under the Apache License 2.0.",
    "MPL-2.0 (notice)": "Licensed under the Mozilla Public License, Version 2.0.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": _BSD_2,
    "BSD-3-Clause": (
        f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at"
    ),
    "Apache-2.0 (title)": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"
    ),
    "CC0-1.0": "To the extent possible under law, the author has dedicated all copyright and related rights to the public domain",
    "CC0-1.0 (title)": "Creative Commons CC0 1.0 Universal",
    **dict(_gnu_templates()),
    **dict(_creative_commons_templates()),
}

#: Words that tell licenses apart wherever they stand.
TELLING = "later nc sa nd noncommercial sharealike noderivatives noderivs endorse"
#: The word after one of these tells licenses apart.
TELLING_AFTER = "gnu commons cc"
#: A number after one of these is a version.
VERSION_AFTER = "version v license licence by attribution nc sa nd noncommercial sharealike noderivatives noderivs cc0"

SHINGLE = 4
WINNOW = 4
BAND = 8
LEAST_COVERAGE = 0.8

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PLAIN = str.maketrans({c: " " for c in ".,;:!?\"'()[]#*$%&|<>-"})


def fingerprints(words: np.ndarray) -> dict[int, int]:
    """Winnowed shingle hashes of a word sequence and their first places; all of them if it is short."""
    hashes = window_hashes(words, min(SHINGLE, len(words)))
    if len(hashes) <= WINNOW:
        return {int(h): i for i, h in reversed(list(enumerate(hashes)))}
    groups = np.lib.stride_tricks.sliding_window_view(hashes, WINNOW)
    places = np.unique(np.arange(len(groups)) + groups.argmin(axis=1))
    return {int(hashes[i]): int(i) for i in places[::-1]}


def align(template: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int]:
    """Align ``template`` with ``words`` near ``start``: words matched, and first and last place matched.

    Row ``i`` of the table holds template word ``i`` and the text places at most
    ``BAND`` words from ``start + i``.
    """
    width = 2 * BAND + 1
    none = (0, 0, 0)  # matched words, minus the first place, minus the last place: the best tuple is the tightest match
    row = [none] * width
    for i, word in enumerate(template):
        above, row = row, []
        for k in range(width):
            at = start + i + k - BAND
            best = above[k + 1] if k + 1 < width else none  # template word left out
            if k and row[k - 1] > best:  # text word added
                best = row[k - 1]
            n, first, _ = above[k]
            if 0 <= at < len(words) and words[at] == word:
                best = max(best, (n + 1, first if n else -at, -at))
            elif above[k] > best:
                best = above[k]
            row.append(best)
    n, first, last = max(row)
    return n, -first, -last


def _hashes(words: str) -> np.ndarray:
    return word_hashes([words])[0]


def telling(words: np.ndarray) -> np.ndarray:
    """The words that tell versions and variants of a license apart, in order."""
    before = np.concatenate((np.zeros(1, np.uint64), words))[:-1]
    number = np.isin(words, _hashes("0 1 2 3 4 5 6 7 8 9"))
    version = number & np.isin(before, _hashes(VERSION_AFTER))
    version[1:] |= number[1:] & version[:-1]  # the part after the point
    return words[version | np.isin(words, _hashes(TELLING)) | np.isin(before, _hashes(TELLING_AFTER))]


def outermost(found: list[dict]) -> list[dict]:
    """The finds that lie in no longer one; of those in the same place, the best covered."""
    kept: list[dict] = []
    for row in sorted(found, key=lambda r: (r["start"], -r["end"], -r["coverage"], r["license"])):
        if not kept or row["end"] > kept[-1]["end"]:
            kept.append(row)
    return kept


class Scanner:
    """An inverted index of template fingerprints with the templates' words."""

    def __init__(self, templates: Mapping[str, str]):
        self.names = list(templates)
        words, at = word_hashes([t.translate(_PLAIN) for t in templates.values()])
        self.words = [words[a:b] for a, b in zip(at[:-1], at[1:])]
        self.telling = [telling(own) for own in self.words]
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, own in enumerate(self.words):
            for h, place in fingerprints(own).items() if len(own) else ():
                self.index[h].append((t, place))
        self.hashes = np.array(list(self.index), np.uint64)

    def scan(self, text: str, words: np.ndarray) -> list[dict]:
        """Every place where a template is covered well enough, as rows of ``licenses``."""
        hashes = window_hashes(words, SHINGLE)
        hits = np.flatnonzero(np.isin(hashes, self.hashes))
        if not len(hits):
            return []
        # Hits of one template on nearby diagonals belong to one occurrence.
        starts = Counter((t, (int(i) - place) // BAND) for i in hits for t, place in self.index[int(hashes[i])])
        spots, found = None, {}
        for t, slot in starts:
            template, start = self.words[t], slot * BAND + BAND // 2
            near = words[max(0, start - BAND) : max(0, start + len(template) + BAND)]
            if np.isin(template, near).sum() < LEAST_COVERAGE * len(template):  # no alignment could match more
                continue
            matched, first, last = align(template, words, start)
            if matched < LEAST_COVERAGE * len(template) or not np.array_equal(telling(words[first : last + 1]), self.telling[t]):
                continue
            spots = spots or [m.span() for m in _WORD.finditer(text.translate(_PLAIN))]
            row = {"license": self.names[t], "coverage": matched / len(template), "start": spots[first][0], "end": spots[last][1]}
            key = t, row["start"]
            if key not in found or found[key]["coverage"] < row["coverage"]:
                found[key] = row
        return outermost(list(found.values()))


def license_scan(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """``doc_id`` and ``licenses`` (license, coverage, start, end) for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  Places are code points, the end
    exclusive.  Case and punctuation do not matter.  Of finds inside one another,
    the longest is returned.  Templates of fewer than four words are never found;
    null and empty texts have no license.  Rows that repeat an id are scanned each.
    """
    scanner = Scanner(templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].str.len().fillna(0).astype(int).tolist()):
                rows = batch.iloc[part]
                words, at = word_hashes([(t or "").translate(_PLAIN) for t in rows["text"]])
                found = [scanner.scan(t, words[a:b]) for t, a, b in zip(rows["text"], at[:-1], at[1:])]
                yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "licenses": found})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id long, licenses array<struct<license: string, coverage: double, start: long, end: long>>"
    )
