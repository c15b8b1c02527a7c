"""License notices in documents, retrieved by MinHash over overlapping windows.

Texts are compared by their five-word shingles.  For a notice of up to n
shingles (n a power of two), windows of 2n shingles start every n shingles, so
each occurrence lies within one window.  A band is the smallest of the window's
shingle hashes under one multiplication; a notice shares it with a chance of at
least their resemblance, and the number of bands follows from the recall that
is asked for.  Each window found is then verified by exact containment.

Notices of related licenses share most of their words.  Every stretch of text
therefore counts for one notice only, the one with most shingles there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import FOLDED, hash_words, owners, roll, slices, text_bytes, window_starts
from salesmart.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
RECALL = 0.999
_NEVER = np.uint64(2**64 - 1)

#: GNU licenses: name, kind, short name, version and the date in the title.
_GNU = [
    ("GPL-1.0", "General", "GPL", "1", "February 1989"),
    ("GPL-2.0", "General", "GPL", "2", "June 1991"),
    ("GPL-3.0", "General", "GPL", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "LGPL", "2", "June 1991"),
    ("LGPL-2.0", "Lesser General", "LGPL", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "LGPL", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "LGPL", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "AGPL", "3", "19 November 2007"),
]
_GNU_NOTICES = [
    "licensed under the GNU {kind} Public License, version {version}",
    "under the GNU {kind} Public License v{version}",
    "licensed under the GNU {short} v{version}",
    "licensed under the GNU {short}v{version}",
    "GNU {kind} Public License Version {version}, {date}",
    "it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, "
    "either version {version} of the License, or (at your option) any later version.",
    "terms of the GNU {kind} Public License as published by the Free Software Foundation; "
    "either version {version}, or (at your option) any later version.",
    "terms of the GNU {kind} Public License version {version} as published by the Free Software Foundation",
    "terms of the GNU {kind} Public License as published by the Free Software Foundation, version {version}",
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {
    "1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International",
}
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met")
_BSD_2 = (_BSD + ": Redistributions of source code must retain the above copyright notice, this list of conditions and "
          "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list "
          "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
          "distribution.")
_BSD_3 = (_BSD_2 + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
          "promote products derived from this software without specific prior written permission.")
_NUMBERED = [("met: Redis", "met: 1. Redis"), ("disclaimer. Redis", "disclaimer. 2. Redis"), ("distribution. Nei", "distribution. 3. Nei")]
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _numbered(text: str) -> str:
    for plain, numbered in _NUMBERED:
        text = text.replace(plain, numbered)
    return text


#: License names and the notices that state them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-2-Clause", _numbered(_BSD_2)),
    ("BSD-3-Clause", _numbered(_BSD_3)),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", _ISC + ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    ("EPL-1.0", "under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("CDDL-1.0", "subject to the terms of the Common Development and Distribution License"),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Artistic-2.0", "under the Artistic License 2.0"),
    *(("GFDL-" + v, "under the terms of the GNU Free Documentation License, Version " + v) for v in ("1.1", "1.2", "1.3")),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    *((name, f"{verb} under the {title} License")
      for verb in ("Released", "Licensed", "Distributed")
      for name, title in [("MIT", "MIT"), ("ISC", "ISC"), ("BSD", "BSD"), ("Apache-2.0", "Apache 2.0"),
                          ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause")]
      if (verb, name) != ("Released", "MIT")),
    *((name, notice.format(kind=kind, short=short, version=version, date=date))
      for name, kind, short, version, date in _GNU for notice in _GNU_NOTICES),
    *((f"CC-{short}-{version}", notice)
      for short, title in _CREATIVE_COMMONS.items() for version, area in _CREATIVE_COMMONS_VERSIONS.items()
      for notice in (f"Licensed under CC {short} {version}.",
                     f"licensed under a Creative Commons {title} {version} {area} License",
                     f"under the Creative Commons {title} {version} {area} License")),
]


class Notice(NamedTuple):
    """A notice's shingles and the window step of its size."""

    license: str
    shingles: np.ndarray
    step: int


def prepare(notices: list[tuple[str, str]]) -> list[Notice]:
    """Hash the notices; those under five words have no shingle and are refused."""
    out = []
    for name, text in notices:
        words = hash_words(*text_bytes(pa.array([text], pa.string())), FOLDED)
        shingles = np.unique(roll(words.hashes, SHINGLE_WORDS))
        if not len(shingles):
            raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words: {text!r}")
        out.append(Notice(name, shingles, 1 << (len(shingles) - 1).bit_length()))
    return out


def band_factors(containment: float = MIN_CONTAINMENT, recall: float = RECALL) -> np.ndarray:
    """One multiplier per band; enough bands that a window with the notice shares one with the given chance."""
    resemblance = containment * 0.5 / (2 + (1 - containment) * 0.5)  # the notice fills half its step at least
    bands = ceil(log(1 - recall) / log(1 - resemblance))
    return np.random.default_rng(1).integers(1, 2**63, bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def find_notices(
    data: np.ndarray, bounds: np.ndarray, notices: list[Notice], factors: np.ndarray, containment: float = MIN_CONTAINMENT
) -> list[tuple[int, int, int, int, float]]:
    """Matches as (text, notice, first word, end, containment), for the texts that ``bounds`` marks."""
    words = hash_words(data, bounds, FOLDED)
    shingles, inside = roll(words.hashes, SHINGLE_WORDS), window_starts(words, SHINGLE_WORDS)
    pairs: set[tuple[int, int]] = set()
    steps = {step: [k for k, n in enumerate(notices) if n.step == step] for step in {n.step for n in notices}}
    for factor in factors:
        low, step = np.where(inside, shingles * factor, _NEVER), 1
        while len(low) and step <= max(steps):
            if step in steps:
                window = np.minimum(low, np.append(low[1:], _NEVER))
                wanted: dict[int, list[int]] = {}
                for number in steps[step]:
                    wanted.setdefault(int((notices[number].shingles * factor).min()), []).append(number)
                listed = np.zeros(1 << 16, bool)  # by the low bits, as the minima crowd the low values
                listed[np.array(list(wanted), np.uint64) & np.uint64(0xFFFF)] = True
                for at in np.flatnonzero(listed[window & np.uint64(0xFFFF)]):
                    pairs.update((number, int(at) * step) for number in wanted.get(int(window[at]), ()))
            low = np.minimum(low[::2], np.append(low[1::2], _NEVER)[: (len(low) + 1) // 2])
            step *= 2
    text_of = owners(words)
    matches: dict[int, list[tuple[int, float, int, np.ndarray]]] = {}
    for number, at in sorted(pairs):
        notice = notices[number]
        end = min(at + 2 * notice.step, len(shingles))
        near = np.flatnonzero(np.isin(shingles[at:end], notice.shingles) & inside[at:end]) + at
        for text in np.unique(text_of[near]):
            own = near[text_of[near] == text]
            count = len(np.unique(shingles[own]))
            if count >= containment * len(notice.shingles):
                matches.setdefault(int(text), []).append((count, count / len(notice.shingles), number, own))
    found = []
    for text, candidates in matches.items():
        first, taken = int(words.first[text]), np.zeros(0, np.int64)
        for _, _, number, own in sorted(candidates, key=lambda m: (-m[0], -m[1], m[2], m[3][0])):
            while True:
                own = own[~np.isin(own, taken)]
                share = len(np.unique(shingles[own])) / len(notices[number].shingles)
                if not len(own) or share < containment:
                    break
                start, end = _densest(own, shingles[own])
                taken = np.append(taken, np.arange(start, end + 1))
                found.append((text, number, start - first, end - first + SHINGLE_WORDS, share))
    return found


def _densest(at: np.ndarray, shingles: np.ndarray) -> tuple[int, int]:
    """The stretch with most different shingles for its length; strays beyond it belong to other text."""
    before = np.full(len(at), -1)
    order = np.lexsort((at, shingles))
    same = shingles[order][1:] == shingles[order][:-1]
    before[order[1:][same]] = order[:-1][same]
    start = np.arange(len(at))[:, None]
    new = (before < start) & (start <= np.arange(len(at)))
    score = np.cumsum(new, axis=1) - 0.2 * (at - at[:, None] + 1)
    first, last = np.unravel_index(np.argmax(np.where(at >= at[:, None], score, -np.inf)), score.shape)
    return int(at[first]), int(at[last])


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, containment: float = MIN_CONTAINMENT,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per license notice in a document: the id, ``license``, ``start``, ``end`` and ``containment``.

    Words are compared without case and punctuation; positions count such
    words, end exclusive.  Where notices overlap, only the one with most of its
    words there is given.  Null and empty texts have no notices; repeated rows
    each give their own.  Other columns are ignored.
    """
    known, factors = prepare(notices or NOTICES), band_factors(containment)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in slices(batches):
            found = find_notices(data, bounds, known, factors, containment)
            if found:
                text, number, start, end, share = zip(*sorted(found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)), pa.array([known[n].license for n in number]),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(share, pa.float64())],
                    ["id", "license", "start", "end", "containment"],
                )

    schema = f"id {dict(rows.dtypes)['id']}, license string, start long, end long, containment double"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
