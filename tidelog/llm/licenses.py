"""Finds licence notices in documents.

A text is cut into overlapping windows of shingles (runs of five words, or of as
many as the notice has, if it is shorter).  For
every notice there is a window size between two and four times its length, with
steps of half a window, so a notice stands whole in one window and makes up at
least a quarter of it.  Each of ``BANDS`` MinHash bands of one row then collides
with probability 1/4 or more, and at least one does in all but a millionth of
cases.  Colliding notices are confirmed by the exact share of their shingles
that the window holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm import arrays

WIDTH = 5
BANDS = 48
CONTAINED = 0.8

#: Notices as their licences ask for them, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("MIT", "Licensed under the MIT License."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]
#: Identifiers that stand in a line of their own in source files.
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in (
    "MIT MIT-0 Apache-2.0 ISC 0BSD BSD-2-Clause BSD-3-Clause MPL-2.0 EPL-1.0 EPL-2.0 Unlicense CC0-1.0 Zlib BSL-1.0"
    " GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later"
    " LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later"
    " CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0").split()]

_FACTORS = arrays.mix(np.arange(101, 101 + BANDS, dtype=np.uint64)) | np.uint64(1)


@dataclass
class Notice:
    name: str
    width: int
    items: np.ndarray
    signature: np.ndarray
    window: int


def _signature(items: np.ndarray) -> np.ndarray:
    return (items[:, None] * _FACTORS).min(0)


def _notices(notices: list[tuple[str, str]]) -> list[Notice]:
    out = []
    for texts in arrays.slices(pa.array([text for _, text in notices])):
        hashes, _, bounds = arrays.words(texts, arrays.WORD)
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                width = min(WIDTH, int(b - a))
                items = np.unique(arrays.shingles(hashes[a:b], np.array([0, b - a]), width)[0])
                window = 2 << (len(items) - 1).bit_length()
                out.append(Notice(notices[texts.start + k][0], width, items, _signature(items), window))
    return out


def _matches(items: np.ndarray, hits: np.ndarray, notices: list[Notice]) -> set[tuple[float, int, int, int, str]]:
    """``share, words, first, last, name`` of the notices in one text: how many
    words they have, and the first and last word of the text that they take.
    Windows without any shingle of a notice cannot collide and are not looked at."""
    found = set()
    for window in {n.window for n in notices}:
        step = window // 2
        for start in np.unique(np.concatenate([hits // step, hits // step - 1])) * step:
            start = max(0, int(start))
            inside = items[start : start + window]
            signature = _signature(inside)
            for notice in notices:
                if notice.window == window and (notice.signature == signature).any():
                    at = np.flatnonzero(np.isin(inside, notice.items))
                    share = len(np.unique(inside[at])) / len(notice.items)
                    if share >= CONTAINED:
                        last = start + int(at[-1]) + notice.width - 1
                        found.add((share, len(notice.items) + notice.width - 1, start + int(at[0]), last, notice.name))
    return found


def _best(found: set[tuple[float, int, int, int, str]]) -> list[tuple[float, int, int, str]]:
    """``share, first, last, name``: of overlapping notices the best."""
    kept: list[tuple] = []
    for share, _, first, last, name in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[4])):
        if all(last < k[1] or first > k[2] for k in kept):
            kept.append((share, first, last, name))
    return sorted(kept, key=lambda m: m[1])


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, license, share, start, end`` of every notice in ``docs (doc_id,
    text)``: the share of its shingles that are there, and where (characters).
    Case and punctuation do not count.  NULL and empty texts hold none; a
    repeated row repeats its results."""
    known: dict[int, list[Notice]] = {}
    for notice in _notices(notices):
        known.setdefault(notice.width, []).append(notice)

    def run(batches):
        members = {}
        for width, some in known.items():
            every = np.unique(np.concatenate([n.items for n in some]))
            members[width] = every, np.zeros(1 << 20, bool)
            members[width][1][(every >> np.uint64(44)).astype(np.int64)] = True
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for texts in arrays.slices(batch.column(1)):
                hashes, starts, bounds = arrays.words(texts, arrays.WORD)
                found: dict[int, set] = {}
                for width, (every, member) in members.items():
                    items, _, edges = arrays.shingles(hashes, bounds, width)
                    near = np.flatnonzero(member[(items >> np.uint64(44)).astype(np.int64)])
                    near = near[np.isin(items[near], every)]
                    owner = np.searchsorted(edges, near, "right") - 1
                    for text in np.unique(owner).tolist():
                        low, high = int(edges[text]), int(edges[text + 1])
                        found.setdefault(text, set()).update(_matches(items[low:high], near[owner == text] - low, known[width]))
                for text in sorted(found):
                    begin = int(texts.offsets[text])
                    for share, first, last, name in _best(found[text]):
                        start = int(starts[bounds[text] + first])
                        stop = int(starts[min(bounds[text] + last, bounds[text + 1] - 1)])
                        tail = ~arrays.WORD[texts.data[stop : texts.offsets[text + 1]]]
                        stop += int(tail.argmax()) if tail.any() else len(tail)
                        place = [int(((texts.data[begin:p] & 0xC0) != 0x80).sum()) for p in (start, stop)]
                        rows.append((ids[texts.start + text], name, share, *place))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "license", "share", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, license string, share double, start long, end long")


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return find_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
