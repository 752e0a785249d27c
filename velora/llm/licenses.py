"""Licence notices in documents, found by MinHash over overlapping text windows."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velora.llm import words as W

SHINGLE = 3
LEAST_CONTAINED = 0.8
SURE = 0.999

_FREE = "is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public License as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version."
_GNU = {
    "GPL-2.0": (["General"], "2"), "GPL-3.0": (["General"], "3"), "LGPL-2.0": (["Library General", "Lesser General"], "2"),
    "LGPL-2.1": (["Lesser General"], "2.1"), "LGPL-3.0": (["Lesser General"], "3"), "AGPL-3.0": (["Affero General"], "3"),
}
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Licences that source files name in a tag.
_TAGGED = [
    "MIT", "ISC", "0BSD", "Unlicense", "Zlib", "NCSA", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "CC0-1.0",
    *(f"{name}{kept}" for name in _GNU for kept in ("", "-only", "-or-later")),
]

# Notices of widely used licences, as their publishers word them. Those named "-short" only refer to a licence;
# of these there are several wordings, down to the least that names licence and version.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    "MIT-short": ("Released under the MIT License.", "Licensed under the MIT License.", "Distributed under the MIT License.", "under the MIT License", "under the terms of the MIT License", "under an MIT License", "The MIT License (MIT)", "MIT License Copyright (c)"),
    "NCSA": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal with the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "Apache-2.0-short": ("Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "ECL-2.0": "Licensed under the Educational Community License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    **{name: tuple(_FREE.format(kind, version) for kind in kinds) for name, (kinds, version) in _GNU.items()},
    **{
        f"{name}-short": tuple(
            wording.format(kind, version) for kind in kinds
            for wording in ("This work is licensed under the GNU {} Public License, version {}.", "GNU {} Public License, version {}", "GNU {} Public License v{}")
        )
        for name, (kinds, version) in _GNU.items()
    },
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    **{f"MPL-{v}-short": (f"Mozilla Public License, v. {v}", f"Mozilla Public License, version {v}", f"Mozilla Public License {v}") for v in ("1.1", "2.0")},
    **{f"EPL-{v}-short": (f"Eclipse Public License v{v}", f"Eclipse Public License, v. {v}", f"Eclipse Public License, version {v}", f"Eclipse Public License {v}") for v in ("1.0", "2.0")},
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD-short": ("under the BSD License", "under a BSD-style license", "BSD 2-Clause License", "BSD 3-Clause License", "2-Clause BSD License", "3-Clause BSD License"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "BSL-1.0-short": "Boost Software License, Version 1.0",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{
        f"CC-{code}-{v}-short": (f"Licensed under CC {code} {v}.", f"CC {code} {v}", f"Creative Commons {name} {v}", f"Creative Commons {name.replace('ShareAlike', 'Share Alike')} {v}")
        for code, name in _COMMONS.items() for v in ("2.0", "2.5", "3.0", "4.0")
    },
    **{f"{name}-tag": f"SPDX-License-Identifier: {name}" for name in _TAGGED},
}


def bands_for(similarity: float, chance: float = SURE) -> int:
    """How many one-value bands let a pair of this similarity meet with at least this chance."""
    return math.ceil(math.log(1 - chance) / math.log(1 - similarity))


class Templates:
    """Templates by window class: a template of up to n shingles is sought in windows of 2n, each n after the last.

    Every passage of that length lies whole in one window. The smallest template
    of a class fills just over a quarter of its window; the number of bands
    follows from that and from the part of the template that must be there.
    """

    def __init__(self, texts: dict[str, str | tuple[str, ...]]):
        wordings = list(dict.fromkeys((name, one) for name, some in texts.items() for one in ([some] if isinstance(some, str) else some)))
        self.names, self.shingles, self.order, self.classes = [name for name, _ in wordings], [], [], {}
        for _, words in W.in_chunks(pa.array([one for _, one in wordings], pa.string()), W.ALPHANUMERIC):
            ids, bounds = W.shingles(words, SHINGLE)
            for a, b in zip(bounds[:-1], bounds[1:]):
                unique, first = np.unique(ids[a:b], return_index=True)
                self.shingles.append(unique)
                self.order.append(first)
        for i, ids in enumerate(self.shingles):
            if len(ids):
                self.classes.setdefault(max(4, 1 << (len(ids) - 1).bit_length()), []).append(i)
        # A window that holds just enough of its template, and nothing else of it.
        enough = lambda size, n: LEAST_CONTAINED * size / (2 * n + (1 - LEAST_CONTAINED) * size)
        least = min((enough(len(self.shingles[i]), n) for n, members in self.classes.items() for i in members), default=0.5)
        draw = np.random.default_rng(3)
        self.factors = draw.integers(1 << 62, size=bands_for(least), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.lowest = {n: np.array([[(self.shingles[i] * f).min() for i in members] for f in self.factors]) for n, members in self.classes.items()}
        self.telling = [self._telling(i) for i in range(len(wordings))]

    def _telling(self, template: int) -> list[np.ndarray]:
        """What tells a template from each similar one of another name, such as the version."""
        own, apart = self.shingles[template], []
        for name, other in zip(self.names, self.shingles):
            rest = np.setdiff1d(own, other)
            if name != self.names[template] and 0 < 2 * len(rest) <= len(own):
                apart.append(rest)
        return apart

    def find(self, ids: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, float, int, int]]:
        """(text, template, contained share, first and last shingle) of each notice in texts given by shingles.

        A passage must hold at least half of what tells the template from similar
        ones, so a version without a template is not taken for another. Where
        several templates fit a passage, the one with most shingles there is kept.
        """
        found = []
        for n, members in self.classes.items():
            sizes = np.diff(bounds)
            blocks = -(-sizes // n)
            until = np.cumsum(blocks)
            row = np.repeat(np.arange(len(sizes)), blocks)
            start = bounds[row] + (np.arange(len(row)) - np.repeat(until - blocks, blocks)) * n
            if not len(start):
                continue
            last = np.append(row[1:] != row[:-1], True)
            meets = [np.empty((0, 2), np.int64)]
            for factor, lowest in zip(self.factors, self.lowest[n]):
                low = np.minimum.reduceat(ids * factor, start)
                window = np.where(last, low, np.minimum(low, np.append(low[1:], low[-1])))
                # A table of the last bits rules out nearly all windows before the exact comparison.
                table = np.zeros(1 << 16, bool)
                table[lowest & np.uint64(0xFFFF)] = True
                maybe = np.flatnonzero(table[window & np.uint64(0xFFFF)])
                which, m = np.nonzero(window[maybe, None] == lowest)
                meets.append(np.stack([m, maybe[which]], axis=1))
            for m, block in np.unique(np.concatenate(meets), axis=0):
                template, end = self.shingles[members[m]], min(start[block] + 2 * n, bounds[row[block] + 1])
                seen = ids[start[block] : end]
                held = np.flatnonzero(np.isin(seen, template))
                # Within a passage, shingles stand about as far apart as in the template; the next notice is shifted by a whole one.
                shift = held - self.order[members[m]][np.searchsorted(template, seen[held])]
                by = np.argsort(shift, kind="stable")
                for part in np.split(held[by], np.flatnonzero(2 * np.diff(shift[by]) > len(template)) + 1):
                    share = len(np.unique(seen[part])) / len(template)
                    if share >= LEAST_CONTAINED and all(2 * np.isin(telling, seen[part]).sum() >= len(telling) for telling in self.telling[members[m]]):
                        found.append((int(row[block]), int(members[m]), share, int(part.min() + start[block]), int(part.max() + start[block])))
        kept = []
        for hit in sorted(found, key=lambda h: (h[0], h[1], h[3], -h[2])):
            if kept and kept[-1][:2] == hit[:2] and hit[3] <= kept[-1][4]:  # two windows saw one passage
                if hit[2] > kept[-1][2]:
                    kept[-1] = hit
            else:
                kept.append(hit)
        best: list[tuple[int, int, float, int, int]] = []
        for hit in sorted(kept, key=lambda h: (h[0], -round(h[2] * len(self.shingles[h[1]])), -h[2], h[3])):
            rivals = itertools.takewhile(lambda b: b[0] == hit[0], reversed(best))
            if all(hit[3] > b[4] or hit[4] < b[3] for b in rivals):
                best.append(hit)
        return sorted(best, key=lambda h: (h[0], h[3]))


def scan_licenses(documents: DataFrame, templates: dict[str, str | tuple[str, ...]] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Finds licence notices in whole texts: a row per notice.

    Windows that share a band of their MinHash signature with a template are
    checked: at least ``LEAST_CONTAINED`` of the template's runs of three words
    must stand in the window. A template may have several wordings. Returns ``key``, ``license`` (the template's name),
    ``contained``, ``first_word``, ``last_word`` (places in the text, from 0) and
    ``passage``. Texts are scanned where they are read, without a shuffle. A null
    or empty text has no notice; repeated rows are scanned one by one.
    """
    sent = documents.sparkSession.sparkContext.broadcast(dict(templates))
    rows = documents.select(documents[key], documents[text])
    names = [key, "license", "contained", "first_word", "last_word", "passage"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(sent.value)
        for batch in batches:
            for row, words in W.in_chunks(batch.column(1), W.ALPHANUMERIC):
                ids, bounds = W.shingles(words, SHINGLE)
                if not (found := known.find(ids, bounds)):
                    continue
                ends, raw, out = words.ends(), words.data, []
                for text, template, share, first, last in found:
                    a = first - bounds[text]
                    b = min(last - bounds[text] + SHINGLE, words.bounds[text + 1] - words.bounds[text]) - 1
                    place = words.bounds[text]
                    out.append((known.names[template], share, int(a), int(b), raw[words.starts[place + a] : ends[place + b]].tobytes().decode()))
                kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
                keys = batch.column(0).take(pa.array([row + f[0] for f in found]))
                yield pa.RecordBatch.from_arrays([keys, *[pa.array(c, t) for c, t in zip(zip(*out), kinds)]], names=names)

    return rows.mapInArrow(scan, f"`{key}` {rows.schema[0].dataType.simpleString()}, license string, contained double, first_word long, last_word long, passage string")
