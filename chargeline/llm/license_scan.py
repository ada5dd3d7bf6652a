"""Finding license notices by patience alignment with notice templates.

Words that occur once in a passage and once in a template anchor the alignment.  The
longest increasing run of anchors is kept, and the gaps between them are aligned the
same way.  Coverage is the share of the template's words that the alignment matches.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chargeline.llm.tables import column, read

WORDS = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

LEAST_COVERAGE = 0.8

#: A notice may be spread over this many times its own words.
STRETCH = 1.5

#: Notices of up to this many words must stand whole and without other words between.
SHORT_WORDS = 3

#: Words that add a condition or name a relative of a license.  One that stands in a
#: passage but not in the template makes it another license.
QUALIFIERS = frozenset("lesser library affero nc nd sa noncommercial sharealike noderivatives noderivs".split())

#: Words that tell licenses apart.  A passage must have those of the template, whatever
#: its coverage.
NAMING = QUALIFIERS | frozenset(
    "apache attribution boost bsd by cc0 documentation eclipse isc mit mozilla 1 1.1 2 2.0 2.1 3 3.0 v1 v2 v2.0 v2.1 v3 v3.0".split())

#: Conditions of the Creative Commons licenses: short and in full.
CONDITIONS = {"nc": ["NonCommercial"], "sa": ["ShareAlike"], "nd": ["NoDerivatives", "NoDerivs"],
              "nc-sa": ["NonCommercial-ShareAlike"], "nc-nd": ["NonCommercial-NoDerivatives", "NonCommercial-NoDerivs"]}


def commons_notices() -> dict[str, list[str]]:
    """Creative Commons licenses with conditions, joined by hyphens or set apart."""
    notices = {}
    for short, names in CONDITIONS.items():
        forms = [f"Licensed under CC BY-{short.upper()} 4.0"]
        forms += [f"This work is licensed under a Creative Commons Attribution-{name} 4.0 International License" for name in names]
        notices[f"cc-by-{short}"] = forms + [re.sub(r"(?<=[A-Za-z])-", " ", form) for form in forms]
    return notices


def gnu_notices() -> dict[str, list[str]]:
    """The GNU licenses by version.  A notice without a version leaves the choice."""
    notices = {}
    for name, kind, versions in (("gpl", "", "2 3"), ("lgpl", "Lesser ", "2.1 3"), ("lgpl", "Library ", "2"), ("agpl", "Affero ", "3")):
        work = f"This work is licensed under the GNU {kind}General Public License"
        program = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   f"{kind}General Public License as published by the Free Software Foundation")
        title = f"GNU {kind}General Public License"
        notices.setdefault(name, []).extend([work, program, title])
        for version in versions.split():
            long = version if "." in version else version + ".0"
            notices[f"{name}-{long}"] = [f"{work}{mark}{v}" for v in sorted({version, long}) for mark in (", version ", " v")]
            notices[f"{name}-{long}"].append(f"{program}, either version {version} of the License")
            notices[f"{name}-{long}"] += [f"{start}{mark}{v}" for start in (title, f"GNU {name.upper()}")
                                          for v in sorted({version, long}) for mark in (" version ", " v")]
    return notices


#: Identifiers that authors put in place of a notice.
IDENTIFIERS = {"0bsd": ["0BSD"], "apache-1.1": ["Apache-1.1"], "apache-2.0": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
               "bsl-1.0": ["BSL-1.0"], "cc0-1.0": ["CC0-1.0"], "epl-2.0": ["EPL-2.0"], "isc": ["ISC"], "mit": ["MIT"],
               "mpl-1.1": ["MPL-1.1"], "mpl-2.0": ["MPL-2.0"], "unlicense": ["Unlicense"], "cc-by": ["CC-BY-3.0", "CC-BY-4.0"]}
IDENTIFIERS |= {f"cc-by-{short}": [f"CC-BY-{short.upper()}-{version}" for version in ("3.0", "4.0")] for short in CONDITIONS}
IDENTIFIERS |= {name: [name.upper() + choice for choice in ("", "-only", "-or-later")]
                for name in ("gpl-2.0", "gpl-3.0", "lgpl-2.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0")}

#: Names that head a license text or stand alone in a readme.
TITLES = {"apache-2.0": ["Apache License 2.0", "Apache License Version 2.0"], "bsd": ["BSD 2-Clause License", "BSD 3-Clause License"],
          "bsl-1.0": ["Boost Software License 1.0", "Boost Software License Version 1.0"], "epl-2.0": ["Eclipse Public License 2.0"],
          "isc": ["ISC License"], "mit": ["MIT License"], "mpl-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0"]}


#: Notices by license: opening sentences that the licenses themselves give for marking
#: files, and the short forms that authors write.
NOTICES = {
    "0bsd": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "apache-1.1": ["Licensed under the Apache License, Version 1.1"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "You may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "bsl-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc0-1.0": ["Licensed under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this work"],
    "epl-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "gfdl": ["Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"],
    "isc": ["Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "mpl-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
} | commons_notices() | gnu_notices()
NOTICES = {name: forms + TITLES.get(name, []) + [f"{start} {known}" for known in IDENTIFIERS.get(name, [])
                                                 for start in ("SPDX-License-Identifier:", "Licensed under")]
           for name, forms in NOTICES.items()}


def increasing(values: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [value]
        piles[pile:pile + 1] = [i]
    chain = []
    i = piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched word positions (text, template), increasing in both."""
    head = 0
    while head < min(len(text), len(template)) and text[head] == template[head]:
        head += 1
    tail = 0
    while tail < min(len(text), len(template)) - head and text[-1 - tail] == template[-1 - tail]:
        tail += 1
    matched = [(i, i) for i in range(head)]
    inner, pattern = text[head:len(text) - tail], template[head:len(template) - tail]
    here, there = Counter(inner), Counter(pattern)
    place = {word: i for i, word in enumerate(inner) if here[word] == 1}
    anchors = [(place[word], j) for j, word in enumerate(pattern) if there[word] == 1 and word in place]
    kept = [anchors[i] for i in increasing([a for a, _ in anchors])]
    i = j = 0
    for a, b in [*kept, (len(inner), len(pattern))] if kept else []:
        matched += [(head + i + x, head + j + y) for x, y in align(inner[i:a], pattern[j:b])]
        if a < len(inner):
            matched.append((head + a, head + b))
        i, j = a + 1, b + 1
    return matched + [(len(text) - k, len(template) - k) for k in range(tail, 0, -1)]


def notices_in(words: list[str], template: list[str], least: float) -> Iterator[tuple[int, int, float]]:
    """Passages of a text that cover a template: first word, end and coverage.

    Only stretches that hold enough of the template's words are aligned.  A passage
    ends at its last matched word, and the search goes on from there.  Words that tell
    licenses apart must agree."""
    short = len(template) <= SHORT_WORDS
    needed, reach = len(template) if short else max(1, int(np.ceil(least * len(template)))), int(STRETCH * len(template)) + 1
    known = set(template)
    named = {j for j, word in enumerate(template) if word in NAMING}
    hits = np.array([i for i, word in enumerate(words) if word in known], np.int64)
    if len(hits) < needed:
        return
    starts = hits[:len(hits) - needed + 1][hits[needed - 1:] - hits[:len(hits) - needed + 1] < reach]
    done = 0
    for start in starts.tolist():
        if start < done:
            continue
        matched = align(words[start:start + reach], template)
        if len(matched) < needed or matched[0][0] or not named <= {j for _, j in matched}:
            continue
        if short and matched[-1][0] >= len(template):
            continue
        between = set(range(matched[-1][0])) - {i for i, _ in matched}
        if QUALIFIERS.isdisjoint(words[start + i] for i in between):
            done = start + matched[-1][0] + 1
            yield start, done, len(matched) / len(template)


def scan(documents: DataFrame, notices: dict[str, list[str]] = NOTICES, least_coverage: float = LEAST_COVERAGE,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``notice`` (the best-covered
    template at that place), ``first_word``, ``end_word`` and ``coverage``.

    Case and punctuation do not count.  Overlapping finds are settled by matched words,
    then coverage, then the license's name.  Documents without a notice, also null and
    empty ones, have no row.  Repeated documents repeat their rows; other columns are ignored.
    """
    templates = [(name, notice, WORDS.findall(notice.lower())) for name in sorted(notices) for notice in notices[name]]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch.column("doc_id"), batch.column("text").to_pylist()):
                words = WORDS.findall(text.lower()) if text else []
                held = set(words)
                spans = [(round(share * len(template)), share, name, notice, start, end)
                         for name, notice, template in templates
                         if sum(map(held.__contains__, template)) >= least_coverage * len(template)
                         for start, end, share in notices_in(words, template, least_coverage)]
                taken: list[tuple[int, int]] = []
                for _, share, name, notice, start, end in sorted(spans, key=lambda s: (-s[0], -s[1], s[2:])):
                    if all(end <= a or b <= start for a, b in taken):
                        taken.append((start, end))
                        found.append((doc, name, notice, start, end, share))
            columns = list(zip(*found)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array([d.as_py() for d in columns[0]], batch.column("doc_id").type), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int32()),
                 pa.array(columns[5], pa.float64())],
                ["doc_id", "license", "notice", "first_word", "end_word", "coverage"])

    rows = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, license string, notice string, first_word int, end_word int, coverage double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents of a corpus, to decide what may be trained on."""
    return scan(read(spark, folder, "documents").select("doc_id", "text"))
