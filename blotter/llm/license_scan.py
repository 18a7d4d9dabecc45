"""Find licence notices and texts in documents: which licence, how much of it, and where.

Templates are reduced to winnowed fingerprints in an inverted index. Word runs
of a document that are in the index pick a template and a place; an alignment
there counts the words of the template that appear in order and gives the span
they cover. Notices of different licences differ in a word or two, so the words
that tell licences apart must all agree.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.llm.words import PLAIN_WORDS, mix, word_hashes
from blotter.sources.tables import read_table

#: Short and long form of the conditions of Creative Commons licences.
_CC_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_GNU = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3")]

#: Licence and a notice that states or grants it. Licences may have several.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("All rights reserved", "All rights reserved"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((name, f"{verb} under the {name} License") for name in ("MIT", "BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC")
      for verb in ("Released", "Licensed")),
    *((f"CC-{kind}-{version}", wording) for kind, conditions in _CC_KINDS.items() for version, port in _CC_VERSIONS.items()
      for wording in (f"Licensed under CC {kind} {version}",
                      f"This work is licensed under a Creative Commons {conditions} {version} {port} License")),
    *((name, wording) for name, kind, version in _GNU
      for wording in (f"This work is licensed under the GNU {kind} Public License, version {version}",
                      f"Licensed under the GNU {kind} Public License, version {version}",
                      f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
                      f"published by the Free Software Foundation, either version {version} of the License")),
]

#: Words that tell notices apart, and what each stands for. Numbers other than 0 do so too.
TELLING = {"nc": "nc", "noncommercial": "nc", "commercial": "nc", "nd": "nd", "noderivatives": "nd", "noderivs": "nd",
           "derivatives": "nd", "derivs": "nd", "sa": "sa", "sharealike": "sa", "alike": "sa", "lesser": "lesser",
           "library": "library", "affero": "affero", "mit": "mit", "bsd": "bsd", "isc": "isc", "apache": "apache",
           "mozilla": "mozilla", "cc0": "cc0"}
_NUMBER = re.compile("v?0*([1-9][0-9]*)")

#: From this many words on a template is a whole text, which differs from others in more than single words.
TEXT_WORDS = 80
#: A whole text is looked for where fingerprints for this share of its words stand; common phrases give fewer.
LEAST_HITS = 0.02

#: Words in a fingerprinted run, and neighbouring runs of which one is kept:
#: a template is found wherever RUN + WINDOW - 1 of its words stand together.
RUN, WINDOW = 3, 2
#: Share of a template's words that a match must hold.
LEAST_COVERAGE = 0.8
#: How far from the expected place words are looked for, as a share of the template, and at least.
BAND_SHARE, LEAST_BAND = 0.2, 2

#: The same words that PLAIN_WORDS separates.
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")

MATCH = "doc_id long, license string, coverage double, matched_words int, span_start int, span_end int"


def licence_texts() -> list[tuple[str, str]]:
    """Whole licence texts by name."""
    folder = resources.files("blotter.llm") / "licences"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def telling(words: Iterable[str]) -> list[str]:
    """What the words say about which licence is meant."""
    said = (TELLING.get(w) or ((number := _NUMBER.fullmatch(w)) and number[1]) for w in words)
    return [x for x in said if x]


def _runs(words: np.ndarray) -> np.ndarray:
    """A hash for each run of RUN words."""
    out = np.zeros(max(len(words) - RUN + 1, 0), np.uint64)
    for i in range(RUN):
        out = mix(out + words[i: len(words) - RUN + 1 + i])
    return out


class TemplateIndex:
    """Words and winnowed fingerprints of the templates."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in templates]
        self.words = [[w.lower() for w in _WORD.findall(text)] for _, text in templates]
        self.telling = [telling(words) if len(words) < TEXT_WORDS else None for words in self.words]
        self.places: dict[int, set[tuple[int, int]]] = defaultdict(set)
        hashes, rows = word_hashes(pa.array([text for _, text in templates], pa.string()), PLAIN_WORDS)
        for t in range(len(templates)):
            runs = _runs(hashes[rows[t]: rows[t + 1]])
            for at in range(max(len(runs) - WINDOW + 1, min(len(runs), 1))):
                kept = at + int(np.argmin(runs[at: at + WINDOW]))
                self.places[int(runs[kept])].add((t, kept))
        self.fingerprints = np.array(sorted(self.places), np.uint64)
        self.possible = np.zeros(1 << 16, bool)
        self.possible[self.fingerprints & np.uint64(0xFFFF)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Where a run of the batch's words is a fingerprint."""
        runs = _runs(hashes)
        at = np.flatnonzero(self.possible[runs & np.uint64(0xFFFF)])
        return at[np.isin(runs[at], self.fingerprints)]


    def candidates(self, hits: Counter[tuple[int, int]]) -> set[tuple[int, int]]:
        """Templates and starts worth an alignment, from the number of fingerprints that speak for each."""
        found, of_texts = set(), defaultdict(list)
        for t, start in hits:
            if self.telling[t] is None:
                of_texts[t].append(start)
            else:
                found.add((t, start))
        for t, starts in of_texts.items():
            least, band = LEAST_HITS * len(self.words[t]), _band(self.words[t])
            starts = np.sort(starts)
            sums = np.concatenate([[0], np.cumsum([hits[t, int(x)] for x in starts])])
            if sums[-1] < least:
                continue
            # Added and missing words shift the start, so those within the band speak for each other.
            near = sums[np.searchsorted(starts, starts + band, "right")] - sums[np.searchsorted(starts, starts - band)]
            taken: list[int] = []
            for start in sorted(starts[near >= least].tolist(), key=lambda x: (-hits[t, x], x)):
                if all(abs(start - other) > band for other in taken):
                    taken.append(start)
            found.update((t, start) for start in taken)
        return found


def _band(template: list[str]) -> int:
    return max(LEAST_BAND, int(len(template) * BAND_SHARE))


def _most_in_order(template: list[str], words: list[str]) -> tuple[int, int]:
    """Length of the longest common subsequence, and the first of ``words`` at which it is reached.

    The bits of one integer hold a row of the usual table: a 0 where the length grows.
    """
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(template):
        places[word] |= 1 << i
    full = row = (1 << len(template)) - 1
    count, last = 0, -1
    for at, word in enumerate(words):
        if word in places:
            same = row & places[word]
            row = ((row + same) | (row - same)) & full
            if len(template) - row.bit_count() > count:
                count, last = count + 1, at
    return count, last


def align(template: list[str], words: list[str], start: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order near ``start``, and the first and last of ``words`` they use.

    Looks from ``band`` words before ``start`` to ``band`` words behind the
    template's end. Of equally good alignments the one that ends first wins,
    and of those the shortest.
    """
    begin = max(start - band, 0)
    near = words[begin: max(start + len(template) + band, 0)]
    count, last = _most_in_order(template, near)
    if not count:
        return 0, 0, -1
    back = _most_in_order(template[::-1], near[last::-1])[1]
    return count, begin + last - back, begin + last


def find_licenses(text: str, index: TemplateIndex, candidates: set[tuple[int, int]]) -> list[tuple]:
    """Matches in one text: licence, coverage, words, and span in characters. ``candidates`` are (template, start)."""
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    found = set()
    for t, start in candidates:
        template = index.words[t]
        count, first, last = align(template, words, start, _band(template))
        if count >= LEAST_COVERAGE * len(template) and index.telling[t] in (None, telling(words[first: last + 1])):
            found.add((count, count / len(template), index.names[t], first, last))
    kept: list[tuple] = []
    # Of overlapping matches the one with most words stays, then the most complete.
    for match in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[3])):
        if all(match[4] < other[3] or match[3] > other[4] for other in kept):
            kept.append(match)
    return [(name, coverage, count, spans[first][0], spans[last][1]) for count, coverage, name, first, last in
            sorted(kept, key=lambda m: m[3])]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]], doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per licence notice or text found in a document.

    Case, punctuation and line breaks do not matter. Returns ``doc_id``,
    ``license``, ``coverage`` (share of the template's words), ``matched_words``
    and the span in characters, end excluded. Documents without a match,
    without text or with a null text have no row. Repeated rows are scanned
    each; a null id is returned as null.
    """
    index = TemplateIndex(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = word_hashes(batch.column(1), PLAIN_WORDS)
            found: dict[int, Counter[tuple[int, int]]] = defaultdict(Counter)
            at = index.hits(hashes)
            # A run that crosses into the next text belongs to neither.
            of = np.searchsorted(rows, at, "right") - 1
            inside = at + RUN <= rows[of + 1]
            runs = _runs(hashes)
            for place, doc in zip(at[inside], of[inside]):
                for t, offset in index.places[int(runs[place])]:
                    found[int(doc)][t, int(place - rows[doc]) - offset] += 1
            out = [(batch.column(0)[doc].as_py(), *match) for doc, hits in sorted(found.items())
                   if (places := index.candidates(hits))
                   for match in find_licenses(batch.column(1)[doc].as_py(), index, places)]
            types = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32()]
            columns = list(zip(*out)) if out else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "license", "coverage", "matched_words", "span_start", "span_end"])

    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"cast(`{text}` as string) text").mapInArrow(run, MATCH)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice and text in the documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"), TEMPLATES + licence_texts())
