"""Find licence notices in texts.

Notices are known by templates. A passage matches the template with the greatest Dice
coefficient over distinct word bigrams, from 0.8 on. Passages are lines in which at
least a third of the bigrams belong to some template, and unbroken runs of such lines
(notices that are wrapped). Since the coefficient can't exceed 2 * smaller / (smaller +
larger), only templates of a similar size are compared.

Full licence texts and their standard headers are templates too. Every template is also
compared with passages of its own length that begin anywhere, inside lines or across
them. Where notices overlap, the one that shares most bigrams with its template counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from pkgutil import get_data

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.llm import texts
from lakeshot.sources.tables import load

DICE = 0.8

#: Names in notices, by licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "Unlicense": ("Unlicense",),
}
#: Creative Commons terms and versions.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
COMMONS_VERSIONS = ("3.0", "4.0")
PHRASES = ("Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "Distributed under the terms of the {}")
#: Notices of their own wording.
NOTICES = {
    "All rights reserved": "All rights reserved",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work",
    "Public domain": "This work is in the public domain",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
}

#: Files of licence_texts.
FULL_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense")
HEADERS = ("AGPL-3.0", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")


def long_templates() -> list[tuple[str, str]]:
    """(licence, text) pairs of full texts and standard headers."""
    files = [(name, "full") for name in FULL_TEXTS] + [(name, "header") for name in HEADERS]
    return [(name, get_data("lakeshot.llm", f"licence_texts/{name}.{kind}.txt").decode()) for name, kind in files]


def templates() -> list[tuple[str, str]]:
    """(licence, notice) pairs."""
    out = [(licence, phrase.format(name)) for licence, names in NAMES.items() for name in names for phrase in PHRASES]
    for short, name in COMMONS.items():
        for version in COMMONS_VERSIONS:
            for written in (f"CC {short} {version}", f"Creative Commons {name} {version} International License"):
                out += [(f"CC-{short}-{version}", phrase.format(written).replace("the CC", "CC")) for phrase in PHRASES]
    return out + list(NOTICES.items())


def _hashed(text: str) -> texts.Words:
    return texts.words(next(texts.chunks(pa.array([text.encode()]))), texts.ALPHANUMERIC)


@lru_cache(maxsize=1)
def _template_sets() -> tuple[list[tuple[str, frozenset[int]]], np.ndarray]:
    sets = [(licence, frozenset(texts.windows(_hashed(notice).hashes, 2).tolist())) for licence, notice in templates()]
    return sets, np.array(sorted(set().union(*(s for _, s in sets))), dtype=np.uint64)


@lru_cache(maxsize=1)
def _passage_templates() -> tuple[list[tuple[str, int, frozenset[int]]], np.ndarray, np.ndarray]:
    """Licence, length and bigrams of all templates; all their bigrams, sorted; which template has which."""
    rows = [(licence, texts.windows(_hashed(text).hashes, 2)) for licence, text in templates() + long_templates()]
    rows = [(licence, own) for licence, own in rows if len(own)]
    every = np.unique(np.concatenate([own for _, own in rows]))
    return [(licence, len(own), frozenset(own.tolist())) for licence, own in rows], every, np.stack([np.isin(every, own) for _, own in rows])


def _passages(bigrams: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, float, str, int, int]]:
    """Passages as long as a template that match it: shared bigrams, Dice coefficient, licence, first and last word.
    ``ends`` has the word after each word's text."""
    rows, every, has = _passage_templates()
    code = np.minimum(np.searchsorted(every, bigrams), len(every) - 1)
    known = np.flatnonzero((every[code] == bigrams) & (ends[:-1] == ends[1:]))
    code = code[known]
    for (licence, length, template), own in zip(rows, has):
        at = known[own[code]]
        need = math.ceil(len(template) * DICE / (2 - DICE) - 1e-9)  # fewer shared bigrams can't reach the coefficient
        if len(at) < need:
            continue
        first = np.flatnonzero(at[need - 1 :] - at[: len(at) - need + 1] < length)
        starts, hits = at[first], np.searchsorted(at, at[first] + length) - first
        k = 0
        while k < len(starts):
            end = int(ends[starts[k]]) - 1
            near = int(np.searchsorted(starts, min(starts[k] + length, end)))
            a = int(starts[k + int(hits[k:near].argmax())])
            b = min(a + length, end)
            passage = set(bigrams[a:b].tolist())
            shared = len(passage & template)
            dice = 2 * shared / (len(passage) + len(template))
            if dice >= DICE:
                yield shared, dice, licence, a, b
                near = int(np.searchsorted(starts, b))
            k = near


def _best(bigrams: set[int]) -> tuple[str | None, float, int]:
    best: tuple[str | None, float, int] = (None, 0.0, 0)
    for licence, template in _template_sets()[0]:
        size = len(bigrams) + len(template)
        if 2 * min(len(bigrams), len(template)) >= DICE * size:
            shared = len(bigrams & template)
            dice = 2 * shared / size
            if dice >= DICE and dice > best[1]:
                best = licence, dice, shared
    return best


def _notices(chunk: texts.Chunk) -> list[list[dict]]:
    """Notices of each text: licence, Dice coefficient, first and last line."""
    out: list[list[dict]] = [[] for _ in range(len(chunk))]
    found = texts.words(chunk, texts.ALPHANUMERIC)
    bigrams = texts.windows(found.hashes, 2)
    if not len(bigrams):
        return out
    # Lines, numbered through the chunk; a text begins a new one.
    breaks = np.unique(np.concatenate([chunk.offsets[:-1], np.flatnonzero(chunk.data == 10) + 1]))
    line = np.searchsorted(breaks, found.starts, side="right") - 1
    whole = line[1:] == line[:-1]
    known = np.isin(bigrams, _template_sets()[1]) & whole
    hits, sizes = (np.bincount(line[:-1][m], minlength=len(breaks)) for m in (known, whole))
    likely = np.flatnonzero((hits > 0) & (3 * hits >= sizes))
    owner = np.searchsorted(chunk.offsets, breaks[likely], side="right") - 1
    first_line = np.searchsorted(breaks, chunk.offsets[:-1])
    runs = np.split(np.arange(len(likely)), np.flatnonzero((np.diff(likely) != 1) | (np.diff(owner) != 0)) + 1) if len(likely) else []
    ends = np.searchsorted(found.starts, chunk.offsets[1:])[np.searchsorted(chunk.offsets, found.starts, side="right") - 1]
    matches = list(_passages(bigrams, ends))
    for run in runs:
        passages = [(likely[run[0]], likely[run[-1]])] if len(run) > 1 else []
        for a, b in passages + [(k, k) for k in likely[run]]:
            low, high = np.searchsorted(line, [a, b + 1])
            licence, dice, shared = _best(set(bigrams[low : high - 1].tolist()))
            if licence:
                matches.append((shared, dice, licence, int(low), int(high - 1)))
                if b > a:
                    break  # the run is one notice
    taken = np.zeros(len(line), dtype=bool)
    notices = []
    for _, dice, licence, a, b in sorted(matches, key=lambda m: (-m[0], -m[1])):
        if not taken[a : b + 1].any():
            taken[a : b + 1] = True
            notices.append((a, b, licence, dice))
    for a, b, licence, dice in sorted(notices):
        text = int(np.searchsorted(chunk.offsets, found.starts[a], side="right") - 1)
        out[text].append({"licence": licence, "dice": dice, "first_line": int(line[a] - first_line[text]), "last_line": int(line[b] - first_line[text])})
    return out


def licence_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in every document.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row per input row:
    doc_id, notices (licence, dice, first_line and last_line, from 0, in text order).

    Words are compared without case and punctuation. Null and empty texts have no notices;
    equal coefficients go to the first template. An empty table gives an empty result.
    """
    kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.array(_notices(chunk), kind)], names=["doc_id", "notices"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8"))
    return rows.mapInArrow(scan, "doc_id long, notices array<struct<licence:string,dice:double,first_line:int,last_line:int>>")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of all documents, and the distinct licences they name."""
    found = licence_notices(load(spark, base_dir, "documents"))
    return found.withColumn("licences", F.array_sort(F.array_distinct("notices.licence")))
