"""License notices in texts, recognised by conditional compression.

A block that repeats a known notice compresses to almost nothing once the
compressor has the notice as its dictionary. Every word that speaks of licensing is
a cue. Each known notice has such a word too, so a cue says which words of the text
would be that notice: these are a candidate block, compressed with the notice as a
raw dictionary. The notices are ranked by how much they save, and the first whose
wording really agrees is taken. A differing name, version or condition rules a
notice out, however well it compresses.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual short notices and first paragraphs of public licenses, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Words that tell licenses apart: a difference in one of them is another license.
TELLING = set("mit apache gnu general lesser affero mozilla eclipse public cc cc0 by sa nc nd bsd not no without".split())
#: Words that turn a notice after them into its opposite.
DENIALS = {"not", "no", "never", "without", "isn", "aren"}
CUE = re.compile(r"licen[sc]|released under|permission is hereby|permission to use|redistribution and use|public domain", re.I)
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


class _Words:
    """Where the words of a text begin and end."""

    def __init__(self, text: str):
        spans = array("q", chain.from_iterable(m.span() for m in WORD.finditer(text)))
        self.text, self.start, self.end = text, spans[::2], spans[1::2]

    def at(self, character: int) -> int:
        """The word that holds a character."""
        return bisect_right(self.start, character) - 1

    def between(self, i: int, j: int) -> tuple[str, ...]:
        return tuple(self.text[a:b].lower() for a, b in zip(self.start[i:j], self.end[i:j], strict=True))


class _Notice:
    def __init__(self, name: str, text: str):
        words = _Words(text)
        self.name, self.words = name, words.between(0, len(words.start))
        self.cue = words.at(CUE.search(text).start())
        shared = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=shared, write_content_size=False)

    def saved(self, block: bytes) -> float:
        """The share of a block's compressed size that knowing the notice saves."""
        alone = zstandard.ZstdCompressor(level=9, write_content_size=False).compress(block)
        return 1 - len(self.compressor.compress(block)) / len(alone)

    def agreement(self, words: tuple[str, ...]) -> tuple[float, int, int]:
        """Share of words that agree, 0 if a telling word or a number differs, and the words from first to last that do."""
        matcher = SequenceMatcher(None, self.words, words, autojunk=False)
        changes = matcher.get_opcodes()
        # Where the notice is longer or shorter here, other words stand at the end of the block.
        inner = changes[:-1] if changes[-1][0] == "insert" else changes
        changed = [w for tag, a, b, c, d in inner if tag != "equal" for w in self.words[a:b] + words[c:d]]
        same = [m for m in matcher.get_matching_blocks() if m.size]
        if not same or any(w in TELLING or w[0].isdigit() for w in changed):
            return 0.0, 0, 0
        return matcher.ratio(), same[0].b, same[-1].b + same[-1].size


@lru_cache(maxsize=1)
def _notices() -> list[_Notice]:
    return [_Notice(*n) for n in NOTICES]


@lru_cache(maxsize=100_000)
def _saved(notice: int, words: tuple[str, ...]) -> float:
    return _notices()[notice].saved(" ".join(words).encode())


def _recognise(words: _Words, cue: int, similar: float) -> tuple[str, int, int, float] | None:
    """The notice that holds the cue at a word, with its first word, the one after its last, and the agreement."""
    ranked = []
    for i, notice in enumerate(_notices()):
        first = max(0, cue - notice.cue)
        block = words.between(first, first + len(notice.words))
        ranked.append((-_saved(i, block), -len(block), i, first, block))
    for _, _, i, first, block in sorted(ranked):
        agree, begin, end = _notices()[i].agreement(block)
        if agree >= similar and not DENIALS & set(words.between(max(0, first + begin - 2), first + begin)):
            return _notices()[i].name, first + begin, first + end, agree
    return None


def _licenses(text: str, similar: float) -> Iterator[dict]:
    words, done = None, 0
    for cue in CUE.finditer(text):
        words = words or _Words(text)
        at = words.at(cue.start())
        known = _recognise(words, at, similar) if at >= done else None
        if known and known[1] >= done:
            name, first, done, agree = known
            yield {"license": name, "start": words.start[first], "end": words.end[done - 1], "agreement": agree}


def find_licenses(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similar: float = 0.85) -> DataFrame:
    """The license notices in every text.

    Returns a row per input row: ``doc_id`` and ``licenses`` in the order of the
    text, each with ``license`` (SPDX identifier), ``start`` and ``end`` (characters,
    end exclusive) and ``agreement``, the share of its words that agree with the
    known notice. Notices may stand anywhere, several in a line; one that is denied
    ("not licensed under ...") is none. Null and empty texts hold none, repeated rows
    give repeated results, and other columns are ignored.
    """
    entry = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("agreement", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [list(_licenses(body.as_py() or "", similar)) for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(entry))], ["doc_id", "licenses"])

    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    columns = f"doc_id {kind}, licenses array<struct<license: string, start: int, end: int, agreement: double>>"
    return source.mapInArrow(scan, columns).withColumnRenamed("doc_id", doc_id)
