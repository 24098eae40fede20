"""Which licence applies to each file of a source tree.

Lines, runs of lines and paragraphs of every file are compared with licence notices by the
cosine of their sparse TF-IDF vectors. A file without a notice of its own takes
the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webtrail.llm.batches import map_batches, slices, texts_of, without
from webtrail.sources.tables import RunScratch


def _gnu(subject: str, name: str, version: str) -> list[str]:
    """The short and the usual notice of a GNU licence."""
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU"
        f" {name} as published by the Free Software Foundation, either version {version} of the License,"
        " or (at your option) any later version.",
    ]


def _creative_commons(short: str, name: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]


# Common notices of well-known licences, by SPDX identifier.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files, to deal in the Software without restriction.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "GPL-2.0": _gnu("program", "General Public License", "2"),
    "GPL-3.0": _gnu("program", "General Public License", "3"),
    "LGPL-2.1": _gnu("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("library", "Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("program", "Affero General Public License", "3"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission.",
    ],
}
#: A text with the notices of both licences is under the second one, which adds a condition.
ADDS_TO = {"BSD-2-Clause": "BSD-3-Clause"}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
LEAST_COSINE = 0.7
#: Lower similarities are not worked out and count as 0.
LEAST_REPORTED = 0.5
#: Notices whose cosine is at least this share of the best one are told apart by the words in which they differ.
CLOSE = 0.85
LINE_END = re.compile("\r\n?")
#: A word in at most this share of the files is rare: its count is joined to the passages that hold it.
RARE_SHARE = 0.001
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


VOCABULARY = sorted({w for notices in NOTICES.values() for n in notices for w in _words(n)})
KNOWN = frozenset(VOCABULARY)
LONGEST_NOTICE = max(len(_words(n)) for notices in NOTICES.values() for n in notices)


def word_counts(files: DataFrame, text: str = "text") -> DataFrame:
    """In how many files each word occurs. The row of the empty word counts all files."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD.pattern), F.lit(0))
    word = F.explode(F.concat(F.array_distinct(words), F.array(F.lit("")))).alias("word")
    return files.select(word).groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def passages(text: str, known: Set[str]) -> Iterator[dict[str, int]]:
    """Word counts of the passages that may hold a notice: lines, paragraphs, and runs of adjacent lines.

    A run's last line begins within the length of the longest notice, so some run
    covers any notice, however it is wrapped. Lines without words do not end a run. A
    run that begins or ends with a line without a `known` word is beaten by a shorter one.
    """
    text = LINE_END.sub("\n", text)
    for paragraph in set(text.split("\n\n")):
        if "\n" in paragraph and not known.isdisjoint(words := _words(paragraph)):
            yield Counter(words)
    lines = [words for line in text.split("\n") if (words := _words(line))]
    holds = [not known.isdisjoint(words) for words in lines]
    seen = set()
    for start in range(len(lines)):
        run: list[str] = []
        for end in range(start, len(lines) if holds[start] else start):
            if len(run) >= LONGEST_NOTICE:
                break
            run += lines[end]
            if holds[end] and (key := hash(tuple(run))) not in seen:
                seen.add(key)
                yield Counter(run)


@dataclass
class Near:
    """A passage's nearest notice. The cosine is `share` / sqrt(`size` + what the rare words add)."""

    licence: str
    share: float
    size: float
    rare: dict[str, int]


class Matcher:
    """Compares passages with every notice, as far as that needs no count of a rare word.

    `counts` has the files of every word of the notices and of every word in more
    than `most` files; any other word is rare.
    """

    def __init__(self, total: int, counts: dict[str, int], most: int):
        rarity = lambda files: math.log((total + 1) / (1 + files)) + 1
        self.rarity = {w: rarity(n) for w, n in counts.items()} | {w: rarity(counts.get(w, 0)) for w in VOCABULARY}
        self.least, self.greatest = rarity(most), rarity(1)
        self.notices: dict[str, list[tuple[int, float]]] = {}
        self.names: list[str] = []
        self.words: list[Set[str]] = []
        # Squared weight of each word in each notice of length 1.
        self.weight: dict[str, list[tuple[int, float]]] = {}
        for name, notices in NOTICES.items():
            for notice in notices:
                weights = {w: n * self.rarity[w] for w, n in Counter(_words(notice)).items()}
                norm = math.sqrt(sum(x * x for x in weights.values()))
                for w, x in weights.items():
                    self.notices.setdefault(w, []).append((len(self.names), x * self.rarity[w] / norm))
                    self.weight.setdefault(w, []).append((len(self.names), (x / norm) ** 2))
                self.names.append(name)
                self.words.append(weights.keys())

    def possible(self, text: str) -> Set[str]:
        """Words of the notices that some passage of the text may come near; empty for most texts.

        The cosine of a passage and a notice is at most the root of the squared weight that
        their common words have in the notice, so the words of the whole text bound it.
        """
        most = [0.0] * len(self.names)
        for word in KNOWN.intersection(_words(text)):
            for at, x in self.weight[word]:
                most[at] += x
        return set().union(*(words for words, x in zip(self.words, most, strict=True) if x >= LEAST_REPORTED**2 - 1e-9))

    def _told_apart(self, counts: dict[str, int], close: list[int], shares: list[float]) -> int:
        """Of close notices, the one that agrees best with a passage on the words that only some of them have."""
        some = set().union(*(self.words[at] for at in close)) - set.intersection(*(set(self.words[at]) for at in close))
        agrees = lambda at: sum(self.rarity[w] for w in some if (w in counts) == (w in self.words[at]))
        return max(close, key=lambda at: (round(agrees(at), 9), shares[at]))

    def nearest(self, counts: dict[str, int]) -> Near | None:
        shares = [0.0] * len(self.names)
        size, rare = 0.0, {}
        for word, n in counts.items():
            if word not in self.rarity:
                rare[word] = n
                continue
            size += (n * self.rarity[word]) ** 2
            for at, x in self.notices.get(word, ()):
                shares[at] += n * x
        best = max(shares)
        if not best or best < LEAST_REPORTED * math.sqrt(size):
            return None
        close = [at for at, share in enumerate(shares) if share >= CLOSE * best]
        return Near(self.names[self._told_apart(counts, close, shares)], best, size, rare)

    def candidates(self, text: str) -> list[Near]:
        """The passages that can be the text's most similar one, whatever its rare words weigh."""
        known = self.possible(text)
        if not known:
            return []
        cosine = lambda near, weight: near.share / math.sqrt(
            near.size + weight * weight * sum(n * n for n in near.rare.values())
        )
        found: list[Near] = []
        sure, stated = 0.0, set()
        for near in filter(None, map(self.nearest, passages(text, known))):
            least = cosine(near, self.greatest)
            if least >= LEAST_COSINE:
                stated.add(near.licence)
            sure = max(sure, least)
            if cosine(near, self.least) >= sure * (1 - 1e-9):
                found.append(near)
        for near in found:
            if ADDS_TO.get(near.licence) in stated:
                near.licence = ADDS_TO[near.licence]
        return [near for near in found if cosine(near, self.least) >= sure * (1 - 1e-9)]


def _text_licences(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """The most similar notice of every text (_text, text) that comes near one: _text, _found (similarity, licence)."""
    total = counts.where("word = ''").first()["files"]
    most = max(1, int(total * RARE_SHARE))
    # A file has so many words, so few words are in a fixed share of all files, however many there are.
    common = counts.where((F.col("files") > most) | F.col("word").isin(VOCABULARY)).where("word != ''").collect()
    known = {r["word"]: r["files"] for r in common}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(total, known, most)
        for batch in slices(batches):
            rows = []
            for key, text in zip(batch.column("_text").to_pylist(), texts_of(batch, "text"), strict=True):
                for at, near in enumerate(matcher.candidates(text)):
                    # A passage without rare words gets one that no file has.
                    rare = near.rare or {f"-{key}": 0}
                    rows += [(key, at, near.licence, near.share, near.size, word, n) for word, n in rare.items()]
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names
            )

    schema = StructType.fromDDL(
        "_text string, passage int, licence string, share double, size double, word string, n int"
    )
    types = [pa.string(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string(), pa.int32()]
    rarity = F.log((total + 1) / (1 + F.coalesce("files", F.lit(1)))) + 1
    return (
        map_batches(texts, compare, schema)
        .distinct()
        .join(counts, "word", "left")
        .groupBy("_text", "passage", "licence", "share", "size")
        .agg(F.sum(F.pow(F.col("n") * rarity, 2)).alias("more"))
        .groupBy("_text")
        .agg(F.max(F.struct((F.col("share") / F.sqrt(F.col("size") + F.col("more"))).alias("similarity"), "licence")).alias("_found"))
    )


def own_licences(files: DataFrame, text: str = "text") -> DataFrame:
    """Add `own_licence` (NULL without a notice) and `similarity`, from every passage of the whole text.

    A similarity below LEAST_REPORTED counts as 0.

    Every word weighs by the number of files that hold it. The licences found are
    kept as a table in the shared work folder, which the result reads.
    """
    scratch = RunScratch(files.sparkSession)
    key = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    # A word of one file only needs no row: words without one are in one file.
    counts = scratch.materialize(word_counts(files, text).where("files > 1 or word = ''"), "licence-words")
    if counts.isEmpty():
        found = files.sparkSession.createDataFrame([], "_text string, _found struct<similarity: double, licence: string>")
    else:
        texts = files.where(F.col(text) != "").select(key.alias("_text"), F.col(text).alias("text"))
        found = scratch.materialize(_text_licences(texts, counts), "licence-texts")
    scratch.discard(counts)
    similarity = F.coalesce("_found.similarity", F.lit(0.0))
    return (
        without(files.withColumn("_text", key), ["own_licence", "similarity"])
        .join(found, "_text", "left")
        .withColumn("own_licence", F.when(similarity >= LEAST_COSINE, F.col("_found.licence")))
        .withColumn("similarity", similarity)
        .drop("_text", "_found")
    )


def scan(files: DataFrame, text: str = "text") -> DataFrame:
    """The licence of every file: its own, or that of the nearest licence file above it.

    `files` has `path` (with `/` between directories) and the text. Adds
    own_licence, similarity, licence, and licence_from (`file`, the directory it
    comes from, or NULL). If a directory has several licence files, the most
    similar one counts, then the first by name. A NULL path inherits nothing.
    """
    folder = F.regexp_replace(F.col("path"), "/?[^/]*$", "")
    found = own_licences(files, text).withColumn("_folder", folder)
    name = F.regexp_extract("path", "([^/]*)$", 1)
    holders = (
        found.where(F.col("own_licence").isNotNull() & name.rlike(LICENCE_FILE))
        .groupBy(F.col("_folder").alias("_above"))
        .agg(F.min(F.struct(-F.col("similarity"), "own_licence"))["own_licence"].alias("_licence"))
    )
    # Directories are far fewer than files: the path join runs on them.
    parts = F.split("_folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")
    )
    inherited = (
        found.where(F.col("_folder").isNotNull())
        .select("_folder")
        .distinct()
        .select("_folder", F.explode(F.array_distinct(above)).alias("_above"))
        .join(holders, "_above")
        .groupBy("_folder")
        .agg(F.max(F.struct(F.length("_above"), "_above", "_licence")).alias("_nearest"))
    )
    return found.join(inherited, "_folder", "left").select(
        *[F.col(f"`{c}`") for c in found.columns if c != "_folder"],
        F.coalesce("own_licence", "_nearest._licence").alias("licence"),
        F.when(F.col("own_licence").isNotNull(), "file").otherwise(F.col("_nearest._above")).alias("licence_from"),
    )
