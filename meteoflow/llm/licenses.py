"""Licences of files: notices matched to templates, and inherited down the folders."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.decontaminate import WORD
from meteoflow.llm.textbatch import LOWER, find_words, hash_words, text_slices

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = f"""{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_GNU = "it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
_PROGRAM, _LIBRARY = (f"This {kind} is free software; you can redistribute it and/or modify {_GNU}" for kind in ("program", "library"))


def _gnu(name: str, version: str, date: str) -> list[str]:
    """The head of the full text, the notice for source files and short notices."""
    notices = [_PROGRAM.format(name, version), f"This work is licensed under the {name}, version {version}.", f"{name} version {version}"]
    return [f"{name} Version {version}, {date}", *notices, *([_LIBRARY.format(name, version)] if "Lesser" in name else [])]


def _creative_commons() -> dict[str, list[str]]:
    kinds = {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
    return {
        f"CC-{kind}-{version}": [
            f"This work is licensed under a Creative Commons Attribution{name} {version} {scope} License.",
            f"Creative Commons Attribution{name} {version} {scope}",
            f"Licensed under CC {kind} {version}.",
        ]
        for kind, name in kinds.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    }


#: Usual notices of common licences and the texts, or the heads of long texts, of
#: the licences themselves, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": [_BSD_2],
    "BSD-3-Clause": [
        f"{_BSD}.",
        f"{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    **_creative_commons(),
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": [*_gnu("GNU General Public License", "3", "29 June 2007"), "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "29 June 2007"),
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    "Proprietary": ["All rights reserved."],
}
#: Words that tell similar licences apart: a passage has the same ones as its notice.
TELLING = ["affero", "lesser", "sharealike", "sa", "noncommercial", "nc", "noderivatives", "noderivs", "nd", "endorse"]
#: A passage has all of its notice's, and may have others, as in a date.
VERSIONS = ["1", "2", "3", "4"]
#: Names of files that state the licence of their folder.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def _hashes(texts: list[str]) -> list[np.ndarray]:
    """The hashed words of each text."""
    found = []
    for part in text_slices(pa.array(texts), 1 << 62):
        data = LOWER[part.data]
        words = find_words(data, part.bounds, WORD)
        hashes = hash_words(data, words)
        found += [hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    return found


class Templates:
    """TF-IDF vectors of all notices, with word weights from how few notices hold a word."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names = [name for name, notices in templates.items() for _ in notices]
        notices = [notice for own in templates.values() for notice in own]
        hashes = _hashes(notices)
        self.sizes = np.array([len(own) for own in hashes])
        self.telling = np.concatenate(_hashes(TELLING + VERSIONS))
        self.told = np.stack([np.isin(self.telling, own) for own in hashes])
        self.vocabulary = np.unique(np.concatenate(hashes))
        counts = np.stack([np.bincount(np.searchsorted(self.vocabulary, own), minlength=len(self.vocabulary)) for own in hashes])
        self.rarity = 1 + np.log((1 + len(notices)) / (1 + (counts > 0).sum(axis=0)))
        self.foreign = 1 + math.log(1 + len(notices))
        vectors = counts * self.rarity
        self.vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
        self.by_size = {size: np.unique(np.concatenate([own for own in hashes if len(own) == size])) for size in np.unique(self.sizes)}

    def runs(self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of words as long as each notice, from `starts` on and up to `stops` at most.

        Runs with less than half of their words from notices of that length are
        left out, as they are like none of them.
        """
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        at[self.vocabulary[at] != words] = len(self.vocabulary)
        found = []
        for size, own in self.by_size.items():
            known = np.concatenate(([0], np.cumsum(np.append(np.isin(self.vocabulary, own), False)[at])))
            ends = np.minimum(starts + size, stops)
            near = 2 * (known[ends] - known[starts]) >= size
            found.append(np.stack((starts[near], ends[near])))
        return tuple(np.concatenate(found, axis=1))

    def match(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best notice and its cosine for each passage of hashed words.

        A word that no notice holds weighs as the rarest would, each time it occurs.
        """
        count, width = len(bounds) - 1, len(self.vocabulary)
        passage = np.repeat(np.arange(count), np.diff(bounds))
        at = np.minimum(np.searchsorted(self.vocabulary, words), width - 1)
        known = self.vocabulary[at] == words
        length = np.bincount(passage[~known], minlength=count) * self.foreign**2
        pairs, times = np.unique(passage[known] * width + at[known], return_counts=True)
        passage, at = pairs // width, pairs % width
        values = times * self.rarity[at]
        length = length + np.bincount(passage, values**2, minlength=count)
        # Passages with few words of any notice need no closer look.
        own = np.bincount(passage, values**2, minlength=count)
        near = np.flatnonzero(own > 0.2 * length)
        best, score = np.zeros(count, dtype=np.int64), np.zeros(count)
        row = np.full(count, -1)
        row[near] = np.arange(len(near))
        inside = row[passage] >= 0
        dots = np.zeros((len(near), self.vectors.shape[1]))
        np.add.at(dots, row[passage[inside]], values[inside, None] * self.vectors[at[inside]])
        marks = np.zeros((len(near), len(self.telling)), dtype=bool)
        for i, word in enumerate(self.telling):
            holds = row[np.repeat(np.arange(count), np.diff(bounds))[words == word]]
            marks[holds[holds >= 0], i] = True
        for i, told in enumerate(self.told):
            differs = marks != told
            differs[:, len(TELLING) :] &= told[len(TELLING) :]
            dots[differs.any(axis=1), i] = 0
        if len(near):
            best[near], score[near] = dots.argmax(axis=1), dots.max(axis=1) / np.sqrt(length[near])
        return best, score


def match_notices(files: DataFrame, *, text: str, into: str, least: float, templates: dict[str, list[str]]) -> DataFrame:
    """The files with the licence that a line, a run of lines or the text as a whole states.

    Of several notices the one with most words counts, then the most alike: short
    ones such as "All rights reserved" also stand above the text of a licence.
    """
    known = Templates(templates)

    @F.arrow_udf("license string, score double")
    def match(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(texts):
            data = LOWER[part.data]
            words = find_words(data, part.bounds, WORD)
            hashes = hash_words(data, words)
            ends = np.unique(np.concatenate((part.bounds, np.flatnonzero(data == 10))))
            lines = np.searchsorted(words.starts, ends)
            text = np.searchsorted(words.bounds, lines[:-1], side="right") - 1
            filled = np.diff(lines) > 0
            starts, stops = known.runs(hashes, lines[:-1][filled], words.bounds[text[filled] + 1])
            sizes = stops - starts
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            runs = hashes[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
            found = [known.match(hashes, lines), known.match(hashes, words.bounds), known.match(runs, bounds)]
            best, score = (np.concatenate(x) for x in zip(*found))
            owner = np.concatenate((text, np.arange(part.size), np.searchsorted(words.bounds, starts, side="right") - 1))
            stated = np.flatnonzero(score >= least)
            own_names, own_scores = [None] * part.size, [None] * part.size
            for i in stated[np.lexsort((score[stated], known.sizes[best[stated]]))]:
                own_names[owner[i]], own_scores[owner[i]] = known.names[best[i]], float(score[i])
            names += own_names
            scores += own_scores
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["license", "score"])

    return files.withColumn(into, match(F.col(text)))


def scan_licenses(
    files: DataFrame, *, path: str = "path", text: str = "text", least: float = 0.75, templates: dict[str, list[str]] = TEMPLATES
) -> DataFrame:
    """The rows of `files` without their text, with license, license_score and license_from.

    A notice is found by the TF-IDF cosine of a line, of as many words from the
    start of a line as a template has, or of the whole text, to a template; of
    those of at least `least` the longest template counts. license_from is then the
    file's own path. A file without a notice takes the licence of the nearest
    folder above it that has a licence file (LICENSE, COPYING, NOTICE) with a
    notice; license_from is that file and license_score its score. All three are
    NULL where there is none, and for files without a path or text unless they
    inherit. Of several licence files in a folder the first by name counts. Rows
    that repeat stay. Columns of those names are replaced.
    """
    folder = F.regexp_replace(F.col(path), r"/?[^/]*$", "")
    matched = match_notices(files, text=text, into="_own", least=least, templates=templates).withColumn("_folder", folder).drop(text)
    found = F.struct(F.col(path).alias("file"), F.col("_own.license").alias("license"), F.col("_own.score").alias("score"))
    stated = matched.where(F.col(path).rlike(LICENCE_FILE) & F.col("_own.license").isNotNull()).groupBy(F.col("_folder").alias("_above")).agg(F.min(found).alias("_stated"))
    # Each different folder looks up all folders above it once, however many files it has.
    parts = F.split("_folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    folders = matched.select("_folder").where("_folder is not null").distinct().withColumn("_above", above).distinct()
    nearest = folders.join(stated, "_above").groupBy("_folder").agg(F.max_by("_stated", F.length("_above")).alias("_stated"))
    joined = matched.join(nearest, "_folder", "left")
    own = F.col("_own.license").isNotNull()
    return joined.withColumns(
        {
            "license": F.when(own, F.col("_own.license")).otherwise(F.col("_stated.license")),
            "license_score": F.when(own, F.col("_own.score")).otherwise(F.col("_stated.score")),
            "license_from": F.when(own, F.col(path)).otherwise(F.col("_stated.file")),
        }
    ).drop("_own", "_stated", "_folder")
