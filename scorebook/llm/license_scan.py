"""Licence notices in texts, found by a trained paragraph classifier.

A logistic regression over hashed words and word pairs tells licence families and
ordinary text apart. It learns from the notices below with words left out or added, from the
same notices with made-up licence names as unknown ones, and from a bounded sample of the
corpus' own paragraphs as ordinary text. Its
confidence is calibrated on paragraphs that it didn't learn from. A paragraph counts
as a notice if its family is likely enough and it also agrees with a notice of that
family word for word in large part, the licence's name included; all else is unknown.

A paragraph is a line or, as source files wrap their notices, a group of neighbouring
lines that agree with a notice only together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from scorebook.llm.slices import small_slices
from scorebook.llm.words import PUNCTUATION, character_offsets, distinct, hash_words, windows

# Short notices by which texts name their licence, by SPDX-like family. Braces hold the words
# that tell the family apart; without them a notice belongs to another licence.
NOTICES = {
    "AGPL": ["This work is licensed under the GNU {Affero} General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU {Affero} General Public License as published by the Free Software Foundation."],
    "Apache": ["Licensed under the {Apache} License, Version 2.0.",
               "Licensed under the {Apache} License, Version 2.0 (the \"License\"); you may not use "
               "this file except in compliance with the License."],
    "BSD": ["Licensed under the {BSD} 3-Clause License.",
            "Use of this source code is governed by a {BSD}-style license that can be found in the "
            "LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:"],
    "CC-BY": ["Licensed under {CC BY} 4.0.",
              "This work is licensed under a {Creative Commons Attribution} 4.0 International License."],
    "CC-BY-NC": ["Licensed under {CC BY-NC} 4.0.",
                 "This work is licensed under a {Creative Commons Attribution-NonCommercial} 4.0 "
                 "International License."],
    "CC-BY-SA": ["Licensed under {CC BY-SA} 4.0.",
                 "This work is licensed under a {Creative Commons Attribution-ShareAlike} 4.0 "
                 "International License."],
    "CC0": ["Licensed under {CC0} 1.0 Universal.",
            "To the extent possible under law, the author has waived all copyright and related or "
            "neighboring rights to this work."],
    "EPL": ["This program and the accompanying materials are made available under the terms of the "
            "{Eclipse} Public License 2.0."],
    "GPL": ["This work is licensed under the {GNU General} Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the {GNU General} Public License as published by the Free Software Foundation."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted."],
    "LGPL": ["This work is licensed under the GNU {Lesser} General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms "
             "of the GNU {Lesser} General Public License as published by the Free Software Foundation."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files."],
    "MPL": ["This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0."],
}
# Names that follow the phrases below, and the short forms behind an SPDX tag.
NAMES = {"AGPL": "{Affero} General Public License", "Apache": "{Apache} License", "BSD": "{BSD} License",
         "EPL": "{Eclipse} Public License", "GPL": "{GNU General} Public License", "ISC": "{ISC} License",
         "LGPL": "{Lesser} General Public License", "MIT": "{MIT} License",
         "MPL": "{Mozilla} Public License"}
PHRASES = ["Released under the", "Licensed under the", "Distributed under the terms of the"]
NOTICES = {family: [*notices, f"SPDX-License-Identifier: {{{family}}}",
                    *(f"{phrase} {NAMES[family]}." for phrase in PHRASES if family in NAMES)]
           for family, notices in NOTICES.items()}
for family in ("AGPL", "GPL", "LGPL"):
    NOTICES[family].append(f"SPDX-License-Identifier: {{{family}}}-2.0-or-later")
FAMILIES = [*NOTICES, "unknown"]
BUCKETS = 1 << 14
SAMPLE = 1000
VARIANTS = 12
LEAST_PROBABILITY = 0.5
LEAST_AGREEMENT = 0.6


def _parts(notice: str) -> list[str]:
    """A notice before, inside and behind its braces."""
    return re.split("[{}]", notice) if "{" in notice else [notice, "", ""]


def _words(text: str) -> np.ndarray:
    return hash_words(pa.array([text]), PUNCTUATION).hashes


def _features(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of words and word pairs in each paragraph, and its number."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = windows(hashes, 2)
    inside = row[1:] == row[:-1]
    buckets = np.concatenate([hashes, pairs[inside]]) % np.uint64(BUCKETS)
    both = distinct(np.concatenate([row, row[1:][inside]]) * BUCKETS + buckets.astype(np.int64))
    return both % BUCKETS, both // BUCKETS


class NoticeClassifier:
    """Multinomial logistic regression, fitted by gradient steps on the driver."""

    def __init__(self, ordinary: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        texts, family = list(ordinary), [len(NOTICES)] * len(ordinary)
        for i, notices in enumerate(NOTICES.values()):
            for notice in notices:
                before, name, after = _parts(notice)
                for k in range(VARIANTS):
                    kept = [[w for w in part.split(" ") if k == 0 or random.random() > 0.08]
                            for part in (before, after)]
                    if k % 2 and ordinary:
                        kept[1] += random.choice(ordinary).split(" ")[:20]
                    texts.append(" ".join(kept[0]) + name + " ".join(kept[1]))
                    family.append(i)
                    if name:
                        # The same notice of a licence that nobody knows.
                        other = "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 6))
                        texts.append(" ".join(kept[0]) + other + " ".join(kept[1]))
                        family.append(len(NOTICES))
        family = np.array(family)
        words = hash_words(pa.array(texts), PUNCTUATION)
        bucket, row = _features(words.hashes, words.bounds)
        held_out = random.random(len(texts)) < 0.2
        truth = np.eye(len(FAMILIES))[family]
        share = truth / np.maximum(1, truth[~held_out].sum(axis=0))
        self.weights, self.heat = np.zeros((BUCKETS, len(FAMILIES))), 1.0
        learn = ~held_out[row]
        for step in range(200):
            error = (truth - self.probabilities(bucket, row, len(texts))) * share.max(1)[:, None]
            np.add.at(self.weights, bucket[learn], 20 / (1 + step / 10) * error[row[learn]])
        # The temperature that makes the held-out paragraphs most likely.
        fits = []
        for heat in np.geomspace(0.25, 8, 21):
            self.heat = heat
            p = self.probabilities(bucket, row, len(texts))[held_out, family[held_out]]
            fits.append((-np.log(np.maximum(p, 1e-12)).mean(), heat))
        self.heat = min(fits)[1]
        # The word pairs of each notice, and the words of its licence's name.
        self.templates = [
            [(distinct(windows(_words("".join(_parts(n))), 2)), _words(_parts(n)[1])) for n in notices]
            for notices in NOTICES.values()]
        self.notices = [pairs for own in self.templates for pairs, _ in own]
        self.any_pair = distinct(np.concatenate(self.notices))

    def probabilities(self, bucket: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
        score = np.zeros((n, len(FAMILIES)))
        np.add.at(score, row, self.weights[bucket])
        score = np.exp((score - score.max(axis=1, keepdims=True)) / self.heat)
        return score / score.sum(axis=1, keepdims=True)

    def agreement(self, hashes: np.ndarray, family: int) -> float:
        """The share of a notice's word pairs that the paragraph has, for the best one whose
        licence it names."""
        own = windows(hashes, 2)
        return max(float(np.isin(pairs, own).mean()) * np.isin(name, hashes).all()
                   for pairs, name in self.templates[family])

    def judge(self, hashes: np.ndarray) -> tuple[str, float, float] | None:
        """Family, probability and agreement of a paragraph that is a notice."""
        bucket, row = _features(hashes, np.array([0, len(hashes)]))
        p = self.probabilities(bucket, row, 1)[0]
        best = int(p.argmax())
        if best < len(NOTICES) and p[best] >= LEAST_PROBABILITY:
            agreed = self.agreement(hashes, best)
            if agreed >= LEAST_AGREEMENT:
                return FAMILIES[best], float(p[best]), agreed
        return None

    def wrapped(self, hashes: np.ndarray, pairs: np.ndarray, hits: np.ndarray, text: np.ndarray,
                bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Groups of lines, as first and last one, that agree with a notice in large part
        and would agree less without their first or last line.

        ``hits`` are the places of all ``pairs`` that some notice has, ``text`` the text
        of each, and ``bounds`` the lines' first words.
        """
        for notice in self.notices:
            own = np.isin(pairs[hits], notice)
            at, of = hits[own], text[own]
            line = np.searchsorted(bounds, at, side="right") - 1
            line_end = np.searchsorted(bounds, at + 1, side="right") - 1
            need, reach = int(np.ceil(LEAST_AGREEMENT * len(notice))), 2 * (len(notice) + 1)
            if len(at) < need:
                continue
            ahead = need - 1
            starts = np.flatnonzero((at[ahead:] - at[:len(at) - ahead] < reach)
                                    & (of[ahead:] == of[:len(of) - ahead])
                                    & (line_end[ahead:] > line[:len(line) - ahead]))

            def agreed(a: int, b: int) -> int:
                return int(np.isin(notice, windows(hashes[bounds[a]:bounds[b + 1]], 2)).sum())

            done = -1
            for k in starts:
                a = int(line[k])
                if a <= done:
                    continue
                stop = np.searchsorted(at, at[k] + reach)
                b = int(line_end[k:stop][of[k:stop] == of[k]].max())
                full = agreed(a, b)
                while b > a and agreed(a, b - 1) == full:
                    b -= 1
                while b > a and agreed(a + 1, b) == full:
                    a += 1
                if b > a and full >= need:
                    yield a, b
                    done = b


def sample_paragraphs(docs: DataFrame, size: int = SAMPLE) -> list[str]:
    """One paragraph from each of ``size`` documents, the same in every run, without any
    that speaks of a licence."""
    lines = F.filter(F.split("text", "\n"), lambda l: F.length(l) > 20)
    usable = docs.select(F.xxhash64("doc_id").alias("mark"), F.get(lines, F.lit(0)).alias("line")).where(
        "line is not null and not lower(line) rlike 'licen[cs]e|permission|free software'")

    def first(rows: DataFrame) -> list[str]:
        return [r.line for r in rows.orderBy("mark", "line").limit(size).collect()]

    # The lowest marks are the sample, so most documents need not be sorted.
    share = 4 * size / max(docs.count(), 1)
    found = first(usable.where(F.col("mark") < int((share - 0.5) * 2 ** 64))) if share < 1 else []
    return found if len(found) == size else first(usable)


def license_notices(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Each licence notice: ``doc_id``, ``family``, ``probability``, ``agreement`` with the
    family's notices, and ``start`` and ``end`` in characters.

    Paragraphs are lines and groups of neighbouring lines; of notices that overlap, the
    one with more words in common with its family's notices counts. Null and empty texts
    have none; repeated rows are each scanned; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        NoticeClassifier(sample_paragraphs(docs, sample)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                words = hash_words(part.column("text"), PUNCTUATION)
                edges = distinct(np.concatenate([words.texts, np.flatnonzero(words.data == 10)]))
                bounds = distinct(np.searchsorted(words.starts, edges))
                # Only a line with a word pair of some notice can agree with one.
                pairs = windows(words.hashes, 2)
                known = model.value.any_pair
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                hits = np.flatnonzero(known[at] == pairs)
                lines = distinct(np.searchsorted(bounds, hits, side="right") - 1)
                text = np.searchsorted(words.bounds, hits, side="right") - 1
                inside = hits + 1 < words.bounds[text + 1]
                groups = [(i, i) for i in lines] + list(model.value.wrapped(
                    words.hashes, pairs, hits[inside], text[inside], bounds))
                found = []
                for i, j in groups:
                    own = words.hashes[bounds[i]:bounds[j + 1]]
                    if verdict := model.value.judge(own):
                        common = int(np.isin(known, windows(own, 2)).sum())
                        found.append((-common, i, j, verdict))
                rows, taken = [], set()
                for _, i, j, verdict in sorted(found):
                    if taken.isdisjoint(range(i, j + 1)):
                        taken.update(range(i, j + 1))
                        rows.append((bounds[i], bounds[j + 1] - 1, *verdict))
                rows.sort()
                first, last, family, p, agreed = zip(*rows) if rows else [()] * 5
                first, last = np.array(first, np.int64), np.array(last, np.int64)
                doc = np.searchsorted(words.bounds, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(family, pa.string()),
                     pa.array(p, pa.float64()), pa.array(agreed, pa.float64()),
                     pa.array(character_offsets(words, words.starts[first])),
                     pa.array(character_offsets(words, words.ends[last] - 1) + 1)],
                    ["doc_id", "family", "probability", "agreement", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, family string, probability double, agreement double, "
              "start long, end long")
