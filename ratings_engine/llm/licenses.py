"""Licence of every file: its own notice, or that of the nearest directory above with a licence file.

A notice is found by the TF-IDF cosine between short stretches of the text and
template notices.  Vectors are sparse over the templates' words, weighted by
the documents of the whole corpus that hold them.  Directories inherit by joins
on their ancestors' paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.llm.tables import whole_text

#: Usual notices by SPDX identifier ("proprietary" for all rights reserved).
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    "MIT": ("Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",
                     "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",
                     "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal",),
    "proprietary": ("All rights reserved", "Copyright. All rights reserved."),
}
_WORD = re.compile(r"[a-z0-9]+")
#: Every template holds one of these, so a notice is looked for around them only.
_ANCHOR = re.compile(r"licen[sc]e|rights\W+reserved|public\W+domain|permission\W+is|redistribution", re.I)
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"


def word_weights(docs: DataFrame, text_col: str = "text", templates: dict[str, tuple[str, ...]] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency of each template word over all documents."""
    vocabulary = sorted({w for notices in templates.values() for n in notices for w in _WORD.findall(n.lower())})
    words = F.array_intersect(F.split(F.lower(whole_text(text_col)), "[^a-z0-9]+"), F.array(*map(F.lit, vocabulary)))
    held = {r.word: r["count"] for r in docs.select(F.explode(words).alias("word")).groupBy("word").count().collect()}
    n = docs.count()
    return {w: 1.0 + math.log((1 + n) / (1 + held.get(w, 0))) for w in vocabulary}


class NoticeMatcher:
    def __init__(self, weights: dict[str, float], templates: dict[str, tuple[str, ...]] = TEMPLATES):
        self.weights = weights
        self.notices = []
        for name, notices in templates.items():
            for notice in notices:
                words = _WORD.findall(notice.lower())
                vector = self._vector(words)
                self.notices.append((name, len(words), vector, self._norm(vector)))

    def _vector(self, words: list[str]) -> dict[str, float]:
        # A word outside the templates weighs as much as the rarest one in them.
        other = max(self.weights.values(), default=1.0)
        return {w: n * self.weights.get(w, other) for w, n in Counter(words).items()}

    @staticmethod
    def _norm(vector: dict[str, float]) -> float:
        return math.sqrt(sum(x * x for x in vector.values()))

    def best(self, text: str) -> tuple[str | None, float]:
        """The most similar template and its cosine; ties go to the first template."""
        best_name, best_score, seen = None, 0.0, set()
        for anchor in _ANCHOR.finditer(text):
            # The longest notice has under 32 words; words longer than 32 characters belong to none.
            lead = text[max(0, anchor.start() - 1024):anchor.start()].lower()
            before, after = _WORD.findall(lead)[-32:], _WORD.findall(text[anchor.start():anchor.start() + 1024].lower())[:32]
            around = tuple(before + after)
            if around in seen:
                continue
            seen.add(around)
            for name, size, vector, norm in self.notices:
                for start in range(max(0, len(before) - size + 1), min(len(before), len(around) - size) + 1):
                    stretch = self._vector(around[start:start + size])
                    score = sum(x * stretch.get(w, 0.0) for w, x in vector.items()) / (norm * self._norm(stretch))
                    if score > best_score + 1e-12:
                        best_name, best_score = name, score
        return best_name, min(best_score, 1.0)


def scan_notices(files: DataFrame, weights: dict[str, float], keep: list[str], text_col: str = "text",
                 min_score: float = 0.8) -> DataFrame:
    """``keep`` columns plus ``license`` (null below ``min_score``) and ``score`` of each file's own text."""
    schema = T.StructType([files.schema[c] for c in keep]
                          + [T.StructField("license", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches):
        matcher = NoticeMatcher(weights)
        for pdf in batches:
            found = [matcher.best(t or "") for t in pdf["__text"]]
            yield pdf.drop(columns="__text").assign(license=[n if s >= min_score else None for n, s in found],
                                                    score=[s for _, s in found])

    return files.select(*keep, files[text_col].alias("__text")).mapInPandas(run, schema)


def directory(path: str | Column) -> Column:
    """The directory of a path, without a slash at its end; the root is empty."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licenses(files: DataFrame, keep: list[str], path_col: str = "path", text_col: str = "text",
                  min_score: float = 0.8) -> DataFrame:
    """``keep`` columns plus ``license``, ``score``, ``origin`` and ``license_dir``, one row per row of ``files``.

    ``origin`` is "own" for a notice in the file itself, "inherited" for that of
    the licence file in the nearest directory at or above the file's, and null
    without either.  Of several licence files in a directory the best match
    counts, then the first name.  Files without a path can't inherit, null and
    empty texts have no notice of their own, and repeated rows stay.
    """
    rows = files.select(F.struct(*keep).alias("kept"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = scan_notices(rows, word_weights(rows), ["kept", "path"], min_score=min_score).withColumn("dir", directory("path"))
    named = (own.where(F.col("license").isNotNull() & F.regexp_like("path", F.lit(LICENCE_FILE)))
             .groupBy(F.col("dir").alias("license_dir"))
             .agg(F.min(F.struct((-F.col("score")).alias("order"), F.col("license"))).alias("of")))
    dirs = files.select(directory(path_col).alias("dir")).where("dir IS NOT NULL").distinct()
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (dirs.select("dir", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), above))).alias("license_dir"))
               .join(named, "license_dir").groupBy("dir")
               .agg(F.max(F.struct(F.length("license_dir").alias("depth"), "license_dir", "of")).alias("near")))
    inherited = F.col("license").isNull() & F.col("near").isNotNull()
    return own.join(nearest, "dir", "left").select(
        "kept.*", F.coalesce("license", "near.of.license").alias("license"),
        F.when(inherited, -F.col("near.of.order")).otherwise(F.col("score")).alias("score"),
        F.when(F.col("license").isNotNull(), "own").when(inherited, "inherited").alias("origin"),
        F.when(inherited, F.col("near.license_dir")).alias("license_dir"))
