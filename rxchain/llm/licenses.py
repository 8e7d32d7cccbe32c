"""Licences of files: their own notices, or that of the nearest directory with a licence file.

Lines and paragraphs that speak of a licence are compared with known notices by the
cosine of sparse TF-IDF vectors. So are windows within them, as long as each notice and
placed at its opening word, which find a notice inside longer text. The numbers of a
notice must all occur, so that versions are told apart. A licence file speaks for its directory and
all below it, up to a nearer licence file; files without a notice of their own
inherit it through a join on paths. Only SQL expressions and joins are used.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.text import stored

MIN_COSINE = 0.6
# What marks a line or paragraph as worth comparing.
CUE = (r"(?i)licen[cs]e|copyright|copying|rights reserved|public domain|permission is hereby|permission to use"
       r"|redistribution and use|warranty|creative commons|\b[al]?gpl|\bcc[0-]")
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([._-].*)?$"
_TOKEN = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
# Spellings made equal before words are taken: licence, and 2, 2.0, v2, v. 2.0 and version 2.0.
_SAME = ((r"licence", "license"), (r"(?:version|v\.?)[\x20]*([0-9])", r" $1"), (r"([0-9])\.0(?![0-9.]*[0-9])", "$1"))
# A window begins where a notice has the first of these words.
_OPENINGS = {"under", "spdx", "permission", "redistribution", "neither", "subject", "creative", "unencumbered"}


def _gnu(kind: str, short: str, version: str, date: str) -> tuple[str, ...]:
    return (f"under the GNU {kind}General Public License, version {version}",
            f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation; "
            f"either version {version} of the License, or (at your option) any later version.",
            f"under {short} version {version}", f"under the {short} version {version}",
            f"under the GNU {short} version {version}", f"GNU {kind}General Public License Version {version}, {date}")


def _creative_commons(version: str, region: str) -> dict[str, tuple[str, ...]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return {f"CC-{short}-{version}": (f"under CC {short} {version}", f"Creative Commons {kind} {version} {region} License")
            for short, kind in kinds.items()}


# Usual wordings of notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "under the Apache License, Version 2.0", "under the terms of the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "MIT": (
        "MIT License", "under MIT License", "under the MIT License", "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    # Before the two-clause licence, whose conditions it repeats: equal scores go to the first.
    "BSD-3-Clause": (
        "under the BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "BSD-2-Clause": (
        "under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "GPL-2.0": _gnu("", "GPL", "2", "June 1991"),
    "GPL-3.0": _gnu("", "GPL", "3", "29 June 2007"),
    "LGPL-2.0": _gnu("Library ", "LGPL", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser ", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser ", "LGPL", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3", "19 November 2007"),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0", "under the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0"),
    **_creative_commons("4.0", "International"),
    **_creative_commons("3.0", "Unported"),
    "CC0-1.0": ("under CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("unencumbered software released into the public domain",),
}
NOTICES = {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in NOTICES.items()}


def _tokens(text: str) -> list[str]:
    text = text.lower()
    for pattern, same in _SAME:
        text = re.sub(pattern, same.replace("$", "\\"), text)
    return re.findall(_TOKEN, text)


def _words(text: Column) -> Column:
    """The same as an expression."""
    text = F.lower(text)
    for pattern, same in _SAME:
        text = F.regexp_replace(text, pattern, same)
    return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))


def _windows(words: Column, bags: list[list[str]]) -> Column:
    """Arrays of words around each opening word, one for each place and length that it has in the notices."""
    shapes: dict[str, set[tuple[int, int]]] = {}
    for bag in bags:
        if place := [n for n, word in enumerate(bag) if word in _OPENINGS]:
            shapes.setdefault(bag[place[0]], set()).add((place[0], len(bag)))
    out = [F.flatten(F.transform(
        F.filter(F.transform(words, lambda w, n: F.when(w == opening, n)), lambda n: n.isNotNull()),
        lambda n: F.array(*[F.slice(words, F.greatest(n - before, F.lit(0)) + 1, F.lit(size)) for before, size in sorted(found)])))
        for opening, found in sorted(shapes.items())]
    return F.concat(*out) if out else F.array().cast("array<array<string>>")


def _terms(spark: SparkSession, bags: list[list[str]]) -> tuple[DataFrame, float]:
    """Per word its IDF over the notices and its weight in each notice; the IDF of other words."""
    words = sorted({w for bag in bags for w in bag})
    rare = math.log(1 + len(bags))
    idf = {w: math.log((1 + len(bags)) / (1 + sum(w in bag for bag in bags))) + 0.1 for w in words}
    norms = [math.sqrt(sum((bag.count(w) * idf[w]) ** 2 for w in set(bag))) for bag in bags]
    rows = [(w, idf[w], [bag.count(w) * idf[w] / norm for bag, norm in zip(bags, norms)]) for w in words]
    return spark.createDataFrame(rows, "word string, idf double, weights array<double>"), rare


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def find_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  notices: dict[str, tuple[str, ...]] = NOTICES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``files`` with license, license_score, license_from and license_dir.

    license_from is ``notice`` for a file's own notice, ``directory`` for an inherited
    one, and null where there is none; license_dir is the directory that an
    inherited licence comes from (empty for the top). A file with several notices gets
    that of the highest cosine, and ties go to the first name; so does a directory
    with several licence files. Null and empty texts have no notice, and a file with a
    null path inherits nothing. Input columns with one of the four names are replaced.
    """
    spark = files.sparkSession
    added = {"license", "license_score", "license_from", "license_dir"}
    own = [F.col(f"`{c}`") for c in files.columns if c.lower() not in added]
    path, text = F.col(f"`{path_col}`").cast("string"), F.col(f"`{text_col}`").cast("string")
    key = F.struct(path.alias("path"), F.xxhash64(text).alias("mark"))
    keyed = files.select(*own, key.alias("_file"))

    has_cue = lambda part: part.rlike(CUE)
    names = [name for name, texts in notices.items() for _ in texts]
    bags = [_tokens(notice) for texts in notices.values() for notice in texts]
    cued = files.where(has_cue(text)).select(key.alias("_file"), text.alias("text")).withColumn("all", _words(F.col("text")))
    lines = F.concat(F.filter(F.split("text", r"\n"), has_cue), F.filter(F.split("text", r"\n[\x20\t\r]*\n"), has_cue))
    parts = F.array_distinct(F.concat(F.transform(lines, _words), _windows(F.col("all"), bags)))
    words = (cued.select("_file", F.posexplode(parts).alias("part", "passage"))
             .select("_file", "part", F.explode("passage").alias("word")))
    terms, rare = _terms(spark, bags)
    # The notices are a fixed, small table, so their words can go to every task.
    weighted = (words.groupBy("_file", "part", "word").count().join(F.broadcast(terms), "word", "left")
                .withColumn("x", F.col("count") * F.coalesce("idf", F.lit(rare))))
    dots = [F.coalesce(F.sum(F.col("x") * F.get("weights", F.lit(i))), F.lit(0.0)).alias(f"d{i}") for i in range(len(names))]
    numbers = [sorted({w for w in bag if w[0].isdigit()}) for bag in bags]
    known = sorted({n for each in numbers for n in each})
    has = [F.max(F.col("word") == n).alias(f"n{i}") for i, n in enumerate(known)]

    def score(i: int) -> Column:
        # Rounded, so that equal passages tie.
        cosine = F.round(F.col(f"d{i}") / F.sqrt("norm"), 9)
        for n in numbers[i]:
            cosine = F.when(F.col(f"n{known.index(n)}"), cosine).otherwise(0.0)
        return cosine

    best = F.array_max(F.array(*[F.struct(score(i).alias("score"), F.lit(-i).alias("order"), F.lit(name).alias("license"))
                                 for i, name in enumerate(names)]))
    found = stored(weighted.groupBy("_file", "part").agg(F.sum(F.col("x") * F.col("x")).alias("norm"), *dots, *has)
                   .select("_file", best.alias("best")).where(F.col("best.score") >= min_cosine)
                   .groupBy("_file").agg(F.max("best").alias("best")), "file-licenses")

    file_dir = _directory(F.col("_file.path"))
    name = F.regexp_extract(F.col("_file.path"), r"[^/]*$", 0)
    by_dir = (found.where(name.rlike(LICENSE_FILE)).groupBy(file_dir.alias("above")).agg(F.max("best").alias("given")))
    dirs = keyed.select(file_dir.alias("dir")).where("dir is not null").distinct()
    steps = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    nearest = (dirs.select("dir", F.explode(above).alias("a")).select("dir", "a.*").join(by_dir, "above")
               .groupBy("dir").agg(F.max(F.struct("depth", "above", "given")).alias("near")))
    near, mine = F.col("near.given"), F.col("best")
    return (keyed.join(found, "_file", "left").withColumn("dir", file_dir).join(nearest, "dir", "left")
            .select(*own, F.coalesce(mine["license"], near["license"]).alias("license"),
                    F.coalesce(mine["score"], near["score"]).alias("license_score"),
                    F.when(mine.isNotNull(), "notice").when(near.isNotNull(), "directory").alias("license_from"),
                    F.when(mine.isNull(), F.col("near.above")).alias("license_dir")))
