"""License scans: TF-IDF cosine to templates, and inheritance along directories.

Lines, paragraphs and comments that speak of a license, and the whole text of
license files, are compared with usual notices and full license texts. Both are sparse vectors of term counts weighted by inverse
document frequency, joined term by term. A file without a license of its own
takes that of the license file in its nearest ancestor directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import staged, text_of

GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the "
              "GNU {} as published by the Free Software Foundation, either version {} of the License, "
              "or (at your option) any later version.")
CC_NOTICE = "This work is licensed under the Creative Commons {} 4.0 International License."

# Usual notices and file headers, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted. Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("CC-BY-4.0", CC_NOTICE.format("Attribution")),
    ("CC-BY-NC-4.0", CC_NOTICE.format("Attribution-NonCommercial")),
    ("CC-BY-SA-4.0", CC_NOTICE.format("Attribution-ShareAlike")),
]
# Full license texts, in files named after their identifiers.
TEXTS = [(file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]
TEMPLATES = NOTICES + TEXTS

LEAST_COSINE = 0.7
# Long texts share their common words whatever they say, so from this many words on
# a template must be met almost word for word.
LONG_WORDS = 100
LEAST_LONG_COSINE = 0.95

# Lines that may be a notice, and names of license files: whole names, maybe with the
# license's own and a text's extension, so that source files about licenses are none.
CUE = r"(?i)licen[cs]|copyright|redistribution|creative commons"
LICENSE_FILE = (r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)s?\d*([-_][^/.]+(\.\d+)*)?"
                r"(\.(txt|md|markdown|rst|adoc|html?|lesser|lib|mit|bsd|apache|gpl))?$")
TERM_BREAK = r"[^a-z0-9]+"

# Paragraphs end at lines without letters and digits, such as an empty comment line.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
# Lines that are no comment, in the usual ways of writing one.
NO_COMMENT = r"(?m)^(?![ \t]*(?:/[/*]|[*#;%]|--|<!--)).*$"


def directory_of(path: Column) -> Column:
    """A path without its last part; empty at the top."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def notices_of(path: Column, text: Column) -> Column:
    """The passages of a file that may name its license: lines, paragraphs, runs of
    comment lines and block comments with a cue, and the whole of a license file."""
    runs = F.split(F.regexp_replace(text, NO_COMMENT, "\0"), "\0")
    opened = F.split(text, r"/\*")
    comments = F.transform(F.slice(opened, F.lit(2), F.size(opened)), lambda t: F.substring_index(t, "*/", 1))
    parts = F.concat(F.split(text, "\n"), F.split(text, PARAGRAPH_BREAK), runs, comments)
    found = F.when(text.rlike(CUE), F.array_distinct(F.filter(parts, lambda t: t.rlike(CUE)))).otherwise(
        F.array().cast("array<string>"))
    return F.when(path.rlike(LICENSE_FILE), F.array_union(found, F.array(text))).otherwise(found)


def _counts(passages: DataFrame, key: str) -> DataFrame:
    """``(key, term, n)`` for each distinct term of ``passages (key, passage)``."""
    terms = passages.select(key, F.explode(F.split(F.lower("passage"), TERM_BREAK)).alias("term"))
    return terms.where("term != ''").groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def nearest_template(passages: DataFrame, templates: list[tuple[str, str]],
                     least: float = LEAST_COSINE) -> DataFrame:
    """``(id, license, cosine)`` of the most similar template for each of the
    distinct ``passages (id, passage)`` that is similar enough to one: ``least``, or
    LEAST_LONG_COSINE for long templates. Ties go to the license first in the alphabet."""
    spark = passages.sparkSession
    counts = staged(_counts(passages, "id"), "terms")
    found = counts.groupBy("term").agg(F.count(F.lit(1)).alias("found"))
    rarity = F.log((1.0 + passages.count()) / (1.0 + F.coalesce("found", F.lit(0)))) + 1.0
    weighted = counts.join(found, "term").select("id", "term", (F.col("n") * rarity).alias("weight"))
    rows = [(i, name, text, max(least, LEAST_LONG_COSINE) if len(text.split()) >= LONG_WORDS else least)
            for i, (name, text) in enumerate(templates)]
    given = spark.createDataFrame(rows, "template int, license string, passage string, least double")
    wanted = _counts(given, "template").join(found, "term", "left").select(
        "template", "term", (F.col("n") * rarity).alias("wanted"))
    length = F.sqrt(F.sum(F.col("wanted") ** 2)).alias("template_length")
    limits = wanted.groupBy("template").agg(length).join(given.drop("passage"), "template")
    lengths = weighted.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    # The templates are a parameter, so their terms are few.
    shared = weighted.join(F.broadcast(wanted), "term").groupBy("id", "template").agg(
        F.sum(F.col("weight") * F.col("wanted")).alias("product"))
    cosine = F.round(F.col("product") / F.col("length") / F.col("template_length"), 6)
    return (shared.join(F.broadcast(limits), "template").join(lengths, "id").withColumn("cosine", cosine)
            .where(F.col("cosine") >= F.col("least")).groupBy("id")
            .agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "license")).alias("best"))
            .select("id", "best.license", (-F.col("best.distance")).alias("cosine")))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """``(path, license, cosine, origin, directory)`` for each distinct path.

    ``origin`` is "own" for a license found in the file, "inherited" for that of
    a license file in ``directory``, the nearest one above the file that has one,
    and null where there is none. Of several notices in a file, or license files
    in a directory, the one most similar to its template counts. Null texts are
    empty; rows without a path are left out.
    """
    path, text = F.col(path_col), text_of(text_col)
    files = files.where(path.isNotNull())
    notices = staged(files.select(path.alias("path"), F.explode(notices_of(path, text)).alias("passage"))
                     .withColumn("id", F.xxhash64("passage")), "notices")
    # The same notice stands in many files and is compared once.
    known = nearest_template(notices.dropDuplicates(["id"]).select("id", "passage"),
                             templates or TEMPLATES, least)
    best = F.min(F.struct((-F.col("cosine")).alias("distance"), "license")).alias("best")
    own = staged(notices.select("path", "id").distinct().join(known, "id").groupBy("path").agg(best), "own")

    paths = files.select(path.alias("path")).distinct().withColumn("within", directory_of(F.col("path")))
    above = (own.where(F.col("path").rlike(LICENSE_FILE)).withColumn("directory", directory_of(F.col("path")))
             .groupBy("directory").agg(F.min("best").alias("from_above")))
    parts = F.split("within", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = (paths.select("within").distinct().select("within", F.explode(F.array_distinct(ancestors)).alias("directory"))
               .join(above, "directory").groupBy("within")
               .agg(F.max_by(F.struct("directory", "from_above"), F.length("directory")).alias("above")))
    chosen = F.coalesce("best", "above.from_above")
    return paths.join(own, "path", "left").join(nearest, "within", "left").select(
        "path", chosen["license"].alias("license"), (-chosen["distance"]).alias("cosine"),
        F.when(F.col("best").isNotNull(), "own").when(F.col("above").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("best").isNull(), F.col("above.directory")).alias("directory"))
