"""Licence of documents, web pages and files from their notices, inherited down the directory tree.

Lines, sentences, paragraphs and whole texts that speak of licences, permission
or copyright are compared with the usual notices and the full licence texts by
the cosine of their TF-IDF vectors; line ends and comment marks do not matter.
Only terms that occur
are stored, one row each, and the template terms are a small constant table.
A file whose text is mostly its notice is a licence file and speaks for its
directory. Files without a notice take that of their nearest ancestor
directory, found by joining the directories above them.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.sources.tables import scan_table

_GNU = {"GPL": ("GNU General Public License", ("1.0", "2.0", "3.0")), "AGPL": ("GNU Affero General Public License", ("3.0",)),
        "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0"))}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("EPL-1.0", "Made available under the terms of the Eclipse Public License v1.0."),
    ("EPL-2.0", "Made available under the terms of the Eclipse Public License 2.0."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-2.0", "Licensed under the GNU Library General Public License, version 2."),
    ("MIT", "Released under the MIT License."),
    ("MPL-1.1", "This file is subject to the terms of the Mozilla Public License, version 1.1."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "Released under the Unlicense."),
    ("Zlib", "Released under the zlib License."),
]
LEAST_COSINE = 0.6
LEAST_COVERED = 0.75  # of a template's weight; common words alone make long texts similar but cover little of it
NOTICE_SHARE = 0.5  # of a licence file's words
_CUE = r"(?i)licen[cs]e|permi(t|ssion)|copyright"
_TERMS = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_MARKS = r"(?m)^[ \t]*+(?:(?://|/\*|\*|#|;|--|%)[/*#;%-]*+)?[ \t]*+|[ \t\r]++$"  # comment marks and margins


def notice_templates() -> list[tuple[str, str]]:
    """``(licence, notice)``: short notices, file headers, SPDX lines and full texts of the common licences."""
    found = list(_NOTICES)
    for family, (name, versions) in _GNU.items():
        for version in versions:
            licence, short = f"{family}-{version}", version.removesuffix(".0")
            found += [(licence, f"This work is licensed under the {name}, version {short}."), (licence, f"Licensed under the {family}v{short}."),
                      (licence, f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as "
                                f"published by the Free Software Foundation; either version {short} of the License, or (at your option) any later version."),
                      *[(licence, f"SPDX-License-Identifier: {licence}-{which}") for which in ("only", "or-later")]]
    for code, name in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found += [(f"CC-{code}-{version}", f"Licensed under CC {code} {version}."),
                      (f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} International License.")]
    texts = [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
             for file in resources.files("salescast.llm").joinpath("licence_texts").iterdir()]
    names = sorted({licence for licence, _ in found + texts})
    return found + [(name, f"SPDX-License-Identifier: {name}") for name in names] + texts


def _passages(text: str) -> Column:
    """The distinct lines, sentences and paragraphs of a text that may be notices, all such paragraphs together and the whole text."""
    plain = F.regexp_replace(text, _MARKS, "")
    paragraphs = F.filter(F.split(plain, r"\n{2,}"), lambda x: x.rlike(_CUE))
    several = F.concat(F.split(plain, r"\n"), F.split(plain, r"(?<=[.!?])\s+|\n{2,}"), paragraphs,
                       F.array(F.array_join(paragraphs, "\n"), plain))
    return F.array_distinct(F.transform(F.filter(several, lambda x: x.rlike(_CUE)), lambda x: F.trim(F.regexp_replace(x, r"\s+", " "))))


def _term_counts(texts: DataFrame, *keys: str) -> DataFrame:
    """One row ``(keys, term, tf)`` per distinct term."""
    terms = F.regexp_extract_all(F.lower("notice"), F.lit(_TERMS), F.lit(0))
    return texts.select(*keys, F.explode(terms).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def scan_licences(files: DataFrame, templates: Sequence[tuple[str, str]] | None = None, key: str = "path") -> DataFrame:
    """The distinct rows of ``files`` (``path``, ``text``) without their text, with ``licence``, ``cosine`` and ``inherited_from``.

    ``key`` names the column that tells files apart; files may then share a
    path, which only serves to inherit. ``licence`` is NULL where neither the
    file nor a directory above it has a recognised notice; ``inherited_from`` is
    NULL for a file's own notice. The best match wins, then the first name. NULL
    and empty texts have no notice; rows without a key are left out. Other
    columns are kept, but for those named like the three new ones.
    """
    added = ("licence", "cosine", "inherited_from")
    given = [F.col(f"`{c}`") for c in files.columns if c not in ("text", *added)]
    files = files.select(F.struct(*given).alias("row"), F.col(f"`{key}`").alias("file"), "path", "text")
    spark = files.sparkSession
    notices = [(i, *notice) for i, notice in enumerate(templates or notice_templates())]
    known = spark.createDataFrame(notices, "template int, licence string, notice string")
    number = len(notices)
    wanted = _term_counts(known, "template", "licence")
    rarity = wanted.groupBy("term").agg((F.log((1 + number) / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    weighted = wanted.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    lengths = weighted.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"), F.sum("weight").alias("total"))
    model = weighted.join(lengths, "template").select(
        "term", "template", "licence", F.col("tf").alias("wanted"), (F.col("weight") / F.col("length")).alias("share"),
        (F.col("weight") / F.col("total")).alias("part"))

    rare = F.log(F.lit(1.0 + number)) + 1  # of terms that no template has
    passages = (files.where(F.col("file").isNotNull() & F.col("text").rlike(_CUE))
                .withColumn("words", F.regexp_count("text", F.lit(r"\S++")))
                .select("file", "words", F.posexplode(_passages("text")).alias("place", "notice")))
    # One row per passage with all its terms: norm and products then come from the same counts.
    terms = F.regexp_extract_all(F.lower("notice"), F.lit(_TERMS), F.lit(0))
    found = passages.select("file", "words", "place", F.explode(terms).alias("term")).groupBy("file", "words", "place", "term").agg(
        F.count(F.lit(1)).alias("tf"))
    counted = found.join(F.broadcast(rarity), "term", "left").withColumn("weight", F.col("tf") * F.coalesce("idf", rare))
    bags = counted.groupBy("file", "words", "place").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.sum("tf").alias("size"),
        F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("term", "tf", "weight"))).alias("terms"))
    products = (bags.select("file", "words", "place", "norm", "size", F.explode("terms").alias("t"))
                .select("file", "words", "place", "norm", "size", "t.*").join(F.broadcast(model), "term")
                .groupBy("file", "words", "place", "norm", "size", "template", "licence")
                .agg((F.sum(F.col("weight") * F.col("share")) / F.col("norm")).alias("cosine"),
                     F.sum(F.col("part") * F.least(F.lit(1.0), F.col("tf") / F.col("wanted"))).alias("covered")))
    best = F.min(F.struct((-F.round("cosine", 9)).alias("worst"), "licence", "cosine", "size", "words"))
    own = (products.where((F.col("cosine") >= LEAST_COSINE) & (F.col("covered") >= LEAST_COVERED))
           .groupBy("file").agg(best.alias("own")))

    directory = F.regexp_replace("path", r"/[^/]*$", "")
    named = F.col("path").rlike(r"(?i)/(licen[cs]e|copying|notice)[^/]*$")
    paths = files.where(F.col("file").isNotNull()).select("row", "file", "path").distinct().join(own, "file", "left")
    spoken = (paths.where("path IS NOT NULL AND own IS NOT NULL")
              .where(named | (F.col("own.size") >= NOTICE_SHARE * F.col("own.words"))).withColumn("directory", directory)
              .groupBy("directory").agg(F.min(F.struct("own.worst", "own.licence"))["licence"].alias("above")))
    ancestors = (paths.where("own IS NULL AND path IS NOT NULL").select(directory.alias("of")).distinct()
                 .select("of", F.explode(F.transform(F.sequence(F.lit(1), F.size(F.split("of", "/"))),
                                                     lambda n: F.array_join(F.slice(F.split("of", "/"), 1, n), "/"))).alias("directory")))
    nearest = (ancestors.join(spoken, "directory").groupBy("of")
               .agg(F.max_by(F.struct("above", "directory"), F.length("directory")).alias("nearest")))
    # Files without a path match nothing; their own key spreads them over the tasks.
    return (paths.withColumn("of", F.coalesce(directory, F.concat(F.lit("\n"), "file"))).join(nearest, "of", "left")
            .select("row.*", F.coalesce("own.licence", "nearest.above").alias("licence"), F.col("own.cosine").alias("cosine"),
                    F.when(F.col("own").isNull(), F.col("nearest.directory")).alias("inherited_from")))


def text_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every document and every web page.

    Pages inherit along their addresses. Documents have no path: a notice in one
    says nothing about the others of its source.
    """
    docs = scan_table(spark, data_dir, "documents", ["doc_id", "text"])
    pages = scan_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    inline = F.regexp_replace("html", r"(?i)</?(?:a|abbr|b|cite|code|em|i|small|span|strong|u)\b[^>]*>", "")
    visible = F.regexp_replace(inline, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", "\n\n")
    path = F.regexp_replace(F.regexp_extract("url", r"^[^:]+://([^?#]*)", 1), "/$", "")
    none = F.lit(None)
    files = docs.select("doc_id", none.cast("long").alias("page_id"), F.concat(F.lit("document "), "doc_id").alias("record"),
                        none.cast("string").alias("path"), "text").unionByName(
        pages.select(none.cast("long").alias("doc_id"), "page_id", F.concat(F.lit("page "), "page_id").alias("record"),
                     F.nullif(path, F.lit("")).alias("path"), visible.alias("text")))
    return scan_licences(files, key="record").drop("record")
