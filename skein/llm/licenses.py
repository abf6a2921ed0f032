"""The licence of each file, from its own headers or from a licence file above it.

A header speaks of a licence, wherever it stands in the file.  Notices are wrapped
and have several paragraphs, so adjoining paragraphs that speak of one are compared
together, each by itself, and by their lines; the most similar of these counts.
Licence files, such as ``LICENSE`` or ``COPYING``, count as one header as a whole.
Templates are short statements as well as the whole texts of licences.
Headers and templates become sparse TF-IDF vectors, and a header has the licence
of the template with the highest cosine, from ``SIMILAR`` up, whose name and version
it has.  Equally similar licences go by name, the last one first.  Corpora repeat
the same few headers endlessly, so each distinct one is compared once.

An SPDX identifier states a licence exactly and goes before any similarity.

A file without a licence of its own inherits that of the licence file in the
nearest directory above it, its own included.  The nearest one is found once a
directory, by joins on the paths of its ancestors.

Null texts have no header.  Files with a null path inherit nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.storage import checkpoint_root

SIMILAR = 0.5
CUE = r"(?i)licen[sc]e|copyright|\bspdx\b|public domain|all rights reserved|redistribut|written permission"
#: How a line of a comment starts.
MARK = r"[ \t]*(?:#|//|/\*|\*|--|;|%|<!--)"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([.-][^/]*)?$"

SPDX = r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)"
_GNU = r"(lesser |library |affero )?general public licen[sc]e\b.{0,80}?\b(?:version |v ?)(\d(?: [1-9]\b)?)"
#: What a header of each licence has, after lower case and with one space between words.
NAMES = {
    "Apache-2.0": r"\bapache (software )?(licen[sc]e )?(version |v ?)?2\b",
    "MIT": r"\bmit licen[sc]|\bthe mit\b|permission is hereby granted free of charge",
    "BSD-2-Clause": r"\bbsd\b|redistribution and use in source and binary forms",
    "BSD-3-Clause": r"\bbsd\b|redistribution and use in source and binary forms",
    "MPL-2.0": r"\bmozilla public licen[sc]e (version |v ?)?2\b",
    "CC-BY-4.0": r"\b(cc by|attribution) 4\b",
    "CC-BY-NC-4.0": r"\b(cc by nc|attribution non ?commercial) 4\b",
    "CC-BY-SA-4.0": r"\b(cc by sa|attribution share ?alike) 4\b",
    "Unlicense": r"\bunlicense\b|\bunencumbered software\b",
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License as published by the Free Software Foundation, {version}."
)
#: Short statements by which files name their licence, by SPDX identifier.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("GPL-3.0-or-later", "Licensed under the GNU General Public License, version 3 of the License, or any later version"),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2"),
    *(
        (f"{short}-{version}.0-{kind}", _GNU_NOTICE.format(name=name, version=version_text.format(version)))
        for short, name, versions in (("GPL", "General", (2, 3)), ("LGPL", "Lesser General", (3,)))
        for version in versions
        for kind, version_text in (
            ("only", "version {} of the License"),
            ("or-later", "either version {} of the License, or (at your option) any later version"),
        )
    ),
    ("LGPL-2.1-or-later", _GNU_NOTICE.format(
        name="Lesser General", version="either version 2.1 of the License, or (at your option) any later version"
    )),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("LGPL-3.0-or-later", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def _full_texts() -> dict[str, str]:
    """The whole texts of licences, by SPDX identifier."""
    folder = resources.files("skein.llm") / "license_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir()}
    return texts


#: (licence, text) of all statements and whole texts.
TEMPLATES = (*STATEMENTS, *_full_texts().items())
#: The non-commercial licence differs from the plain one in few words, so it is recognised by that text and its own name.
TEMPLATES += (("CC-BY-NC-4.0", dict(TEMPLATES)["CC-BY-4.0"]),)


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda term: term != "")


def _is_named(license: str, text: Column) -> Column:
    """Whether ``text`` has the name and version of ``license``; others than the known ones need none."""
    words = F.array_join(_terms(text), " ")
    if "GPL-" not in license:
        return words.rlike(NAMES[license]) if license in NAMES else F.lit(True)
    family, version, kind = license.split("-", 2)
    version = version.removesuffix(".0").replace(".", " ")
    # The first GNU licence counts, since their texts speak of each other.
    first, named = F.regexp_extract(words, _GNU, 1), F.regexp_extract(words, _GNU, 2)
    families = {"GPL": [""], "LGPL": ["lesser ", "library "], "AGPL": ["affero "]}[family]
    later = words.rlike(r"\blater\b") if kind == "or-later" else F.lit(True)
    return first.isin(families) & (named == version) & later


def _vectors(texts: DataFrame, key: str) -> DataFrame:
    """(key, term, tf) of (key, text) rows."""
    return texts.select(key, F.explode(_terms(F.col("text"))).alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )


def match_headers(headers: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """(header, license, similarity) of the distinct ``headers`` (header, text, n) that match.

    A term's weight falls with the number of headers that have it; a header counts
    ``n`` times.
    """
    known = sorted({name for name, _ in templates})
    named_in = F.filter(
        F.array(*(F.when(_is_named(name, F.col("text")), name) for name in known)), lambda name: name.isNotNull()
    )
    spark = headers.sparkSession
    named = spark.createDataFrame([*enumerate(text for _, text in templates)], "template INT, text STRING")
    names = F.array(*(F.lit(name) for name, _ in templates))
    own = _vectors(headers, "header").checkpoint()
    total = headers.agg(F.sum("n")).first()[0] or 0
    seen = own.join(headers.select("header", "n"), "header").groupBy("term").agg(F.sum("n").alias("seen"))

    def weighted(vectors: DataFrame, key: str, name: str) -> DataFrame:
        rarity = 1 + F.log((1 + F.lit(total)) / (1 + F.coalesce("seen", F.lit(0))))
        return vectors.join(seen, "term", "left").select(key, "term", (F.col("tf") * rarity).alias(name))

    mine, theirs = weighted(own, "header", "a"), weighted(_vectors(named, "template"), "template", "b").checkpoint()
    norm_a = mine.groupBy("header").agg(F.sqrt(F.sum(F.col("a") ** 2)).alias("norm_a"))
    norm_b = theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("b") ** 2)).alias("norm_b"))
    # The templates' terms are few, however many headers there are.
    return (
        mine.join(F.broadcast(theirs), "term")
        .groupBy("header", "template")
        .agg(F.sum(F.col("a") * F.col("b")).alias("dot"))
        .join(norm_a, "header")
        .join(F.broadcast(norm_b), "template")
        .withColumn("similarity", F.col("dot") / (F.col("norm_a") * F.col("norm_b")))
        .where(F.col("similarity") >= SIMILAR)
        .withColumn("license", F.get(names, F.col("template")))
        .join(headers.select("header", named_in.alias("named")), "header")
        .where(F.array_contains("named", F.col("license")))
        .groupBy("header")
        .agg(F.max(F.struct("similarity", "license")).alias("best"))
        .select("header", "best.license", "best.similarity")
    )


def _headers(text: Column) -> Column:
    """The distinct parts of ``text`` that may name its licence."""
    # A comment and the code next to it are paragraphs of their own.
    apart = F.regexp_replace(text, rf"(?m)^({MARK}.*)\n(?!{MARK})", "$1\n\n")
    apart = F.regexp_replace(apart, rf"(?m)^(?!{MARK})(.+)\n(?={MARK})", "$1\n\n")

    def parts(paragraphs: Column) -> Column:
        named = F.transform(paragraphs, lambda part: F.when(part.rlike(CUE), part).otherwise("\0"))
        together = F.split(F.array_join(named, "\n"), "\0")
        return F.concat(together, paragraphs, F.split(text, "\n"))

    # A one-element array names the paragraphs, so that they are found once a text.
    found = F.flatten(F.transform(F.array(F.split(apart, r"\n[^\p{L}\p{N}]*\n")), parts))
    return F.array_distinct(F.transform(F.filter(found, lambda part: part.rlike(CUE)), F.trim))


def _spdx(text: Column) -> Column:
    """The licence expression that ``text`` states, with today's names of GNU licences, or null."""
    stated = F.nullif(F.regexp_extract(text, SPDX, 1), F.lit(""))
    later = F.regexp_replace(stated, r"\b([AL]?GPL-\d\.\d)\+", "$1-or-later")
    return F.regexp_replace(later, r"\b([AL]?GPL-\d\.\d)(?![\w.-])", "$1-only")


#: Columns that ``scan_licenses`` adds; a file's own ones of these names give way.
_ADDED = ("license", "similarity", "inherited_from")


def _directory(path: Column) -> Column:
    """The path without its last part; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``files`` (path, text) with ``license``, ``similarity`` and ``inherited_from``.

    ``license`` is null where neither the file nor a directory above it has one.
    ``inherited_from`` is the directory of the licence file, or null for an own
    licence.  Where a file has several headers, the most similar one counts, and an
    SPDX identifier before all; its similarity is 1.
    """
    checkpoint_root(files.sparkSession)
    key = F.xxhash64("path", "text")
    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    found = (
        files.where(is_license | F.col("text").rlike(CUE))
        .select(
            key.alias("file"),
            F.when(is_license, _directory(F.col("path"))).alias("directory"),
            F.explode(F.when(is_license, F.array("text")).otherwise(_headers(F.col("text")))).alias("text"),
        )
        .select("file", "directory", F.xxhash64("text").alias("header"), "text", _spdx(F.col("text")).alias("spdx"))
        .checkpoint()  # read twice
    )
    headers = found.where("spdx IS NULL").groupBy("header").agg(F.min("text").alias("text"), F.count(F.lit(1)).alias("n")).checkpoint()
    similar = match_headers(headers, templates).checkpoint()  # so that Spark can split common headers in the join
    stated = found.where("spdx IS NOT NULL").select(
        "file", "directory", F.lit(True).alias("exact"), F.lit(1.0).alias("similarity"), F.col("spdx").alias("license")
    )
    compared = found.where("spdx IS NULL").join(similar, "header")
    matched = stated.unionByName(
        compared.select("file", "directory", F.lit(False).alias("exact"), "similarity", "license")
    ).checkpoint()
    best = F.max(F.struct("exact", "similarity", "license")).alias("own")
    own = matched.groupBy("file").agg(best)
    declared = matched.where("directory IS NOT NULL").groupBy("directory").agg(best)

    directories = files.where("path IS NOT NULL").select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("ancestor"))
        .join(declared.withColumnsRenamed({"directory": "ancestor", "own": "given"}), "ancestor")
        .groupBy("directory")
        .agg(F.max_by(F.struct("given", "ancestor"), F.length("ancestor")).alias("nearest"))
    )
    return (
        files.select(
            *(name for name in files.columns if name not in _ADDED),
            key.alias("__file"),
            _directory(F.col("path")).alias("__directory"),
        )
        .join(own.withColumnsRenamed({"file": "__file", "own": "__own"}), "__file", "left")
        .join(nearest.withColumnsRenamed({"directory": "__directory", "nearest": "__nearest"}), "__directory", "left")
        .withColumns(
            {
                "license": F.coalesce("__own.license", "__nearest.given.license"),
                "similarity": F.coalesce("__own.similarity", "__nearest.given.similarity"),
                "inherited_from": F.when(F.col("__own").isNull(), F.col("__nearest.ancestor")),
            }
        )
        .drop("__file", "__directory", "__own", "__nearest")
    )
