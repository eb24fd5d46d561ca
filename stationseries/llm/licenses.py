"""Licences of files: from notices in them, or from the nearest licence file above.

Lines, sentences and blocks of neighbouring lines, and licence files as a
whole, are compared with short notices, file headers and full licences by the
cosine of their TF-IDF vectors.  Only words that occur are stored and joined.  A file without a notice of its
own takes the licence of the nearest directory above it that has a licence
file.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_PROGRAM, _LIBRARY = f"This program is free software: {_GNU}", f"This library is free software; {_GNU}"
#: Licence notices as their publishers recommend them, by SPDX identifier.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _PROGRAM.format("General Public License", 3),
    ],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2.", _PROGRAM.format("General Public License", 2)],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1.", _LIBRARY.format("Lesser General Public License", 2.1)],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3.", _LIBRARY.format("Lesser General Public License", 3)],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}


def _templates() -> dict[str, list[str]]:
    """The notices, the SPDX line of each licence, and the full texts beside this module."""
    known = {name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in NOTICES.items()}
    for name in known:
        if "GPL" in name:
            known[name] += [f"SPDX-License-Identifier: {name}-{versions}" for versions in ("only", "or-later")]
    for file in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        known[file.stem].append(file.read_text())
    return known


TEMPLATES = _templates()
#: Paragraphs of the longest licence that is used as a file's header.
HEADER_PARAGRAPHS = 6
#: A text can be a notice only if it holds one of these, in any case of its first letter.
SIGNS = ("icense", "icence", "ICENSE", "ICENCE", "ermission is", "edistribution", "PDX", "CC BY")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)([._-][^/]*)?$"
LEAST_COSINE = 0.75


def _terms(text: Column) -> Column:
    """Lower-case words, and numbers with their points, of a notice."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _weighted(notices: DataFrame, key: str, rarity: DataFrame, unseen: float) -> DataFrame:
    """``key, term, weight, norm``: sparse TF-IDF vectors and their lengths."""
    terms = notices.select(key, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(key, "term").count()
    weight = F.col("count") * F.coalesce("idf", F.lit(unseen))
    valued = terms.join(F.broadcast(rarity), "term", "left").select(key, "term", weight.alias("weight"))
    norms = valued.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return valued.join(norms, key)


def match_notices(notices: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """``id, license, cosine`` of the best template of each notice, given ``id, notice``.

    Notices below ``least`` are left out; of equally good templates the
    alphabetically first licence is given.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(f"{name}#{i}", name, text) for name, texts in templates.items() for i, text in enumerate(texts)], "template string, license string, notice string")
    count = sum(map(len, templates.values()))
    # The templates are a parameter of the job, so their vocabulary is small whatever the input.
    rarity = known.select("template", F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term")).groupBy("term").agg((F.log(F.lit((1 + count)) / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    unseen = 1 + math.log(1 + count)
    own = _weighted(known, "template", rarity, unseen).join(known.select("template", "license"), "template").select("license", "template", "term", F.col("weight").alias("t_weight"), F.col("norm").alias("t_norm"))
    found = _weighted(notices.select("id", "notice").dropDuplicates(["id"]), "id", rarity, unseen)
    # The cosine is at most the length of the part in words that templates use, as a share of the whole.
    shared = found.join(F.broadcast(rarity.select("term")), "term", "left_semi").groupBy("id").agg((F.sqrt(F.sum(F.col("weight") ** 2)) / F.first("norm")).alias("most"))
    found = found.join(shared.where(F.col("most") >= least - 1e-9).select("id"), "id", "left_semi")
    cosine = F.sum(F.col("weight") * F.col("t_weight")) / (F.first("norm") * F.first("t_norm"))
    scored = found.join(F.broadcast(own), "term").groupBy("id", "license", "template").agg(cosine.alias("cosine")).where(F.col("cosine") >= least)
    return scored.groupBy("id").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("best")).select("id", "best.license", (-F.col("best.c")).alias("cosine"))


def _signed(text: Column) -> Column:
    return reduce(Column.__or__, (F.contains(text, F.lit(s)) for s in SIGNS))


def _candidates(files: DataFrame) -> DataFrame:
    """``doc_id, path, whole, place, notice``: every part of a file that may be a notice.

    ``place`` is the paragraph in which the part begins.  A line without
    letters and digits, such as an empty comment line, ends a paragraph.
    From each paragraph with a sign come its lines and sentences, itself, and
    itself with the following ones.  ``whole`` marks licence files as a whole.
    """
    signed = files.where(_signed(F.col("text"))).select("doc_id", "path", "text")
    paragraphs = signed.select("doc_id", "path", F.split("text", r"\n[^\p{L}\p{N}]*\n").alias("all"))
    paragraphs = paragraphs.select("*", F.posexplode("all").alias("place", "own")).where(_signed(F.col("own")))
    blocks = F.transform(F.sequence(F.lit(1), F.lit(HEADER_PARAGRAPHS)), lambda n: F.array_join(F.slice("all", F.col("place") + 1, n), "\n"))
    sentences = F.split("own", r"(?<=[.:;!?])[^\p{L}\p{N}]+(?=\p{Lu})")
    parts = F.array_distinct(F.concat(F.split("own", "\n"), sentences, blocks))
    found = paragraphs.select("doc_id", "path", F.lit(False).alias("whole"), "place", F.explode(parts).alias("notice")).where(_signed(F.col("notice")))
    return found.unionByName(signed.where(F.col("path").rlike(LICENCE_FILE)).select("doc_id", "path", F.lit(True).alias("whole"), F.lit(0).alias("place"), F.col("text").alias("notice")))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file: ``doc_id, path, license, cosine, inherited_from``.

    ``files`` has ``doc_id``, ``path`` (parts joined by ``/``) and ``text``.
    All of a file is looked at.  Of several notices in one file the closest
    to a template decides, but a licence file that matches as a whole goes
    by that, and a longer notice goes before a part of it.  ``inherited_from`` is the directory whose
    licence file applies (the top one is the empty string), null for a
    file's own notice.  Of several licence files in a directory the closest
    match decides.

    Files without any licence, with a null text or a null path keep null in
    what isn't known.  Repeated rows each get a row.
    """
    parts = _candidates(files).withColumn("id", F.md5("notice"))
    # The same few notices stand in very many files: each distinct one is compared once.
    matched = match_notices(parts, templates, least).checkpoint()
    found = parts.select("doc_id", "path", "whole", "place", "id", F.length("notice").alias("size")).join(matched, "id")
    rank = F.struct((-F.col("cosine")).alias("c"), "license")
    longest = found.groupBy("doc_id", "path", "whole", "place").agg(F.min(F.struct((-F.col("size")).alias("size"), rank.alias("best"))).alias("l"))
    best = F.min(F.struct((~F.col("whole")).alias("part"), F.col("l.best.c").alias("c"), F.col("l.best.license").alias("license"))).alias("best")
    of_file = longest.groupBy("doc_id", "path").agg(best).select("doc_id", "path", F.col("best.license").alias("own"), (-F.col("best.c")).alias("cosine")).checkpoint()

    of_directory = of_file.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("above")).agg(F.min(F.struct((-F.col("cosine")).alias("c"), F.col("own").alias("license"))).alias("given"))
    # Files of one directory inherit alike, so ancestors are joined once for each directory.
    names = files.select("doc_id", "path").withColumn("directory", _directory(F.col("path")))
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    directories = names.where("directory is not null").select("directory").distinct().select("directory", F.explode(ancestors).alias("a")).select("directory", "a.*")
    nearest = directories.join(of_directory, "above").groupBy("directory").agg(F.max(F.struct("depth", "above", "given")).alias("n")).select("directory", F.col("n.above").alias("above"), F.col("n.given").alias("given")).checkpoint()

    stated = of_file.select(F.col("doc_id").alias("own_id"), F.col("path").alias("own_path"), "own", "cosine")
    joined = names.join(stated, (F.col("doc_id") == F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
    joined = joined.join(nearest, "directory", "left")
    inherits = F.col("own").isNull()
    return joined.select(
        "doc_id",
        "path",
        F.coalesce("own", "given.license").alias("license"),
        F.coalesce("cosine", -F.col("given.c")).alias("cosine"),
        F.when(inherits, F.col("above")).alias("inherited_from"),
    )
