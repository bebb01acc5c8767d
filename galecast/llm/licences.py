"""Licences of files: texts and notices matched to templates, then inherited from the nearest directory above.

Whole licence files are compared with full licence texts, and passages of any
file with the notices by which licences are declared, as sparse TF-IDF vectors.
A licence file speaks for its directory, so a file without a notice of its own
takes the licence of the closest directory that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.llm.storage import Scratch

# What a file says that grants no licence. It counts where the file has no other notice.
RESTRICTED = "LicenseRef-All-Rights-Reserved"

# A notice without version; it counts where no other notice says more.
GNU_ANY = "GPL-1.0-or-later"

_GNU = ("under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, "
        "or (at your option) any later version")

# Notices by which common licences are declared, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License"),
    (GNU_ANY, "under the terms of the GNU General Public License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2"),
    ("GPL-2.0-or-later", _GNU.format("General Public License", "2")),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", _GNU.format("General Public License", "3")),
    ("LGPL-2.1-or-later", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public License", "3")),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (RESTRICTED, "All rights reserved"),
)

# Words that most texts have, the commonest first.
_COMMON = "the of and to in a is it as are or by with this any all at for not you".split()

LICENCE_FILE = r"(?i)^(licen[sc]e|copying)(\.\w+)?$"
LEAST_COSINE = 0.6
# Long texts share many common words, so a full licence text must come closer.
LEAST_TEXT_COSINE = 0.8


def licence_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, full text) of each licence that the package holds."""
    files = resources.files(__package__).joinpath("licence_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt"))


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def _anchors(least: float) -> list[tuple[str, int, int, int, list[str]]]:
    """(term, place, length, fewest, terms): where notices have the terms that a passage must share with them.

    By the Cauchy-Schwarz inequality a cosine of ``least`` needs shared terms
    with that part of the notice's norm. So a matching passage has at least
    ``fewest`` of the terms, and one of those that are left when common words
    with less than that norm are set aside. Only these are looked for.
    """
    split = [re.findall("[a-z0-9]+", text.lower()) for _, text in NOTICES]
    spread = Counter(t for terms in split for t in set(terms))
    out = []
    for terms in split:
        weight = {t: ((1 + math.log(n)) * (math.log((1 + len(split)) / spread[t]) + 1)) ** 2
                  for t, n in Counter(terms).items()}
        needed = least ** 2 * sum(weight.values()) - 1e-9
        heaviest = sorted(weight.values(), reverse=True)
        fewest = next(k for k in range(1, len(weight) + 1) if sum(heaviest[:k]) >= needed)
        telling, aside = set(weight), 0.0
        for t in [t for t in _COMMON if t in weight] + sorted(weight.keys() - set(_COMMON), key=lambda t: (-spread[t], t)):
            if aside + weight[t] < needed:
                aside += weight[t]
                telling.remove(t)
        out += [(t, i, len(terms), fewest, sorted(weight)) for i, t in enumerate(terms) if t in telling]
    return out


def _passages(files: DataFrame, least: float) -> DataFrame:
    """(file_id, path, passage): the passages of each text that can match a notice, laid over it at a shared term."""
    anchors = _anchors(least)
    telling = sorted({a[0] for a in anchors})
    table = files.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("term"), F.lit(i).alias("place"), F.lit(n).alias("length"), F.lit(k).alias("fewest"),
                 F.array(*map(F.lit, terms)).alias("wanted")) for t, i, n, k, terms in anchors])))
    placed = F.filter(F.transform("terms", lambda t, i: F.struct(t.alias("term"), i.alias("at"))),
                      lambda x: x["term"].isin(telling))
    found = (files.select("file_id", "path", _terms(F.col("text")).alias("terms"))
             .select("file_id", "path", "terms", F.inline(placed)).join(F.broadcast(table), "term"))
    start = F.col("at") - F.col("place")
    passage = F.slice("terms", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0)))
    return (found.select("file_id", "path", "wanted", "fewest", passage.alias("passage"))
            .where(F.size(F.array_intersect("passage", "wanted")) >= F.col("fewest"))
            .select("file_id", "path", F.array_join("passage", " ").alias("passage")).distinct())


def _best_templates(texts: DataFrame, known: list[tuple[str, str]], least: float,
                    numbers: bool) -> DataFrame:
    """(key, rank, score, licence): the closest of the ``known`` templates for each (key, text), by TF-IDF cosine.

    With ``numbers``, a text must have all numbers of a template, which tell a licence's versions apart.
    """
    templates = texts.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(name).alias("licence"), F.lit(text).alias("text"))
        for i, (name, text) in enumerate(known)])))

    def counts(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").agg(
            F.count(F.lit(1)).alias("n"))

    found, wanted = counts(texts, ["key"]), counts(templates, ["template", "licence"])
    # Rarity over the templates; a term that none of them has counts as the rarest.
    rarity = wanted.groupBy("term").agg(
        (F.log(F.lit(1.0 + len(known)) / F.count_distinct("template")) + 1).alias("idf"))
    rarest = F.lit(1.0) + F.log(F.lit(1.0 + len(known)))

    def weighted(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(rarity), "term", "left").withColumn(
            "w", (F.log("n") + 1) * F.coalesce("idf", rarest))

    number = F.col("term").rlike("^[0-9]+$")
    a, b = weighted(found), weighted(wanted)
    a_norm = a.groupBy("key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("a_norm"))
    b_norm = b.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("b_norm"),
                                     F.count_if(number).alias("b_numbers"))
    # The templates are a constant of this package, so their side is always small.
    b = b.join(b_norm, "template").select("template", "licence", "term", F.col("w").alias("b_w"), "b_norm",
                                              "b_numbers")
    dots = a.join(F.broadcast(b), "term").groupBy("key", "template", "licence", "b_norm", "b_numbers").agg(
        F.sum(F.col("w") * F.col("b_w")).alias("dot"), F.count_if(number).alias("numbers"))
    if numbers:
        dots = dots.where("numbers = b_numbers")
    scored = dots.join(a_norm, "key").withColumn("score", F.col("dot") / (F.col("a_norm") * F.col("b_norm")))
    # "All rights" alone reserves nothing, so that notice must be complete.
    close = F.col("score") >= F.when(F.col("licence") == RESTRICTED, 0.99).otherwise(least)
    rank = F.when(F.col("licence") == RESTRICTED, 0).when(F.col("licence") == GNU_ANY, 1).otherwise(2)
    return scored.where(close).groupBy("key").agg(
        F.max(F.struct(rank.alias("rank"), "score", "licence")).alias("best")).select("key", "best.*")


def file_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(file_id, path, licence, score, licence_from) for every row of ``files`` (``file_id``, ``path``, ``text``).

    ``licence_from`` is ``file`` for a notice in the file's own text, else the
    directory whose licence file it inherits from. A full licence text in a
    licence file goes before notices, and these before a mere "all rights
    reserved", which stops inheritance too. Among equals the closest match
    counts, ties to the later name; a directory with several licence files
    likewise. Without notice or directory licence all three are
    null, also for null texts; null paths inherit nothing. ``file_id`` must tell
    rows apart; rows that repeat it share their results.
    """
    is_licence = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    # Both tables are small and read more than once.
    scratch = Scratch(files.sparkSession, "file-licences")
    passages = scratch.store(_passages(files, least), "passages")
    notices = passages.withColumnRenamed("passage", "key").join(_best_templates(
        passages.select(F.col("passage").alias("key"), F.col("passage").alias("text")).distinct(), list(NOTICES), least,
        numbers=True), "key")
    whole = files.where(is_licence).select("file_id", "path", F.sha2("text", 256).alias("key"), "text")
    full = whole.drop("text").join(_best_templates(
        whole.select("key", "text").dropDuplicates(["key"]), licence_texts(), LEAST_TEXT_COSINE, numbers=False), "key").withColumn(
        "rank", F.lit(3))
    own = scratch.store(notices.unionByName(full).groupBy("file_id", "path").agg(
        F.max(F.struct("rank", "score", "licence")).alias("own")), "own")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    folders = own.where(is_licence).groupBy(
        folder.alias("folder")).agg(F.max("own").alias("theirs"))
    # Every directory above a file, the file's own first; short lists, since paths are.
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.struct(
        i.alias("depth"), F.array_join(F.slice(steps, F.lit(1), i), "/").alias("folder")))
    ids = files.select("file_id", "path")
    inherited = (ids.select("file_id", F.explode(above).alias("d")).select("file_id", "d.*").join(folders, "folder")
                 .groupBy("file_id").agg(F.max(F.struct("depth", "folder", "theirs")).alias("near")))
    mine = own.groupBy("file_id").agg(F.max("own").alias("own"))
    out = ids.join(mine, "file_id", "left").join(inherited, "file_id", "left")
    return out.select(
        "file_id", "path", F.coalesce("own.licence", "near.theirs.licence").alias("licence"),
        F.coalesce("own.score", "near.theirs.score").alias("score"),
        F.when(F.col("own").isNotNull(), "file").otherwise(F.col("near.folder")).alias("licence_from"))
