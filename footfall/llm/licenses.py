"""Licence scan: licence files, notices in texts, and licences inherited from directories.

Whole texts are compared with full licence texts, and lines that may be notices,
alone and with the lines below them, with the usual wording of notices. Both
take the cosine of sparse TF-IDF vectors. Documents without a licence of their own
inherit that of the nearest directory above them that declares one. Everything
is built-in column functions and joins.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
        "by the Free Software Foundation, either version {} of the License, or (at your option) any later version")
#: Usual wording of licence notices, by SPDX identifier where there is one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("BSD-3-Clause", "Redistribution and use under the 3-Clause BSD License"),
    ("BSD-2-Clause", "Redistribution and use under the 2-Clause BSD License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License version 2"),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License version 3"),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("GPL", "GNU General Public License"),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    *[(f"CC-{i}-4.0", f"licensed under a Creative Commons {name} 4.0 International License")
      for i, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"))],
    ("all-rights-reserved", "All rights reserved"),
]
#: They say less than any other licence that the same document names.
_VAGUE = ("GPL", "all-rights-reserved")
_MAY_BE_NOTICE = (r"(?i)licen[cs]|copyright|rights reserved|public domain|\bspdx\b|permission is hereby granted"
                  r"|redistribution and use|free software")
_SPDX = r"(?i)\bSPDX-License-Identifier:\s*\(?([\w.+-]+(?:\s+(?:AND|OR|WITH)\s+[\w.+-]+)*)"
_HOLDER = r"(?i)(?:copyright|\(c\)|©).*?(?=all rights reserved)"  # years and names, which differ everywhere
#: A notice may be wrapped over so many lines.
_SPANS = (1, 2, 3, 4, 6, 8)


def license_texts() -> list[tuple[str, str]]:
    """Full licence texts by SPDX identifier.

    The AGPL shares nearly all of its text with the GPL, so the GPL's text with
    the other name stands for it.
    """
    texts = {f.stem: f.read_text("utf-8") for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    affero = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    return [*texts.items(), ("AGPL-3.0", affero)]


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: w != "")


def _classified(texts: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """``key, license, similarity`` of the best template for each ``key, text`` whose cosine reaches ``least``."""
    count = F.log(F.count("*")) + 1  # frequent words of long texts count little more than others
    terms = (texts.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, notice string")
             .select("template", "license", F.explode(_terms(F.col("notice"))).alias("term")).groupBy("template", "license", "term")
             .agg(count.alias("n")))
    rarity = terms.groupBy("term").agg((F.log(F.lit(len(templates)) / F.count("*")) + 1).alias("rarity"))
    unseen = F.log(F.lit(float(len(templates)))) + 1
    weighted = terms.join(rarity, "term").select("template", "license", "term", (F.col("n") * F.col("rarity")).alias("t"))
    sizes = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("t") ** 2)).alias("t_size"))
    words = texts.select("key", F.explode(_terms(F.col("text"))).alias("term")).groupBy("key", "term").agg(count.alias("n"))
    words = words.join(F.broadcast(rarity), "term", "left").withColumn("w", F.col("n") * F.coalesce("rarity", unseen)).drop("rarity")
    lengths = words.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("size"))
    products = (words.join(F.broadcast(weighted), "term").groupBy("key", "template", "license")
                .agg(F.sum(F.col("w") * F.col("t")).alias("product")))
    cosine = F.col("product") / F.col("size") / F.col("t_size")
    return (products.join(lengths, "key").join(F.broadcast(sizes), "template").filter(cosine >= least)
            .groupBy("key").agg(F.max(F.struct(cosine.alias("similarity"), "license")).alias("found"))
            .select("key", "found.license", "found.similarity"))


def scan_licenses(docs: DataFrame, path: Column, least: float = 0.7, file_share: float = 0.5) -> DataFrame:
    """Licence of every document: ``doc_id, license, similarity, inherited_from``.

    ``path`` gives each document's place, with ``/`` between directories. A text
    that is like a full licence text, or of which notices make up at least
    ``file_share``, is a licence file and declares its licence for its directory;
    where several do, the most frequent counts, then the first by name. Otherwise
    an SPDX tag or the notice most similar to a template decides a document's own
    licence. Documents with neither have nulls. Whole texts are scanned, and null
    texts have no notice.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", path.alias("path"))
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    places = docs.select("doc_id", folder.alias("folder"))
    # Few texts hold a notice; they and their licences are read several times below.
    marked = stored(docs.filter(F.col("text").rlike(_MAY_BE_NOTICE))
                    .select("doc_id", folder.alias("folder"), "text", F.length("text").alias("size")), "marked")
    whole = marked.withColumn("key", F.md5("text"))
    whole = (whole.select("doc_id", "folder", "size", "key")
             .join(_classified(whole.select("key", "text").dropDuplicates(["key"]), license_texts(), least), "key")
             .select("doc_id", "folder", "size", F.lit(True).alias("whole"), "similarity", "license", F.array().cast("array<struct<at:int,n:int>>").alias("lines")))
    spans = (marked.withColumn("all", F.split("text", "\n"))
             .select("doc_id", "folder", "size", F.explode(F.filter(F.transform("all", lambda x, i: F.when(
                 x.rlike(_MAY_BE_NOTICE), F.struct(i.alias("at"), F.slice("all", i + 1, max(_SPANS)).alias("next")))),
                 lambda s: s.isNotNull())).alias("s"))
             .select("doc_id", "folder", "size", "s.at", "s.next", F.explode(F.array(*map(F.lit, _SPANS))).alias("span"))
             .filter(F.col("span") <= F.size("next"))
             .withColumn("text", F.btrim(F.regexp_replace(F.array_join(F.slice("next", F.lit(1), F.col("span")), "\n"), _HOLDER, "")))
             .select("doc_id", "folder", "size", "text", F.md5("text").alias("key"), F.transform(
                 F.slice("next", F.lit(1), F.col("span")),
                 lambda x, i: F.struct((F.col("at") + i).cast("int").alias("at"), F.length(F.btrim(x)).alias("n"))).alias("lines")))
    tag = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), r"(?i)-(?:only|or-later)\b|(?<=\d)\+", "")
    tagged = (spans.filter((F.size("lines") == 1) & (tag != ""))
              .select("doc_id", "folder", "size", F.lit(False).alias("whole"), F.lit(1.0).alias("similarity"), tag.alias("license"), "lines"))
    notices = (spans.drop("text").join(_classified(spans.select("key", "text").dropDuplicates(["key"]), NOTICES, least), "key")
               .select("doc_id", "folder", "size", F.lit(False).alias("whole"), "similarity", "license", "lines"))
    covered = F.aggregate(F.array_distinct(F.flatten(F.collect_list("lines"))), F.lit(0), lambda n, x: n + x["n"])
    own = stored(whole.unionByName(tagged).unionByName(notices).groupBy("doc_id").agg(
        F.max(F.struct("whole", (~F.col("license").isin(*_VAGUE)).alias("exact"), "similarity", "license")).alias("found"),
        F.first("folder").alias("folder"), (F.max("whole") | (covered >= file_share * F.first("size"))).alias("is_file")), "licenses")
    declared = (own.filter("is_file").groupBy("folder", F.col("found.license").alias("license")).count()
                .groupBy("folder").agg(F.min(F.struct(-F.col("count"), "license")).alias("best"))
                .select(F.col("folder").alias("above"), F.col("best.license").alias("license")))
    parts = F.split("folder", "/")
    ancestors = places.select("folder").distinct().select("folder", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    inherited = (ancestors.join(declared, "above").groupBy("folder")
                 .agg(F.max(F.struct(F.length("above"), "above", "license")).alias("near"))
                 .select("folder", F.col("near.license").alias("from_folder"), F.col("near.above").alias("above")))
    return (places.join(own.select("doc_id", "found"), "doc_id", "left").join(inherited, "folder", "left")
            .select("doc_id", F.coalesce("found.license", "from_folder").alias("license"), F.col("found.similarity").alias("similarity"),
                    F.when(F.col("found").isNull(), F.col("above")).alias("inherited_from")))
