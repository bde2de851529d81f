"""Licences of files, from their own text or the nearest folder above.

Lines that speak of a licence are compared with short templates by TF-IDF
cosine.  Only words that a template has are joined, so the product is sparse.
Version numbers and terms such as NC, ND or Affero must agree as well, so that
a file never gets a freer licence than it grants; licence tags are read as they are.
A file without a licence line of its own takes that of the licence file in the
nearest folder above it, found by joining folder paths.  A file that reserves
all rights keeps that notice, unless it also grants a licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_COSINE = 0.6
RESERVED = "All rights reserved"

#: Licence identifiers and the sentences that grant them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-3.0", "Licensed under CC BY 3.0."),
    ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (RESERVED, "All rights reserved."),
)
#: Terms that limit a licence, and other ways to write them.
LIMITS = {"sa": "sa", "sharealike": "sa", "nc": "nc", "noncommercial": "nc", "nd": "nd", "noderivatives": "nd", "noderivs": "nd",
          "affero": "affero", "agpl": "affero", "lesser": "lesser", "lgpl": "lesser"}
TAG = r"SPDX-License-Identifier:\s*([A-Za-z0-9.+-]+( (OR|AND|WITH) [A-Za-z0-9.+-]+)*)"
GRANT_LINE = r"(?i)licen[cs]e|permission (is hereby|to use)|redistribution and use|public domain"
RESERVED_LINE = r"(?i)all rights reserved"
LICENCE_LINE = rf"{GRANT_LINE}|all rights reserved"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def _terms(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda term: term != "")


def _limits(line: Column) -> Column:
    """A line's version numbers and limiting terms, in order and once each."""
    known = F.create_map(*[F.lit(x) for pair in LIMITS.items() for x in pair])
    terms = F.transform(_terms(F.regexp_replace(line, "(?i)non-commercial", "nc")), lambda t: F.coalesce(F.element_at(known, t), F.when(t.rlike("^[1-9][0-9]?$"), t)))
    return F.array_sort(F.array_distinct(F.filter(terms, lambda t: t.isNotNull())))


def _notices(text: Column) -> Column:
    """A text's lines; a line that names a general public licence without a version takes in the next one."""
    lines = F.split(text, "\n")
    return F.transform(lines, lambda line, k: F.when(line.rlike("(?i)general public licen[cs]e") & ~line.rlike("[0-9]"), F.concat_ws(
        " ", line, F.get(lines, k + 1))).otherwise(line))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = LEAST_COSINE) -> DataFrame:
    """(path, licence, score, found_in) for every row of `files`.

    `found_in` is the path whose text has the licence: the file itself or a
    licence file above it.  Without either, or for a null path or text alone,
    the columns are null.  Equal scores go to the first licence by name.
    """
    path, text = F.col(f"`{path_col}`"), F.col(f"`{text_col}`")
    found = (files.where(path.isNotNull() & text.rlike(LICENCE_LINE)).select(path.alias("path"), F.explode(_notices(text)).alias("line"))
             .where(F.col("line").rlike(LICENCE_LINE))
             # Names and years beside reserved rights say nothing about them.
             .withColumn("line", F.when(F.col("line").rlike(GRANT_LINE), F.col("line")).otherwise(F.regexp_extract("line", RESERVED_LINE, 0))))
    # Each distinct line is scored once, however many files have it.
    lines = found.groupBy("line").agg(F.count("*").alias("uses"))
    counted = lines.select("line", "uses", F.explode(_terms(F.col("line"))).alias("term")).groupBy("line", "term").agg(F.count("*").alias("tf"), F.first("uses").alias("uses"))
    templates = files.sparkSession.createDataFrame([(k, name, line) for k, (name, line) in enumerate(TEMPLATES)], "template int, licence string, line string")
    wanted = templates.select("template", "licence", _limits(F.col("line")).alias("limits"), F.explode(_terms(F.col("line"))).alias("term")).groupBy("template", "licence", "limits", "term").agg(F.count("*").alias("tf"))
    total = lines.agg((F.coalesce(F.sum("uses"), F.lit(0)) + len(TEMPLATES)).alias("total"))
    spread = (counted.select("term", "uses").unionAll(wanted.select("term", F.lit(1).cast("long").alias("uses")))
              .groupBy("term").agg(F.sum("uses").alias("df")).join(F.broadcast(total), F.lit(True))
              .select("term", (F.log((F.col("total") + 1) / (F.col("df") + 1)) + 1).alias("idf")))
    weighed = counted.join(spread, "term").select("line", "term", (F.col("tf") * F.col("idf")).alias("w"))
    targets = wanted.join(spread, "term").select("template", "licence", "limits", "term", (F.col("tf") * F.col("idf")).alias("v"))
    sizes = weighed.groupBy("line").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("size"))
    target_sizes = targets.groupBy("template").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("target_size"))
    scores = (weighed.join(targets, "term").where(_limits(F.col("line")) == F.col("limits")).groupBy("line", "template", "licence").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
              .join(sizes, "line").join(target_sizes, "template")
              .select("line", "licence", F.round(F.col("dot") / (F.col("size") * F.col("target_size")), 9).alias("score")))
    tagged = lines.select("line", F.regexp_extract("line", TAG, 1).alias("licence"), F.lit(1.0).alias("score")).where("licence <> ''")
    scores = scores.join(tagged.select("line"), "line", "left_anti").unionAll(tagged)
    nearest = scores.groupBy("line").agg(F.min(F.struct((-F.col("score")).alias("away"), "licence")).alias("best")).where(-F.col("best.away") >= least)
    own = (found.join(nearest, "line").groupBy("path").agg(F.min_by("best", F.struct(F.col("best.licence") == RESERVED, "best")).alias("best"))
           .select("path", F.col("best.licence").alias("licence"), (-F.col("best.away")).alias("score")))

    granted = (own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).groupBy(_folder(F.col("path")).alias("above"))
               .agg(F.min(F.struct((F.col("licence") == RESERVED).alias("reserved"), (-F.col("score")).alias("away"), "licence", "path")).alias("grant")))
    folders = files.where(path.isNotNull()).select(_folder(path).alias("folder")).distinct()
    steps = F.split("folder", "/")
    ancestors = folders.select("folder", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))).alias("above")).distinct()
    inherited = ancestors.join(granted, "above").groupBy("folder").agg(F.max_by("grant", F.length("above")).alias("grant"))
    return (files.select(path.alias("path"), _folder(path).alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
            .select("path", F.coalesce("licence", "grant.licence").alias("licence"), F.coalesce("score", -F.col("grant.away")).alias("score"),
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("grant.path")).alias("found_in")))
