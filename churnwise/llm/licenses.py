"""Find license notices in documents with MinHash over overlapping windows.

A window of a text starts at every word and is as long as the notice it is
compared with.  Notice and window are both reduced to ``BANDS`` minimum hashes
of their five-word shingles; one equal minimum retrieves the notice.  At the
least similarity asked for (0.8 of the notice's shingles present, so a Jaccard
similarity of at least 2/3 for equal lengths) a window is missed with
probability (1/3)^16, under one in ten million.

A window can only share a minimum with a notice if it holds the shingle that
gives the notice's minimum.  So each text is first reduced to the positions of
those few shingles, and only the windows around them are hashed.  Every
retrieved window is then verified by exact shingle containment.

Everything is built-in functions; texts are not shuffled.  Null texts and texts
under five words hold no notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import run_hashes

SHINGLE = 5
BANDS = 16
CONTAINMENT = 0.8

#: License identifier and the wording of a notice; a license can have several.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free "
                "Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free "
                "Software Foundation, either version 2 of the License"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the "
                 "Free Software Foundation, either version 2.1 of the License"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the "
                 "Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the "
                 "Free Software Foundation, either version 3 of the License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related "
                "or neighboring rights to this work"),
    *((f"CC-{short}-{version}",
       f"licensed under a Creative Commons {name} {version} {scope} License")
      for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                          ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for version, scope in (("4.0", "International"), ("3.0", "Unported"))),
)


def _tokens(text: Column) -> Column:
    """Lower-case letters and digits, separated by anything else."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), "")


def _shingles(tokens: str) -> Column:
    count = F.size(tokens) - SHINGLE + 1
    return F.when(count >= 1, F.transform(
        F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(tokens, i, SHINGLE), " ")))


def _ranked(hashes: Column, band: Column) -> Column:
    """Each shingle's value under the hash function of ``band``, with its place."""
    return F.transform(hashes, lambda h, i: F.struct(F.xxhash64(band, h).alias("v"),
                                                     i.alias("i"), h.alias("h")))


def notice_minima(spark, notices=NOTICES) -> DataFrame:
    """One row per notice and band: the minimum, its shingle and its place."""
    frame = (spark.createDataFrame(list(notices), "license string, notice string")
             .withColumn("tokens", _tokens(F.col("notice")))
             .withColumn("hashes", run_hashes("tokens", SHINGLE))
             .where(F.size("hashes") > 0))
    return (frame.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
            .withColumn("m", F.array_min(_ranked(F.col("hashes"), F.col("band"))))
            .select("license", "notice", "band", F.size("hashes").alias("length"),
                    F.array_distinct(_shingles("tokens")).alias("expected"),
                    F.col("m.v").alias("minimum"), F.col("m.h").alias("anchor"),
                    F.col("m.i").alias("place")))


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  notices=NOTICES) -> DataFrame:
    """doc_id, license, containment, word position and words of the best match.

    One row per document and license found; rows that share an id count as one
    document, and so do all rows without an id.
    """
    # The notices are a constant of the library: a few rows per notice.
    minima = docs.sparkSession.createDataFrame(
        rows := notice_minima(docs.sparkSession, notices).collect(),
        "license string, notice string, band int, length int, expected array<string>, "
        "minimum long, anchor long, place int")
    anchors = sorted({r["anchor"] for r in rows})
    hashed = (docs.select(F.col(doc_id).alias("doc_id"), _tokens(F.col(text)).alias("w"))
              .withColumn("h", run_hashes("w", SHINGLE)))
    hits = hashed.withColumn("at", F.filter(
        F.transform("h", lambda h, i: F.when(h.isin(*anchors), i)), lambda i: i.isNotNull()))
    # The outer form keeps Spark from testing the texts once more before the explode.
    found = (hits.withColumn("i", F.explode_outer("at")).where(F.col("i").isNotNull())
             .withColumn("anchor", F.get("h", F.col("i"))))
    start = F.greatest(F.col("i") - F.col("place"), F.lit(0))
    windows = (found.join(F.broadcast(minima), "anchor")
               .select("doc_id", "license", "expected", "band", "minimum",
                       start.alias("position"),
                       F.slice("h", start + 1, F.col("length")).alias("window"),
                       F.slice("w", start + 1, F.col("length") + SHINGLE - 1).alias("tokens")))
    retrieved = windows.where(
        F.array_min(_ranked(F.col("window"), F.col("band")))["v"] == F.col("minimum"))
    present = F.size(F.array_intersect("expected", _shingles("tokens")))
    verified = (retrieved.withColumn("containment", present / F.size("expected"))
                .where(F.col("containment") >= CONTAINMENT))
    best = F.max(F.struct("containment", (-F.col("position")).alias("back"),
                          F.array_join("tokens", " ").alias("words")))
    return (verified.groupBy("doc_id", "license").agg(best.alias("b"))
            .select("doc_id", "license", "b.containment", (-F.col("b.back")).alias("position"),
                    "b.words"))
