"""License notices in documents, found by MinHash bands and verified by containment.

Text is read as overlapping windows as long as the templates. Windows start only
where a word shingle of some template occurs, since no other window can contain
one. Windows and templates that share a MinHash band are compared exactly: the
share of the template's shingles that the window's surroundings contain.

With 8 bands of 2 hashes, a window with Jaccard similarity 0.75 to its template
shares a band with probability 0.9988, and one that starts with the template's
first words and follows it does so always.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.text import let

SHINGLE = 3
BANDS = 8
ROWS = 2



def _gnu(name: str, version: int) -> tuple[str, ...]:
    """Usual notices of a GNU license."""
    return (f"This work is licensed under the GNU {name}, version {version}.",
            f"Licensed under the GNU {name} v{version}.0.",
            "This program is free software: you can redistribute it and/or modify it under the terms of "
            f"the GNU {name} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.")


# License -> notices as license texts and their authors recommend them.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software"),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "GPL-2.0": _gnu("General Public License", 2),
    "GPL-3.0": _gnu("General Public License", 3),
    "LGPL-2.1": tuple(t.replace("version 2", "version 2.1").replace("v2.0", "v2.1")
                      for t in _gnu("Lesser General Public License", 2)),
    "LGPL-3.0": _gnu("Lesser General Public License", 3),
    "AGPL-3.0": _gnu("Affero General Public License", 3),
    "BSD": (
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
    "all-rights-reserved": ("All rights reserved.",),
}


def shingles(text: Column) -> Column:
    """Hashes of the word triples of ``text``; words are runs of ASCII letters and digits."""
    word_hashes = F.transform(F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != ""),
                              lambda w: F.xxhash64(w))
    return let(word_hashes, lambda h: F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, SHINGLE)])),
        F.lit(1), F.greatest(F.size(h) - (SHINGLE - 1), F.lit(0))))


def _bands(window: Column) -> Column:
    """One key per band: the band's number and its minimum hashes."""
    def smallest(seed: int) -> Column:
        return F.array_min(F.transform(window, lambda x: F.xxhash64(x, F.lit(seed))))

    return F.array(*[F.xxhash64(F.lit(b), *[smallest(b * ROWS + r) for r in range(ROWS)])
                     for b in range(BANDS)])


def template_table(spark: SparkSession, templates: dict[str, tuple[str, ...]]) -> DataFrame:
    """license, template (its shingles) and n (their number)."""
    rows = spark.createDataFrame([(k, text) for k, texts in templates.items() for text in texts],
                                 "license string, text string")
    return (rows.select("license", F.array_distinct(shingles(F.col("text"))).alias("template"))
            .withColumn("n", F.size("template")))


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES,
                  containment: float = 0.8) -> DataFrame:
    """Licenses named in each document: doc_id, license, first_word, containment.

    One row per document and license with at least ``containment`` of a
    template's shingles in one place; first_word counts words from 0 and belongs
    to the best match. Notices that differ in a name or version only match the
    same place, which counts for the one it contains most of (ties: the longest). Null, empty and license-free texts give no row. The
    templates are few and held in memory.
    """
    spark = docs.sparkSession
    table = template_table(spark, templates)
    known = table.select("template", "n").collect()
    vocabulary = sorted({h for row in known for h in row["template"]})
    lengths = sorted({row["n"] for row in known})

    def starts(found: Column) -> Column:
        hits = F.filter(F.transform(found, lambda x, i: F.when(x.isin(vocabulary), i)),
                        lambda i: i.isNotNull())
        # Position less rank is the same for all hits of a stretch, and for no others.
        hits = F.transform(hits, lambda i, rank: F.struct(i.alias("at"), (i - rank).alias("place")))
        # Window starts: the first hit of each stretch, and every quarter window within it.
        return let(hits, lambda h: F.flatten(F.array(*[F.transform(
            F.filter(h, _starts_window(h, max(1, n // 4))), _window_of(n)) for n in lengths])))

    hashed = docs.select("doc_id", F.explode(F.array(shingles(F.coalesce("text", F.lit("")))))
                         .alias("found"))
    windows = (hashed.select("doc_id", "found", F.inline(let(F.col("found"), starts)))
               .select("doc_id", "at", "place", "n",
                       F.slice("found", F.col("at") + 1, F.col("n")).alias("window"),
                       F.slice("found", F.greatest(F.col("at") + 1 - F.floor(F.col("n") / 4), F.lit(1)).cast("int"),
                               F.ceil(F.col("n") * 1.5).cast("int")).alias("around")))
    keyed = windows.select("doc_id", "at", "place", "n", "around",
                           F.explode(let(F.col("window"), _bands)).alias("band"))
    bands = table.select("license", "template", "n",
                         F.explode(let(F.col("template"), _bands)).alias("band"))
    share = F.size(F.array_intersect("template", "around")) / F.size("template")
    return (keyed.join(bands, ["band", "n"]).withColumn("containment", share)
            .where(F.col("containment") >= containment)
            .groupBy("doc_id", "place")
            .agg(F.max(F.struct("containment", "n", (-F.col("at")).alias("before"), "license")).alias("match"))
            .select("doc_id", "match.license", "match.containment", (-F.col("match.before")).alias("at"))
            .groupBy("doc_id", "license")
            .agg(F.max(F.struct("containment", (-F.col("at")).alias("before"))).alias("best"))
            .select("doc_id", "license", (-F.col("best.before")).alias("first_word"),
                    F.col("best.containment").alias("containment")))


def _starts_window(hits: Column, step: int):
    return lambda hit, rank: ((rank == 0) | (F.get(hits, rank - 1)["place"] < hit["place"])
                              | (F.pmod(hit["at"], F.lit(step)) == 0))


def _window_of(n: int):
    return lambda hit: F.struct(hit["at"].alias("at"), hit["place"].alias("place"), F.lit(n).alias("n"))
