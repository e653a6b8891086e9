"""Find licence notices anywhere in texts by the Dice coefficient of word pairs with known templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Notices as projects and web pages word them, and the paragraphs of short licence texts.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)
LEAST_DICE = 0.8


def word_pairs(text: Column) -> Column:
    """The pairs of neighbouring words in order, as structs ``a`` and ``b``; case and punctuation don't count."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(F.slice(words, F.lit(1), count).alias("a"), F.slice(words, F.lit(2), count).alias("b"))


def _windows(least: float) -> Column:
    """Start and Dice coefficient of every window of ``hits`` that begins with a pair of the template."""

    def window(first: Column) -> Column:
        start = F.element_at("hits", first)["place"]
        inside = F.filter(F.slice("hits", first, F.col("length")), lambda hit: hit["place"] < start + F.col("length"))
        shared = F.size(F.array_distinct(F.transform(inside, lambda hit: hit["pair"])))
        size = F.least(F.col("length"), F.col("pairs") - start) - F.size(inside) + shared
        return F.struct(start.alias("start"), (2 * shared / (size + F.col("distinct_pairs"))).alias("dice"))

    firsts = F.sequence(F.lit(1), F.size("hits") - F.col("low") + 1)
    near = F.filter(firsts, lambda i: F.element_at("hits", i + F.col("low") - 1)["place"] - F.element_at("hits", i)["place"] < F.col("length"))
    return F.filter(F.transform(near, window), lambda found: found["dice"] >= least)


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST_DICE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices of all texts: ``id_col``, ``license``, ``dice`` (best match) and ``notices``.

    Every stretch of a text that is as long as a template is compared with it, so a notice counts
    wherever it stands and however it is wrapped. Both sizes count a pair of the template once. A
    stretch can reach the coefficient d with a template of b pairs only if it shares b d / (2 - d) of
    them, so a text with fewer, or with none so close together, is never compared. Of stretches that
    overlap only the best match counts: notices of different versions are much alike. ``notices``
    counts what is left; a notice repeated without a word between counts once.

    There is one row for each document and licence found in it; null and empty texts, and those
    without a notice, have none. Rows with the same id count as one document, equal rows as one row.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, wording string")
    known = known.withColumn("all_pairs", word_pairs(F.col("wording"))).withColumn("own", F.array_distinct("all_pairs"))
    known = known.select("template", "license", F.size("all_pairs").alias("length"), F.size("own").alias("distinct_pairs"),
                         F.greatest(F.lit(1), F.ceil(F.size("own") * least / (2 - least) - 1e-9).cast("int")).alias("low"), "own")
    pair_table = known.select("template", F.explode("own").alias("pair")).select("template", F.xxhash64("pair.a", "pair.b").alias("pair"))

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("row"), word_pairs(F.col(text_col)).alias("words"))
    pairs = texts.select("id", "row", F.size("words").alias("pairs"), F.posexplode("words").alias("place", "word"))
    pairs = pairs.select("id", "row", "pairs", "place", F.xxhash64("word.a", "word.b").alias("pair"))
    hits = pairs.join(F.broadcast(pair_table), "pair").groupBy("id", "row", "pairs", "template").agg(
        F.sort_array(F.collect_set(F.struct("place", "pair"))).alias("hits"))
    found = hits.join(F.broadcast(known.drop("own")), "template").where(F.size("hits") >= F.col("low"))
    found = found.select("id", "row", "template", "license", "length", F.inline(_windows(least)))

    # The windows around one notice follow each other closely; the best of them is its place.
    by_template = Window.partitionBy("id", "row", "template").orderBy("start")
    apart = F.col("start") - F.lag("start").over(by_template) > F.col("length") / 2
    found = found.withColumn("notice", F.sum(F.when(apart, 1).otherwise(0)).over(by_template))
    best = found.groupBy("id", "row", "template", "license", "length", "notice").agg(
        F.max("dice").alias("dice"), F.max_by("start", F.struct("dice", -F.col("start"))).alias("start"))
    by_place = Window.partitionBy("id", "row").orderBy("start", "template")
    end = F.max(F.col("start") + F.col("length")).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    placed = best.withColumn("end", end).withColumn("stretch", F.sum(F.when(F.col("start") >= F.col("end"), 1).otherwise(0)).over(by_place))
    hits = placed.groupBy("id", "row", "stretch").agg(F.max(F.struct("dice", "length", "license")).alias("best"))
    return hits.groupBy(F.col("id").alias(id_col), F.col("best.license").alias("license")).agg(
        F.max("best.dice").alias("dice"), F.count(F.lit(1)).alias("notices"))
