"""Licence notices and texts in documents, found by the Dice coefficient over word bigrams."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

#: Short notices by SPDX identifier as they stand in source files and on pages.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
]


_TEXTS = Path(__file__).with_name("licence_texts")


def default_notices(spark: SparkSession) -> DataFrame:
    """:data:`NOTICES`, whole licence texts and the headers of source files, as a table of
    ``license_id`` and ``text``."""
    whole = [(p.name.removesuffix(".txt").removesuffix(".header"), p.read_text("utf-8")) for p in sorted(_TEXTS.glob("*.txt"))]
    rows = [F.struct(F.lit(i).alias("license_id"), F.lit(t).alias("text")) for i, t in NOTICES + whole]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _words(text: Column) -> Column:
    """The words in lower case and without signs."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))


def _longest_first(texts: Column) -> Column:
    return F.transform(F.array_sort(F.transform(texts, lambda t: F.struct(-F.length(t), t.alias("t")))), lambda x: x["t"])


def _templates(notices: DataFrame, least: float) -> DataFrame:
    """Notices with their pairs (a notice of one word has that word), how many a match must
    share at least, and as many of the longest ones that any match has one of them."""
    split = notices.where("license_id is not null and text is not null").select("license_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    known = split.select("license_id", F.xxhash64("license_id", "words").alias("notice"), F.size("words").alias("n_words"),
                         F.when(F.size("words") > 1, _pairs(F.col("words"))).otherwise(F.col("words")).alias("wanted"))
    need = F.ceil(F.size("wanted") * (least / (2 - least)) - 1e-9).cast("int")
    return known.withColumn("need", need).withColumn("marks", F.slice(_longest_first(F.col("wanted")), 1, F.size("wanted") - F.col("need") + 1))


def _windows(near: DataFrame, templates: DataFrame) -> DataFrame:
    """The Dice coefficient of each notice with every run of as many words in its texts.

    A pair counts once in a run. So each occurrence counts for the runs that hold it but not
    the next one, which begin in one interval; sums over the ends of intervals give the
    numbers of distinct and of shared pairs for every beginning."""
    key = ["text_id", "notice"]
    lines = F.transform(F.split(F.col("text"), r"\r\n|\n|\r"), lambda line, k: F.transform(_words(line), lambda w: F.struct((k + 1).alias("line"), w.alias("word"))))
    words = near.select(*key, "license_id", "n_words", "n_wanted", F.posexplode(F.flatten(lines)).alias("at", "w")).select("*", "w.*").drop("w")
    gram = F.when(F.col("n_words") == 1, F.col("word")).otherwise(F.concat("word", F.lit(" "), F.lead("word").over(Window.partitionBy(*key).orderBy("at"))))
    wanted = templates.select("notice", F.explode("wanted").alias("gram"), F.lit(1).alias("hit"))
    grams = words.withColumn("gram", gram).where("gram is not null").join(F.broadcast(wanted), ["notice", "gram"], "left")
    length = F.greatest(F.col("n_words") - 1, F.lit(1))
    again = F.lead("at").over(Window.partitionBy(*key, "gram").orderBy("at"))
    spans = grams.withColumn("first", F.greatest(F.col("at") - length + 1, F.lit(0))).withColumn("last", F.least("at", again - length))
    hit, counts = F.coalesce("hit", F.lit(0)), F.col("last") >= F.col("first")
    change = lambda at, by, line: F.struct(at.alias("start"), F.when(counts, by).otherwise(0).alias("pairs"), F.when(counts, by * hit).otherwise(0).alias("shared"), line.alias("line"))
    ends = spans.select(*key, "license_id", "n_words", "n_wanted", F.inline(F.array(
        change(F.col("first"), F.lit(1), F.lit(None).cast("int")), change(F.col("last") + 1, F.lit(-1), F.lit(None).cast("int")), change(F.col("at"), F.lit(0), F.col("line")))))
    sums = ends.groupBy(*key, "license_id", "n_words", "n_wanted", "start").agg(F.sum("pairs").alias("pairs"), F.sum("shared").alias("shared"), F.max("line").alias("line"))
    so_far = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    counted = sums.withColumn("pairs", F.sum("pairs").over(so_far)).withColumn("shared", F.sum("shared").over(so_far))
    return counted.where("line is not null").withColumn("dice", 2.0 * F.col("shared") / (F.col("pairs") + F.col("n_wanted")))


def find_licences(docs: DataFrame, notices: DataFrame, least: float = 0.75) -> DataFrame:
    """The places in documents that are, or nearly are, a licence notice or text.

    Each notice is compared with every run of as many words, also across lines and within
    them. They match when the Dice coefficient of their word pairs, twice the shared ones over
    the sum of both counts, is at least ``least``. Of matches that overlap, the one with the
    largest product of shared pairs and coefficient stays, then the later one, then the first name.

    Returns ``doc_id``, ``line`` (from 1) where the notice begins, ``license_id``, ``dice`` and
    ``line_text``, that whole line. NULL and empty texts have no match. ``notices`` is a policy
    table of a few rows up to thousands and is broadcast; without rows nothing matches."""
    templates = _templates(notices, least)
    marks = templates.select(F.explode("marks").alias("mark")).agg(F.collect_set(_longest_first(F.split("mark", " "))[0]).alias("mark_words"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(marks), F.arrays_overlap(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), F.col("mark_words")))
    texts = stored(texts.select("doc_id", "text", F.monotonically_increasing_id().alias("text_id")), "licence-texts")
    words = texts.withColumn("words", _words(F.col("text")))
    has = words.select("text_id", "text", F.concat(F.array_distinct("words"), _pairs(F.col("words"))).alias("has"))
    near = has.join(F.broadcast(templates), F.arrays_overlap("has", "marks") & (F.size(F.array_intersect("has", "wanted")) >= F.col("need")))
    matches = _windows(near.withColumn("n_wanted", F.size("wanted")), templates).where(F.col("dice") >= least)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("shared") * F.col("dice")).alias("less"), (-F.col("start")).alias("back"), "license_id", "start", (F.col("start") + F.col("n_words")).alias("end"), "line", "dice")))
    apart = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(m))))
    found = matches.groupBy("text_id").agg(ranked.alias("ranked")).select("text_id", F.inline(apart))
    return found.join(texts, "text_id").select("doc_id", "line", "license_id", "dice", F.split("text", r"\r\n|\n|\r")[F.col("line") - 1].alias("line_text"))
