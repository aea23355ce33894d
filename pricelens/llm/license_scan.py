"""Find license notices and whole license texts by diagonal voting.

Every run of four consecutive words is hashed and joined to the places where
license templates have the same run.  A match votes for the diagonal on which
the text's place less the template's place is constant.  Neighbouring diagonals
are merged, so words put in, left out or changed do little harm.  The words of
each span found this way are then compared with the template: enough of the
template must stand in the span, and enough of the span must come from the template.

Licenses share whole paragraphs, so a span inside a longer one is taken for a part
of it: a text with all three clauses of a license isn't also one with two.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import work_dir

#: Phrases that count only where they stand word for word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "the software is provided as is without warranty of any kind express or implied": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "gnu general public license as published by the free software foundation either version 2 of the license": "gpl-2.0",
    "gnu general public license as published by the free software foundation either version 3 of the license": "gpl-3.0",
    "gnu lesser general public license as published by the free software foundation either version 2 1 of the license": "lgpl-2.1",
    "gnu lesser general public license as published by the free software foundation either version 3 of the license": "lgpl-3.0",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
}

#: Whole license texts, one file each, named by label.
TEXTS = Path(__file__).parent / "licenses"

#: Words that tell similar licenses apart: versions ("v3" is 3, and ".0" says nothing) and restrictions.
TELLING = r"^(v?[0-9]*[1-9][0-9]*|nc|sa|nd|non|noncommercial|commercial|sharealike|alike|noderivatives|noderivs|derivatives|derivs|lesser)$"

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Bytes of the marks that tell tasks which runs of words templates have.
SLOTS = 1 << 19


def license_templates(spark: SparkSession) -> DataFrame:
    """The templates that come with the library, as ``label, text, kind``.

    A ``phrase`` counts word for word, a ``notice`` only with the same telling
    words, and a ``text`` by the share of its words alone.
    """
    rows = [(label, text, kind) for kind, texts in (("phrase", PHRASES), ("notice", NOTICES)) for text, label in texts.items()]
    rows += [(file.stem, file.read_text(encoding="utf-8"), "text") for file in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(rows, "label string, text string, kind string")


def _with_runs(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``words`` and the hashes of all ``pairs`` and ``fours`` of consecutive words."""
    # The Kelvin sign is the only letter that lower() would turn into a-z.
    plain = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("\u212a"), F.lit("ÿ")))
    rest = lambda name, start: F.slice(name, F.lit(start), F.size(name))
    words = texts.withColumn("words", F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))).drop("text")
    pairs = words.withColumn("pairs", F.zip_with("words", rest("words", 2), lambda a, b: F.xxhash64(a, b)))
    return pairs.withColumn("fours", F.zip_with("pairs", rest("pairs", 3), lambda a, b: F.xxhash64(a, b)))


def _template_places(templates: DataFrame) -> DataFrame:
    """``run, offset`` of every run of words of the templates, with what is needed to judge a match."""
    phrase = F.col("kind") == "phrase"
    width = F.when(phrase, 2).otherwise(4)
    runs = F.slice(F.when(phrase, F.col("pairs")).otherwise(F.col("fours")), F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(0)))
    read = _with_runs(templates).select(
        F.xxhash64("label", "words", "kind").alias("template"), "label", "kind", width.alias("width"), F.size("words").alias("length"),
        F.transform(F.filter("words", lambda w: w.rlike(TELLING)), lambda w: F.ltrim(w, F.lit("v"))).alias("telling"), runs.alias("runs"),
    )
    # Runs are taken apart last, or Spark would work out the other columns once for each of them.
    return read.select("*", F.posexplode("runs").alias("offset", "run")).drop("runs").distinct()


def _slots(run: Column) -> list[Column]:
    """Two places among the marks, from different bits of a run's hash."""
    half = SLOTS // 2
    return [F.pmod(run, F.lit(half)).cast("int"), (F.pmod(F.shiftright(run, 20), F.lit(half)) + half).cast("int")]


def _marks(places: DataFrame) -> Column:
    """One byte per slot, 1 where a template has such a run; of fixed size, so more templates only let more runs through to the join."""
    marks = bytearray(SLOTS)
    for row in places.select(F.explode(F.array(*_slots(F.col("run")))).alias("slot")).distinct().collect():
        marks[row["slot"]] = 1
    return F.lit(bytes(marks))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, share: float = 0.7) -> DataFrame:
    """``doc_id, n_words, places`` (starts of phrases found word for word), ``base_labels, labels, score, spans`` of each row.

    ``templates`` has the columns of :func:`license_templates`, which is used if
    it is missing; texts of fewer than four words can only be phrases, of two
    words or more.  A notice or text counts if at least ``share`` of its words
    are found in a span and at least ``share`` of the span's words are its own.
    ``score`` is the largest share of a template seen; ``spans`` are ``label,
    start, stop`` in words of all that counts.

    A NULL text has no words, an empty table gives an empty result, and repeated
    rows are scanned each on its own.  Columns other than ``doc_id`` and
    ``text`` are ignored, whatever their names.
    """
    spark, path, runs_path = docs.sparkSession, work_dir(docs.sparkSession, "license-votes"), work_dir(docs.sparkSession, "license-runs")
    _template_places(license_templates(spark) if templates is None else templates).write.parquet(runs_path)
    places = spark.read.parquet(runs_path)  # stored, so that Spark knows their size when it joins them
    marks = _marks(places)

    def hits(runs: str) -> Column:
        wanted = lambda run: reduce(and_, [F.substring(marks, slot + 1, F.lit(1)) == F.lit(b"\1") for slot in _slots(run)])
        return F.filter(F.transform(runs, lambda run, i: F.when(wanted(run), F.struct(i.alias("place"), run.alias("run")))), lambda h: h.isNotNull())

    told = F.filter(F.transform("words", lambda w, i: F.when(w.rlike(TELLING), F.struct(i.alias("place"), F.ltrim(w, F.lit("v")).alias("word")))), lambda t: t.isNotNull())
    read = _with_runs(docs.select("doc_id", "text")).withColumn("hits", F.concat(hits("pairs"), hits("fours")))
    read.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "hits", F.when(F.size("hits") > 0, told).alias("told"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(path)
    found = spark.read.parquet(path)  # row numbers hold once they are stored

    votes = found.select("row", F.explode("hits").alias("h")).select("row", "h.place", "h.run").join(places, "run")
    template = ["row", "template", "label", "kind", "width", "length", "telling"]
    diagonals = votes.groupBy(*template, (F.col("place") - F.col("offset")).alias("start")).agg(F.collect_set("offset").alias("seen"))
    # Neighbouring diagonals are one group; the longer the template, the more words may be put in or left out at a place.
    along = Window.partitionBy("row", "template").orderBy("start")
    apart = F.when(F.col("kind") == "phrase", 0).otherwise(2 + F.floor(F.col("length") / 20))
    begins = F.coalesce(F.col("start") - F.lag("start").over(along) > apart, F.lit(True)).cast("int")
    grouped = diagonals.withColumn("begins", begins).withColumn("group", F.sum("begins").over(along))
    first, last = F.struct(F.array_min("seen").alias("at"), "start"), F.struct(F.array_max("seen").alias("at"), "start")
    merged = grouped.groupBy(*template, "group").agg(
        F.flatten(F.collect_list("seen")).alias("seen"), F.min(first).alias("first"), F.max(last).alias("last"),
        F.min(F.array_min("seen") + F.col("start")).alias("begin"), F.max(F.array_max("seen") + F.col("start") + F.col("width")).alias("end"),
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("seen", lambda at: F.sequence(at, at + F.col("width") - 1)))))
    judged = merged.withColumn("own", covered).withColumn("share", F.col("own") / F.col("length"))
    best = judged.groupBy("row").agg(F.max("share").alias("score"))

    phrases = judged.where("kind = 'phrase' AND share = 1").select("row", "label", "begin", "end", F.lit(True).alias("phrase"))
    likely = judged.where((F.col("kind") != "phrase") & (F.col("share") >= share) & (F.col("own") >= share * (F.col("end") - F.col("begin"))))
    # A notice reaches from where its first word would stand to where its last one would.
    inside = F.filter("told", lambda t: (t["place"] >= F.col("first.start")) & (t["place"] < F.col("last.start") + F.col("length")))
    same = (F.col("kind") == "text") | (F.transform(inside, lambda t: t["word"]) == F.col("telling"))
    longest = Window.partitionBy("row").orderBy("begin", F.desc("end"), F.desc("own"), F.desc("share"), "label", "template")
    around = F.max("end").over(longest.rowsBetween(Window.unboundedPreceding, -1))
    whole = likely.join(found.select("row", "told"), "row").where(same).withColumn("around", around).where("around IS NULL OR around < end")

    spans = phrases.unionByName(whole.select("row", "label", "begin", "end", F.lit(False).alias("phrase")))
    notices = spans.groupBy("row").agg(
        F.collect_list(F.when(F.col("phrase"), F.col("begin"))).alias("places"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.collect_set(F.struct("label", F.col("begin").alias("start"), F.col("end").alias("stop"))).alias("spans"),
    )
    none, no_place = F.array().cast("array<string>"), F.array().cast("array<int>")
    return found.select("row", "doc_id", "n_words").join(best, "row", "left").join(notices, "row", "left").select(
        "doc_id", "n_words", F.coalesce("places", no_place).alias("places"), F.array_sort(F.coalesce("base_labels", none)).alias("base_labels"),
        F.array_sort(F.coalesce("labels", none)).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
        F.array_sort(F.coalesce("spans", F.array().cast("array<struct<label:string,start:int,stop:int>>"))).alias("spans"),
    )


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    found = scan_licenses(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
