"""Finding licence notices in texts.

A logistic regression over hashed words and word pairs, trained on well-known notices and on
ordinary paragraphs, names the licence family of a paragraph.  Its probability must be above a
threshold calibrated on all ordinary paragraphs that it was not fitted on, or the paragraph is
unknown.  A prediction counts only if the paragraph also holds most of a notice of that family.

Each line with a licence word is reported, as no notice is without one.  Notices are often wrapped
or stand in comments, so a line that is no notice by itself is read together with lines around it,
without comment marks and up to the next blank line.  Long lines are cut into pieces that are
treated alike, each reported with its line's number.

Null and empty texts have no notices.  Repeated paragraphs are each reported at their own place;
rows whose id repeats stay separate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.common import table

UNKNOWN = "unknown"
# Notices by family, in the words their licences ask for or that are in common use.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT license."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use "
                   "this file except in compliance with the License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("bsd", "Licensed under the BSD 3-Clause License."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                 "International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                 "International License."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
    ("reserved", "All rights reserved."),
    ("reserved", "Copyright. All rights reserved."),
)
# Every notice has one of these.
LICENCE_WORDS = r"(?i)licen[cs]e|rights\s+reserved|hereby\s+granted|redistribut|public\s+domain"
# A line's part of them, where the line ends within.
LICENCE_LINE = LICENCE_WORDS + r"|\b(?:rights|hereby|public)\W*$"
# Sentences with licence words that grant nothing.
ORDINARY = ("She lost her driving license last year.", "The license plate was hard to read.",
            "He was granted a license to sell wine.", "The museum redistributes its income.",
            "Seats are reserved for members, and rights differ.", "The road is in the public domain.")
FEATURES = 1 << 12
# Ordinary paragraphs to train on, about; all others calibrate the threshold.
ORDINARY_PARAGRAPHS = 1000
FALSE_ALARMS = 0.01
LIKENESS = 0.8
COMMENT_MARKS = r"^\s*(?:(?://+|/?\*+|#+|;+|--+|%+|>+|<!--|\.\.)(?=\s|$)\s*)?|\s*(?:\*/|-->)?\s*$"
# Lines of more characters than any notice has are cut into pieces of PIECE at most.
LONG_LINE, PIECE = 240, 80
# The longest notice covers as many lines if they have 40 characters.
TOGETHER = 6


def terms(text: Column) -> Column:
    """The distinct lower-case words and word pairs of ``text``."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}.+-]*[\p{L}\p{N}]"), F.lit(0))
    return F.aggregate(F.array(words), F.array().cast("array<string>"), lambda _, w: F.array_distinct(
        F.concat(w, F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
                               lambda a, b: F.concat_ws(" ", a, b)))))


def pieces(line: Column) -> Column:
    """``line`` as an array of itself, or of its pieces if it is long."""
    cut = F.regexp_extract_all(line, F.lit(rf"\S.{{0,{PIECE - 1}}}(?!\S)|\S{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.length(line) > LONG_LINE, cut).otherwise(F.array(line))


def ordinary_paragraphs(documents: DataFrame) -> DataFrame:
    """``text`` of all lines, or pieces of long lines, that have words but no licence words."""
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line"))
    return (lines.select(F.explode(pieces(F.col("line"))).alias("text"))
            .filter((F.length("text") > 0) & ~F.col("text").rlike(LICENCE_WORDS)))


def passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, text, before, after)``: the lines, or pieces of long lines, that can
    belong to a notice, each with its neighbours up to a blank line."""
    def numbered(line: Column, number: Column) -> Column:
        return F.transform(pieces(line), lambda part: F.struct(
            number.alias("paragraph"), part.alias("text"),
            F.regexp_replace(part, COMMENT_MARKS, "").alias("plain")))

    def up_to_blank(lines: Column) -> Column:
        blank = F.array_position(lines, "")
        return F.when(blank > 0, F.slice(lines, 1, (blank - 1).cast("int"))).otherwise(lines)

    # A notice's licence words can be parted by a line's end and a comment mark.
    possible = documents.filter(F.col("text").rlike(LICENCE_WORDS.replace(r"\s+", r"[\s\p{Punct}]+")))
    parts = possible.select("doc_id", F.flatten(F.transform(F.split("text", "\n"), numbered)).alias("parts"))
    parts = parts.withColumn("plain", F.col("parts.plain"))
    at, plain, most = F.col("at"), F.col("plain"), TOGETHER - 1
    first = F.greatest(at - most, F.lit(0))
    return (parts.select("doc_id", "plain", F.posexplode("parts").alias("at", "part"))
            .filter(F.col("part.text").rlike(LICENCE_LINE))
            .select("doc_id", "part.paragraph", "part.text", F.col("part.plain").alias("plain"),
                    F.reverse(up_to_blank(F.reverse(F.slice(plain, first + 1, at - first)))).alias("before"),
                    up_to_blank(F.slice(plain, at + 2, most)).alias("after")))


def likeness(notice: Column, words: Column) -> Column:
    """The share of the notice's terms that are among ``words``."""
    return F.size(F.array_intersect(notice, words)) / F.size(notice)


def with_best_reading(lines: DataFrame, notices: DataFrame) -> DataFrame:
    """``lines`` of ``passages`` with ``reading``: the line itself if it holds most of a notice, else
    the fewest lines around it that hold most of one.  The line must add to what the others hold."""
    every = F.broadcast(notices.agg(F.collect_list(terms(F.col("notice"))).alias("every")))
    lines = lines.crossJoin(every).withColumn("own", terms(F.col("plain")))
    alone = F.exists("every", lambda n: likeness(n, F.col("own")) >= LIKENESS)
    before, after = F.col("before"), F.col("after")
    spans = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(a).alias("a"))
                      for b in range(TOGETHER) for a in range(TOGETHER - b) if a + b])
    spans = F.filter(spans, lambda s: (s["b"] <= F.size(before)) & (s["a"] <= F.size(after)))

    def read(span: Column) -> Column:
        left = F.slice(before, F.size(before) - span["b"] + 1, span["b"])
        right = F.slice(after, F.lit(1), span["a"])
        whole = F.concat_ws(" ", left, "plain", right)
        return F.struct(whole.alias("text"), terms(whole).alias("all"),
                        terms(F.concat_ws(" ", left, right)).alias("rest"),
                        (-span["a"] - span["b"]).alias("fewest"))

    def rated(r: Column) -> Column:
        held = F.transform("every", lambda n: F.when(
            likeness(n, r["all"]) > likeness(n, r["rest"]), likeness(n, r["all"])).otherwise(0.0))
        return F.struct(F.array_max(held).alias("held"), r["fewest"].alias("fewest"), r["text"].alias("text"))

    best = F.array_max(F.transform(F.transform(spans, read), rated))
    return (lines.withColumn("best_span", F.when(~alone, best))
            .withColumn("reading", F.when(F.col("best_span.held") >= LIKENESS, F.col("best_span.text"))
                        .otherwise(F.col("plain"))))


class LicenceModel:
    """A fitted classifier with its calibrated threshold."""

    def __init__(self, ordinary: DataFrame):
        """``ordinary`` has ``text``: paragraphs without licence words."""
        spark = ordinary.sparkSession
        self.families = [UNKNOWN, *sorted({family for family, _ in NOTICES})]
        self.notices = spark.createDataFrame(
            [(family, self.families.index(family), text) for family, text in NOTICES],
            "family string, label int, notice string")
        counter = spark.createDataFrame([(0, text) for text in ORDINARY], "label int, text string")
        ordinary = ordinary.select(F.lit(0).alias("label"), "text")
        # Chosen by their text, so none that it is fitted on is also among the others.
        share = min(0.5, ORDINARY_PARAGRAPHS / max(ordinary.count(), 1))
        fitted = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < int(share * (1 << 40))
        examples = (self.notices.select("label", F.col("notice").alias("text")).union(counter)
                    .withColumn("weight", F.lit(20.0))
                    .union(ordinary.filter(fitted).distinct().withColumn("weight", F.lit(1.0)))
                    .withColumn("terms", terms(F.col("text"))))
        self.model = Pipeline(stages=[
            HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50, family="multinomial"),
        ]).fit(examples.coalesce(1).cache())
        rest = self.score(ordinary.filter(~fitted)).agg(
            F.percentile_approx("best", 1 - FALSE_ALARMS)).first()[0]
        self.threshold = max(rest or 0.0, 0.5)

    def score(self, texts: DataFrame) -> DataFrame:
        """``texts`` with ``terms``, the likeliest ``family`` and its probability ``best``."""
        scored = self.model.transform(texts.withColumn("terms", terms(F.col("text"))))
        known = F.slice(vector_to_array("probability"), 2, len(self.families))
        best = F.array_max(known)
        names = F.array(*[F.lit(f) for f in self.families[1:]])
        return scored.select(*texts.columns, "terms", best.alias("best"),
                             F.get(names, (F.array_position(known, best) - 1).cast("int")).alias("family"))


def find_licences(documents: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """``doc_id``, ``paragraph``, ``text``, ``family``, ``probability`` and ``likeness`` of each
    line with licence words; the family is ``unknown`` where no notice was confirmed."""
    model = model or LicenceModel(ordinary_paragraphs(documents))
    read = with_best_reading(passages(documents), model.notices)
    scored = model.score(read.select("doc_id", "paragraph", F.col("text").alias("line"),
                                     F.col("reading").alias("text")))
    # The notices are a constant of this module.
    notices = F.broadcast(model.notices.select("family", terms(F.col("notice")).alias("notice"))
                          .groupBy("family").agg(F.collect_list("notice").alias("notices")))
    alike = F.array_max(F.transform("notices", lambda n: likeness(n, F.col("terms"))))
    sure = (F.col("best") >= model.threshold) & (F.col("likeness") >= LIKENESS)
    return (scored.join(notices, "family").withColumn("likeness", alike)
            .select("doc_id", "paragraph", F.col("line").alias("text"), F.when(sure, F.col("family")).otherwise(UNKNOWN)
                    .alias("family"), F.col("best").alias("probability"), "likeness")
            .filter(F.col("text").rlike(LICENCE_WORDS) | (F.col("family") != UNKNOWN)))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that has licence words, with its licence family."""
    return find_licences(table(spark, tables_dir, "documents"))
