"""Language, quality and licence models on the stored tables and on odd rows."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from adtrail.llm import language, licences, quality

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark):
    truth = spark.read.parquet(f"{TABLES}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, TABLES).filter("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate([
        ("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "en"),
        ("", None), ("12 + 3!", "de"), ("a", None), ("der " * 50_000, None), ("\u00bd 10 \u00b2", "en")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = [r.lang_pred for r in
           language.identify(docs, language.fit(docs)).orderBy("doc_id").collect()]
    assert got[:5] == ["en", "de", "und", "und", "und"] and got[6:] == ["de", "und"]
    nothing = language.fit(docs.filter("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_quality_keeps_good_and_rejects_bad(spark):
    labels = spark.read.parquet(f"{TABLES}/labels.parquet")
    rates = {r[0]: r[1] for r in quality.document_quality(spark, TABLES).join(labels, "doc_id")
             .groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.2


def test_model_probabilities_add_up(spark):
    text = "the cat sat on the mat, the rat sat too"
    counts = quality.count_sequences(spark.createDataFrame([(text,)], "text string"))
    before, _ = quality.sequences([text, "unlike"])
    last = [ord(c) + 1 for c in sorted(set(text)) + ["?"]]  # one stands for all unseen characters
    wanted = spark.createDataFrame([(int(b), c) for b in set(before) for c in last], "before long, last long")
    chances = (quality.kneser_ney(counts, wanted).groupBy("before")
               .agg(F.sum(F.pow(F.lit(2.0), -F.col("bits"))).alias("sum"), F.count("*").alias("n")).collect())
    assert len(chances) == len(set(before)) and {r.n for r in chances} == {len(last)}
    assert max(abs(r["sum"] - 1) for r in chances) < 1e-9


def bits_by_hand(trained: list[str], text: str) -> float:
    """The surprise of ``text`` after ``trained``, by the textbook's formula."""
    def grams(t: str) -> list[str]:
        return [("^^^" + t)[i:i + 4] for i in range(len(t))]

    levels = {4: Counter(g for t in trained for g in grams(t))}
    for size in (3, 2, 1):
        levels[size] = Counter(g[1:] for g in levels[size + 1])

    def chance(gram: str) -> float:
        if not gram:
            return 1 / (len(levels[1]) + 1)
        level = levels[len(gram)]
        n1, n2, n3, n4 = (sum(n == i for n in level.values()) for i in (1, 2, 3, 4))
        less = [0.5, 0.75, 0.9]
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            less = [min(max(1 - 2 * y * n2 / n1, 0.1), 0.95), min(max(2 - 3 * y * n3 / n2, 0.1), 1.9),
                    min(max(3 - 4 * y * n4 / n3, 0.1), 2.9)]
        after = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        n = level[gram]
        own = n - less[min(n, 3) - 1] if n else 0
        return (own + sum(less[min(n, 3) - 1] for n in after) * chance(gram[1:])) / sum(after)

    return -sum(math.log2(chance(g)) for g in grams(text))


def test_surprise_is_that_of_the_characters_themselves(spark):
    trained = ["été, élève, été", "the cat sat on the mat; THE RAT SAT TOO", "aaaa aaab 1234 1235", "x"]
    texts = [*trained, "ètè, èlèvè", "The hat", "\0\0a", "日本 😀", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("x"))
    got = {r.doc_id: r for r in quality.surprise(docs, quality.count_sequences(docs.filter("doc_id < 4"))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].characters == len(text or "")
        assert abs(got[i].bits - bits_by_hand(trained, text or "")) < 1e-6


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "some text", None)],
                                 "doc_id long, text string, lang string")
    got = quality.assess(docs, docs.filter("false")).orderBy("doc_id").collect()
    assert [r.keep for r in got] == [False, False, True]


def test_licences(spark):
    lines = ["Plain words here.\nReleased under the MIT License.", "All rights reserved.", None, "",
             "He renewed his fishing license.", "words " * 30_000 + "\nLicensed under CC BY-NC 4.0."]
    filler = [f"Ordinary sentence number {i} about the weather." for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(lines + filler)), "doc_id long, text string")
    got = {(r.doc_id, r.paragraph): r.family for r in licences.find_licences(docs).collect()}
    assert got == {(0, 1): "mit", (1, 0): "reserved", (4, 0): "unknown", (5, 1): "cc-by-nc"}


def test_wrapped_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           'of this software and associated documentation files (the "Software"), to deal\n'
           "in the Software without restriction, including without limitation the rights")
    gpl = ("/*\n * This program is free software: you can redistribute it and/or modify\n"
           " * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n"
           " * (at your option) any later version.\n */")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    weather = "Ordinary words about the weather and the long way home. " * 20
    texts = [mit, gpl, bsd, weather + mit.replace("\n", " ") + " " + weather,
             "All rights reserved.\nHe renewed his fishing license.", "This work\n\nis under a license."]
    filler = [f"Ordinary sentence number {i} about the weather." for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts + filler)), "doc_id long, text string")
    found = licences.find_licences(docs).collect()
    got = {i: {r.family for r in found if r.doc_id == i} - {"unknown"} for i in range(len(texts))}
    assert got == {0: {"mit"}, 1: {"gpl"}, 2: {"bsd"}, 3: {"mit"}, 4: {"reserved"}, 5: set()}
    assert {r.paragraph: r.family for r in found if r.doc_id == 4} == {0: "reserved", 1: "unknown"}


def test_every_notice_has_a_licence_word(spark):
    notices = spark.createDataFrame(licences.NOTICES, "family string, notice string")
    assert notices.filter(~F.col("notice").rlike(licences.LICENCE_WORDS)).count() == 0


def test_licence_threshold_comes_from_all_paragraphs(spark, monkeypatch):
    monkeypatch.setattr(licences, "ORDINARY_PARAGRAPHS", 5)
    lines = [f"Ordinary sentence number {i} about the weather." for i in range(200)]
    lines += [f"Released under the MIT bridge, part {i}." for i in range(20)]
    ordinary = licences.ordinary_paragraphs(spark.createDataFrame([("\n".join(lines),)], "text string"))
    model = licences.LicenceModel(ordinary)
    best = [r.best for r in model.score(ordinary).collect()]
    assert len(best) == 220 and model.threshold > 0.5
    assert sum(b > model.threshold for b in best) <= 0.02 * len(best)
