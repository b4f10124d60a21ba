"""The near-duplicate join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from adtrail.llm import near_duplicates as module
from adtrail.llm.near_duplicates import (BANDS, common_shingles, indexed_segments, near_duplicates,
                                         scanned, size_bands)


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    sets = {d: shingles(t) for d, t in docs}
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "One", "one", "a b", "A  B\n"]
    for size in (4, 5, 6, 8, 9, 10, 12, 15, 20, 30, 45, 80, 200, 500) * 3:
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5, 9):
            copy = list(base)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], ["new"], [copy[at], "more"]]) or copy[at:at + 1]
            texts.append(" ".join(copy))
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert got == brute_force(docs)


def test_every_link_is_counted(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_CLASSES", 15)
    rng = random.Random(3)
    texts = []
    for group in range(3):  # the last group's classes fill several blocks
        base = [f"g{group}w{i}" for i in range(60)]
        for copy in range((4, 9, 50)[group]):
            edited = list(base)
            for _ in range(copy % 3):
                edited[rng.randrange(60)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(edited))
    sets = {frozenset(shingles(t)) for t in texts}
    links = {s: sum(s != o and 100 * len(s & o) >= 80 * len(s | o) for o in sets) for s in sets}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in near_duplicates(docs).collect()}
    assert got == {d: links[frozenset(shingles(t))] for d, t in enumerate(texts)}
    assert max(got.values()) > 15


def test_unrelated_texts_do_not_meet(spark):
    rng = random.Random(9)
    # Every text has its own words, but about half of each is one of a few common passages.
    passages = [" ".join(f"p{j}x{i}" for i in range(80)) for j in range(3)]
    texts = [(" ".join(f"t{d}w{i}" for i in range(rng.randrange(60, 110))) + " " + passages[d % 3],)
             for d in range(3000)]
    for size in (1500, 3000):
        docs = spark.createDataFrame(texts[:size], "text string").withColumn("doc_id", F.lit(1))
        counts = scanned(docs).filter("shingle is not null").select("shingle", "n")
        rows = indexed_segments(docs, common_shingles(counts))
        assert rows.count() < 0.3 * size


def test_bands_fit_their_number():
    bands = size_bands()
    assert len(bands) <= BANDS
    assert all(b.shared >= 1 and b.one_less or b.segments >= b.apart + b.shared for b in bands)


def test_empty_table_and_null_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f")], schema))
    assert sorted((r.doc_id or 0, r.component_id) for r in rows.collect()) == [(0, 3), (3, 3)]
