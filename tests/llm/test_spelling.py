"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from adtrail.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def brute_force(words: list) -> dict:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if one_apart(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}
    result = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        result[w] = (counts[w], len(near[w]), form.get(w), counts[form[w]] if w in form else None, root)
    return result


def made_up_words(rng: random.Random) -> list[str]:
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abé÷", k=rng.randrange(5, 12)))
        for _ in range(12):
            words += [word] * rng.choice([1, 5, 5, 6, 27, 140, 800])
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "c"]) + word[at + rng.randrange(2):]
    return words


@pytest.mark.parametrize("block", [200_000, 60])
def test_variants_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_CHARACTERS", block)
    words = made_up_words(random.Random(8)) + [None, "", "short"] * 6 + ["x" * 9000] * 30 + [
        "x" * 4000 + "y" + "x" * 4999] * 5
    table = spark.createDataFrame([(w, 0) for w in words], "word string, n int")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(table).collect()}
    assert got == brute_force(words)


def test_words_of_texts(spark):
    texts = [None, "", "short ÀÉÎÕÜß-Straßenbahn÷x COLOURED colours", "a" * 70_000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = [(r.doc_id, r.word) for r in spelling.words_of(docs).collect()]
    assert sorted(got) == [(2, "coloured"), (2, "colours"), (2, "straßenbahn÷x"), (2, "ÀÉÎÕÜß"), (3, "a" * 70_000)]


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
