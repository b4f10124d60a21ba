"""Mixes of sources: targets, fitted budgets and whole documents."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest

from adtrail.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def shared_out(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets by sharing out the excess of full sources again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, dict(weight)
    while left:
        share = (sum(sizes.values()) - sum(full.values())) / sum(left.values())
        over = {s: most * sizes[s] for s in left if share * weight[s] > most * sizes[s]}
        if not over:
            break
        full |= over
        left = {s: w for s, w in left.items() if s not in over}
    return full | {s: share * w for s, w in left.items()}


def check_mix(rows: list, docs: list) -> None:
    sizes = Counter()
    for _, text, source, *_ in docs:
        sizes[source] += len((text or "").split())
    wanted = shared_out(sizes)
    assert sum(r.size for r in rows) == sum(sizes.values()) and len(rows) == len(docs)
    taken, source_of = Counter(), {d[0]: d[2] for d in docs}
    for r in rows:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(wanted[source])
        assert r.taken == 0 if not r.size else r.taken % r.size == 0 and r.taken <= 3 * r.size
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= 1, (source, taken[source], target)


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    docs = [(i, "w " * rng.randrange(1, 60), rng.choice("aaaaabcd"), "x") for i in range(800)]
    docs += [(1000, None, "a", "x"), (1001, "", "e", "x"), (1002, " \n ", None, "x")]
    docs += [(1003 + i, "one two " * 5 + "three " * i, None, "x") for i in range(12)]
    table = spark.createDataFrame(docs, SCHEMA)
    rows = mixing.mix(table).collect()
    check_mix(rows, docs)
    assert sorted(rows) == sorted(mixing.mix(table.repartition(5)).collect()), "reruns agree"


def test_slices_of_a_common_size(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_SLICE", 50)
    docs = [(i, "four words of text", "a" if i % 3 else "b", "") for i in range(600)]
    docs += [(1000 + i, "one", "b", "") for i in range(9)]
    check_mix(mixing.mix(spark.createDataFrame(docs, SCHEMA)).collect(), docs)


def test_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = mixing.document_mix(spark, folder).collect()
    assert {r.doc_id for r in rows} == {d[0] for d in docs}
    wanted = {r.target for r in rows}
    assert abs(sum(r.taken for r in rows) - sum(r.size for r in rows)) < 0.02 * sum(r.size for r in rows)
    assert len(wanted) > 1


def test_repeated_rows_and_empty_tables(spark):
    docs = [(None, "a b c", "x", "")] * 3 + [(5, "a b", "x", ""), (5, "a b c d", "y", "")]
    rows = mixing.mix(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(rows) == 5 and all(r.taken <= 3 * r.size for r in rows)
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sums_are_the_nearest():
    rng = np.random.default_rng(1)
    for _ in range(200):
        sizes = np.unique(rng.integers(0, 40, 4))
        counts = rng.integers(0, 4, len(sizes))
        wanted = int(rng.integers(0, 120))
        taken = mixing.nearest_sum(sizes, counts, wanted)
        assert (taken <= counts).all() and (taken >= 0).all()
        best = min(abs(int(np.dot(sizes, c)) - wanted)
                   for c in itertools.product(*[range(n + 1) for n in counts]))
        assert abs(int(sizes @ taken) - wanted) == best


def test_large_budgets_spread_over_all_sizes():
    sizes, counts = np.arange(1, 500), np.full(499, 1000)
    wanted = int(sizes @ counts) // 4
    taken = mixing.choose_sizes(sizes, counts, wanted, fitted=1000)
    assert int(sizes @ taken) == wanted and (taken[50:] > 200).all() and (taken[50:] < 300).all()
