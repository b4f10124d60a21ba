"""Neighbours, secrets, hosts and fingerprints against plain versions.  All secrets are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from adtrail.llm import fingerprints, hosts, neighbours, secret_scan


def test_recall_against_brute_force(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")
    table = spark.read.parquet(path)
    rows = table.toPandas()
    units = neighbours.unit_rows(np.stack(rows["embedding"]))
    ids = rows["vec_id"].to_numpy()
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    got, hits, wanted = found.groupby("query_id")["vec_id"].agg(set), 0, 0
    for i in np.flatnonzero(ids % 50 == 0):
        scores = np.where(ids == ids[i], -2, units @ units[i])
        best = set(ids[np.lexsort((ids, -scores))[:5]])
        hits, wanted = hits + len(best & got[ids[i]]), wanted + 5
    assert hits / wanted >= 0.9


def test_neighbours_of_odd_vectors(spark):
    vectors = [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], None, [0.0, 0.0], [float("nan"), 1.0], [None, 1.0],
               [1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (7, 1.0), (2, 0.0)]
    assert neighbours.nearest(table.filter("false"), F.lit(True)).count() == 0


def test_equal_vectors_rank_by_id_and_repeated_rows_count_once(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(37).tolist()) for i in range(1500)]
    same = [11, 402, 403, 777, 1204, 1499]
    for i in same:
        rows[i] = (i, rows[11][1])
    rows[0] = (0, [x + 0.01 for x in rows[11][1]])
    table = spark.createDataFrame(rows + [rows[0], rows[402], rows[402]], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == list(enumerate(same[:5], 1))
    assert len({r.score for r in got}) == 1


def test_scan_keeps_the_nearest_of_many_lists(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((12_000, 32)).astype(np.float32)  # 60 lists, of which 42 are searched
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    units, hits = neighbours.unit_rows(vectors), 0
    for i, part in found.groupby("query_id"):
        scores = units @ units[i]
        scores[i] = -2
        hits += len(set(np.argsort(-scores)[:5]) & set(part["vec_id"]))
    assert len(found) == 5 * 240 and hits / len(found) >= 0.9


def test_secret_spans(spark):
    texts = [None, "", "token: short", 'é😀 API_KEY = "abcdefgh12"', "AKIA" + "Z" * 12 + " AKIAX",
             "x " * 40_000 + "0123456789abcdef" * 2, "token:secret:abcdefghijk", "ghp_" + "a1" * 18]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(docs).collect():
        expected = []
        for order, rule in enumerate(secret_scan.RULES):
            expected += [(m.start(), order, m.end(), rule.kind)
                         for m in re.finditer(rule.pattern, row.text or "", re.ASCII)
                         if len(m[rule.group]) >= rule.least]
        assert [tuple(s) for s in row.secrets or []] == sorted(expected)


def test_masking(spark):
    docs = spark.createDataFrame([(1, "a token=abcdefgh1 b"), (2, "none")], "doc_id long, text string")
    found = secret_scan.find_secrets(docs).orderBy("doc_id")
    got = [r[0] for r in found.select(secret_scan.masked(F.col("text"), F.col("secrets"))).collect()]
    assert got == ["a [secret] b", "none"]


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: random base64 between the lines that mark a key.
    rnd = random.Random(7)
    lines = ["".join(rnd.choices("ABCDEFghijkl0123456789+/", k=64)) for _ in range(25)] + ["Zm9vYmFy=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(lines)
    locked = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n" + body
    cases = [(f"a\n{begin}\n{body}\n{end}\nb - c", "a\n[secret]\nb - c"),
             (f"a\n{begin}\n{locked}\n{end}\nb", "a\n[secret]\nb"),
             (f'"{begin}\\n' + "\\n".join(lines) + f'\\n{end}\\n"', '"[secret]\\n"'),
             (f"a\n{begin}\n{body}\n\nThe key ends here.", "a\n[secret]\n\nThe key ends here."),
             (f"{begin}\n{locked}", "[secret]"),
             (f"{begin}\n{body}\nno end - \n{begin}\n{body}\n{end}.", "[secret]\nno end - \n[secret]."),
             (begin + f"\n{lines[0]}" * 50_000 + "\nSome words.", "[secret]\nSome words."),
             (begin + "\n- x" * 50_000, "[secret]" + "\n- x" * 50_000)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = secret_scan.find_secrets(docs).orderBy("doc_id")
    got = [r[0] for r in found.select(secret_scan.masked(F.col("text"), F.col("secrets"))).collect()]
    assert got == [masked for _, masked in cases]


def test_page_rules_and_link_graph(spark):
    link = '<a href="http://{}/x">'.format
    pages = [(1, "http://a.example.ORG/es/1?q", None), (2, "https://example.org/es/2", ""),
             (3, "http://bad.com/de/1", link("elsewhere.net")), (4, "http://friend.net/", link("bad.com")),
             (5, "http://good.com/fr/", link("liked.net")), (6, "http://liked.net", link("good.com")),
             (7, None, None), (8, "no scheme", None), (9, "http://example.org", None)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[3][2:] == ("com/de/", "block") and got[5][2:] == ("com/fr/", "allow")
    assert got[4][2:] == (None, "block"), "it links to a blocked host"
    assert got[6][2:] == (None, "allow")
    assert got[9] == ("example.org", "", None, "block"), "its only ruled page is blocked"
    assert got[7] == got[8] == ("", "", None, "allow")


def test_sketches_recover_differences(spark):
    rnd = random.Random(3)
    key = lambda: rnd.getrandbits(64) - 2**63
    rows = []
    for shared, left, right in [(0, 0, 0), (5, 0, 0), (300, 3, 2), (0, 1, 0), (7, 40, 0), (20, 30, 400)]:
        both = [key() for _ in range(shared)]
        rows.append((both + [key() for _ in range(left)], [key() for _ in range(right)] + both))
    sets = spark.createDataFrame(rows, "one array<bigint>, other array<bigint>")
    for row in sets.withColumn("found", fingerprints.difference(F.col("one"), F.col("other"))).collect():
        one, other = set(row.one), set(row.other)
        assert sorted(row.found.added) == sorted(one - other)
        assert sorted(row.found.taken) == sorted(other - one)


def test_fingerprints_of_edited_texts(spark):
    texts = [None, "", "One. Two. Three. Four.", "One. Two. Three. Four.", "\u00e9\U0001f600" * 5,
             "".join(f"Passage {i} of a long text. " for i in range(2000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.compare_edited(fingerprints.with_next(docs, 3)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + (texts[i - 1] or "")[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[2].fingerprint == got[3].fingerprint != got[5].fingerprint
    assert (got[3].near_next, got[1].near_next, got[2].near_next) == (1, 1, 0)
    assert 0.3 < got[5].near_edited < 0.7


def test_next_documents(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(0, 90, 3)] + [(91, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.next for r in fingerprints.with_next(docs, 5).collect()}
    ids = sorted(got)
    assert got == {d: ("" if ids[i - 1] == 91 else f"t{ids[i - 1]}") for i, d in enumerate(ids)}
