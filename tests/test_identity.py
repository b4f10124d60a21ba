"""Identity resolution: device ids, components and the profiles built on them."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from adtrail.operators import audiences, joins
from adtrail.operators import identity as I
from adtrail.operators import profiles as P
from tests.helpers import make_log


def _components(spark, edges, vertices=None):
    e = spark.createDataFrame(edges, "src string, dst string")
    ids = sorted({x for pair in edges for x in pair} | set(vertices or []))
    v = spark.createDataFrame([(x,) for x in ids], "id string")
    return {r.id: r.component for r in I.connected_components(v, e).collect()}


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_six_vertex_graph(spark):
    pairs = [(6, 5), (1, 3), (5, 3), (2, 4), (4, 6), (2, 6)]
    got = _components(spark, [(str(a), str(b)) for a, b in pairs])
    assert got == {str(i): "1" for i in range(1, 7)}


def test_isolated_and_self_loop_vertices(spark):
    got = _components(spark, [("b", "b"), ("c", "d")], vertices=["a"])
    assert got == {"a": "a", "b": "b", "c": "c", "d": "c"}


def test_long_chain(spark):
    rnd = random.Random(7)
    ids = [f"v{i:04d}" for i in range(1000)]
    rnd.shuffle(ids)
    edges = list(zip(ids, ids[1:]))
    got = _components(spark, edges)
    assert set(got.values()) == {min(ids)} and len(got) == 1000


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    rnd = random.Random(seed)
    vertices = [f"n{i}" for i in range(300)]
    edges = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(200)]
    # A hub shared by many vertices, as a placeholder id would be.
    edges += [("HUB", v) for v in rnd.sample(vertices, 60)]
    got = _components(spark, edges, vertices)
    assert got == _union_find(edges, vertices + ["HUB"])


def test_components_do_not_depend_on_partitioning(spark):
    rnd = random.Random(11)
    vertices = [f"p{i}" for i in range(200)]
    edges = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(250)]
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    one = {tuple(r) for r in I.connected_components(v.coalesce(1), e.coalesce(1)).collect()}
    many = {tuple(r) for r in I.connected_components(v.repartition(7), e.repartition(13)).collect()}
    assert one == many


# Five rows made up for the test: two devices sharing a MAC in two spellings, and an
# android id equal to the first device's imei.
FIVE_ROWS = [
    {"sessionid": "r1", "imei": "a", "mac": "m"},
    {"sessionid": "r2", "mac": "M", "idfa": "f"},
    {"sessionid": "r3", "idfa": "f"},
    {"sessionid": "r4", "androidid": "a"},
    {"sessionid": "r5"},
]


def test_primary_and_typed_ids(spark):
    log = make_log(spark, FIVE_ROWS)
    got = {r.sessionid: r.user_id for r in P.with_primary_id(log).collect()}
    assert got == {"r1": "IM:a", "r2": "IM:M", "r3": "IM:f", "r4": "IM:a", "r5": "未知"}
    ids = {r.sessionid: r.ids for r in I.with_all_ids(log).collect()}
    assert ids["r1"] == ["IM:A", "MC:M"] and ids["r2"] == ["DF:F", "MC:M"]
    assert ids["r5"] == []


def test_device_and_unified_profiles(spark):
    log = make_log(spark, FIVE_ROWS)
    apps = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    cells = spark.createDataFrame([], "geohash string, areas string")
    device = P.device_profiles(log, apps, stop, cells)
    assert {r.user_id for r in device.collect()} == {"IM:a", "IM:M", "IM:f"}
    unified = P.unified_profiles(log, apps, stop, cells).collect()
    assert {r.user_id: r.ids for r in unified} == {"DF:F": ["DF:F", "IM:A", "MC:M"],
                                                   "AD:A": ["AD:A"]}
    unified_weight = sum(sum(r.tags.values()) for r in unified)
    assert unified_weight == device.agg(F.sum("weight")).first()[0]


def test_hash_colliding_ids_stay_apart(spark):
    # Two ids whose 32-bit string hashes are equal.
    log = make_log(spark, [{"imei": "866263881144450"}, {"imei": "863815884093137"}])
    comps = I.log_components(log).collect()
    assert sorted(r.component for r in comps) == ["IM:863815884093137", "IM:866263881144450"]


def test_ignored_placeholder_ids_link_nobody(spark):
    # Two devices made up for the test that share only a placeholder MAC.
    rows = [{"imei": "a1", "mac": "02:00:00:00:00:00"}, {"imei": "b2", "mac": "02:00:00:00:00:00"},
            {"mac": "02:00:00:00:00:00"}]
    log = make_log(spark, rows)
    assert len({r.component for r in I.log_components(log).collect()}) == 1
    ignore = ["MC:02:00:00:00:00:00"]
    got = {r.id: r.component for r in I.log_components(log, ignore=ignore).collect()}
    assert got == {"IM:A1": "IM:A1", "IM:B2": "IM:B2"}
    apps = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    cells = spark.createDataFrame([], "geohash string, areas string")
    people = P.unified_profiles(log, apps, stop, cells, ignore=ignore).collect()
    assert sorted(r.ids for r in people) == [["IM:A1"], ["IM:B2"]]


def test_a_hub_does_not_gather_its_edges(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    monkeypatch.setattr(joins, "HOT_SHARE", 20)
    edges = [("hub", f"x{i}") for i in range(900)] + [(f"x{i}", f"y{i}") for i in range(300)]
    vertices = {v for e in edges for v in e}
    assert _components(spark, edges) == _union_find(edges, vertices)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.createDataFrame([(*e, 1) for e in edges], "u string, v string, w int").repartition(8)
        least = rows.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        placed = joins.spread_join(rows, least.drop("n"), "u", least, len(edges)).withColumn(
            "task", F.spark_partition_id())
        per_task = {r["task"]: r["count"] for r in placed.groupBy("task").count().collect()}
        assert sum(per_task.values()) == len(edges) and max(per_task.values()) < 200
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_shared_ids(spark):
    # Made-up ids: one mac is seen with two phones, one of them in two spellings.
    log = make_log(spark, [{"imei": "a1", "mac": "m"}, {"imei": "A1", "mac": "M"}, {"imei": "b2", "mac": "m"},
                           {"imei": "b2", "idfa": "d"}, {"imei": "b2", "idfa": "d"}, {"openudid": "o"}])
    assert [tuple(r) for r in I.shared_ids(log).collect()] == [("MC:M", "IM", 2)]


def test_reach_and_frequency(spark):
    rows = [("p", 1, "s1", 2, 1), ("p", 1, "s1", 2, 1), ("p", 1, "s2", 2, 1), ("p", 1, "s9", 3, 1),
            ("q", 1, "s3", 2, 1), ("q", 1, "s4", 2, 0), ("r", 1, "s5", 3, 1), ("p", 0, "s6", 2, 1),
            ("q", 2, "s7", 2, None), ("r", 2, "s8", 2, 1)]
    events = spark.createDataFrame(
        rows, "user_id string, adorderid int, sessionid string, requestmode int, iseffective int")
    got = sorted(tuple(r) for r in audiences.reach_frequency(events).collect())
    assert got == [(1, 1, 1, 0), (1, 2, 1, 1), (2, 1, 1, 0)]


@pytest.mark.parametrize("hot_rows", [1_000_000, 1])
def test_lookalikes_match_brute_force(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(joins, "HOT_ROWS", hot_rows)
    rnd = random.Random(6)
    carried = {f"p{i}": {"all"} | {f"t{rnd.randrange(9)}" for _ in range(i % 4)} for i in range(60)}
    carried["none"] = set()
    clickers = {f"p{i}" for i in range(0, 60, 7)}
    others = set(carried) - clickers

    def share(tag, group):
        return math.log((sum(tag in carried[p] for p in group) + 1) / (len(group) + 2))

    expected = {p: sum(share(t, clickers) - share(t, others) for t in carried[p]) for p in others}
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = audiences.lookalikes(
        frame([(p,) for p in carried] * 2, "user_id string"),
        frame([(p, t, 3) for p, ts in carried.items() for t in ts], "user_id string, tag string, weight int"),
        frame([(p,) for p in clickers] * 2, "user_id string"))
    assert {r.user_id: r.score for r in got.collect()} == pytest.approx(expected)


def test_lifetime_profiles_follow_a_person_across_days(spark):
    log = make_log(spark, [{"imei": "i2", "mac": "m1", "client": 1}])
    # Made-up profiles: the same person under another key, a stranger, and one of a later day.
    history = spark.createDataFrame(
        [("IM:I1", "2026-12-01", "(t,2),(IM:I1,0),(MC:M1,0)"), ("IM:I1", "2026-12-01", "(t,2),(IM:I1,0),(MC:M1,0)"),
         ("IM:I9", "2026-12-02", "(IM:I9,0)"), ("IM:I2", "2026-12-08", "(late,5),(IM:I2,0)")],
        "rowkey string, dt string, tags string")
    apps = spark.createDataFrame([], "appid string, appname string")
    words, cells = spark.createDataFrame([], "word string"), spark.createDataFrame([], "geohash string, areas string")
    got = {r.user_id: r for r in P.lifetime_profiles(log, apps, words, cells, history, "2026-12-08").collect()}
    today = {r.tag: r.weight for r in P.first_id_tags(log, apps, words, cells).collect()}
    assert got["IM:I1"].ids == ["IM:I1", "IM:I2", "MC:M1"] and got["IM:I1"].tags == today | {"t": 2}
    assert got["IM:I1"].last_dt == "2026-12-08"
    assert (got["IM:I9"].tags, got["IM:I9"].last_dt) == ({}, "2026-12-02") and len(got) == 2
