"""Hand cases for each rule: measures, number parsing, taggers, geo cells and replies."""

from __future__ import annotations

import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adtrail.functions.business_areas import business_area_names
from adtrail.functions.geohash import add_geohash, add_log_geohash
from adtrail.functions.parse import lenient_double, lenient_int
from adtrail.operators import geo as geo_operators
from adtrail.operators import reports as R
from adtrail.operators.identity import identity_vertices, log_links
from adtrail.operators.tags import tag_events
from adtrail.schema import MEASURE_COLUMNS
from tests.helpers import make_log

KPI_KEYS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
            "adorderid"]

# (inputs in KPI_KEYS order, funnel measures, exclusive measures), with winprice 2000 and
# adpayment 3000; measures in report order with cost before spend.
KPI_CASES = [
    ((1, 3, 0, 0, 0, 0, 0), (1, 1, 1, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 2, 1, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 1, 0, 0, 0)),
    ((1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((2, 0, 1, 1, 1, 1, 5), (0, 0, 0, 1, 1, 1, 0, 3, 2), (0, 0, 0, 1, 0, 0, 0, 0, 0)),
    ((2, 0, 1, 1, 1, 1, 0), (0, 0, 0, 1, 0, 1, 0, 3, 2), (0, 0, 0, 0, 1, 0, 0, 3, 2)),
    ((3, 0, 1, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 1, 0, 0), (0, 0, 0, 0, 0, 0, 1, 0, 0)),
    # A status flag of 2 is not set.
    ((1, 3, 2, 1, 1, 1, 5), (1, 1, 1, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
]


@pytest.mark.parametrize("inputs,funnel,exclusive", KPI_CASES)
def test_kpi_rules(spark, inputs, funnel, exclusive):
    row = dict(zip(KPI_KEYS, inputs), winprice=2000.0, adpayment=3000.0, cityname="c")
    log = make_log(spark, [row])
    for rules, expected in (("funnel", funnel), ("exclusive", exclusive)):
        got = R.kpi_report(log, ["cityname"], rules).select(*MEASURE_COLUMNS).first()
        assert tuple(got) == tuple(float(x) if i >= 7 else x for i, x in enumerate(expected))


def test_null_flags_count_as_zero(spark):
    log = make_log(spark, [{"requestmode": 1, "processnode": 3}]).withColumn(
        "iseffective", F.lit(None).cast("int")).withColumn("adpayment", F.lit(None).cast("double"))
    got = R.region_report_exclusive(log).first()
    assert (got.raw_requests, got.impressions, got.ad_cost) == (1, 0, 0.0)


INTS = {"": 0, "x": 0, "1.5": 0, " 12": 0, "2147483648": 0, "+7": 7, "007": 7, "-3": -3,
        "12\t": 0}
DOUBLES = {" 12": 12.0, "1e3": 1000.0, "1d": 1.0, "x": 0.0, "inf": 0.0, "nan": 0.0, "": 0.0,
           "Infinity": math.inf, "-Infinity": -math.inf, "1e400": math.inf, "INF": 0.0}


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(k,) for k in INTS], "s string")
    assert {r.s: r.v for r in df.select("s", lenient_int(F.col("s")).alias("v")).collect()} == INTS
    df = spark.createDataFrame([(k,) for k in [*DOUBLES, "NaN"]], "s string")
    got = {r.s: r.v for r in df.select("s", lenient_double(F.col("s")).alias("v")).collect()}
    assert math.isnan(got.pop("NaN"))
    assert got == DOUBLES


def _tags(spark, rows, taggers, **side):
    log = make_log(spark, rows)
    out = tag_events(log, taggers=taggers, **side).collect()
    return sorted((r.tag, r.weight) for r in out)


def test_ad_slot_tags(spark):
    rows = [{"adspacetype": 3}, {"adspacetype": 12}, {"adspacetype": 0, "adspacetypename": "banner"},
            {"adspacetype": 100}]
    assert _tags(spark, rows, ["ad_slot"]) == [("LC03", 1), ("LC100", 1), ("LC12", 1),
                                               ("LNbanner", 1)]


def test_app_tags(spark):
    apps = spark.createDataFrame([("a1", "Known"), ("a2", "")], "appid string, appname string")
    rows = [{"appid": "a1"}, {"appid": "zz"}, {"appid": ""}, {"appid": "a2"},
            {"appid": "a1", "appname": "Own "}]
    assert _tags(spark, rows, ["app"], apps=apps) == [("APP", 1), ("APPKnown", 1),
                                                       ("APPOwn ", 1), ("APP其他", 1)]


def test_fixed_code_tags(spark):
    rows = [{"client": 1, "networkmannername": "Wifi", "ispname": "移动"},
            {"client": 4, "networkmannername": "5G", "ispname": "未知"},
            {"client": 2, "networkmannername": " 4G", "ispname": ""}]
    got = _tags(spark, rows, ["os", "network", "carrier", "channel"])
    assert got == sorted([("1 Android D00010001", 1), ("4 其他 D00010004", 1),
                          ("2 IOS D00010002", 1), ("WIFI D00020001", 1), ("D00010005", 1),
                          ("D00010005", 1), ("移动 D00030001", 1), ("D00030004", 1),
                          ("D00030004", 1), ("CN0", 1), ("CN0", 1), ("CN0", 1)])


def test_keyword_tags(spark):
    # Keywords made up for the test, with a stop word, a repeat and an emoji (two UTF-16 units).
    stop = spark.createDataFrame([("电视剧",), (" abc",)], "word string")
    rows = [{"keywords": "ab|abc|abc|电视剧|12345678|123456789|a😀||abc "}]
    got = _tags(spark, rows, ["keywords"], stop_words=stop)
    counts = {}
    for tag, w in got:
        counts[tag] = counts.get(tag, 0) + w
    assert counts == {"Kabc": 2, "K12345678": 1, "Ka😀": 1, "Kabc ": 1}


def test_region_tags(spark):
    rows = [{"provincename": "北京市", "cityname": "北京市"}, {"provincename": "", "cityname": "x"}]
    assert _tags(spark, rows, ["region"]) == sorted([("ZP北京市", 1), ("ZP北京市", 1), ("ZPx", 1)])


def test_business_area_tags(spark):
    cells = spark.createDataFrame([("wx4fbx", "A,,B"), ("u4pruy", "")], "geohash string, areas string")
    rows = [{"lat": "39.9", "long": "116.4"}, {"lat": "57.64911", "long": "10.40744"},
            {"lat": "x", "long": "y"}]
    assert _tags(spark, rows, ["business_area"], cells=cells) == [("A", 1), ("B", 1)]


def test_tags_and_links_are_exploded_in_generated_code(spark):
    log = make_log(spark, [{"keywords": "alpha|beta", "imei": "a"}])
    side = {"apps": spark.createDataFrame([("x", "X")], "appid string, appname string"),
            "stop_words": spark.createDataFrame([("beta",)], "word string"),
            "cells": spark.createDataFrame([("s00000", "P,,Q")], "geohash string, areas string")}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (tag_events(log, **side), log_links(log), identity_vertices(log)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            explosions = [line for line in plan.splitlines() if "Generate " in line]
            assert explosions and all(re.search(r"\*\(\d+\) Generate", line) for line in explosions)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_geohash_examples(spark):
    pts = [("57.64911", "10.40744", "u4pruy"), ("39.9", "116.4", "wx4fbx"), ("x", "", "s00000"),
           ("90", "180", "zzzzzz"), (" 39.9 ", "116.4", "wx4fbx"), ("91", "0", None),
           ("NaN", "0", None), ("0", "-180.5", None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lat string, long string")
    got = [r.geohash for r in add_log_geohash(df).collect()]
    assert got == [c for _, _, c in pts]


def _bisect(lat, lon, precision):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    ranges, bits, even = [[-180.0, 180.0], [-90.0, 90.0]], [], True
    while len(bits) < 5 * precision:
        r, v = (ranges[0], lon) if even else (ranges[1], lat)
        mid = (r[0] + r[1]) / 2
        bits.append(1 if v >= mid else 0)
        r[0 if v >= mid else 1] = mid
        even = not even
    return "".join(alphabet[int("".join(map(str, bits[i:i + 5])), 2)]
                   for i in range(0, 5 * precision, 5))


@pytest.mark.parametrize("precision", [1, 5, 6, 7, 12])
def test_geohash_matches_bisection(spark, precision):
    import random

    rnd = random.Random(precision)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.g for r in add_geohash(df, F.col("lat"), F.col("lon"), "g", precision).collect()]
    assert got == [_bisect(a, b, precision) for a, b in pts]


REPLIES = [
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},[],3,{"id":1},{"name":"B"}]}}}', ["A", "B"]),
    ('{"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"A"}]}}}', ["A", "A"]),
    ('{"status":"0","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', []),
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', []),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]}}}', []),
    ('{"status":"1","regeocode":{"addressComponent":{}}}', []),
    ('{"status":"1","regeocode":[]}', []),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":5},{"name":"C"}]}}}', ["C"]),
    ('{"status":"1","regeocode":{"addressComponent":{"busin', []),
    # Names of nested objects, items that are text, and replies followed by more text.
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":5,"x":{"name":"N"}},{"name":"D"}]}}}', ["D"]),
    (r'{"status":"1","regeocode":{"addressComponent":{"businessAreas":["{\"name\":\"S\"}",null,{"name":null}]}}}', []),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}} x', []),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}] x', []),
    ('', []),
    (None, []),
]


def test_business_area_names(spark):
    df = spark.createDataFrame([(b,) for b, _ in REPLIES], "body string")
    got = [r.a for r in df.select(business_area_names(F.col("body")).alias("a")).collect()]
    assert got == [a for _, a in REPLIES]


def test_business_area_reply_key_is_a_parameter(spark):
    df = spark.createDataFrame(
        [('{"status":"1","regeocoge":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}',)],
        "body string")
    assert df.select(business_area_names(F.col("body"), "regeocoge")).first()[0] == ["A"]
    assert df.select(business_area_names(F.col("body"))).first()[0] == []


def test_replies_that_repeat_a_key_keep_their_names(spark):
    body = ('{"status":"0","status":"1","regeocode":{"addressComponent":{"businessAreas":'
            '[{"name":"a","name":"b"},{"name":"c","id":1,"id":2}]}}}')
    replies = spark.createDataFrame([("wx4fbx", datetime(2026, 12, 1), body)],
                                    "geohash string, fetched_at timestamp, body string")
    assert geo_operators.extract_business_areas(replies).first()["areas"] == ["b", "c"]
    assert geo_operators.latest_reply_areas(replies).first()["areas"] == "b,c"
