"""Ingest, side tables and sinks: round trips through files and stores."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adtrail.schema import LOG_COLUMNS, N_LOG_FIELDS
from adtrail.sinks import files, stores
from adtrail.sources import dictionaries as D
from adtrail.sources import raw_log as RL


def _line(values: dict) -> str:
    """A raw line whose every field holds a value tied to its position."""
    fields = [str(i) for i in range(N_LOG_FIELDS)]
    for name, v in values.items():
        fields[LOG_COLUMNS.index(name)] = v
    return ",".join(fields)


def test_ingest_keeps_positions_and_types(spark, scratch_dir):
    lines = spark.createDataFrame(
        [(1, "f", 1, _line({"sessionid": "L1"})),
         (2, "f", 2, _line({"sessionid": "L2", "requestmode": " 12", "adprice": " 12",
                            "adpayment": "1e3", "iswin": "+7"})),
         (3, "f", 3, ",".join(["x"] * 84)),
         (4, "f", 4, ""),
         (5, "f", 5, "," * 84),
         (6, "f", 6, _line({"sessionid": "L6"}) + ",extra\r")],
        "line_id long, file string, line_no int, line string")
    out = os.path.join(scratch_dir, "log")
    rows = {r.sessionid: r for r in RL.ingest_to_parquet(lines, out).collect()}
    assert sorted(rows) == ["", "L1", "L2", "L6"]
    first = rows["L1"]
    assert (first.advertisersid, first.adprice, first.mediatype, first.channelid) == (1, 9.0, 84, "83")
    assert rows["L6"].mediatype == 84
    second = rows["L2"]
    assert (second.requestmode, second.adprice, second.adpayment, second.iswin) == (0, 12.0, 1000.0, 7)
    empty = rows[""]
    assert (empty.requestmode, empty.adprice, empty.imei) == (0, 0.0, "")
    rejected = {r.line_id: r.n_fields for r in RL.ingest_rejected_lines(lines).collect()}
    assert rejected == {3: 84, 4: 1}


def test_split_keeps_trailing_fields_and_quotes_split(spark):
    lines = spark.createDataFrame([(1, 'a,"b,c",,\r')], "line_id long, line string")
    assert RL.read_raw_log(lines).first().fields == ["a", '"b', 'c"', "", ""]


def test_app_dictionary(spark):
    # Dictionary lines made up for the test: a byte-order mark, a short line, a comment and a
    # repeated app id whose later line wins.
    lines = spark.createDataFrame([
        (1, "﻿1\tFirst\tcat\tv1\tapp.a"),
        (2, "2\tShort\tcat"),
        (3, "# comment"),
        (4, "3\tOld\tcat\tv1\tapp.b\turl"),
        (5, "4\tNew\tcat\tv2\tapp.b\r"),
        (6, "5\t\tcat\tv1\tapp.c"),
    ], "line_no long, line string")
    got = {r.appid: r.appname for r in D.read_app_dict(lines).collect()}
    assert got == {"app.a": "First", "app.b": "New", "app.c": ""}
    ids = {r.appid: r.appname for r in D.read_app_dict(lines, name_field=0).collect()}
    assert ids["app.a"] == "﻿1"
    conflicts = D.app_dict_conflicts(lines).collect()
    assert [(r.appid, r.n_names, r.kept_name) for r in conflicts] == [("app.b", 2, "New")]


def test_stop_words_are_exact(spark):
    words = spark.createDataFrame([(" x",), ("x ",), ("X",), ("x",), ("x",), ("",), (None,)],
                                  "word string")
    assert sorted(r.word for r in D.read_stopwords(words).collect()) == ["", " x", "X", "x", "x "]


def test_upsert_lookup_replaces_and_keeps(spark):
    current = spark.createDataFrame([("a", "1"), ("b", "2"), ("", "3")],
                                    "lookup_key string, lookup_value string")
    updates = spark.createDataFrame([("b", "20"), ("c", "30")],
                                    "lookup_key string, lookup_value string")
    got = {r.lookup_key: r.lookup_value for r in D.upsert_lookup(current, updates).collect()}
    assert got == {"a": "1", "b": "20", "": "3", "c": "30"}


def test_partitioned_json_restores_empty_values(spark, scratch_dir):
    df = spark.createDataFrame([("", "c1", 3), ("p", "", 2), ("p", "c 2 ", 1)],
                               "provincename string, cityname string, counts long")
    path = os.path.join(scratch_dir, "json")
    files.write_json_partitioned(df, path, ["provincename", "cityname"])
    back = files.read_json_partitioned("provincename string, cityname string, counts bigint",
                                       path, ["provincename", "cityname"], spark)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    try:
        files.write_json_partitioned(df, path, ["provincename", "cityname"])
        raise AssertionError("writing to an existing path must fail by default")
    except Exception as err:
        assert "already exists" in str(err).lower() or "path" in str(err).lower()


def test_json_lines_are_written_in_order(spark, scratch_dir):
    df = spark.createDataFrame([(f"p{i % 3}", f"c{i}", i) for i in range(50)],
                               "provincename string, cityname string, counts long")
    path = os.path.join(scratch_dir, "sorted")
    files.write_json(df.orderBy(F.desc("counts")), path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    counts = []
    for p in parts:
        counts += [r.counts for r in spark.read.schema("counts long").json(os.path.join(path, p)).collect()]
    assert counts == sorted(counts, reverse=True)


def test_profile_store_replaces_one_day(spark, scratch_dir):
    history = spark.createDataFrame(
        [("u1", "2026-11-01", "(a,1),(u1,0)"), ("u2", "2026-12-08", "(b,2),(u2,0)")],
        "rowkey string, dt string, tags string")
    store = os.path.join(scratch_dir, "store")
    stores.init_profile_store(history, store)
    profiles = spark.createDataFrame(
        [("u3", ["u3", "u4"], {"z": 1, "a b": 2})],
        "user_id string, ids array<string>, tags map<string,bigint>")
    for _ in range(2):
        stores.write_profile_day(profiles, store, "2026-12-08")
        got = sorted(tuple(r) for r in stores.read_profile_store(spark, store).collect())
        assert got == [("u1", "2026-11-01", "(a,1),(u1,0)"),
                       ("u3", "2026-12-08", "(a b,2),(z,1),(u3,0),(u4,0)")]
    expected = stores.merge_profile_history(history, profiles, "2026-12-08")
    assert sorted(tuple(r) for r in expected.collect()) == got
