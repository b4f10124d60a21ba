"""Jobs without a SQL statement, checked against plain-Python versions on small tables."""

from __future__ import annotations

import re

import pytest

from adtrail.plans import profiles, tagging
from adtrail.plans.inputs import Inputs
from tests.helpers import tables_dir


@pytest.fixture(scope="module")
def small():
    return tables_dir("sf0.001")


def test_custom_taggers_brute_force(spark, small):
    log = Inputs(spark, small).log.select("sessionid", "requestmode", "appid", "requestdate")
    expected = []
    for r in log.collect():
        if r.appid != "":
            weight = 5 if r.requestmode == 3 else 2 if r.requestmode == 2 else 1
            expected.append((r.sessionid, r.requestmode, "UAPP" + r.appid, weight))
        if re.match(r"^\d{4}-\d{2}-\d{2} \d{2}", r.requestdate):
            expected.append((r.sessionid, r.requestmode, "UH" + r.requestdate[11:13], 1))
    got = [tuple(r) for r in tagging.tag_events_custom(spark, small).collect()]
    assert sorted(got) == sorted(expected)


def _stored(history_rows):
    """(rowkey, dt) -> {item: weight}, exact repeats once, repeated items summed."""
    out = {}
    for rowkey, dt, tags in {tuple(r) for r in history_rows}:
        if tags == "":
            continue
        items = out.setdefault((rowkey, dt), {})
        body = tags[1:-1] if tags.startswith("(") and tags.endswith(")") else ""
        for raw in body.split("),("):
            m = re.match(r"(?s)^(.*),([+-]?[0-9]+)$", raw)
            if m:
                items[m.group(1)] = items.get(m.group(1), 0) + int(m.group(2))
    return out


def test_profile_changes_brute_force(spark, small):
    people = {r.user_id: (set(r.ids), dict(r.tags))
              for r in profiles.unified_profiles(spark, small).collect()}
    stored = _stored(Inputs(spark, small).history.select("rowkey", "dt", "tags").collect())
    expected = set()
    for user, (ids, tags) in people.items():
        matches = [(dt, len(ids & {i for i, w in items.items() if w == 0}), key)
                   for (key, dt), items in stored.items()
                   if ids & {i for i, w in items.items() if w == 0}]
        prev_key = prev_dt = None
        old = {}
        if matches:
            best_dt, best_shared = max((dt, n) for dt, n, _ in matches)
            prev_key = min(k for dt, n, k in matches if (dt, n) == (best_dt, best_shared))
            prev_dt = best_dt
            old = {t: w for t, w in stored[(prev_key, prev_dt)].items() if w != 0}
        for tag in set(tags) | set(old):
            new_w, old_w = tags.get(tag), old.get(tag)
            change = ("added" if old_w is None else "removed" if new_w is None
                      else "changed" if old_w != new_w else "same")
            expected.add((user, prev_key, prev_dt, tag, old_w, new_w, change))
    got = {tuple(r) for r in profiles.profile_changes(spark, small).collect()}
    assert got == expected
